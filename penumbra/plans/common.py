"""Shared input readers, settings and output formatting for plans."""

from __future__ import annotations

from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode_outer

from penumbra.runtime.frames import create_small_dataframe
from penumbra.settings import Settings
from penumbra.sources.tables import read_center_set, read_table

# The standard fuzziness. The default of 10 makes memberships too uniform to rank or threshold.
STANDARD_FCM_SETTINGS = Settings(fuzziness=2.0)


def read_points_and_centers(
    spark: SparkSession, data_dir: str, set_name: str
) -> tuple[DataFrame, np.ndarray]:
    """Read the ``points`` table and the named center set."""
    return read_table(spark, data_dir, "points"), read_center_set(
        spark, data_dir, set_name
    )


def coordinates(
    df: DataFrame, vector_column: str = "center", name: str = "coord"
) -> DataFrame:
    """Explode a column of non-empty vectors into ``dim`` and a coordinate, one row per element."""
    exploded = posexplode_outer(vector_column).alias("dim", name)
    return df.select(
        *(exploded if column == vector_column else column for column in df.columns)
    )


def center_report(
    spark: SparkSession, centers: np.ndarray, schema: str, *values: Any
) -> DataFrame:
    """Return one row per ``cluster_id`` and ``dim``, with ``coord`` and the columns of ``schema``.

    Each of ``values`` fills one of those columns, as either a per-cluster sequence or a scalar.
    """
    columns = (value if np.ndim(value) else [value] * len(centers) for value in values)
    rows = zip(range(len(centers)), centers, *columns)
    return coordinates(
        create_small_dataframe(
            spark, rows, f"cluster_id int, center array<double>, {schema}"
        )
    )

"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from penumbra.centers import to_center_matrices

# The number of features per reading in every table except wide_points.
READING_DIM = 6

# Timestamps are timezone-naive and represent UTC.
SCHEMAS = {
    "points": "point_id bigint, source_id bigint, observed_at timestamp_ntz, weight double,"
    " features array<double>",
    "point_sources": "source_id bigint, source_name string, correction array<double>",
    "point_labels": "point_id bigint, class_name string",
    "point_changes": "change_id bigint, point_id bigint, changed_at timestamp_ntz,"
    " is_delete boolean, features array<double>",
    "point_feed": "point_id bigint, source_id bigint, observed_at timestamp_ntz,"
    " arrived_at timestamp_ntz, features array<double>",
    "point_lines": "line_id bigint, file_name string, line_text string",
    "import_lines": "line_id bigint, file_name string, sep_pattern string, line_text string",
    "wide_points": "point_id bigint, features array<double>",
    "center_sets": "set_name string, cluster_id int, center array<double>",
    "run_settings": "run_name string, set_name string, fuzziness double, epsilon double,"
    " max_iter int, smoothing double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, with its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_center_set(spark: SparkSession, data_dir: str, name: str) -> np.ndarray:
    """Read one named set from the ``center_sets`` table."""
    return read_center_sets(spark, data_dir, [name])[name]


def read_center_sets(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] | None = None,
    dim: int | None = None,
) -> dict[str, np.ndarray]:
    """Read sets from the ``center_sets`` table, optionally filtered by ``names`` and ``dim``."""
    centers_df = read_table(spark, data_dir, "center_sets")
    if names is not None:
        centers_df = centers_df.filter(col("set_name").isin(*names))
    if dim is not None:
        centers_df = centers_df.filter(array_size("center") == dim)
    center_sets = to_center_matrices(centers_df)
    if missing := set(names or ()) - set(center_sets):
        raise ValueError(f"there are no centers in set {', '.join(sorted(missing))}")
    return center_sets

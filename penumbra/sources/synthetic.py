"""Generate uniformly random points as a baseline with no cluster structure."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from penumbra.functions.expressions import (
    double_sql,
    uniform_sql,
    with_column_no_pushdown,
)
from penumbra.settings import DEFAULT_SEED

VALUES_PER_PARTITION = 2**24


def random_points(
    spark: SparkSession,
    n: int,
    dim: int,
    low: float,
    high: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate points with ids 0 to n-1 and independent features uniform in ``[low, high)``.

    Each point is determined by the seed and its id, regardless of partitioning.
    """
    if n < 0 or dim < 1 or not 0 < high - low < math.inf:
        raise ValueError("n must be at least 0, dim at least 1, and low below high")
    n_partitions = max(
        n * dim // VALUES_PER_PARTITION, spark.sparkContext.defaultParallelism
    )
    ids = spark.range(0, n, numPartitions=n_partitions).toDF("point_id")
    # Clamp the sum, since floating-point rounding can push it to the exclusive upper bound.
    min_sql, width_sql, max_sql = map(
        double_sql, (low, high - low, math.nextafter(high, low))
    )
    coord_sql = f"least({min_sql} + {width_sql} * {uniform_sql(seed, 'point_id', 'dim')}, {max_sql})"
    features = expr(f"transform(sequence(0, {dim - 1}), dim -> {coord_sql})")
    return with_column_no_pushdown(ids, "features", features)

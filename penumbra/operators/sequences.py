"""Transitions between clusters in each key's time-ordered sequence of points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from penumbra.runtime.storage import checkpoint, scratch, stored


def cluster_transitions(labeled: DataFrame, key_col: str, time_col: str) -> DataFrame:
    """Count how often a key's point in ``from_cluster`` is followed by one in ``to_cluster``.

    Points are ordered by ``time_col`` and then ``point_id``. Rows with a null key or time are
    dropped. ``n_steps`` is the transition count, and ``share`` is its fraction of all transitions
    out of ``from_cluster``.

    A window partitioned only by key would put a skewed key in one task. Instead, the table is
    range-partitioned evenly, and transitions are found within partitions and then across their
    boundaries.
    """
    events = labeled.dropna(subset=[key_col, time_col]).select(
        key_col, time_col, "point_id", "cluster_id"
    )
    partitioned = events.repartitionByRange(key_col, time_col, "point_id")
    # Materialize, because range boundaries are sampled and both reads must see the same ones.
    with scratch(labeled.sparkSession) as temp_dir:
        materialized = stored(
            partitioned.withColumn("stretch", spark_partition_id()), temp_dir
        )
        return checkpoint(_count_transitions(materialized, key_col, time_col))


def _count_transitions(
    partitioned: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    partition_window = Window.partitionBy(key_col, "stretch").orderBy(
        time_col, "point_id"
    )
    within_partition = partitioned.select(
        lag("cluster_id").over(partition_window), "cluster_id"
    )

    sort_key = struct(time_col, "point_id")
    boundaries = partitioned.groupBy(key_col, "stretch").agg(
        min_by("cluster_id", sort_key).alias("first"),
        max_by("cluster_id", sort_key).alias("last"),
    )
    cross_partition = boundaries.select(
        lag("last").over(Window.partitionBy(key_col).orderBy("stretch")), "first"
    )

    transitions = (
        within_partition.union(cross_partition)
        .toDF("from_cluster", "to_cluster")
        .dropna()
    )
    counts = transitions.groupBy("from_cluster", "to_cluster").agg(
        count("*").alias("n_steps")
    )
    total_outgoing = F.sum("n_steps").over(Window.partitionBy("from_cluster"))
    return counts.withColumn("share", col("n_steps") / total_outgoing)

"""Snapshot every training iteration to tables, to inspect how the model evolved."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, expr, posexplode

from penumbra.model import Model
from penumbra.operators.scoring import score
from penumbra.runtime.frames import run_concurrently, session_defaults
from penumbra.runtime.storage import publishing, read_or_empty
from penumbra.settings import Settings

SCHEMAS = {
    "memberships": "point_id bigint, memberships array<double>, iteration int",
    "assignments": "point_id bigint, cluster_id int, iteration int",
    "centers": "cluster_id int, center array<double>, iteration int",
}
PASSES_PER_SCAN = 8
# One open writer per iteration in a scan lets a task skip sorting by the partition column. Small
# row groups keep the combined write buffers within the task's memory.
CONCURRENT_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(PASSES_PER_SCAN + 1)
}
ROW_GROUP_BYTES = 16 * 2**20


def write_snapshots(points: DataFrame, model: Model, out_dir: str) -> None:
    """Write the training history to a new directory as three tables partitioned by ``iteration``.

    ``memberships`` covers every iteration, using the centers before the update. ``centers`` and
    ``assignments`` hold the state after the update, only for iterations in which a center moved.
    """
    spark = points.sparkSession
    settings = model.settings
    points = points.select(col("point_id").cast("bigint"), "features")
    centers_before = [step.before for step in model.steps]
    centers_after = [step.after for step in model.steps[: model.passes]]
    center_updates = (
        model.history(spark).filter(col("iteration") < model.passes).coalesce(1)
    )
    centers = center_updates.selectExpr(
        "cluster_id", "center_after AS center", "iteration"
    )
    with publishing(spark, out_dir) as staging_dir, session_defaults(
        spark, CONCURRENT_WRITE_CONF
    ):
        run_concurrently(
            spark,
            lambda: _write_passes(
                points,
                centers_before,
                settings,
                "memberships",
                f"{staging_dir}/memberships",
            ),
            lambda: _write_passes(
                points,
                centers_after,
                settings,
                "cluster_id",
                f"{staging_dir}/assignments",
            ),
            lambda: centers.write.partitionBy("iteration").parquet(
                f"{staging_dir}/centers"
            ),
        )


def read_snapshots(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read a table written by :func:`write_snapshots`. Filters on ``iteration`` prune partitions."""
    return read_or_empty(spark, f"{out_dir}/{table}", SCHEMAS[table])


def summarize_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """Summarize the snapshots by iteration and cluster.

    ``mean_membership`` is measured before the update. ``center`` and ``n_points`` are measured
    after it, and are null if no center moved.
    """
    keys = ["iteration", "cluster_id"]
    mean_memberships = (
        read_snapshots(spark, out_dir, "memberships")
        .select(
            "iteration", posexplode("memberships").alias("cluster_id", "membership")
        )
        .groupBy(keys)
        .agg(avg("membership").alias("mean_membership"))
    )
    cluster_sizes = read_snapshots(spark, out_dir, "assignments").groupBy(keys).count()
    # Broadcasting is safe: all three tables have one row per iteration and cluster.
    return (
        mean_memberships.join(
            broadcast(read_snapshots(spark, out_dir, "centers")), keys, "left"
        )
        .join(broadcast(cluster_sizes), keys, "left")
        .withColumn("n_points", expr("if(center IS NULL, NULL, coalesce(count, 0))"))
        .drop("count")
    )


def _write_passes(
    points: DataFrame,
    center_sets: Sequence[np.ndarray],
    settings: Settings,
    column: str,
    path: str,
) -> None:
    """Write one score column for each iteration's centers, scoring several iterations per scan."""
    for offset in range(0, len(center_sets), PASSES_PER_SCAN):
        scored, struct_exprs = points, []
        for iteration, centers in enumerate(
            center_sets[offset : offset + PASSES_PER_SCAN], offset
        ):
            scored = score(scored, centers, settings, columns=[column])
            scored = scored.withColumnRenamed(column, f"pass_{iteration}")
            struct_exprs.append(
                f"struct({iteration} AS iteration, pass_{iteration} AS {column})"
            )
        unpivoted = scored.selectExpr(
            "point_id", f"inline(array({', '.join(struct_exprs)}))"
        )
        writer = unpivoted.write.option(
            "parquet.block.size", ROW_GROUP_BYTES
        ).partitionBy("iteration")
        writer.parquet(path, mode="append")

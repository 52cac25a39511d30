"""Export plans that write to a new directory and return results read back from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, posexplode_outer, sequence

from penumbra.jobs import cluster_table as table_job
from penumbra.jobs import snapshots
from penumbra.operators.scoring import score
from penumbra.operators.training import fit
from penumbra.plans.common import STANDARD_FCM_SETTINGS, read_points_and_centers
from penumbra.runtime.storage import unique_path
from penumbra.sinks import text as sinks
from penumbra.sources import text as sources
from penumbra.sources.tables import read_center_set, read_table, table_path


def write_memberships(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the live membership matrix as text and return per-cluster summary statistics."""
    out_dir = out_dir or unique_path(spark, "memberships")
    scored = score(
        *read_points_and_centers(spark, data_dir, "live"), columns=["memberships"]
    )
    sinks.write_memberships(scored, out_dir)
    agg_funcs = {"sum": F.sum, "min": F.min, "max": F.max}
    return (
        sources.read_memberships(spark, out_dir)
        .select(posexplode_outer("memberships").alias("cluster_id", "share"))
        .groupBy("cluster_id")
        .agg(
            count("*").alias("n_lines"),
            *(
                agg_func("share").alias(f"{name}_membership")
                for name, agg_func in agg_funcs.items()
            ),
        )
    )


def write_centers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each center set to a separate text file and return the written lines."""
    out_dir = out_dir or unique_path(spark, "centers")
    sinks.write_centers(read_table(spark, data_dir, "center_sets"), out_dir)
    return sources.read_center_lines(spark, out_dir)


def write_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export points as text, one directory per live cluster, and count each line's occurrences."""
    out_dir = out_dir or unique_path(spark, "clusters")
    sinks.write_clusters(
        score(*read_points_and_centers(spark, data_dir, "live")), out_dir
    )
    lines = sources.read_clusters(spark, out_dir)
    return lines.groupBy("cluster_id", "line_text").agg(count("*").alias("n_copies"))


def cluster_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the table clustering job on the stored points and return the final assignments."""
    out_dir = out_dir or unique_path(spark, "clustered")
    points = spark.read.parquet(table_path(data_dir, "points"))
    table_job.cluster_table(points, out_dir, read_center_set(spark, data_dir, "start"))
    clusters = spark.read.parquet(f"{out_dir}/clusters")
    return clusters.select("point_id", "source_id", "cluster_id", "membership")


def iteration_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write snapshot tables for every iteration of a fit and summarize the clusters in each."""
    out_dir = out_dir or unique_path(spark, "snapshots")
    points, initial_centers = read_points_and_centers(spark, data_dir, "start")
    snapshots.write_snapshots(
        points, fit(points, initial_centers, STANDARD_FCM_SETTINGS), out_dir
    )
    return (
        snapshots.summarize_snapshots(spark, out_dir)
        .withColumn("dim", explode(sequence(lit(0), lit(initial_centers.shape[1] - 1))))
        .withColumn("coord", expr("center[dim]"))
        .select(
            "iteration", "cluster_id", "dim", "mean_membership", "coord", "n_points"
        )
    )

"""Plans that derive initial centers and weighted summaries from the stored points."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from penumbra.functions.vectors import as_columns
from penumbra.model import Model
from penumbra.operators import sampling, seeding, summaries
from penumbra.operators.blocks import packed
from penumbra.operators.evaluation import cluster_sizes, nearest_costs
from penumbra.operators.training import fit_blocks
from penumbra.plans.common import (
    STANDARD_FCM_SETTINGS,
    center_report,
    read_points_and_centers,
)
from penumbra.runtime.frames import create_small_dataframe
from penumbra.sources.tables import READING_DIM, read_table


def sample_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample five initial centers for each random seed from 1 to 40."""
    points = read_table(spark, data_dir, "points")
    samples = sampling.sample_centers(points, READING_DIM, k=5, seeds=range(1, 41))
    seed = col("seed").cast("int")
    return samples.select(
        seed, "cluster_id", "point_id", *as_columns("center", READING_DIM)
    )


def spread_seed_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five well-separated initial centers and report their cost against the live centers."""
    points, live_centers = read_points_and_centers(spark, data_dir, "live")
    with packed(
        points, READING_DIM, "point_id", n_centers=seeding.SKETCH_SIZE
    ) as blocks:
        point_ids, seeds = seeding.select_seed_centers(blocks, k=5)
        costs = nearest_costs(blocks, [(seeds, "features"), (live_centers, "features")])
    feature_schema = ", ".join(f"f{i} double" for i in range(READING_DIM))
    return create_small_dataframe(
        spark,
        (
            (j, point_id, *seed, *costs)
            for j, (point_id, seed) in enumerate(zip(point_ids, seeds))
        ),
        f"cluster_id int, point_id bigint, {feature_schema}, seed_cost double, baseline_cost double",
    )


def reseed_empty_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reseed the empty clusters of a center set that contains duplicates, then fit."""
    points, duplicated_centers = read_points_and_centers(spark, data_dir, "twins")
    with packed(points, READING_DIM, "point_id") as blocks:
        start, seed_id_by_cluster = seeding.reseed_empty(blocks, duplicated_centers)
        model = fit_blocks(
            blocks, Model(start, replace(STANDARD_FCM_SETTINGS, max_iter=10))
        )
        sizes = cluster_sizes(blocks, model.centers)
    seed_ids = [seed_id_by_cluster.get(cluster_id) for cluster_id in range(len(start))]
    schema = "seed_point_id bigint, n_points bigint"
    report = center_report(spark, model.centers, schema, seed_ids, sizes)
    return report.select("cluster_id", "dim", "seed_point_id", "coord", "n_points")


def compress_points(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Compress the stored points into a small weighted summary for cheap clustering experiments."""
    summary = summaries.compress_points(
        read_table(spark, data_dir, "points"), READING_DIM, size
    )
    return summary.select(*as_columns("features", READING_DIM), "weight")

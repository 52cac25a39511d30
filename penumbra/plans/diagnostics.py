"""Cluster diagnostics and outlier detection for the stored points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from penumbra.model import Model
from penumbra.operators import (
    agreement,
    outliers,
    overlap,
    profiles,
    sequences,
    silhouette,
)
from penumbra.operators.blocks import packed
from penumbra.operators.scoring import assign_clusters
from penumbra.operators.training import fit_blocks
from penumbra.plans.common import STANDARD_FCM_SETTINGS, read_points_and_centers
from penumbra.runtime.frames import create_small_dataframe
from penumbra.runtime.storage import unique_path
from penumbra.sources.tables import read_center_sets, read_table


def compare_center_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster assignments under the live and proposed centers."""
    center_sets = read_center_sets(spark, data_dir, ["live", "next"])
    points = read_table(spark, data_dir, "points")
    comparison = agreement.compare_center_sets(
        points, center_sets["live"], center_sets["next"]
    )
    return comparison.toDF(
        "live_cluster", "next_cluster", "n_points", "live_share", "adjusted_rand"
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and per-feature summary statistics of each live cluster."""
    return profiles.cluster_profiles(*read_points_and_centers(spark, data_dir, "live"))


def fuzzy_covariances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the membership-weighted covariance matrix of each live cluster."""
    return profiles.fuzzy_covariances(
        *read_points_and_centers(spark, data_dir, "live"), STANDARD_FCM_SETTINGS
    )


def cluster_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise overlap between the proposed clusters to find merge candidates."""
    return overlap.cluster_overlap(
        *read_points_and_centers(spark, data_dir, "next"), STANDARD_FCM_SETTINGS
    )


def cluster_exemplars(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` distinct points by membership in each live cluster."""
    return profiles.cluster_exemplars(
        *read_points_and_centers(spark, data_dir, "live"), count, STANDARD_FCM_SETTINGS
    )


def source_membership_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's point count and mean membership in each live cluster."""
    points, centers = read_points_and_centers(spark, data_dir, "live")
    points_with_source = points.filter("source_id IS NOT NULL")
    mix = profiles.membership_mix(
        points_with_source, centers, ["source_id"], STANDARD_FCM_SETTINGS
    )
    enriched = mix.join(
        read_table(spark, data_dir, "point_sources"), "source_id", "left"
    )
    return enriched.select(
        "source_id", "cluster_id", "source_name", "n_points", "mean_membership"
    )


def source_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between live clusters across each source's consecutive readings."""
    assigned = assign_clusters(*read_points_and_centers(spark, data_dir, "live"))
    return sequences.cluster_transitions(assigned, "source_id", "observed_at")


def distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points beyond the 99th-percentile radius of their live cluster."""
    outlier_points = outliers.distance_outliers(
        *read_points_and_centers(spark, data_dir, "live")
    )
    return outlier_points.select("point_id", "cluster_id", "distance", "radius")


def distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of point-to-center distance for each live cluster."""
    points, centers = read_points_and_centers(spark, data_dir, "live")
    return outliers.distance_quantiles(points, centers, percents=(25, 50, 75, 90, 99))


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score of each live cluster."""
    return silhouette.silhouette_estimate(
        *read_points_and_centers(spark, data_dir, "live")
    )


def flag_novel_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit clusters to the stored points and flag feed points outside their cluster's radius.

    Writes the fitted centers and radii.
    """
    points, initial_centers = read_points_and_centers(spark, data_dir, "start")
    with packed(points, initial_centers.shape[1]) as blocks:
        centers = fit_blocks(
            blocks, Model(initial_centers, STANDARD_FCM_SETTINGS)
        ).centers
        radii = outliers.cluster_radii_from_blocks(blocks, centers)
    clusters = create_small_dataframe(
        spark,
        (
            (cluster_id, center, radii.get(cluster_id))
            for cluster_id, center in enumerate(centers)
        ),
        "cluster_id int, center array<double>, radius double",
    )
    clusters.coalesce(1).write.parquet(
        f"{out_dir or unique_path(spark, 'novelty')}/clusters"
    )
    flagged = outliers.flag_outliers(
        read_table(spark, data_dir, "point_feed"), centers, radii
    )
    columns = ["point_id", "cluster_id", "distance", "radius", "is_beyond AS is_novel"]
    return flagged.selectExpr(*columns).distinct()

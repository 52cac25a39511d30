"""Plans that score the stored points against stored centers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from penumbra.functions import vectors
from penumbra.operators import scoring
from penumbra.plans.common import STANDARD_FCM_SETTINGS, read_points_and_centers
from penumbra.sources.tables import READING_DIM


def center_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each point to each live center."""
    points, centers = read_points_and_centers(spark, data_dir, "live")
    return scoring.center_distances(points, centers).select(
        "point_id", "cluster_id", "distance"
    )


def memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's degree of membership in each live cluster."""
    points, centers = read_points_and_centers(spark, data_dir, "live")
    return scoring.memberships(points, centers).select(
        "point_id", "cluster_id", "membership"
    )


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest live cluster and return its membership in that cluster."""
    points, centers = read_points_and_centers(spark, data_dir, "live")
    return scoring.assign_clusters(points, centers).select(
        "point_id", "cluster_id", "membership"
    )


def cluster_members(
    spark: SparkSession, data_dir: str, cluster_id: int = 3
) -> DataFrame:
    """Return the points assigned to the given live cluster, with their sources and features."""
    points, centers = read_points_and_centers(spark, data_dir, "live")
    members = scoring.cluster_members(points, centers, cluster_id)
    return members.select(
        "point_id", "source_id", *vectors.as_columns("features", READING_DIM)
    )


def top_memberships(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Return each point's top ``places`` memberships among the hundreds of ``fine`` clusters."""
    points, centers = read_points_and_centers(spark, data_dir, "fine")
    ranked = scoring.top_memberships(points, centers, places, STANDARD_FCM_SETTINGS)
    return ranked.select("point_id", "place", "cluster_id", "membership")


def ambiguous_points(
    spark: SparkSession, data_dir: str, margin: float = 0.1
) -> DataFrame:
    """Return the points whose top two live cluster memberships differ by less than ``margin``."""
    points, centers = read_points_and_centers(spark, data_dir, "live")
    point_features = points.select("point_id", "features")
    return scoring.ambiguous_points(
        point_features, centers, margin, STANDARD_FCM_SETTINGS
    ).drop("features")


def overlapping_members(
    spark: SparkSession, data_dir: str, threshold: float = 0.25
) -> DataFrame:
    """Assign each point to every live cluster where its membership is at least ``threshold``."""
    points, centers = read_points_and_centers(spark, data_dir, "live")
    members = scoring.overlapping_members(
        points, centers, threshold, STANDARD_FCM_SETTINGS
    )
    return members.select("point_id", "cluster_id", "membership", "n_clusters")

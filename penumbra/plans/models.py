"""Cluster-based models: decision rules, a PCA projection, regression and the retraining job."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from penumbra.centers import center_table
from penumbra.jobs import refresh
from penumbra.operators import rules
from penumbra.operators.blocks import packed
from penumbra.operators.regression import MembershipRegressor
from penumbra.operators.scoring import assign_clusters
from penumbra.operators.shape import principal_axes
from penumbra.operators.validation import valid_points
from penumbra.plans.common import (
    STANDARD_FCM_SETTINGS,
    coordinates,
    read_points_and_centers,
)
from penumbra.runtime.frames import cached, create_small_dataframe
from penumbra.runtime.storage import unique_path, publishing
from penumbra.settings import Settings
from penumbra.sources.tables import READING_DIM, read_center_set, read_table

MAP_AXES = ("map_x", "map_y")


def explain_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 16 threshold rules that predict a point's live cluster, with their fidelity."""
    return rules.explain_clusters(*read_points_and_centers(spark, data_dir, "live"))


def map_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Project each wide vector onto the first two principal components and assign its cluster.

    Also writes the ``axes`` (with mean and explained variance ratio) and projected ``centers``.
    """
    points = read_table(spark, data_dir, "wide_points")
    centers = read_center_set(spark, data_dir, "wide")
    with packed(points, centers.shape[1]) as blocks:
        pca = principal_axes(blocks)

    def project(vector_col: str) -> list[Column]:
        return [
            pca.position(vector_col, axis).alias(name)
            for axis, name in enumerate(MAP_AXES)
        ]

    total_variance = pca.variances.sum()
    axis_rows = (
        (name, pca.mean, axis, variance / total_variance if total_variance else None)
        for name, axis, variance in zip(MAP_AXES, pca.axes, pca.variances)
    )
    schema = (
        "name string, mean array<double>, axis array<double>, variance_share double"
    )
    with publishing(spark, out_dir or unique_path(spark, "map")) as staging_dir:
        create_small_dataframe(spark, axis_rows, schema).coalesce(1).write.parquet(
            f"{staging_dir}/axes"
        )
        projected_centers = center_table(spark, centers).select(
            "cluster_id", *project("center")
        )
        projected_centers.coalesce(1).write.parquet(f"{staging_dir}/centers")
    labeled = assign_clusters(points, centers, Settings(fuzziness=1.2))
    return labeled.select("point_id", *project("features"), "cluster_id", "membership")


def regress_by_memberships(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each feed point's last feature from the others and return it with the actual value.

    The per-cluster models are trained on the stored points only and written to ``models``.
    """

    def split_features_and_target(points: DataFrame) -> DataFrame:
        return valid_points(points, READING_DIM).select(
            "point_id",
            F.slice("features", 1, READING_DIM - 1).alias("features"),
            get("features", READING_DIM - 1).alias("actual"),
        )

    points, centers = read_points_and_centers(spark, data_dir, "live")
    model = MembershipRegressor.train(
        split_features_and_target(points),
        "actual",
        centers[:, :-1],
        STANDARD_FCM_SETTINGS,
    )
    out_dir = out_dir or unique_path(spark, "regression")
    model.table(spark).coalesce(1).write.parquet(f"{out_dir}/models")
    predictions = model.predict(
        split_features_and_target(read_table(spark, data_dir, "point_feed"))
    )
    return predictions.select("point_id", "actual", "predicted").dropDuplicates(
        ["point_id"]
    )


def refresh_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2025, 4, 6),
) -> DataFrame:
    """Refit the live centers on the stored and feed points, and summarize the resulting release.

    Feed points that arrived on or after ``cutoff`` are held out to select the model to publish.
    """
    points, live_centers = read_points_and_centers(spark, data_dir, "live")
    stored_points = points.selectExpr(
        "'points' table_name", "point_id", "features", "false held_out"
    )
    is_holdout = col("arrived_at") >= lit(cutoff).cast("timestamp_ntz")
    feed = read_table(spark, data_dir, "point_feed").dropDuplicates(["point_id"])
    registry_dir = out_dir or unique_path(spark, "registry")
    with cached(
        feed.select(lit("point_feed"), "point_id", "features", is_holdout)
    ) as feed_points:
        refresh.refresh_model(
            stored_points.union(feed_points),
            registry_dir,
            live_centers,
            replace(STANDARD_FCM_SETTINGS, max_iter=10),
        )
    return coordinates(refresh.summarize_release(spark, registry_dir))

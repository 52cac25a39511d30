"""Fuzzy c-means training plans: standard, weighted, scaled, trimmed, grouped and time-windowed."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from penumbra.model import Model
from penumbra.operators import noise, refits, training
from penumbra.operators.blocks import packed, scan_blocks
from penumbra.operators.evaluation import (
    evaluate_model,
    cluster_sizes,
    count_label_transitions,
)
from penumbra.operators.grouped import fit_groups
from penumbra.operators.preparation import Scaler
from penumbra.operators.scoring import assign_clusters
from penumbra.plans.common import (
    STANDARD_FCM_SETTINGS,
    center_report,
    coordinates,
    read_points_and_centers,
)
from penumbra.runtime.frames import create_small_dataframe
from penumbra.runtime.storage import unique_path
from penumbra.settings import Settings
from penumbra.sources.tables import READING_DIM, read_center_set, read_table

SIZES_AND_PASSES_SCHEMA = "n_points bigint, passes int"


def fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit from the initial centers with default settings and return the final centers."""
    model = training.fit(*read_points_and_centers(spark, data_dir, "start"))
    schema = "passes int, converged boolean"
    return center_report(spark, model.centers, schema, model.passes, model.converged)


def fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each iteration of the default fit: centers moved, max shift and stop reason."""
    return training.fit(*read_points_and_centers(spark, data_dir, "start")).summary(
        spark
    )


def label_changes_by_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label transitions for each iteration of the default fit that moves the centers."""
    points, start = read_points_and_centers(spark, data_dir, "start")
    with packed(points, READING_DIM) as blocks:
        model = training.fit_blocks(blocks, Model(start))
        center_updates = [
            (step.before, step.after) for step in model.steps[: model.passes]
        ]
        counts = np.array(count_label_transitions(blocks, center_updates))
    return create_small_dataframe(
        spark,
        ((*index, counts[index]) for index in zip(*np.nonzero(counts))),
        "iteration int, from_cluster int, to_cluster int, n_points bigint",
    )


def fit_to_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with a tight tolerance and a high iteration limit, and report the final objective."""
    points, start = read_points_and_centers(spark, data_dir, "start")
    settings = replace(STANDARD_FCM_SETTINGS, epsilon=0.01, max_iter=100)
    with packed(points, READING_DIM) as blocks:
        model = training.fit_blocks(blocks, Model(start, settings))
        objective = evaluate_model(blocks, model).objective
    schema = "passes int, converged boolean, objective double"
    return center_report(
        spark, model.centers, schema, model.passes, model.converged, objective
    )


def fit_weighted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with sample weights and report each cluster's center and total weight."""
    points, start = read_points_and_centers(spark, data_dir, "start")
    model, weights = _fit_with_cluster_sizes(
        training.with_weights(points), start, STANDARD_FCM_SETTINGS, "weight"
    )
    return center_report(spark, model.centers, "cluster_weight double", weights)


def fit_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on standardized features and return the centers in the original units."""
    points, start = read_points_and_centers(spark, data_dir, "start")
    scaler = Scaler.of(points, READING_DIM)
    settings = replace(STANDARD_FCM_SETTINGS, epsilon=0.1, max_iter=20)
    model, sizes = _fit_with_cluster_sizes(
        scaler.transform(points), scaler.standardize(start), settings
    )
    centers = scaler.restore(model.centers)
    return center_report(spark, centers, SIZES_AND_PASSES_SCHEMA, sizes, model.passes)


def fit_incomplete_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model, including points with missing features (Hathaway and Bezdek, 2001)."""
    points, start = read_points_and_centers(spark, data_dir, "start")
    model, sizes = _fit_with_cluster_sizes(
        points, start, STANDARD_FCM_SETTINGS, allow_missing=True
    )
    return center_report(spark, model.centers, "n_points bigint", sizes)


def fit_wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on 128 features, using low fuzziness to keep centers separated in high dimensions."""
    points = read_table(spark, data_dir, "wide_points")
    start = read_center_set(spark, data_dir, "wide")
    model, sizes = _fit_with_cluster_sizes(points, start, Settings(fuzziness=1.2))
    return center_report(
        spark, model.centers, SIZES_AND_PASSES_SCHEMA, sizes, model.passes
    )


def fit_many_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit hundreds of clusters without materializing or shuffling the membership matrix."""
    points, start = read_points_and_centers(spark, data_dir, "fine")
    model, sizes = _fit_with_cluster_sizes(points, start, Settings(fuzziness=1.5))
    return center_report(
        spark, model.centers, SIZES_AND_PASSES_SCHEMA, sizes, model.passes
    )


def fit_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model with up to five clusters for each source."""
    points = read_table(spark, data_dir, "points")
    models = fit_groups(
        points, "source_id", READING_DIM, 5, STANDARD_FCM_SETTINGS
    ).drop("n_points")
    return coordinates(models.withColumnRenamed("group_points", "n_points"))


def fit_subclusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each live cluster into up to three fuzzy subclusters."""
    points, parent_centers = read_points_and_centers(spark, data_dir, "live")
    labeled = assign_clusters(points, parent_centers).withColumnRenamed(
        "cluster_id", "parent_id"
    )
    settings = Settings(fuzziness=1.5, max_iter=10)
    subclusters = fit_groups(labeled, "parent_id", READING_DIM, 3, settings)
    columns = ["parent_id", "cluster_id AS child_id", "center", "n_points"]
    return coordinates(subclusters.selectExpr(*columns))


def refit_without_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the centers before and after per-cluster outlier removal, and save the outliers."""
    points, start = read_points_and_centers(spark, data_dir, "start")
    result = refits.refit_without_outliers(
        points, start, replace(STANDARD_FCM_SETTINGS, epsilon=0.1, max_iter=10)
    )
    path = f"{out_dir or unique_path(spark, 'refit')}/dropped"
    result.dropped.write.parquet(path)
    outliers = spark.read.schema("cluster_id int").parquet(path)
    outlier_counts = dict(outliers.groupBy("cluster_id").count().collect())
    n_dropped = [outlier_counts.get(cluster_id, 0) for cluster_id in range(len(start))]
    schema = "first array<double>, n_dropped bigint"
    report = center_report(
        spark, result.final.centers, schema, result.first.centers, n_dropped
    )
    return report.selectExpr(
        "cluster_id", "dim", "first[dim] AS first_coord", "coord", "n_dropped"
    )


def fit_with_noise_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with a noise cluster for outliers, using twice the RMS distance as the noise distance."""
    points, start = read_points_and_centers(spark, data_dir, "start")
    with packed(points, READING_DIM) as blocks:
        base_model = training.fit_blocks(blocks, Model(start, STANDARD_FCM_SETTINGS))
        noise_distance = 2 * noise.rms_distance(blocks, base_model.centers)
        warm_start = Model(
            base_model.centers, replace(STANDARD_FCM_SETTINGS, epsilon=0.1, max_iter=10)
        )
        centers = noise.fit_with_noise(blocks, warm_start, noise_distance).centers
        n_points, n_noise = noise.count_signal_and_noise(
            blocks, centers, noise_distance
        )
    schema = "n_points bigint, n_noise bigint, noise_distance double"
    return center_report(spark, centers, schema, n_points, n_noise, noise_distance)


def track_centers_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centers and their drift for each week, with weeks starting on Monday."""
    points, start = read_points_and_centers(spark, data_dir, "start")
    week_start = trunc(col("observed_at").cast("date"), "week")
    rows = (
        (
            week.first_day,
            j,
            after,
            np.linalg.norm(after - before),
            week.n_points,
            week.model.passes,
        )
        for week in refits.track_centers(
            points, week_start, start, STANDARD_FCM_SETTINGS
        )
        for j, (before, after) in enumerate(zip(week.model.start, week.model.centers))
    )
    schema = "week_start date, cluster_id int, center array<double>, shift double"
    return coordinates(
        create_small_dataframe(spark, rows, f"{schema}, {SIZES_AND_PASSES_SCHEMA}")
    )


def fit_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on a sample capped at half the points and 100,000 rows, then evaluate on all points."""
    points, start = read_points_and_centers(spark, data_dir, "start")
    settings = replace(STANDARD_FCM_SETTINGS, epsilon=0.2, max_iter=50)
    model, n_sampled = refits.fit_from_sample(
        points, start, settings, max_share=0.5, max_points=100_000
    )
    metrics = evaluate_model(scan_blocks(points, READING_DIM), model)
    schema = "n_points bigint, n_sampled bigint, objective double"
    return center_report(
        spark, model.centers, schema, metrics.n_points, n_sampled, metrics.objective
    )


def _fit_with_cluster_sizes(
    points: DataFrame,
    start: np.ndarray,
    settings: Settings,
    *extra_cols: str,
    allow_missing: bool = False,
) -> tuple[Model, np.ndarray]:
    """Fit a model and compute the final cluster sizes while the points are still cached."""
    k, dim = start.shape
    with packed(
        points, dim, *extra_cols, allow_missing=allow_missing, n_centers=k
    ) as blocks:
        model = training.fit_blocks(blocks, Model(start, settings))
        return model, cluster_sizes(blocks, model.centers)

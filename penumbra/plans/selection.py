"""Model selection on the points table: compare settings, cluster counts and initial centers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from penumbra.centers import build_center_sets_table
from penumbra.functions.vectors import as_columns
from penumbra.model import Model
from penumbra.operators import selection
from penumbra.operators.blocks import packed, scan_blocks
from penumbra.operators.evaluation import evaluate_models, cluster_sizes
from penumbra.operators.overlap import merge_overlapping
from penumbra.operators.requests import validate_requests
from penumbra.operators.training import fit_many
from penumbra.plans.common import (
    STANDARD_FCM_SETTINGS,
    center_report,
    coordinates,
    read_points_and_centers,
)
from penumbra.runtime.frames import create_small_dataframe
from penumbra.runtime.storage import unique_path, publishing
from penumbra.settings import Settings
from penumbra.sinks.text import write_centers
from penumbra.sources.tables import (
    READING_DIM,
    read_center_set,
    read_center_sets,
    read_table,
)

FUZZINESS_CHOICES = (1.25, 1.5, 2.0, 3.0, 5.0, 10.0)


def fit_run_settings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit valid runs, write final centers and rejection reasons, and report each run's status."""
    runs = read_table(spark, data_dir, "run_settings")
    requests = validate_requests(runs, read_center_sets(spark, data_dir), READING_DIM)
    models, metrics = _fit_and_evaluate(spark, data_dir, requests.accepted)
    with publishing(spark, out_dir or unique_path(spark, "runs")) as staging_dir:
        centers = {name: model.centers for name, model in models.items()}
        build_center_sets_table(spark, centers, "run_name").coalesce(1).write.parquet(
            f"{staging_dir}/centers"
        )
        rejected_df = create_small_dataframe(
            spark, requests.rejected.items(), "run_name string, reason string"
        )
        rejected_df.coalesce(1).write.parquet(f"{staging_dir}/rejected")
    rows = [
        (run, m.stop_reason, m.passes, metrics[run].objective)
        for run, m in models.items()
    ]
    rows += [(run, "rejected", None, None) for run in requests.rejected]
    return create_small_dataframe(
        spark, rows, "run_name string, status string, passes int, objective double"
    )


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models with 2 to 8 clusters and flag the one with the lowest Xie-Beni index."""
    center_sets = read_center_sets(spark, data_dir, [f"k{k}" for k in range(2, 9)])
    settings = replace(STANDARD_FCM_SETTINGS, max_iter=20)
    initial_models = {
        name: Model(centers, settings) for name, centers in center_sets.items()
    }
    models, metrics = _fit_and_evaluate(spark, data_dir, initial_models)
    candidates = [name for name in center_sets if metrics[name].xie_beni is not None]
    best = min(
        candidates,
        key=lambda name: (metrics[name].xie_beni, len(center_sets[name])),
        default=None,
    )
    return create_small_dataframe(
        spark,
        (
            (
                name,
                len(center_sets[name]),
                models[name].passes,
                scores.objective,
                scores.xie_beni,
                name == best,
            )
            for name, scores in metrics.items()
        ),
        "set_name string, k int, passes int, objective double, xie_beni double, is_best boolean",
    )


def merge_overlapping_clusters(
    spark: SparkSession, data_dir: str, max_overlap: float = 0.25
) -> DataFrame:
    """Fit eight clusters, merge those that overlap, and return the resulting clusters."""
    points, initial_centers = read_points_and_centers(spark, data_dir, "k8")
    with packed(points, READING_DIM, n_centers=len(initial_centers)) as blocks:
        initial_model = Model(
            initial_centers, replace(STANDARD_FCM_SETTINGS, max_iter=20)
        )
        model, source_clusters = merge_overlapping(blocks, initial_model, max_overlap)
        sizes = cluster_sizes(blocks, model.centers)
    merged_from = [",".join(map(str, cluster_ids)) for cluster_ids in source_clusters]
    return center_report(
        spark, model.centers, "n_points bigint, merged_from string", sizes, merged_from
    )


def compare_fuzziness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare membership crispness and center separation across fuzziness values."""
    initial_centers = read_center_set(spark, data_dir, "start")
    initial_models = {
        m: Model(initial_centers, Settings(fuzziness=m)) for m in FUZZINESS_CHOICES
    }
    models, metrics = _fit_and_evaluate(spark, data_dir, initial_models)
    return create_small_dataframe(
        spark,
        (
            (
                m,
                models[m].passes,
                scores.partition_coefficient,
                scores.mean_top_membership,
                scores.min_separation,
            )
            for m, scores in metrics.items()
        ),
        "fuzziness double, passes int, partition_coefficient double, mean_top_membership double,"
        " min_separation double",
    )


def best_of_restarts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit six initializations, flag the one with the lowest objective, and write its centers."""
    center_sets = read_center_sets(
        spark, data_dir, [f"try{restart}" for restart in range(1, 7)]
    )
    initial_models = {
        name: Model(centers, STANDARD_FCM_SETTINGS)
        for name, centers in center_sets.items()
    }
    models, metrics = _fit_and_evaluate(spark, data_dir, initial_models)
    best = min(models, key=lambda name: (metrics[name].objective, name))
    out_dir = out_dir or unique_path(spark, "best-model")
    write_centers(models[best].center_table(spark), f"{out_dir}/centers")
    rows = (
        (name, *cluster, metrics[name].objective, name == best)
        for name, model in models.items()
        for cluster in enumerate(model.centers)
    )
    schema = "set_name string, cluster_id int, center array<double>"
    return coordinates(
        create_small_dataframe(
            spark, rows, f"{schema}, objective double, is_best boolean"
        )
    )


def validity_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cluster validity indices for every stored center set in one scan, without fitting."""
    center_sets = read_center_sets(spark, data_dir, dim=READING_DIM)
    models = {
        name: Model(centers, STANDARD_FCM_SETTINGS)
        for name, centers in center_sets.items()
    }
    metrics = evaluate_models(
        scan_blocks(read_table(spark, data_dir, "points"), READING_DIM), models
    )
    metric_names = (
        "objective",
        "partition_coefficient",
        "partition_entropy",
        "xie_beni",
    )
    return create_small_dataframe(
        spark,
        (
            (name, scores.n_points, *attrgetter(*metric_names)(scores))
            for name, scores in metrics.items()
        ),
        f"set_name string, n_points bigint, {', '.join(f'{metric} double' for metric in metric_names)}",
    )


def bootstrap_stability(
    spark: SparkSession, data_dir: str, n_resamples: int = 20
) -> DataFrame:
    """Measure the stability of each of five clusters by refitting on bootstrap samples."""
    points = read_table(spark, data_dir, "points")
    settings = replace(STANDARD_FCM_SETTINGS, epsilon=0.5, max_iter=20)
    report = selection.bootstrap_stability(
        points, READING_DIM, 5, settings, n_resamples
    )
    return report.select("*", *as_columns("center", READING_DIM)).drop("center")


def gap_statistic(
    spark: SparkSession, data_dir: str, n_baselines: int = 5
) -> DataFrame:
    """Compute the gap statistic for k = 1 to 8, where k = 1 means no cluster structure."""
    points = read_table(spark, data_dir, "points")
    # Keep fuzziness low so the centers of the uniform baselines do not collapse onto each other.
    settings = Settings(fuzziness=1.25)
    return selection.gap_statistic(points, READING_DIM, 8, settings, n_baselines)


def _fit_and_evaluate(
    spark: SparkSession, data_dir: str, initial_models: Mapping
) -> tuple[dict, dict]:
    n_centers = sum(len(model.start) for model in initial_models.values())
    with packed(
        read_table(spark, data_dir, "points"), READING_DIM, n_centers=n_centers
    ) as blocks:
        models = fit_many(blocks, initial_models)
        return models, evaluate_models(blocks, models)

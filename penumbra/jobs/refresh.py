"""Retrain the live model and promote the refit only if it performs better on held-out points.

Each run atomically adds a ``release=<n>`` partition to the registry, with these Parquet tables:

- ``versions``: the centers of the ``live`` and ``refit`` models, each with its ``loss`` on the
  held-out points and an ``is_published`` flag
- ``centers``: the published centers
- ``assignments``: every valid point's ``table_name``, ``point_id``, ``cluster_id`` and
  ``membership``, plus its previous assignment as ``live_cluster_id``
- ``quarantine``: invalid rows, each with a ``reason``

The current release is the one with the highest number. An interrupted run publishes nothing, so
centers and assignments are always consistent.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit

from penumbra.centers import Centers, to_center_matrix
from penumbra.model import Model
from penumbra.operators.blocks import scan_blocks
from penumbra.operators.evaluation import evaluate_models
from penumbra.operators.scoring import assign_clusters, score
from penumbra.operators.training import fit
from penumbra.operators.validation import check_schema, invalid_points
from penumbra.runtime.frames import run_concurrently, create_small_dataframe
from penumbra.runtime.storage import list_partition_values, publishing
from penumbra.settings import Settings

# The refit is promoted only if its loss is below this fraction of the live model's loss.
MAX_LOSS_SHARE = 0.99
VERSION_SCHEMA = "version string, cluster_id int, center array<double>, loss double, is_published boolean"


def refresh_model(
    points: DataFrame,
    registry_dir: str,
    live_centers: Centers | None = None,
    settings: Settings = Settings(),
    max_loss_share: float = MAX_LOSS_SHARE,
) -> bool:
    """Publish a release and return whether the refit was promoted.

    Fails if there are no valid training points. The loss is the sum of u^m times the squared
    distance. Without held-out points it is 0 for both models, so the live model is retained.

    Args:
        points: Rows of ``table_name``, ``point_id``, ``features`` and a ``held_out`` flag that
            excludes the row from training.
        live_centers: The live model's centers. Defaults to those of the latest release.
    """
    check_schema(points)
    spark = points.sparkSession
    live_centers = to_center_matrix(
        read_release(spark, registry_dir, "centers")
        if live_centers is None
        else live_centers
    )
    is_held_out = coalesce("held_out", lit(False))
    models = {
        "live": Model(live_centers, settings),
        "refit": fit(points.filter(~is_held_out), live_centers, settings),
    }
    metrics_by_model = evaluate_models(
        scan_blocks(points.filter(is_held_out), live_centers.shape[1]), models
    )
    losses = {name: metrics.objective for name, metrics in metrics_by_model.items()}
    promoted = losses["refit"] < max_loss_share * losses["live"]

    release_points = points.select("table_name", "point_id", "features")
    tables = _build_release_tables(
        release_points, models, losses, "refit" if promoted else "live"
    )
    release_id = (
        max(list_partition_values(spark, registry_dir, "release"), default=-1) + 1
    )
    with publishing(spark, f"{registry_dir}/release={release_id}") as staging_dir:
        writers = (
            partial(tables[name].write.parquet, f"{staging_dir}/{name}")
            for name in tables
        )
        run_concurrently(spark, *writers)
    return promoted


def read_release(spark: SparkSession, registry_dir: str, table: str) -> DataFrame:
    """Read a table from the current release."""
    return spark.read.parquet(
        f"{_get_current_release_path(spark, registry_dir)}/{table}"
    )


def summarize_release(spark: SparkSession, registry_dir: str) -> DataFrame:
    """Return ``center``, ``n_points`` and ``n_gained`` for each published ``cluster_id``.

    ``n_gained`` counts the points reassigned from other clusters. Every row also includes
    ``live_loss``, ``refit_loss`` and whether the refit was ``promoted``.
    """
    release_dir = _get_current_release_path(spark, registry_dir)
    versions = spark.read.parquet(f"{release_dir}/versions").select(
        "version", "loss", "is_published"
    )
    live, refit = sorted(versions.distinct().collect())
    by_cluster = spark.read.parquet(f"{release_dir}/assignments").groupBy("cluster_id")
    cluster_sizes = by_cluster.agg(
        count("*").alias("n_points"),
        count_if(col("cluster_id") != col("live_cluster_id")).alias("n_gained"),
    )
    decision = {
        "live_loss": live.loss,
        "refit_loss": refit.loss,
        "promoted": refit.is_published,
    }
    return (
        spark.read.parquet(f"{release_dir}/centers")
        .join(broadcast(cluster_sizes), "cluster_id", "left")
        .fillna(0, ["n_points", "n_gained"])
        .withColumns({name: lit(value) for name, value in decision.items()})
    )


def _get_current_release_path(spark: SparkSession, registry_dir: str) -> str:
    if not (release_ids := list_partition_values(spark, registry_dir, "release")):
        raise FileNotFoundError(f"{registry_dir} holds no release")
    return f"{registry_dir}/release={release_ids[-1]}"


def _build_release_tables(
    points: DataFrame,
    models: Mapping[str, Model],
    losses: Mapping[str, float],
    published_version: str,
) -> dict[str, DataFrame]:
    spark = points.sparkSession
    live = models["live"]
    published = models[published_version]
    versions = (
        (name, *cluster, losses[name], name == published_version)
        for name, model in models.items()
        for cluster in enumerate(model.centers)
    )
    live_assignments = score(points, live.centers, columns=["cluster_id"])
    live_assignments = live_assignments.withColumnRenamed(
        "cluster_id", "live_cluster_id"
    )
    assignments = assign_clusters(
        live_assignments, published.centers, published.settings
    )
    return {
        "versions": create_small_dataframe(spark, versions, VERSION_SCHEMA).coalesce(1),
        "centers": published.center_table(spark).coalesce(1),
        "assignments": assignments.drop("features"),
        "quarantine": invalid_points(points, live.centers.shape[1]),
    }

"""Cluster a keyed table and write the results as tables that preserve the input IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from penumbra.centers import Centers
from penumbra.model import Model
from penumbra.operators.scoring import assign_clusters, score
from penumbra.operators.training import fit
from penumbra.operators.validation import check_schema, invalid_points
from penumbra.runtime.frames import run_concurrently
from penumbra.runtime.storage import publishing
from penumbra.settings import DEFAULT_CLUSTER_COUNT, DEFAULT_SEED, Settings


def cluster_table(
    points: DataFrame,
    out_dir: str,
    start: Centers | None = None,
    settings: Settings = Settings(),
    *,
    k: int = DEFAULT_CLUSTER_COUNT,
    seed: int = DEFAULT_SEED,
) -> Model:
    """Fit a model on the valid points and write the results atomically to a new directory.

    The directory contains ``model.json`` and these Parquet tables:

    - ``clusters``: the points with all columns plus ``membership``, partitioned by ``cluster_id``
    - ``memberships``: each ``point_id`` with its array of ``memberships``
    - ``centers``: the final centers
    - ``history``: the centers and shifts for each iteration
    - ``quarantine``: invalid rows, each with a ``reason``

    Fails if no point is valid, or if the input already has a ``cluster_id``, ``membership`` or
    ``reason`` column.
    """
    check_schema(points, added=["cluster_id", "membership", "reason"])
    spark = points.sparkSession
    with publishing(spark, out_dir) as staging_dir:
        model = fit(points, start, settings, k=k, seed=seed)
        assignments = assign_clusters(points, model.centers, settings)
        scored = score(points, model.centers, settings, columns=["memberships"])
        memberships = scored.select("point_id", "memberships")
        quarantine = invalid_points(points, model.centers.shape[1])
        run_concurrently(
            spark,
            lambda: assignments.write.partitionBy("cluster_id").parquet(
                f"{staging_dir}/clusters"
            ),
            lambda: memberships.write.parquet(f"{staging_dir}/memberships"),
            lambda: quarantine.write.parquet(f"{staging_dir}/quarantine"),
            lambda: model.center_table(spark)
            .coalesce(1)
            .write.parquet(f"{staging_dir}/centers"),
            lambda: model.history(spark)
            .coalesce(1)
            .write.parquet(f"{staging_dir}/history"),
            lambda: model.save(spark, f"{staging_dir}/model.json"),
        )
    return model

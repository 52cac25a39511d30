"""Cluster radii and distance-based outlier detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
)

from penumbra.centers import Centers, to_center_matrix
from penumbra.functions import kernels
from penumbra.functions.expressions import double_sql
from penumbra.operators.blocks import Block, Blocks
from penumbra.operators.quantiles import (
    exact_quantile,
    quantile_brackets,
    resolve_quantiles,
)
from penumbra.operators.scoring import score
from penumbra.runtime.storage import stored

DEFAULT_COVERAGE = 0.99
# An approximate percentile's rank error is at most the cluster size divided by this value.
PERCENTILE_ACCURACY = 2000


def cluster_radii(
    points: DataFrame, centers: Centers, coverage: float = DEFAULT_COVERAGE
) -> dict[int, float]:
    """Return each non-empty cluster's radius: the exact ``coverage`` quantile of its distances."""
    return exact_quantile(score(points, centers), "cluster_id", "distance", coverage)


def cluster_radii_from_blocks(
    blocks: Blocks, centers: np.ndarray, coverage: float = DEFAULT_COVERAGE
) -> dict[int, float]:
    """Compute :func:`cluster_radii` from blocks that are already cached for a fit."""

    def compute_distances(block: Block) -> pa.RecordBatch:
        return pa.record_batch(
            list(_nearest(centers, block)), ["cluster_id", "distance"]
        )

    distances_df = blocks.map(compute_distances, "cluster_id bigint, distance double")
    return exact_quantile(distances_df, "cluster_id", "distance", coverage)


def mask_outliers(
    blocks: Blocks, centers: np.ndarray, radii: Mapping[int, float]
) -> Blocks:
    """Return the blocks with a ``weight`` of zero for points beyond their cluster's radius."""
    thresholds = np.array(
        [radii.get(cluster, -np.inf) for cluster in range(len(centers))]
    )

    def compute_weights(block: Block) -> Block:
        labels, distances = _nearest(centers, block)
        return {"weight": distances <= thresholds[labels]}

    return blocks.with_columns(compute_weights)


def flag_outliers(
    points: DataFrame, centers: Centers, radii: Mapping[int, float]
) -> DataFrame:
    """Add each point's ``cluster_id``, ``distance``, the cluster's ``radius``, and ``is_beyond``.

    A point is flagged if its distance is strictly above the radius, or its cluster has no radius.
    """
    centers = to_center_matrix(centers)
    scored_df = score(points, centers, columns=["cluster_id", "distance"])
    return _with_radii(scored_df, len(centers), radii)


def distance_outliers(
    points: DataFrame, centers: Centers, coverage: float = DEFAULT_COVERAGE
) -> DataFrame:
    """Return the points whose distance exceeds their cluster's ``coverage`` quantile.

    The points are scanned twice: to bracket the radii, and to materialize the candidates at or
    above each lower bound. The exact radii and the outliers are computed from this small subset.
    """
    centers = to_center_matrix(centers)
    brackets = quantile_brackets(
        score(points, centers), "cluster_id", "distance", coverage
    )
    lower_bounds = {row.key: float(np.nextafter(row.low, -np.inf)) for row in brackets}
    candidates_df = stored(
        flag_outliers(points, centers, lower_bounds).filter("is_beyond")
    )
    radii = resolve_quantiles(candidates_df, "cluster_id", "distance", brackets)
    return (
        _with_radii(candidates_df, len(centers), radii)
        .filter("is_beyond")
        .drop("is_beyond")
    )


def distance_quantiles(
    points: DataFrame, centers: Centers, percents: Sequence[int]
) -> DataFrame:
    """Return ``n_points`` and the ``distance`` percentile for each non-empty cluster and ``pct``.

    The percentiles are approximate and computed in a single scan.
    """
    probabilities = [percent / 100 for percent in percents]
    estimates = percentile_approx("distance", probabilities, PERCENTILE_ACCURACY)
    return (
        score(points, centers)
        .groupBy("cluster_id")
        .agg(count("*").alias("n_points"), estimates.alias("distance"))
        .withColumn("pct", lit(list(percents)))
        .select("cluster_id", "n_points", inline(arrays_zip("pct", "distance")))
        .select("cluster_id", "pct", "n_points", "distance")
    )


def _with_radii(
    scored_df: DataFrame, n_clusters: int, radii: Mapping[int, float]
) -> DataFrame:
    literals = (
        double_sql(radii[j]) if j in radii else "double(NULL)"
        for j in range(n_clusters)
    )
    radius_df = scored_df.withColumn(
        "radius", expr(f"array({', '.join(literals)})[cluster_id]")
    )
    return radius_df.withColumn("is_beyond", expr("coalesce(distance > radius, true)"))


def _nearest(centers: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest cluster and its distance, which matches scoring exactly."""
    labels = kernels.nearest_center_indices(centers, block["features"])
    return labels, kernels.distances_to_assigned_centers(
        centers, block["features"], labels
    )

"""Small weighted samples (coresets) that approximate a large table.

Points are stratified into rings of doubling squared distance around their nearest center (Chen,
"On coresets for k-median and k-means clustering", 2009). The few outliers that dominate sums of
distances therefore get their own strata, instead of being included or missed by chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import broadcast, col, expr, row_number

from penumbra.centers import Centers
from penumbra.functions.expressions import uniform
from penumbra.operators.blocks import packed
from penumbra.operators.scoring import score
from penumbra.operators.seeding import SKETCH_SIZE, build_sketch
from penumbra.runtime.frames import collect_bounded, create_small_dataframe
from penumbra.settings import DEFAULT_SEED

VECTORS_PER_CELL = 40
MAX_CELLS = 200


def compress_points(
    points: DataFrame, dim: int, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a coreset of at most ``size`` valid points, each with a ``weight``.

    The weights sum to the number of valid points, and for any centers the weighted objective is an
    unbiased estimate of the full objective.
    """
    n_cells = min(max(size // VECTORS_PER_CELL, 1), MAX_CELLS)
    cell_centers = np.zeros((1, dim))
    with packed(points, dim, "point_id", n_centers=SKETCH_SIZE) as blocks:
        if blocks.n_points:
            cell_centers = build_sketch(blocks, n_cells, seed).centers(n_cells, seed)
    return stratified_sample(points, cell_centers, size, seed=seed).drop("cluster_id")


def stratified_sample(
    points: DataFrame,
    centers: Centers,
    size: int,
    *,
    max_share: float = 1.0,
    per_cluster: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a stratified sample as ``(cluster_id, point_id, features, weight)``, in two scans.

    A row's weight is the number of points it represents.

    Args:
        size: The number of rows to sample, unless there are too few points.
        max_share: The maximum fraction of points to sample, rounded up to a whole number of rows.
        per_cluster: Apply both limits to each cluster separately.
    """
    if size < 1 or not 0 < max_share <= 1:
        raise ValueError("size must be at least 1, and max_share above 0 and at most 1")
    ring = expr("floor(2 * log2(least(greatest(distance, 1e-300), 1e300)))")
    binned = score(points, centers).select(
        "cluster_id", "point_id", "features", ring.alias("ring")
    )
    ring_counts = collect_bounded(binned.groupBy("cluster_id", "ring").count(), "rings")
    quotas = create_small_dataframe(
        points.sparkSession,
        _plan_strata(ring_counts, size, max_share, per_cluster),
        "cluster_id int, ring bigint, stratum bigint, n_points bigint, quota bigint, rate double",
    )
    stratum_window = Window.partitionBy(
        ["cluster_id", "stratum"] if per_cluster else "stratum"
    )
    random_key = uniform(seed, size, "point_id")
    return (
        binned.join(broadcast(quotas), ["cluster_id", "ring"])
        .where(random_key < col("rate"))
        .withColumn(
            "place", row_number().over(stratum_window.orderBy(random_key, "point_id"))
        )
        .where("place <= quota")
        .selectExpr("cluster_id", "point_id", "features", "n_points / quota AS weight")
    )


def _plan_strata(
    ring_counts: list[Row], size: int, max_share: float, per_cluster: bool
) -> Iterator[tuple]:
    """Yield each ring with its stratum, and that stratum's size, quota and sampling rate."""
    counts_pdf = pd.DataFrame(
        sorted(ring_counts), columns=["cluster_id", "ring", "count"]
    )
    group_keys = counts_pdf["cluster_id"] if per_cluster else np.zeros(len(counts_pdf))
    for _, rings in counts_pdf.groupby(group_keys):
        sample_size = min(size, math.ceil(max_share * rings["count"].sum()))
        rings = rings.assign(
            stratum=_assign_strata(rings, sample_size // 2),
            cost=rings["count"] * 2.0 ** (rings["ring"] - rings["ring"].max()),
        )
        strata = rings.groupby("stratum")[["count", "cost"]].sum()
        quotas = _allocate_quotas(sample_size, strata)
        for cluster_id, ring, stratum in zip(
            rings["cluster_id"], rings["ring"], rings["stratum"]
        ):
            n_points = strata["count"][stratum]
            quota = quotas[stratum]
            yield cluster_id, ring, stratum, n_points, quota, _oversampling_rate(
                quota, n_points
            )


def _assign_strata(rings: pd.DataFrame, max_strata: int) -> pd.Series:
    """Assign stratum ids, merging each cluster's innermost rings to stay within ``max_strata``.

    If there are more clusters than ``max_strata``, all rings share one stratum.
    """
    ranks = rings.groupby("cluster_id")["ring"].rank(ascending=False).astype(int)
    n_strata_by_rank = np.cumsum(np.bincount(ranks))
    max_rank = np.searchsorted(n_strata_by_rank, max_strata, side="right") - 1
    return rings["cluster_id"] * max_rank + ranks.clip(upper=max_rank)


def _allocate_quotas(sample_size: int, strata: pd.DataFrame) -> pd.Series:
    """Allocate one row per stratum, then split the rest half by ``count`` and half by ``cost``.

    Any allocation beyond a stratum's size is redistributed among the other strata.
    """
    quotas = strata["count"].clip(upper=1)
    while remaining := sample_size - quotas.sum():
        unfilled = strata[quotas < strata["count"]]
        allocation = remaining * (unfilled / unfilled.sum()).mean(axis=1)
        increments = (
            np.floor(allocation)
            if allocation.max() >= 1
            else np.ceil(allocation.nlargest(remaining))
        )
        quotas = (
            quotas.add(increments, fill_value=0).clip(upper=strata["count"]).astype(int)
        )
    return quotas


def _oversampling_rate(quota: int, n_points: int) -> float:
    """Return a sampling rate that yields fewer than ``quota`` rows with probability below 1e-12."""
    return min((quota + 8 * math.sqrt(quota) + 32) / n_points, 1.0)

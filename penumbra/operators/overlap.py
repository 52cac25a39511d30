"""Detecting and merging overlapping clusters."""

from __future__ import annotations

from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from penumbra.centers import Centers, to_center_matrix
from penumbra.functions import kernels
from penumbra.model import Model
from penumbra.operators.blocks import Blocks, Statistic, scan_blocks
from penumbra.operators.training import fit_blocks
from penumbra.runtime.frames import create_small_dataframe
from penumbra.settings import Settings


class ClusterPair(NamedTuple):
    """Overlap metrics for a pair of clusters, with the lower id first.

    Attributes:
        overlap: The fuzzy Jaccard index: the sum over points of the smaller membership, divided
            by the sum of the larger. None if there are no points.
        n_border: The number of points whose two nearest centers are this pair.
    """

    cluster_a: int
    cluster_b: int
    center_distance: float
    overlap: float | None
    n_border: int


def cluster_overlap(
    points: DataFrame, centers: Centers, settings: Settings = Settings()
) -> DataFrame:
    """Return a DataFrame with one row per :class:`ClusterPair`."""
    model = Model(to_center_matrix(centers), settings)
    return create_small_dataframe(
        points.sparkSession,
        cluster_pairs(scan_blocks(points, model.centers.shape[1]), model),
        "cluster_a int, cluster_b int, center_distance double, overlap double, n_border bigint",
    )


def cluster_pairs(blocks: Blocks, model: Model) -> list[ClusterPair]:
    """Compute overlap metrics for every pair of a model's clusters in one scan."""
    centers = model.centers
    sums = blocks.total(
        Statistic(partial(_pair_sums, settings=model.settings), centers)
    )
    intersections, border_counts = np.vsplit(sums, 2)

    def build_pair(a: int, b: int) -> ClusterPair:
        union = intersections[a, a] + intersections[b, b] - intersections[a, b]
        overlap = intersections[a, b] / union if union else None
        n_border = int(border_counts[a, b] + border_counts[b, a])
        return ClusterPair(
            a, b, np.linalg.norm(centers[a] - centers[b]), overlap, n_border
        )

    return [build_pair(a, b) for a, b in combinations(range(len(centers)), 2)]


def merge_overlapping(
    blocks: Blocks, model: Model, max_overlap: float
) -> tuple[Model, list[list[int]]]:
    """Fit, then merge the most overlapping pair and refit until none exceeds ``max_overlap``.

    Given too many initial clusters, this converges to a count that the data supports. A merged
    cluster is initialized at the midpoint of the two centers and keeps the lower id. Returns the
    final model and, for each of its clusters, the ids of the initial clusters merged into it.
    """
    source_ids = [[cluster] for cluster in range(len(model.centers))]
    while True:
        model = fit_blocks(blocks, model)
        pairs = cluster_pairs(blocks, model)
        overlapping = [
            pair for pair in pairs if pair.overlap and pair.overlap > max_overlap
        ]
        if not overlapping:
            return model, source_ids
        target_id, removed_id, *_ = max(overlapping, key=lambda pair: pair.overlap)
        centers = np.delete(model.centers, removed_id, axis=0)
        centers[target_id] = model.centers[[target_id, removed_id]].mean(axis=0)
        source_ids[target_id] = sorted(
            source_ids[target_id] + source_ids.pop(removed_id)
        )
        model = Model(centers, model.settings)


def _pair_sums(
    centers: np.ndarray, points: np.ndarray, settings: Settings
) -> np.ndarray:
    """Return two stacked k-by-k matrices: fuzzy intersections, and counts by nearest pair."""
    k = len(centers)
    distances = kernels.distances(centers, points)
    memberships = kernels.memberships(distances, settings)
    intersections = np.zeros((k, k))
    for a in range(k):
        intersections[a, a:] = np.minimum(memberships[a], memberships[a:]).sum(axis=1)
    nearest, second_nearest = kernels.top_k_center_indices(distances, 2)
    border_counts = np.bincount(nearest * k + second_nearest, minlength=k * k)
    return np.vstack([intersections, border_counts.reshape(k, k)])

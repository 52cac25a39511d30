"""Unsupervised clustering evaluation: cluster sizes, validity indices and label transitions."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np

from penumbra.centers import min_separation
from penumbra.functions import kernels
from penumbra.model import Model
from penumbra.operators.blocks import Blocks, Statistic
from penumbra.settings import Settings

Name = TypeVar("Name", bound=Hashable)


@dataclass(frozen=True)
class QualityMetrics:
    """Clustering quality metrics for a set of centers. Undefined metrics are None.

    Attributes:
        n_points: The number of valid points.
        objective: The sum, over points and centers, of u^m times the squared distance.
        partition_coefficient: The mean of a point's summed squared memberships; 1 is crispest.
        partition_entropy: The mean entropy of a point's memberships; 0 is crispest.
        mean_top_membership: The mean of a point's highest membership.
        min_separation: The smallest distance between two centers.
    """

    n_points: int
    objective: float
    partition_coefficient: float | None
    partition_entropy: float | None
    mean_top_membership: float | None
    min_separation: float | None

    @property
    def xie_beni(self) -> float | None:
        """The ratio of compactness to separation (Xie and Beni, 1991); lower is better."""
        divisor = self.n_points * np.square(self.min_separation or 0.0)
        return float(self.objective / divisor) if divisor else None


def evaluate_model(blocks: Blocks, model: Model) -> QualityMetrics:
    """Compute quality metrics for a model's current centers."""
    return evaluate_models(blocks, {None: model})[None]


def evaluate_models(
    blocks: Blocks, models: Mapping[Name, Model]
) -> dict[Name, QualityMetrics]:
    """Compute quality metrics for several models in one scan."""
    statistics = [
        Statistic(partial(_quality_sums, settings=model.settings), model.centers)
        for model in models.values()
    ]
    metrics = {}
    for (name, model), [sums] in zip(models.items(), blocks.totals(statistics)):
        n_points, objective, *metric_sums = sums.tolist()
        means = (total / n_points if n_points else None for total in metric_sums)
        metrics[name] = QualityMetrics(
            int(n_points), objective, *means, min_separation(model.centers)
        )
    return metrics


def cluster_sizes(blocks: Blocks, centers: np.ndarray) -> np.ndarray:
    """Count the points nearest to each center, or sum their weights if the points are weighted."""
    kernel = partial(_count_cluster_points, allow_missing=blocks.allow_missing)
    return blocks.total(Statistic(kernel, centers, blocks.point_columns))[:, 0]


def nearest_costs(
    blocks: Blocks, center_sets: Sequence[tuple[np.ndarray, str]]
) -> list[float]:
    """Sum the squared distances to the nearest center for each (centers, vector column) pair."""
    statistics = [
        Statistic(_nearest_center_cost, centers, [column])
        for centers, column in center_sets
    ]
    return [total.item() for total in blocks.totals(statistics)]


def count_label_transitions(
    blocks: Blocks, pairs: Sequence[tuple[np.ndarray, np.ndarray]]
) -> list[np.ndarray]:
    """Return a contingency matrix of cluster assignments for each pair of center sets."""
    statistics = [
        Statistic(partial(_transition_counts, after=after), before)
        for before, after in pairs
    ]
    return [total.astype(np.int64) for total in blocks.totals(statistics)]


def _quality_sums(
    centers: np.ndarray, points: np.ndarray, settings: Settings
) -> np.ndarray:
    distances = kernels.fast_distances(centers, points)
    memberships = kernels.memberships(distances, settings)
    objective = np.vdot(memberships**settings.fuzziness, np.square(distances))
    entropy = -np.vdot(
        memberships, np.log(np.maximum(memberships, np.finfo(float).tiny))
    )
    top_membership_sum = memberships.max(axis=0).sum()
    return np.array(
        [
            [
                points.shape[1],
                objective,
                np.vdot(memberships, memberships),
                entropy,
                top_membership_sum,
            ]
        ]
    )


def _count_cluster_points(
    centers: np.ndarray,
    points: np.ndarray,
    counts: np.ndarray | None = None,
    *,
    allow_missing: bool,
) -> np.ndarray:
    if allow_missing:
        labels = kernels.partial_distances(centers, points).argmin(axis=0)
    else:
        labels = kernels.nearest_center_indices(centers, points)
    return np.bincount(labels, counts, len(centers))[:, None]


def _nearest_center_cost(centers: np.ndarray, points: np.ndarray) -> np.ndarray:
    return (
        np.square(kernels.fast_distances(centers, points).min(axis=0))
        .sum()
        .reshape(1, 1)
    )


def _transition_counts(
    before: np.ndarray, points: np.ndarray, after: np.ndarray
) -> np.ndarray:
    flat_indices = kernels.nearest_center_indices(before, points) * len(
        after
    ) + kernels.nearest_center_indices(after, points)
    return np.bincount(flat_indices, minlength=len(before) * len(after)).reshape(
        len(before), -1
    )

"""Fitting with a noise cluster (Davé, "Characterization and detection of noise in clustering").

Memberships sum to 1, so even an extreme outlier has full membership in the real clusters and biases
their centers. The noise cluster has the same fixed distance to every point. It absorbs most of the
membership of points that are farther than that from all centers, so they need not be filtered out.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np

from penumbra.functions import kernels
from penumbra.model import Model
from penumbra.operators.blocks import Blocks, Statistic
from penumbra.operators.evaluation import nearest_costs
from penumbra.operators.training import fit_blocks
from penumbra.settings import Settings


def rms_distance(blocks: Blocks, centers: np.ndarray) -> float:
    """Return the root-mean-square distance from packed points to their nearest centers."""
    blocks.require_points()
    return math.sqrt(
        nearest_costs(blocks, [(centers, "features")])[0] / blocks.n_points
    )


def fit_with_noise(blocks: Blocks, model: Model, noise_distance: float) -> Model:
    """Run a model's remaining iterations with an additional noise cluster."""
    if not noise_distance >= 0:
        raise ValueError(f"noise_distance must be at least 0, not {noise_distance}")
    return fit_blocks(
        blocks, model, partial(sums_beside_noise, noise_distance=noise_distance)
    )


def count_signal_and_noise(
    blocks: Blocks, centers: np.ndarray, noise_distance: float
) -> np.ndarray:
    """Count points by nearest center: within ``noise_distance`` in row 0, beyond it in row 1."""
    return blocks.total(
        Statistic(partial(_signal_noise_counts, noise_distance=noise_distance), centers)
    ).T


def sums_beside_noise(
    centers: np.ndarray, points: np.ndarray, noise_distance: float, settings: Settings
) -> np.ndarray:
    """Compute the real clusters' weighted sums, excluding membership in the noise cluster."""
    noise_distances = np.full(points.shape[1], noise_distance)
    distances = np.vstack([kernels.fast_distances(centers, points), noise_distances])
    weights = kernels.compute_fit_weights(distances, settings)[:-1]
    return np.column_stack([weights @ points.T, weights.sum(axis=1)])


def _signal_noise_counts(
    centers: np.ndarray, points: np.ndarray, noise_distance: float
) -> np.ndarray:
    distances = kernels.distances(centers, points)
    bin_indices = 2 * distances.argmin(axis=0) + (
        distances.min(axis=0) > noise_distance
    )
    return np.bincount(bin_indices, minlength=2 * len(centers)).reshape(-1, 2)

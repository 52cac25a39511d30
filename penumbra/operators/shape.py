"""Principal component analysis, projection and outlier clipping for a table of points."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import zip_with

from penumbra.functions import kernels, vectors
from penumbra.functions.expressions import ColumnOrName, double_array
from penumbra.operators.blocks import Block, Blocks, Statistic

# The inlier ball is the smallest ball containing this fraction of the points. Outliers lie beyond
# a multiple of its radius.
INLIER_FRACTION = 0.9
CLIP_RADIUS_FACTOR = 2.0
# Distances are counted in log-spaced bins (rings) that cover the range computable with doubles.
RINGS_PER_OCTAVE = 4
OCTAVES = 540


class PrincipalAxes(NamedTuple):
    """The mean of the points, their principal axes as unit rows, and variances in descending order.

    In each axis the element of largest magnitude (the first, if tied) is positive.
    """

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray

    def position(self, vector: ColumnOrName, axis: int) -> Column:
        """Mean-center a vector and project it onto an axis. Equal vectors get equal results."""
        centered = zip_with(
            vector, double_array(self.mean), lambda value, mean: value - mean
        )
        return vectors.dot(centered, double_array(self.axes[axis]))


def principal_axes(blocks: Blocks) -> PrincipalAxes:
    """Compute the principal axes, using one scan for the mean and one for the scatter matrix.

    For empty input, the mean and all variances are 0.
    """
    origin = np.zeros((1, len(blocks.empty["features"])))
    [[*sums, count]] = blocks.total(Statistic(_sums_and_count, origin))
    mean = np.array(sums) / max(count, 1)
    covariance = blocks.total(Statistic(_scatter_matrix, mean[None])) / max(count, 1)
    if not np.isfinite(covariance).all():
        raise ValueError("the features are too large for their variance to be a double")
    variances, eigenvectors = np.linalg.eigh(covariance)
    axes = eigenvectors.T[::-1]
    largest_loadings = np.take_along_axis(
        axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
    )
    return PrincipalAxes(
        mean, axes * np.sign(largest_loadings), np.maximum(variances[::-1], 0)
    )


def clip_outliers(blocks: Blocks) -> Blocks:
    """Clip outliers radially to ``CLIP_RADIUS_FACTOR`` times the radius of the inlier ball."""
    center, radius = _find_inlier_ball(blocks)

    def clip_block(block: Block) -> Block:
        points = block["features"].copy()
        [distances] = kernels.distances(center, points)
        is_outlier = distances > CLIP_RADIUS_FACTOR * radius
        scale = CLIP_RADIUS_FACTOR * radius / distances[is_outlier]
        points[:, is_outlier] = center.T + (points[:, is_outlier] - center.T) * scale
        return {"features": points}

    return blocks.with_columns(clip_block)


def _find_inlier_ball(blocks: Blocks) -> tuple[np.ndarray, float]:
    """Return the center and radius of a ball containing ``INLIER_FRACTION`` of the points.

    The ball is recentered on the mean of its points until the radius stops decreasing.
    """
    blocks.require_points()
    center = np.zeros((1, len(blocks.empty["features"])))
    radius = np.inf
    while True:
        cum_sums = np.cumsum(blocks.total(Statistic(_ring_sums, center)), axis=0)
        ring = np.searchsorted(cum_sums[:, -1], INLIER_FRACTION * cum_sums[-1, -1])
        new_radius = 2 ** (ring / RINGS_PER_OCTAVE - OCTAVES)
        if new_radius >= radius:
            return center, new_radius
        center = cum_sums[None, ring, :-1] / cum_sums[ring, -1]
        radius = new_radius


def _ring_sums(center: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Sum the points in each ring around the center, with their count in the last column."""
    distances = np.clip(
        kernels.distances(center, points)[0], 2.0**-OCTAVES, 2.0**OCTAVES
    )
    rings = np.ceil((np.log2(distances) + OCTAVES) * RINGS_PER_OCTAVE).astype(np.intp)
    n_rings = 2 * OCTAVES * RINGS_PER_OCTAVE + 1
    return np.column_stack(
        [np.bincount(rings, row, n_rings) for row in (*points, None)]
    )


def _sums_and_count(_: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.append(points.sum(axis=1), points.shape[1])[None]


def _scatter_matrix(mean: np.ndarray, points: np.ndarray) -> np.ndarray:
    centered = points - mean.T
    return centered @ centered.T

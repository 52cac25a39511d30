"""NumPy kernels that a task applies to one block of points.

Points are the columns of a ``(dim, n)`` matrix and centers are the rows of a ``(k, dim)`` matrix,
so anything computed per center and point has the shape ``(k, n)``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from penumbra.settings import Settings

# Squared distances below this fraction of the squared norms are unreliable due to cancellation.
CANCELLATION_LIMIT = 1e-4
# Approximate distances within this relative tolerance of each other are recomputed exactly.
TIE_MARGIN = 1e-9
# Center-point pairs per slice, sized so that temporary arrays fit in the CPU cache.
SLICE_PAIRS = 50_000
MIN_SLICE_POINTS = 64
# The increment, shifts and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
SPLITMIX_STEP = 0x9E3779B97F4A7C15
SPLITMIX_MIXERS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def slice_block(n_points: int, n_centers: int) -> list[slice]:
    """Split a block into cache-sized slices of points. An empty block yields one empty slice."""
    n_slices = max(math.ceil(n_points * n_centers / SLICE_PAIRS), 1)
    slice_size = max(math.ceil(n_points / n_slices), MIN_SLICE_POINTS)
    return [
        slice(start, start + slice_size)
        for start in range(0, max(n_points, 1), slice_size)
    ]


def to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert equal-length Arrow vectors to a ``(dim, n)`` matrix, with NaN for null elements."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(vectors), dim).T)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a ``(dim, n)`` matrix to Arrow vectors. Inverse of :func:`to_matrix`."""
    offsets = np.arange(matrix.shape[1] + 1, dtype=np.int32) * len(matrix)
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())


def uniforms(ids: np.ndarray, count: int, *seeds: int) -> np.ndarray:
    """Generate ``count`` pseudo-random numbers in (0, 1) per id, independent of its block."""
    keys = np.random.SeedSequence([seed % 2**64 for seed in seeds]).generate_state(
        count, np.uint64
    )
    bits = ids.astype(np.uint64) * np.uint64(SPLITMIX_STEP) + keys[:, None]
    for shift, factor in SPLITMIX_MIXERS:
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(factor)
    return ((bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52


def distances(centers: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances, accumulating feature by feature to preserve exact ties."""
    sq_distances, diffs = np.zeros((2, len(centers), points.shape[1]))
    for coords, values in zip(centers.T, points):
        np.subtract(values, coords[:, None], out=diffs)
        sq_distances += np.square(diffs, out=diffs)
    return np.sqrt(sq_distances, out=sq_distances)


def fast_distances(centers: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Approximate Euclidean distances with a single matrix multiplication.

    Results are accurate to about 12 digits, which is enough for sums but not for tie-breaking.
    The product expands ``|x - c|^2`` about the mean of the centers. If a point is close enough to
    a center to cause catastrophic cancellation, that distance is recomputed directly.
    """
    origin = centers.sum(axis=0) / len(centers)
    left = np.ones((len(centers), len(points) + 2))
    left[:, :-2] = 2 * (origin - centers)
    left[:, -1] = np.square(centers - origin).sum(axis=1)
    right = np.empty((len(points) + 2, points.shape[1]))
    offsets = np.subtract(points, origin[:, None], out=right[:-2])
    sq_norms = np.einsum("ij,ij->j", offsets, offsets, out=right[-2])
    right[-1] = 1

    sq_distances = left @ right
    is_accurate = sq_distances > CANCELLATION_LIMIT * sq_norms
    if not is_accurate.all():
        rows, columns = np.divmod(np.flatnonzero(~is_accurate), points.shape[1])
        diffs = points.take(columns, axis=1) - centers.T.take(rows, axis=1)
        sq_distances[rows, columns] = np.einsum("ij,ij->j", diffs, diffs)
    return np.sqrt(sq_distances, out=sq_distances)


def partial_distances(centers: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute distances over each point's non-NaN features, scaled to the full dimension."""
    observed = ~np.isnan(points)
    sq_distances = np.zeros((len(centers), points.shape[1]))
    for coords, values, mask in zip(centers.T, points, observed):
        sq_distances += np.where(mask, np.square(values - coords[:, None]), 0)
    return np.sqrt(sq_distances * (len(points) / observed.sum(axis=0)))


def nearest_center_indices(centers: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center, breaking ties by lowest index."""
    labels = np.empty(points.shape[1], dtype=np.int64)
    # Multiplying this by a point's candidate mask gives the candidates' index sum and count.
    indices_and_ones = np.array([np.arange(len(centers)), np.ones(len(centers))])
    for chunk in slice_block(points.shape[1], len(centers)):
        approx = fast_distances(centers, points[:, chunk])
        candidate_mask = np.less_equal(
            approx, approx.min(axis=0) * (1 + TIE_MARGIN), out=approx
        )
        labels[chunk], n_candidates = indices_and_ones @ candidate_mask
        if len(near_ties := chunk.start + np.flatnonzero(n_candidates > 1)):
            labels[near_ties] = distances(centers, points[:, near_ties]).argmin(axis=0)
    return labels


def nearest_distances(centers: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute the exact distance from each point to its nearest center."""
    return distances_to_assigned_centers(
        centers, points, nearest_center_indices(centers, points)
    )


def distances_to_assigned_centers(
    centers: np.ndarray, points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the exact distance from each point to the center assigned by ``labels``."""
    return np.sqrt(
        sum(np.square(row - coords[labels]) for coords, row in zip(centers.T, points))
    )


def top_k_center_indices(center_distances: np.ndarray, top_k: int) -> np.ndarray:
    """Return the indices of each point's ``top_k`` nearest centers, one row per rank."""
    remaining = np.minimum(center_distances.T, np.finfo(float).max, order="C")
    indices = np.empty((top_k, len(remaining)), dtype=np.int32)
    for rank in range(top_k):
        indices[rank] = remaining.argmin(axis=1)
        remaining[np.arange(len(remaining)), indices[rank]] = np.inf
    return indices


def memberships(center_distances: np.ndarray, settings: Settings) -> np.ndarray:
    """Compute each point's membership degrees, which sum to 1."""
    closeness = _to_closeness(center_distances.copy(), settings)
    degrees = _power(closeness, settings.exponent, out=closeness)
    degrees *= 1 / degrees.sum(axis=0)
    return degrees


def compute_fit_weights(center_distances: np.ndarray, settings: Settings) -> np.ndarray:
    """Compute memberships raised to the power m, overwriting ``center_distances``.

    An unnormalized membership ``w`` satisfies ``w ** m == w * closeness ** 2``, so each pair needs
    one exponentiation instead of two.
    """
    closeness = _to_closeness(center_distances, settings)
    weights = _power(closeness, settings.exponent, out=np.empty_like(closeness))
    weights *= (1 / weights.sum(axis=0)) ** settings.fuzziness
    weights *= np.square(closeness, out=closeness)
    return weights


def weighted_sums(
    centers: np.ndarray,
    points: np.ndarray,
    counts: np.ndarray | None = None,
    *,
    settings: Settings,
) -> np.ndarray:
    """Compute each center's u^m-weighted point sum, with the total weight in the last column."""
    weights = compute_fit_weights(fast_distances(centers, points), settings)
    if counts is not None:
        weights *= counts
    return np.column_stack([weights @ points.T, weights.sum(axis=1)])


def incomplete_sums(
    centers: np.ndarray,
    points: np.ndarray,
    counts: np.ndarray | int = 1,
    *,
    settings: Settings,
) -> np.ndarray:
    """Compute :func:`weighted_sums` over non-NaN values only, with one total weight per feature."""
    weights = compute_fit_weights(partial_distances(centers, points), settings) * counts
    observed = ~np.isnan(points)
    return weights @ np.vstack([np.where(observed, points, 0), observed]).T


def first_k_distinct_indices(
    points: np.ndarray, groups: np.ndarray, ids: np.ndarray, k: int
) -> list:
    """Find each group's first ``k`` distinct points in id order.

    Returns one array of point indices per rank, with an entry for each group that has enough
    distinct points.
    """
    indices_by_rank = []
    remaining = np.lexsort((ids, groups))
    for _ in range(k):
        is_group_start = np.diff(groups[remaining], prepend=-1) != 0
        indices_by_rank.append(remaining[is_group_start])
        first_in_group = indices_by_rank[-1][np.cumsum(is_group_start) - 1]
        remaining = remaining[
            (points[:, remaining] != points[:, first_in_group]).any(axis=0)
        ]
    return indices_by_rank


def _to_closeness(center_distances: np.ndarray, settings: Settings) -> np.ndarray:
    """Divide each point's minimum smoothed distance by each of its smoothed distances, in place.

    The ratios lie in [0, 1], so exponentiation cannot overflow.
    """
    smoothed = np.add(center_distances, settings.smoothing, out=center_distances)
    min_distances = smoothed.min(axis=0)
    if (out_of_range := np.isinf(min_distances)).any():
        smoothed[:, out_of_range] = min_distances[out_of_range] = 1
    return np.divide(min_distances, smoothed, out=smoothed)


def _power(values: np.ndarray, exponent: float, out: np.ndarray) -> np.ndarray:
    if exponent not in (2, 4, 8, 16):
        return np.power(values, exponent, out=out)
    np.square(values, out=out)
    return out if exponent == 2 else _power(out, exponent / 2, out)

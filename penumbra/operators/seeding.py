"""Center initialization that improves on uniform sampling, and reseeding of empty clusters."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, struct

from penumbra.centers import Centers, to_center_matrix
from penumbra.functions import kernels
from penumbra.model import Step
from penumbra.operators.blocks import Block, Blocks, Statistic
from penumbra.operators.evaluation import cluster_sizes
from penumbra.operators.sampling import make_rng
from penumbra.operators.validation import NoPointsError, valid_points
from penumbra.runtime.frames import first_rows
from penumbra.settings import DEFAULT_SEED, Settings

SAMPLING_ROUNDS = 4
MIN_SAMPLES_PER_ROUND = 40
SKETCH_SIZE = SAMPLING_ROUNDS * MIN_SAMPLES_PER_ROUND
RESTARTS = 12
LLOYD_STEPS = 20


def first_points(points: DataFrame, dim: int, k: int) -> np.ndarray:
    """Return the ``k`` valid points with the lowest ids, in id order, or all of them if fewer."""
    rows = first_rows(
        valid_points(points, dim).select("point_id", "features"), k, "point_id"
    )
    if not rows:
        raise NoPointsError()
    return to_center_matrix([row.features for row in rows])


@dataclass(frozen=True)
class DataSketch:
    """A small, well-spread sample of distinct points, with statistics of their Voronoi cells.

    Attributes:
        point_ids: The ids of the sampled points, keyed by feature vector.
        means: The mean of each cell.
        sizes: The number of points in each cell.
    """

    point_ids: dict[tuple[float, ...], int]
    means: np.ndarray
    sizes: np.ndarray

    def centers(self, k: int, seed: int = DEFAULT_SEED) -> np.ndarray:
        """Return the lowest-cost ``k`` centers over several runs of :func:`reduce_to_centers`."""
        rng = make_rng(seed)
        candidates = (
            reduce_to_centers(self.means, self.sizes, k, rng) for _ in range(RESTARTS)
        )
        return min(candidates, key=self._cost)

    def _cost(self, centers: np.ndarray) -> float:
        return self.sizes @ np.square(kernels.nearest_distances(centers, self.means.T))


def reduce_to_centers(
    means: np.ndarray, sizes: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Reduce weighted vectors to ``k`` centers with k-means++, or one center each if fewer."""
    seed_indices = []
    weights = sizes
    min_distances = np.inf
    for _ in range(min(k, len(means))):
        seed_indices.append(np.argmax(weights / rng.exponential(size=len(weights))))
        min_distances = np.minimum(
            min_distances, np.linalg.norm(means - means[seed_indices[-1]], axis=1)
        )
        weights = sizes * np.square(min_distances)

    centers = means[seed_indices]
    for _ in range(LLOYD_STEPS):
        step = Step.from_sums(
            centers, _cell_sums(centers, means.T, sizes), Settings(epsilon=0)
        )
        if not step.moved.any():
            break
        centers = step.after
    return centers


def build_sketch(blocks: Blocks, k: int, seed: int = DEFAULT_SEED) -> DataSketch:
    """Build a sketch of the data for seeding up to ``k`` clusters, in a few scans for any ``k``.

    Each round samples points weighted by their squared distance from those already sampled, as in
    k-means|| (Bahmani et al., 2012). The blocks must include ``point_id``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    sampled: dict[tuple[float, ...], int] = {}
    n_rounds = 0
    while n_rounds < SAMPLING_ROUNDS or len(sampled) < k:
        score_fn = partial(
            _sampling_scores, picked=np.array(list(sampled)), seeds=(seed, n_rounds)
        )
        top_rows = _top_scoring_points(
            blocks, score_fn, max(MIN_SAMPLES_PER_ROUND, 2 * k)
        )
        new_rows = [row for row in top_rows if row.score > 0]
        if not new_rows:
            break
        for row in new_rows:
            sampled.setdefault(tuple(row.features), row.point_id)
        n_rounds += 1
    if not sampled:
        raise NoPointsError()
    sums = blocks.total(Statistic(_cell_sums, np.array(list(sampled))))
    sums = sums[sums[:, -1] > 0]
    return DataSketch(sampled, sums[:, :-1] / sums[:, -1:], sums[:, -1])


def select_seed_centers(
    blocks: Blocks, k: int, seed: int = DEFAULT_SEED
) -> tuple[list[int], np.ndarray]:
    """Return the ids and vectors of ``k`` distinct points that make good initial centers.

    Fewer are returned only if the data has fewer distinct vectors. The blocks must include
    ``point_id``.
    """
    sketch = build_sketch(blocks, k, seed)
    nearest = (
        blocks.map(
            partial(_nearest_point_per_center, centers=sketch.centers(k, seed)),
            "cluster_id bigint, distance double, point_id bigint, features array<double>",
        )
        .groupBy("cluster_id")
        .agg(F.min(struct("distance", "point_id", "features")).alias("point"))
    )
    selected = {
        tuple(point.features): point.point_id for _, point in sorted(nearest.collect())
    }
    # If two centers share a nearest point, fall back to other sampled points to reach k.
    fallbacks = (item for item in sketch.point_ids.items() if item[0] not in selected)
    features, point_ids = zip(*[*selected.items(), *fallbacks][:k])
    return list(point_ids), np.array(features)


def reseed_empty(blocks: Blocks, centers: Centers) -> tuple[np.ndarray, dict[int, int]]:
    """Move the center of each empty cluster, in turn, to the point farthest from any center.

    Distances account for earlier moves, and ties are broken by lowest id. Returns the new centers
    and a mapping from each reseeded cluster to the id of its new center point. The blocks must
    include ``point_id``.
    """
    blocks.require_points()
    centers, reseeded = to_center_matrix(centers), {}
    for cluster_id in np.flatnonzero(cluster_sizes(blocks, centers) == 0):
        [farthest] = _top_scoring_points(
            blocks, partial(_nearest_center_distances, centers=centers), 1
        )
        centers[cluster_id], reseeded[int(cluster_id)] = (
            farthest.features,
            farthest.point_id,
        )
    return centers, reseeded


def _top_scoring_points(
    blocks: Blocks, score_fn: Callable[[Block], np.ndarray], count: int
) -> list[Row]:
    """Return the ``count`` points with the highest scores, breaking ties by lowest id."""

    def select_top_points(block: Block) -> pa.RecordBatch:
        scores = score_fn(block)
        ids = block["point_id"].astype(np.int64)
        candidates = np.flatnonzero(scores >= np.sort(scores)[-count:][0])
        top = candidates[np.lexsort((ids[candidates], -scores[candidates]))[:count]]
        features = kernels.to_vectors(block["features"][:, top])
        return pa.record_batch(
            {"score": scores[top], "point_id": ids[top], "features": features}
        )

    schema = "score double, point_id bigint, features array<double>"
    return first_rows(
        blocks.map(select_top_points, schema), count, desc("score"), "point_id"
    )


def _nearest_center_distances(block: Block, centers: np.ndarray) -> np.ndarray:
    return kernels.nearest_distances(centers, block["features"])


def _sampling_scores(
    block: Block, picked: np.ndarray, seeds: tuple[int, int]
) -> np.ndarray:
    """Score points so the top ones form a sample weighted by squared distance from ``picked``."""
    weights = _nearest_center_distances(block, picked) ** 2 if len(picked) else 1
    return weights / -np.log(kernels.uniforms(block["point_id"], 1, *seeds)[0])


def _nearest_point_per_center(block: Block, centers: np.ndarray) -> pa.RecordBatch:
    id_order = np.argsort(block["point_id"])
    points = block["features"][:, id_order]
    distances = [kernels.distances(center[None], points)[0] for center in centers]
    nearest_indices = np.array([row.argmin() for row in distances])
    return pa.record_batch(
        {
            "cluster_id": np.arange(len(centers)),
            "distance": [row.min() for row in distances],
            "point_id": block["point_id"][id_order[nearest_indices]].astype(np.int64),
            "features": kernels.to_vectors(points[:, nearest_indices]),
        }
    )


def _cell_sums(
    centers: np.ndarray, points: np.ndarray, counts: np.ndarray | int = 1
) -> np.ndarray:
    """Sum the points nearest to each center, with their count in the last column."""
    labels = kernels.nearest_center_indices(centers, points)
    rows = (*points, np.ones(len(labels)))
    return np.column_stack(
        [np.bincount(labels, row * counts, len(centers)) for row in rows]
    )

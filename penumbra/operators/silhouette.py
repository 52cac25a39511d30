"""Estimate silhouette scores when computing all pairwise distances is too expensive.

Each cluster is represented by one block, a weighted sample of bounded size. The blocks stay in a
DataFrame, and a task holds two at a time. Each sampled point is compared with its own block and
with any other block that could be the nearest. The rest are pruned using bounds computed from each
block's mean and variance: a point's mean distance to a block is at least its distance to the
block's mean, and at most its root mean squared distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rint

from penumbra.centers import Centers, to_center_matrix
from penumbra.functions import kernels
from penumbra.operators.summaries import stratified_sample
from penumbra.runtime.frames import collect_bounded
from penumbra.runtime.storage import checkpoint
from penumbra.settings import DEFAULT_SEED

SAMPLE_SIZE = 2000
# Prevents rounding error from pruning a block whose lower and upper bounds are equal.
BOUND_MARGIN = 1e-9

BLOCK_SCHEMA = (
    "cluster_id int, points binary, weights binary, mean array<double>, variance double"
)
PROBE_SCHEMA = (
    "cluster_id int, home int, places binary, visitors binary, visitor_weights binary"
)
MEAN_DISTANCE_SCHEMA = (
    "cluster_id int, place bigint, weight double, inside double, outside double"
)


def silhouette_estimate(
    points: DataFrame,
    centers: Centers,
    size: int = SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the exact ``n_points`` and estimated mean ``silhouette`` of each non-empty cluster.

    Silhouettes are computed on a :func:`~penumbra.operators.summaries.stratified_sample` of
    ``size`` points per cluster, so beyond its two scans the cost does not grow with the data. They
    are exact if no cluster exceeds ``size``. A point scores 0 if it is the only one in its cluster
    or there is no other cluster.
    """
    centers = to_center_matrix(centers)
    dim = centers.shape[1]
    n_partitions = points.sparkSession.sparkContext.defaultParallelism
    sample = stratified_sample(points, centers, size, per_cluster=True, seed=seed)
    by_cluster = sample.repartition(n_partitions, "cluster_id").groupBy("cluster_id")
    blocks = checkpoint(
        by_cluster.applyInArrow(lambda rows: _as_block(rows, dim), BLOCK_SCHEMA)
    )

    summaries = collect_bounded(
        blocks.select("cluster_id", "mean", "variance"), "clusters"
    )
    probe_fn = partial(
        _generate_probes,
        summaries=[np.array(column) for column in zip(*summaries)],
        dim=dim,
    )
    probes = blocks.mapInArrow(probe_fn, PROBE_SCHEMA).repartition(
        n_partitions, "cluster_id"
    )
    mean_distances = probes.join(blocks, "cluster_id").mapInArrow(
        partial(_compute_mean_distances, dim=dim), MEAN_DISTANCE_SCHEMA
    )

    per_point = mean_distances.groupBy("cluster_id", "place", "weight").agg(
        F.min("inside").alias("a"), F.min("outside").alias("b")
    )
    silhouette = expr("coalesce(nanvl(try_divide(b - a, greatest(a, b)), 0), 0)")
    return per_point.groupBy("cluster_id").agg(
        rint(F.sum("weight")).cast("bigint").alias("n_points"),
        (F.sum(silhouette * col("weight")) / F.sum("weight")).alias("silhouette"),
    )


def _as_block(rows: pa.Table, dim: int) -> pa.Table:
    rows = rows.sort_by("point_id")
    points = kernels.to_matrix(rows["features"].combine_chunks(), dim)
    weights = rows["weight"].to_numpy()
    mean = np.average(points, axis=1, weights=weights)
    variance = np.average(np.square(points.T - mean).sum(axis=1), weights=weights)
    return pa.table(
        {
            "cluster_id": rows["cluster_id"][:1],
            "points": [points.tobytes()],
            "weights": [weights.tobytes()],
            "mean": [mean],
            "variance": [variance],
        }
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield from batch.slice(i, 1).to_pylist()


def _generate_probes(
    batches: Iterator[pa.RecordBatch], summaries: list[np.ndarray], dim: int
) -> Iterator[pa.RecordBatch]:
    """For each block and candidate cluster, yield the points to compare with that cluster."""
    for block in _iter_rows(batches):
        cluster_ids, means, variances = summaries
        points = np.frombuffer(block["points"])
        weights = np.frombuffer(block["weights"])
        points = points.reshape(dim, -1)
        is_own_cluster = cluster_ids == block["cluster_id"]
        is_candidate = np.empty((len(cluster_ids), len(weights)), bool)
        for chunk in kernels.slice_block(len(weights), len(cluster_ids)):
            lower_sq = np.square(kernels.fast_distances(means, points[:, chunk]))
            upper_sq = (lower_sq + variances[:, None])[~is_own_cluster].min(
                axis=0, initial=np.inf
            )
            is_candidate[:, chunk] = lower_sq <= upper_sq * (1 + BOUND_MARGIN)
        is_candidate[is_own_cluster] = True
        for cluster_id, indices in zip(cluster_ids, map(np.flatnonzero, is_candidate)):
            if len(indices):
                yield pa.record_batch(
                    {
                        "cluster_id": pa.array([cluster_id], pa.int32()),
                        "home": pa.array([block["cluster_id"]], pa.int32()),
                        "places": [indices.tobytes()],
                        "visitors": [points[:, indices].tobytes()],
                        "visitor_weights": [weights[indices].tobytes()],
                    }
                )


def _compute_mean_distances(
    batches: Iterator[pa.RecordBatch], dim: int
) -> Iterator[pa.RecordBatch]:
    """Yield each probe point's mean distance to the block it was joined with.

    Intra-cluster distances go in ``inside`` and inter-cluster distances in ``outside``.
    """
    for probe in _iter_rows(batches):
        block_points = np.frombuffer(probe["points"]).reshape(dim, -1).T
        probe_points = np.frombuffer(probe["visitors"]).reshape(dim, -1)
        block_weights, probe_weights = np.frombuffer(probe["weights"]), np.frombuffer(
            probe["visitor_weights"]
        )
        chunks = np.array_split(
            probe_points, len(probe_weights) * len(block_weights) // 2**20 + 1, axis=1
        )
        distance_sums = np.concatenate(
            [
                block_weights @ kernels.fast_distances(block_points, chunk)
                for chunk in chunks
            ]
        )

        is_own_cluster = probe["home"] == probe["cluster_id"]
        other_weight = block_weights.sum() - probe_weights * is_own_cluster
        mean_distances = pa.array(
            distance_sums / np.maximum(other_weight, 1), mask=other_weight <= 0
        )
        nulls = pa.nulls(len(probe_weights), pa.float64())
        yield pa.record_batch(
            {
                "cluster_id": np.full(len(probe_weights), probe["home"], np.int32),
                "place": np.frombuffer(probe["places"], np.int64),
                "weight": probe_weights,
                "inside": mean_distances if is_own_cluster else nulls,
                "outside": nulls if is_own_cluster else mean_distances,
            }
        )

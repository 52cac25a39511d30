"""Deterministic uniform sampling of initial centers.

Randomness comes from hashing ``point_id``, so a seed selects the same points regardless of row
order, partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, shiftright, xxhash64

from penumbra.operators.validation import NoPointsError, valid_points
from penumbra.runtime.frames import MAX_COLLECTED_ROWS, create_small_dataframe
from penumbra.settings import DEFAULT_CLUSTER_COUNT, DEFAULT_SEED

BUCKET_BITS = 12
MAX_BUCKET_ROWS = 1_000_000


def make_rng(seed: int) -> np.random.Generator:
    """Create a NumPy random generator from any integer seed."""
    return np.random.default_rng(seed % 2**64)


def sample_centers(
    points: DataFrame,
    dim: int,
    k: int = DEFAULT_CLUSTER_COUNT,
    seeds: Sequence[int] = (DEFAULT_SEED,),
    *,
    replace: bool = True,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Sample exactly ``k`` valid points per seed, as ``(seed, cluster_id, point_id, center)``.

    Each draw is a random rank in hashed id order. Counting the points by their leading hash bits
    locates the bucket containing each rank, and only those buckets are sorted. All seeds share
    the same two scans, or three beyond billions of points, where the buckets are split once more.
    Ids need not be unique: duplicate rows each count, and are pre-aggregated before the shuffle.

    Args:
        replace: Sample with replacement, so that a point may be drawn more than once.
    """
    if not 1 <= k * len(seeds) <= MAX_COLLECTED_ROWS:
        raise ValueError(
            f"k times the number of seeds must be 1 to {MAX_COLLECTED_ROWS}"
        )
    candidates_df = valid_points(points, dim).select(
        "point_id", col("features").alias("center")
    )
    ranks = None
    for bits in range(BUCKET_BITS, 64, BUCKET_BITS):
        candidates_df = candidates_df.withColumn(
            "bucket", shiftright(xxhash64("point_id"), 64 - bits)
        )
        counts = candidates_df.groupBy("bucket").count().toArrow().sort_by("bucket")
        buckets, sizes = counts["bucket"].to_numpy(), counts["count"].to_numpy()
        if ranks is None:
            ranks = _draw_ranks(int(sizes.sum()), k, seeds, replace)
        bucket_indices = np.searchsorted(np.cumsum(sizes), ranks, side="right")
        offsets = ranks - _start_offsets(sizes)[bucket_indices]

        # Filter to the buckets that contain a draw, and recompute the ranks within that subset.
        selected, inverse_indices = np.unique(bucket_indices, return_inverse=True)
        candidates_df = candidates_df.filter(
            f"bucket IN ({', '.join(f'{bucket}L' for bucket in buckets[selected])})"
        )
        ranks = _start_offsets(sizes[selected])[inverse_indices] + offsets
        if sizes[selected].max() <= max_bucket_rows:
            break

    draws_df = create_small_dataframe(
        points.sparkSession,
        zip(
            np.repeat(seeds, k),
            np.tile(range(k), len(seeds)),
            buckets[bucket_indices],
            offsets,
        ),
        "seed bigint, cluster_id int, bucket bigint, offset bigint",
    )
    bucket_window = Window.partitionBy("bucket").orderBy(
        xxhash64("point_id"), "point_id", "center"
    )
    return (
        candidates_df.groupBy("bucket", "point_id", "center")
        .agg(count("*").alias("copies"))
        .withColumn("reached", F.sum("copies").over(bucket_window))
        .join(broadcast(draws_df), "bucket")
        .filter("reached - copies <= offset AND offset < reached")
        .select("seed", "cluster_id", "point_id", "center")
    )


def _draw_ranks(
    n_points: int, k: int, seeds: Sequence[int], replace: bool
) -> np.ndarray:
    if n_points == 0:
        raise NoPointsError()
    if k > n_points and not replace:
        raise ValueError(f"cannot draw {k} different points from {n_points}")
    return np.concatenate(
        [make_rng(seed).choice(n_points, k, replace=replace) for seed in seeds]
    )


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes

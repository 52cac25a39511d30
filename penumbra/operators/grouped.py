"""Fit a separate model to each group of points, for any number and size of groups.

The source is read once. Groups are counted, split by size, and fitted concurrently:

- *Small* groups are shuffled once, into buckets of bounded size. One task then runs all iterations
  for a bucket's groups, so more iterations do not add shuffles.
- A *large* group is never collected into one task. Its points stay distributed, and each iteration
  merges partial sums from all tasks. Large groups are fitted in *waves* that share these scans.

Both run the same loop, :func:`_run_iterations`, on a ``(group, cluster, dim)`` array of centers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, row_number, xxhash64

from penumbra.functions import kernels
from penumbra.model import Step
from penumbra.operators.blocks import Block, Blocks, Statistic, packed
from penumbra.operators.validation import valid_points
from penumbra.runtime.frames import cached, collect_bounded, run_concurrently, union_all
from penumbra.runtime.joins import lookup_join
from penumbra.runtime.storage import checkpoint, scratch, materialize_partitions
from penumbra.settings import Settings

# A group is large if it exceeds the row count of a balanced partition, clamped by these limits.
MIN_LARGE_GROUP_ROWS = 4096
MAX_SMALL_GROUP_VALUES = 2**22
# Target number of center coordinates per wave. Additional large groups go into additional waves.
COORDINATES_PER_WAVE = 2**16
NO_WAVE = -1
# Within a bucket, small groups are fitted together in batches of about this many points.
BATCH_ROWS = 8192

MODEL_SCHEMA = "cluster_id int, center array<double>, n_points bigint, group_points bigint, passes int"


@dataclass(frozen=True)
class _GroupFitConfig:
    key: str
    dim: int
    k: int
    settings: Settings


def fit_groups(
    points: DataFrame,
    key: str,
    dim: int,
    k: int,
    settings: Settings = Settings(),
    *,
    max_light_rows: int | None = None,
    wave_size: int | None = None,
) -> DataFrame:
    """Fit up to ``k`` clusters independently to the valid points of each non-null ``key``.

    Each group is initialized with its first ``k`` distinct vectors in ``point_id`` order and stops
    independently. The result has one row per key and ``cluster_id``: the final ``center``, the
    ``n_points`` nearest to it, and the group's ``group_points`` and ``passes`` (the number of
    iterations that moved a center).

    Args:
        max_light_rows: The row count above which a group is large. Does not affect the result.
        wave_size: The approximate number of large groups per wave. Does not affect the result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    config = _GroupFitConfig(key, dim, k, settings)
    wave_size = wave_size or max(COORDINATES_PER_WAVE // (k * dim), 1)
    spark = points.sparkSession
    projected = (
        valid_points(points, dim).dropna(subset=key).select(key, "point_id", "features")
    )

    with cached(projected) as df, scratch(spark) as scratch_dir:
        with cached(df.groupBy(key).agg(count("*").alias("size"))) as sizes:
            threshold = max_light_rows or _small_group_threshold(sizes, config)
            n_small_rows = _total_size(sizes.filter(col("size") <= threshold))
            large_keys = sizes.filter(col("size") > threshold).select(key)
            waves, small_groups = _split_by_group_size(
                df, large_keys, wave_size, scratch_dir
            )

        def fit_wave(wave_points: DataFrame, keys: DataFrame) -> DataFrame:
            return checkpoint(_fit_large_groups(wave_points, keys.toArrow(), config))

        n_buckets = 2 * n_small_rows // threshold + 1
        small_models = _fit_small_groups(
            small_groups if n_small_rows else small_groups.limit(0), n_buckets, config
        )
        jobs = [
            partial(checkpoint, small_models),
            *(partial(fit_wave, *wave) for wave in waves),
        ]
        return union_all(run_concurrently(spark, *jobs))


def _total_size(sizes: DataFrame) -> int:
    return sizes.agg(F.sum("size")).first()[0] or 0


def _small_group_threshold(sizes: DataFrame, config: _GroupFitConfig) -> int:
    rows_per_task = _total_size(sizes) // (
        2 * sizes.sparkSession.sparkContext.defaultParallelism
    )
    max_rows_in_memory = max(MAX_SMALL_GROUP_VALUES // max(config.dim, config.k), 1)
    return min(max(rows_per_task, MIN_LARGE_GROUP_ROWS), max_rows_in_memory)


def _split_by_group_size(
    points: DataFrame, large_keys: DataFrame, wave_size: int, scratch_dir: str
) -> tuple[Iterable[tuple[DataFrame, DataFrame]], DataFrame]:
    """Return a ``(points, keys)`` pair for each wave, and the points of the small groups.

    A wave's points DataFrame may also contain rows from other groups.
    """
    [key] = large_keys.columns
    first_wave = large_keys.limit(wave_size + 1).toArrow()
    if first_wave.num_rows == 0:
        return [], points
    if first_wave.num_rows <= wave_size:
        wave_keys = points.sparkSession.createDataFrame(first_wave)
        return [(points, wave_keys)], points.join(
            broadcast(wave_keys), key, "left_anti"
        )

    n_waves = math.ceil(large_keys.count() / wave_size)
    wave_lookup = checkpoint(
        large_keys.withColumn("wave", pmod(F.hash(key), lit(n_waves)))
    )
    assigned = lookup_join(points, wave_lookup, key, spread_by="point_id", how="left")
    partitions = dict(
        materialize_partitions(assigned.fillna(NO_WAVE, "wave"), "wave", scratch_dir)
    )
    small_groups = partitions.pop(NO_WAVE, points.limit(0))
    keys = (wave_lookup.filter(col("wave") == wave).select(key) for wave in partitions)
    return zip(partitions.values(), keys), small_groups


def _fit_small_groups(
    points: DataFrame, n_buckets: int, config: _GroupFitConfig
) -> DataFrame:
    key = config.key

    def fit_bucket(bucket: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _fit_batch(batch, config) for batch in _iter_group_batches(bucket, key)
        )

    schema = f"`{key}` {points.schema[key].dataType.simpleString()}, {MODEL_SCHEMA}"
    buckets = points.withColumn("bucket", pmod(xxhash64(key), lit(n_buckets)))
    return buckets.groupBy("bucket").applyInArrow(fit_bucket, schema)


def _iter_group_batches(bucket: pa.Table, key: str) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``BATCH_ROWS`` rows from a bucket, without splitting a group."""
    groups = bucket[key].combine_chunks().dictionary_encode().indices.to_numpy()
    [sorted_rows] = (
        bucket.take(np.argsort(groups, kind="stable")).combine_chunks().to_batches()
    )
    sizes = np.bincount(groups)
    group_starts = np.cumsum(sizes) - sizes
    _, first_groups = np.unique(group_starts // BATCH_ROWS, return_index=True)
    for start, end in pairwise([*group_starts[first_groups], len(groups)]):
        yield sorted_rows[start:end]


def _fit_batch(batch: pa.RecordBatch, config: _GroupFitConfig) -> pa.Table:
    keys = batch[config.key].dictionary_encode()
    block = {
        "features": kernels.to_matrix(batch["features"], config.dim),
        "group": keys.indices.to_numpy().astype(np.int64),
        "point_id": batch["point_id"].to_numpy(),
    }
    return _run_iterations(
        lambda statistic: statistic.over(block), block, keys.dictionary, config
    )


def _fit_large_groups(
    points: DataFrame, wave: pa.Table, config: _GroupFitConfig
) -> DataFrame:
    spark, key = points.sparkSession, config.key
    group_ids = spark.createDataFrame(
        wave.append_column("_group", pa.array(range(wave.num_rows)))
    )
    indexed = (
        points.join(broadcast(group_ids), key)
        .drop(key)
        .withColumnRenamed("_group", "group")
    )
    with packed(indexed, config.dim, "group", "point_id", n_centers=config.k) as blocks:
        seeds = _first_distinct_points(blocks, wave.num_rows, config.k)
        return spark.createDataFrame(
            _run_iterations(blocks.total, seeds, wave[key], config)
        )


def _first_distinct_points(blocks: Blocks, n_groups: int, k: int) -> Block:
    """Return each group's first ``k`` distinct points by merging the first ``k`` of each block."""

    def select_candidates(block: Block) -> pa.RecordBatch:
        indices = kernels.first_k_distinct_indices(
            block["features"], block["group"], block["point_id"], k
        )
        rows = np.concatenate(indices)
        return pa.record_batch(
            {
                "group": block["group"][rows],
                "point_id": block["point_id"][rows].astype(np.int64),
                "features": kernels.to_vectors(block["features"][:, rows]),
            }
        )

    rank = row_number().over(Window.partitionBy("group").orderBy("point_id"))
    seeds = (
        blocks.map(
            select_candidates, "group bigint, point_id bigint, features array<double>"
        )
        .groupBy("group", "features")
        .agg(F.min("point_id").alias("point_id"))
        .withColumn("place", rank)
        .filter(col("place") <= k)
    )
    rows = collect_bounded(seeds, "starting centers", n_groups * k)
    return {name: np.array([row[name] for row in rows]).T for name in blocks.empty}


def _run_iterations(
    aggregate: Callable[[Statistic], np.ndarray],
    seeds: Block,
    keys: pa.Array,
    config: _GroupFitConfig,
) -> pa.Table:
    """Fit the groups, indexed by their position in ``keys``, and return their result rows.

    Args:
        aggregate: Sums a statistic over all points in these groups.
        seeds: Initialization candidates, including each group's first ``k`` distinct points.
    """
    centers = _initial_centers(seeds, len(keys), config.k)
    used = np.isfinite(centers[..., 0])
    active = np.ones(len(keys), dtype=bool)
    n_iterations = np.zeros(len(keys), dtype=np.int32)
    columns = ("features", "group")
    group_sums = partial(_group_sums, settings=config.settings)
    for _ in range(config.settings.max_iter):
        sums = aggregate(Statistic(group_sums, centers, columns)).reshape(
            *used.shape, -1
        )
        with np.errstate(invalid="ignore"):
            step = Step.from_sums(centers, sums, config.settings)
        moved = step.moved & used & active[:, None]
        centers = np.where(moved[..., None], step.candidates, centers)
        active = moved.any(axis=1)
        n_iterations += active
        if not active.any():
            break

    sizes = (
        aggregate(Statistic(_group_sizes, centers, columns))
        .reshape(used.shape)
        .astype(np.int64)
    )
    groups, clusters = np.nonzero(used)
    return pa.table(
        {
            config.key: keys.take(groups),
            "cluster_id": clusters.astype(np.int32),
            "center": kernels.to_vectors(centers[used].T),
            "n_points": sizes[used],
            "group_points": sizes.sum(axis=1)[groups],
            "passes": n_iterations[groups],
        }
    )


def _initial_centers(seeds: Block, n_groups: int, k: int) -> np.ndarray:
    """Initialize each group's centers. Unused slots are infinite, so they are assigned no points."""
    points, groups = seeds["features"], seeds["group"]
    centers = np.full((n_groups, k, len(points)), np.inf)
    for cluster, rows in enumerate(
        kernels.first_k_distinct_indices(points, groups, seeds["point_id"], k)
    ):
        centers[groups[rows], cluster] = points[:, rows].T
    return centers


def _group_distances(
    centers: np.ndarray, points: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Compute the distances from each point to the centers of its own group."""
    squared_distances = np.zeros((centers.shape[1], len(groups)))
    for coords, values in zip(centers.T, points):
        diffs = coords.take(groups, axis=1)
        diffs -= values
        squared_distances += np.square(diffs, out=diffs)
    return np.sqrt(squared_distances, out=squared_distances)


def _group_sums(
    centers: np.ndarray, points: np.ndarray, groups: np.ndarray, settings: Settings
) -> np.ndarray:
    """Compute the weighted sums, with one row per group and cluster."""
    n_groups, k, _ = centers.shape
    weights = kernels.compute_fit_weights(
        _group_distances(centers, points, groups), settings
    )
    rows = (groups * k + np.arange(k)[:, None]).ravel()
    terms = (weights * values for values in (*points, 1.0))
    return np.column_stack(
        [np.bincount(rows, term.ravel(), n_groups * k) for term in terms]
    )


def _group_sizes(
    centers: np.ndarray, points: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    n_groups, k, _ = centers.shape
    labels = _group_distances(centers, points, groups).argmin(axis=0)
    return np.bincount(groups * k + labels, minlength=n_groups * k)[:, None]

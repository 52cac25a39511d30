"""DataFrame helpers for caching, concurrent actions, and bounded driver transfers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

MAX_COLLECTED_ROWS = 250_000
MAX_CONCURRENT_ACTIONS = 6
# Without this, caching after a shuffle keeps every partition, however small, for each scan.
CACHE_COALESCING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
# A task that writes fewer partitions than this keeps a file open for each, instead of sorting.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def collect_bounded(
    frame: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def first_rows(frame: DataFrame, count: int, *order_by: Column | str) -> list[Row]:
    """Collect the first ``count`` rows sorted by ``order_by``.

    Unlike ``take``, this merges the per-task results on an executor, so only ``count`` rows reach
    the driver regardless of the number of tasks.
    """
    return [
        Row(**row)
        for row in frame.orderBy(*order_by).limit(count).toArrow().to_pylist()
    ]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so its plan needs no Python workers."""
    struct = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, frame: acc.unionByName(frame), frames)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit, unless the caller already cached it.

    Lineage is preserved, so partitions are recomputed from the source after executor loss.
    """
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    with session_defaults(frame.sparkSession, CACHE_COALESCING_CONF):
        frame.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def session_options(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Set session options and restore their previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Like :func:`session_options`, but only apply options that are not already set.

    Contexts may overlap across threads without leaking options into the session.
    """
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

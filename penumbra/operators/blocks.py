"""Aggregate per-cluster statistics over a points DataFrame in dense blocks.

Training reads the same points many times with different centers. Caching them as packed matrices
lets each iteration run vectorized arithmetic without row conversion or code generation, and lets
any number of models share a scan. Each task pre-aggregates its blocks, so its output size depends
on the size of the models rather than the size of the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

from penumbra.centers import MAX_COORDINATES
from penumbra.functions.kernels import slice_block, to_matrix, to_vectors
from penumbra.operators.validation import NoPointsError, valid_points
from penumbra.runtime.frames import cached, session_defaults

# Maps column names to arrays for a batch of points. The last axis of each array indexes the points.
Block = dict[str, np.ndarray]
Kernel = Callable[..., np.ndarray]

SCALAR_TYPES = {
    "double": "f8",
    "bigint": "i8",
    "int": "i4",
    "smallint": "i2",
    "tinyint": "i1",
}
# Maximum feature values per block, which bounds the block size for high-dimensional vectors.
BLOCK_VALUES = 2**19
# Center-point pairs per task above which repartitioning onto idle cores is worth the shuffle.
SPREAD_PAIRS = 2**20
# Partial sums up to this combined size are merged on the driver instead of with a shuffle.
MAX_UNMERGED_VALUES = 2**16
# Small Arrow batches let a task overlap computation with data transfer.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


class Statistic(NamedTuple):
    """A matrix that is additive across blocks, computed as ``kernel(centers, *columns)``."""

    kernel: Kernel
    centers: np.ndarray
    columns: Sequence[str] = ("features",)

    def over(self, block: Block) -> np.ndarray:
        """Compute the statistic for one block. An empty block yields all zeros."""
        arrays = [block[name] for name in self.columns]
        return sum(
            self.kernel(self.centers, *(array[..., chunk] for array in arrays))
            for chunk in slice_block(arrays[0].shape[-1], self.centers.shape[-2])
        )


@dataclass(frozen=True)
class Blocks:
    """Valid points, exposed to tasks as blocks. Created by :func:`scan_blocks` or :func:`packed`.

    Attributes:
        frame: The DataFrame that the blocks are read from.
        empty: An empty block that defines each column's dtype and shape.
        decode: Converts an Arrow batch of ``frame`` into blocks.
        allow_missing: Whether missing features, represented as NaN, are allowed.
        n_points: The number of points, if known.
        n_tasks: The number of partitions that hold points, if known.
    """

    frame: DataFrame
    empty: Block
    decode: Callable[[pa.RecordBatch], Iterator[Block]]
    allow_missing: bool
    n_points: int | None = None
    n_tasks: int | None = None

    @property
    def point_columns(self) -> tuple[str, ...]:
        """The ``features`` column name, plus ``weight`` if the blocks include sample weights."""
        return ("features", "weight") if "weight" in self.empty else ("features",)

    def map(self, func: Callable[[Block], pa.RecordBatch], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows as a DataFrame."""
        decode = self.decode

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (func(block) for batch in batches for block in decode(batch))

        return self.frame.mapInArrow(map_partition, schema)

    def with_columns(self, derive: Callable[[Block], Block]) -> Blocks:
        """Return the blocks with derived columns, computed by each task rather than stored."""
        decode = self.decode

        def decode_and_derive(batch: pa.RecordBatch) -> Iterator[Block]:
            return (block | derive(block) for block in decode(batch))

        return replace(
            self, empty=self.empty | derive(self.empty), decode=decode_and_derive
        )

    def total_table(self, statistics: Sequence[Statistic]) -> DataFrame:
        """Return totals as a lazy ``(statistic, row, sums)`` DataFrame, omitting all-zero rows."""
        ordered_sums = sort_array(collect_list(struct("place", "total")))["total"]
        cells = _merge_partial_sums(self._partial_sums(statistics))
        return cells.groupBy("statistic", "row").agg(ordered_sums.alias("sums"))

    def totals(self, statistics: Sequence[Statistic]) -> list[np.ndarray]:
        """Aggregate several statistics in one scan, or in several if the results are too large."""
        totals = [statistic.over(self.empty).astype(float) for statistic in statistics]
        if not totals:
            return totals
        size = sum(total.size for total in totals)
        if size > MAX_COORDINATES and (half := len(statistics) // 2):
            return self.totals(statistics[:half]) + self.totals(statistics[half:])

        partial_sums = self._partial_sums(statistics)
        if self.n_tasks is not None and self.n_tasks * size <= MAX_UNMERGED_VALUES:
            for statistic, row, sums in partial_sums.collect():
                totals[statistic][row] += sums
        else:
            cells = _merge_partial_sums(partial_sums).toArrow().to_pydict()
            for statistic, row, col, total in zip(*cells.values()):
                totals[statistic][row, col] = total
        return totals

    def total(self, statistic: Statistic) -> np.ndarray:
        """Aggregate one statistic over all blocks."""
        return self.totals([statistic])[0]

    def require_points(self) -> None:
        """Raise ``NoPointsError`` if the input is known to have no valid points."""
        if self.n_points == 0:
            raise NoPointsError()

    def _partial_sums(self, statistics: Sequence[Statistic]) -> DataFrame:
        func = partial(_sum_partition, statistics=statistics, decode=self.decode)
        return self.frame.mapInArrow(
            func, "statistic bigint, row bigint, sums array<double>"
        )


def scan_blocks(
    points: DataFrame, dim: int, *extras: str, allow_missing: bool = False
) -> Blocks:
    """Build blocks on the fly, for operations that read the points once.

    Args:
        extras: Additional columns to include: non-null numbers, or vectors of length ``dim``.
        allow_missing: Also keep points with some null features.
    """
    df = valid_points(points, dim, allow_missing=allow_missing).select(
        "features", *extras
    )
    empty = {
        name: (
            np.empty((dim, 0))
            if dtype == "array<double>"
            else np.empty(0, SCALAR_TYPES[dtype])
        )
        for name, dtype in df.dtypes
    }
    return Blocks(df, empty, partial(_decode_rows, dim=dim), allow_missing)


@contextmanager
def packed(
    points: DataFrame,
    dim: int,
    *extras: str,
    allow_missing: bool = False,
    n_centers: int = 1,
) -> Iterator[Blocks]:
    """Cache packed blocks within a ``with`` statement, for operations that reread the points.

    Args:
        extras: See :func:`scan_blocks`.
        allow_missing: See :func:`scan_blocks`.
        n_centers: The approximate number of centers each point is compared with per scan. If scans
            are expensive and there are fewer partitions than cores, the input is repartitioned to
            use all cores.
    """
    blocks = scan_blocks(points, dim, *extras, allow_missing=allow_missing)
    schema = ", ".join(
        ["n_points bigint", *(f"`{name}` binary" for name in blocks.empty)]
    )
    spark = points.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    with session_defaults(spark, SMALL_BATCH_CONF), ExitStack() as caches:
        df = caches.enter_context(cached(blocks.map(_pack, schema)))
        n_points, n_tasks = (
            df.selectExpr("n_points", "spark_partition_id() AS task")
            .selectExpr("coalesce(sum(n_points), 0)", "coalesce(max(task) + 1, 0)")
            .first()
        )
        if n_tasks < n_cores and n_points * n_centers > SPREAD_PAIRS * n_tasks:
            df, n_tasks = caches.enter_context(cached(df.repartition(n_cores))), n_cores
        decode = partial(_unpack, empty=blocks.empty)
        yield replace(
            blocks, frame=df, decode=decode, n_points=n_points, n_tasks=n_tasks
        )


def _merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    """Sum the per-task matrices, returning one row per matrix cell."""
    terms = partial_sums.select(
        "statistic", "row", posexplode("sums").alias("place", "term")
    )
    return terms.groupBy("statistic", "row", "place").agg(F.sum("term").alias("total"))


def _decode_rows(batch: pa.RecordBatch, dim: int) -> Iterator[Block]:
    block_rows = max(BLOCK_VALUES // dim, 1)
    for offset in range(0, batch.num_rows, block_rows):
        rows = batch.slice(offset, block_rows)
        yield {
            name: (
                to_matrix(column, dim) if column.type.num_fields else column.to_numpy()
            )
            for name, column in zip(rows.column_names, rows.columns)
        }


def _pack(block: Block) -> pa.RecordBatch:
    columns = {name: [array.tobytes()] for name, array in block.items()}
    return pa.record_batch({"n_points": [block["features"].shape[1]], **columns})


def _unpack(batch: pa.RecordBatch, empty: Block) -> Iterator[Block]:
    def unpack_column(name: str, row: int) -> np.ndarray:
        values = np.frombuffer(batch[name][row].as_buffer(), empty[name].dtype)
        return values.reshape(*empty[name].shape[:-1], -1)

    for row in range(batch.num_rows):
        yield {name: unpack_column(name, row) for name in empty}


def _sum_partition(
    batches: Iterator[pa.RecordBatch], statistics: Sequence[Statistic], decode: Callable
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for block in (block for batch in batches for block in decode(batch)):
        for index, statistic in enumerate(statistics):
            totals[index] = totals.get(index, 0.0) + statistic.over(block)
    for index, total in totals.items():
        rows = np.flatnonzero(total.any(axis=1))
        sums = to_vectors(total[rows].T)
        yield pa.record_batch(
            {"statistic": np.full(len(rows), index), "row": rows, "sums": sums}
        )

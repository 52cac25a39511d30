"""Output paths, checkpoint locations and query execution for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from penumbra.centers import Centers, to_center_matrix
from penumbra.model import Model
from penumbra.runtime.frames import run_concurrently
from penumbra.runtime.storage import write_once
from penumbra.settings import Settings
from penumbra.sinks.keyed import KeyedTable
from penumbra.sources.tables import SCHEMAS
from penumbra.streaming.ledger import ID_SCHEMA, BatchLog

BatchHandler = Callable[[DataFrame, int], None]


def read_feed(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream with the ``point_feed`` schema."""
    reader = spark.readStream.schema(SCHEMAS["point_feed"]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


class TableSpec(NamedTuple):
    """Name, schema and key columns of a keyed table maintained by a job."""

    name: str
    schema: str
    keys: Sequence[str]


@dataclass(frozen=True)
class StreamContext:
    """Storage location and trigger configuration for a streaming job.

    Attributes:
        folder: Directory on shared storage for the job's tables and checkpoints.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the job
            processes all available data and then stops.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def path(self, name: str) -> str:
        """Return the path of the named job output."""
        return f"{self.folder}/{name}"

    def pin(self, centers: Centers, settings: Settings) -> np.ndarray:
        """Return the center matrix, rejecting a restart with different centers or settings."""
        model = Model(to_center_matrix(centers), settings)
        model.pin(self.spark, self.path("model.json"))
        return model.centers

    def table(self, spec: TableSpec) -> KeyedTable:
        """Return the keyed table described by ``spec``."""
        return KeyedTable(self.spark, self.path(spec.name), spec.schema, spec.keys)

    def append(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch to a Parquet table, unless a previous attempt already wrote it."""
        write_once(df, self.path(f"{name}/batch={batch_id}"))

    def with_stored(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Left join a keyed table on its keys, adding the matching row as the struct ``stored``."""
        stored_df = (
            self.table(spec).read().select(*spec.keys, struct("*").alias("stored"))
        )
        return df.join(stored_df, list(spec.keys), "left")

    def ledger(self, schema: str = ID_SCHEMA) -> BatchLog:
        """Return the log of points processed so far, with the columns in ``schema``."""
        return BatchLog(self.spark, self.path("ledger"), schema)

    def each_batch(
        self, name: str, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Call ``handler`` with each batch and its ID. A restart may replay the last batch."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(handler).trigger(**trigger)
        return writer.option(
            "checkpointLocation", self.path(f"checkpoints/{name}")
        ).start()

    def each_new_batch(
        self, feed: DataFrame, *handlers: BatchHandler, remember: str = ID_SCHEMA
    ) -> StreamingQuery:
        """Like :meth:`each_batch`, but deduplicate points and run the handlers concurrently.

        All handlers share a single read of the feed, and Spark's only state is the source offsets.

        Args:
            remember: Schema of the columns to store in the :meth:`ledger`.
        """
        batch_log = self.ledger(remember)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with batch_log.first_deliveries(batch_df, batch_id) as points:
                actions = (
                    partial(handler, points, batch_id)
                    for handler in (batch_log.record, *handlers)
                )
                run_concurrently(self.spark, *actions)

        return self.each_batch("feed", feed, process_batch)

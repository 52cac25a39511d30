"""Log of the points a streaming job has processed, used to deduplicate across batches.

A redelivered point is identical to the original, so both have the same ``arrived_at`` hour. Each
batch is therefore compared only with logged points from the hours it contains. Unlike a watermark,
this is exact regardless of read order. Unlike a state store, its cost does not grow with the age of
the stream, because data for other hours stays on shared storage and is not read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_date
from pyspark.sql.types import StructType

from penumbra.runtime import storage
from penumbra.runtime.frames import (
    cached,
    collect_bounded,
    run_concurrently,
    create_small_dataframe,
)

ID_SCHEMA = "point_id bigint"
EPOCH = date(1970, 1, 1)


def epoch_hours_for_day(day: date) -> range:
    """Return the 24 hours of ``day`` as hours since ``EPOCH``."""
    first_hour = 24 * (day - EPOCH).days
    return range(first_hour, first_hour + 24)


@dataclass(frozen=True)
class BatchLog:
    """Points stored in ``points/batch=<n>``, indexed by empty ``hour=<h>/batch=<n>`` directories."""

    spark: SparkSession
    path: str
    schema: str = ID_SCHEMA

    @contextmanager
    def first_deliveries(
        self, batch_df: DataFrame, batch_id: int
    ) -> Iterator[DataFrame]:
        """Yield cached, deduplicated points not seen in earlier batches, with ``arrival_hour``."""
        epoch_hour = 24 * unix_date(col("arrived_at").cast("date")) + F.hour(
            "arrived_at"
        )
        with_hour_df = batch_df.withColumn("arrival_hour", coalesce(epoch_hour, lit(0)))
        with cached(with_hour_df.dropDuplicates(["point_id"])) as points:
            seen_points = self.read(_distinct_arrival_hours(points), before=batch_id)
            if not seen_points.inputFiles():
                yield points
                return
            with cached(
                points.join(seen_points, "point_id", "left_anti")
            ) as new_points:
                yield new_points

    def record(self, points: DataFrame, batch_id: int) -> None:
        """Write a batch's new points to the log. This operation is idempotent."""

        def write_points() -> None:
            log_df = points.to(StructType.fromDDL(self._stored_schema))
            storage.write_once(
                log_df.sortWithinPartitions("arrival_hour"), self._table(batch_id)
            )

        def write_index() -> None:
            for hour in _distinct_arrival_hours(points):
                storage.make_folder(
                    self.spark, f"{self.path}/hour={hour}/batch={batch_id}"
                )

        run_concurrently(self.spark, write_points, write_index)

    def read(self, hours: Sequence[int], before: int) -> DataFrame:
        """Read the points logged for ``hours`` by batches with an ID less than ``before``."""
        batch_ids = {
            batch_id
            for hour in hours
            for batch_id in storage.list_partition_values(
                self.spark, f"{self.path}/hour={hour}", "batch"
            )
            if batch_id < before
        }
        if not batch_ids:
            return create_small_dataframe(self.spark, [], self._stored_schema)
        points = self.spark.read.schema(self._stored_schema).parquet(
            *map(self._table, batch_ids)
        )
        return points.filter(f"arrival_hour IN ({', '.join(map(str, hours))})")

    @property
    def _stored_schema(self) -> str:
        return f"arrival_hour int, {self.schema}"

    def _table(self, batch_id: int) -> str:
        return f"{self.path}/points/batch={batch_id}"


def _distinct_arrival_hours(points: DataFrame) -> list[int]:
    return [
        hour
        for (hour,) in collect_bounded(
            points.select("arrival_hour").distinct(), "hours"
        )
    ]

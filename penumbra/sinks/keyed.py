"""A merge-on-read Parquet table whose upsert cost scales with the size of the change."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import StructType

from penumbra.runtime.frames import create_small_dataframe
from penumbra.runtime.storage import list_partition_values, publishing, size_in_bytes

# Compact only when the batches since the last snapshot reach this fraction of its size.
COMPACTION_RATIO = 0.1


@dataclass(frozen=True)
class KeyedTable:
    """A table of the latest row per key, stored as a snapshot plus subsequent upsert batches.

    Each upsert atomically commits a versioned directory under ``batches``. Versions that were
    already committed are skipped, so replaying a batch is idempotent. Every ``compact_every``
    batches, the table is compacted into a new directory under ``snapshots`` if the batches are
    large enough to justify a rewrite. Versions older than the latest snapshot are no longer read
    and can be left to the file system's retention policy.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    compact_every: int = 16

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if nothing has been written."""
        snapshot_version, batch_versions = self._current()
        return max([snapshot_version, *batch_versions])

    def create(self, rows: DataFrame) -> None:
        """Write the initial snapshot as version 0. The table must not already exist."""
        if self.version >= 0:
            raise FileExistsError(f"table {self.path} already exists")
        self._publish(self._snapshots, 0, rows)

    def upsert(self, rows: DataFrame, version: int) -> bool:
        """Upsert a batch with at most one row per key. Return False if skipped as a replay."""
        snapshot_version, batch_versions = self._current()
        if version <= max([snapshot_version, *batch_versions]):
            return False
        self._publish(self._batches_after(snapshot_version), version, rows)
        if self._is_due_for_folding(snapshot_version, [*batch_versions, version]):
            self._publish(self._snapshots, version, self.read())
        return True

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_version, batch_versions = self._current()
        snapshot_df = self._load(
            self._snapshots, [snapshot_version] if snapshot_version >= 0 else []
        ).drop("version")
        changes_df = self._load(self._batches_after(snapshot_version), batch_versions)
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("version"))
        )
        latest_df = (
            changes_df.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_age", "version")
        )
        join_condition = [
            snapshot_df[key].eqNullSafe(changes_df[key]) for key in self.keys
        ]
        return snapshot_df.join(changes_df, join_condition, "left_anti").union(
            latest_df
        )

    @property
    def _snapshots(self) -> str:
        return f"{self.path}/snapshots"

    def _batches_after(self, snapshot_version: int) -> str:
        """Return a snapshot's batch directory. Grouping by snapshot avoids listing old batches."""
        return f"{self.path}/batches/after={snapshot_version}"

    def _current(self) -> tuple[int, list[int]]:
        """Return the latest snapshot version (-1 if none) and the subsequent batch versions."""
        snapshot_version = max(
            list_partition_values(self.spark, self._snapshots, "version"), default=-1
        )
        return snapshot_version, list_partition_values(
            self.spark, self._batches_after(snapshot_version), "version"
        )

    def _is_due_for_folding(
        self, snapshot_version: int, batch_versions: list[int]
    ) -> bool:
        if len(batch_versions) % self.compact_every:
            return False
        if snapshot_version < 0:
            return True
        snapshot_bytes = size_in_bytes(
            self.spark, f"{self._snapshots}/version={snapshot_version}"
        )
        return (
            size_in_bytes(self.spark, self._batches_after(snapshot_version))
            >= COMPACTION_RATIO * snapshot_bytes
        )

    def _load(self, base_path: str, versions: list[int]) -> DataFrame:
        schema = f"{self.schema}, version bigint"
        if not versions:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *(f"{base_path}/version={version}" for version in versions)
        )

    def _publish(self, base_path: str, version: int, rows: DataFrame) -> None:
        with publishing(self.spark, f"{base_path}/version={version}") as staging_dir:
            rows.to(StructType.fromDDL(self.schema)).write.parquet(staging_dir)

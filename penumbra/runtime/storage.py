"""Shared file system helpers for checkpoints, temporary directories and atomic writes."""

from __future__ import annotations

import json
import posixpath
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from penumbra.runtime.frames import (
    CONCURRENT_WRITERS_CONF,
    session_defaults,
    create_small_dataframe,
)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="penumbra-"))
    return spark.sparkContext.getCheckpointDir()


def unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return posixpath.join(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage with an eager checkpoint that survives executor loss."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return frame.checkpoint()


def stored(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a large DataFrame as Parquet. Unlike :func:`checkpoint`, this allows pruning."""
    path = path or unique_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_partitions(
    frame: DataFrame, column: str, path: str | None = None
) -> list[tuple[int, DataFrame]]:
    """Partition a DataFrame by a non-null integer column and return ``(value, DataFrame)`` pairs.

    The data is written once, by default to the shared directory, so reading each partition
    separately costs one scan in total. Results are sorted by value and omit the partition column.
    """
    spark = frame.sparkSession
    path = path or unique_path(spark, f"by-{column}")
    frame.write.partitionBy(column).parquet(path)
    schema = frame.drop(column).schema
    return [
        (value, spark.read.schema(schema).parquet(f"{path}/{column}={value}"))
        for value in list_partition_values(spark, path, column)
    ]


@contextmanager
def scratch(spark: SparkSession) -> Iterator[str]:
    """Yield a path in the shared directory for temporary tables, and delete it on exit."""
    with _staging_path(spark, shared_folder(spark)) as staging_dir:
        yield f"{staging_dir}/tables"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output path {path} already exists")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory tree."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """Return the integer values of the ``<path>/<column>=<n>`` partitions in ascending order."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    prefix = f"{column}="
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    require_absent(spark, target)
    file_system, destination = _get_fs_and_path(spark, target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(_get_fs_and_path(spark, source)[1], destination):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` on success.

    The commit is atomic: readers never see partial output, and an interrupted write can be retried
    without overwriting anything.
    """
    require_absent(spark, path)
    with _staging_path(spark, posixpath.dirname(path.rstrip("/"))) as staging_dir:
        yield staging_dir
        rename(spark, staging_dir, path)


@contextmanager
def publishing_partitions(
    spark: SparkSession, path: str, column: str, leaf: str
) -> Iterator[str]:
    """Like :func:`publishing`, but for one batch of a table partitioned by an integer column.

    Each staged partition is renamed to ``<path>/<column>=<n>/<leaf>``. Partitions already
    committed by an earlier attempt at the same batch are skipped.
    """
    with _staging_path(spark, path) as staging_dir:
        yield staging_dir
        for value in list_partition_values(spark, staging_dir, column):
            target = f"{path}/{column}={value}/{leaf}"
            if not exists(spark, target):
                rename(spark, f"{staging_dir}/{column}={value}", target)


def write_once(frame: DataFrame, path: str) -> None:
    """Atomically write a Parquet table unless it already exists, making retries idempotent."""
    if not exists(frame.sparkSession, path):
        with publishing(frame.sparkSession, path) as staging_dir:
            frame.write.parquet(staging_dir)


def write_split_tables(
    frame: DataFrame, path: str, table_col: Column, names: Sequence[str]
) -> None:
    """Compute a DataFrame once and route each row to the Parquet table named by ``table_col``.

    A table is created at ``<path>/<name>`` for each of ``names``, even if it receives no rows.
    """
    spark = frame.sparkSession
    with publishing(spark, path) as staging_dir, session_defaults(
        spark, CONCURRENT_WRITERS_CONF
    ):
        frame.withColumn("table", table_col).write.partitionBy("table").parquet(
            staging_dir
        )
        for name in names:
            if exists(spark, f"{staging_dir}/table={name}"):
                rename(spark, f"{staging_dir}/table={name}", f"{staging_dir}/{name}")
            else:
                frame.limit(0).write.parquet(f"{staging_dir}/{name}")


def read_or_empty(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table, or return an empty DataFrame if its path does not exist."""
    if not exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return spark.read.load(path, file_format, schema)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document to a file that must not exist yet."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document).encode() + b"\n")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


@contextmanager
def _staging_path(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique staging path under ``folder`` and delete it recursively on exit.

    Staged files are orphaned only if the process is killed. Spark and Hadoop readers ignore them
    because of the directory's leading underscore.
    """
    staging_dir = posixpath.join(folder, f"_draft-{uuid.uuid4().hex}")
    file_system, hadoop_path = _get_fs_and_path(spark, staging_dir)
    try:
        yield staging_dir
    finally:
        file_system.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path``, using the same config as Spark's writers."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

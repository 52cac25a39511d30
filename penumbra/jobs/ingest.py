"""Incrementally ingest text files with varying separators and field counts into a points table.

Each load atomically adds a ``load=<n>`` partition with three Parquet tables: ``points``, a
``quarantine`` of rejected lines, and a ``report`` with one row per file. Files are identified by
their full path (``source``), and those listed in an earlier report are skipped. If an ingested file
has since changed, the job fails rather than silently ignoring its new lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    broadcast,
    col,
    count,
    count_if,
    exists,
    min_by,
    struct,
)

from penumbra.functions import vectors
from penumbra.functions.text import is_zero_filled
from penumbra.runtime.frames import (
    cached,
    collect_bounded,
    first_rows,
    run_concurrently,
    create_small_dataframe,
)
from penumbra.runtime.storage import list_partition_values, publishing
from penumbra.sources import text

# Larger inputs are split into multiple loads to bound the size of the broadcast per-file tables.
MAX_FILES_PER_LOAD = 10_000
REJECTION_REASONS = ("empty", "dimension", "bad_token", "non_finite")
SCHEMAS = {
    "points": "file_name string, point_id bigint, features array<double>, source string",
    "quarantine": "file_name string, line_text string, verdict string, source string",
    "report": "file_name string, n_dims int, n_lines bigint, n_empty bigint, n_dimension bigint,"
    " n_bad_token bigint, n_non_finite bigint, n_points bigint, n_zero_filled bigint,"
    " source string, last_id bigint, bytes bigint, modified bigint, checksum decimal(20)",
}
METADATA_COLUMNS = ("last_id", "bytes", "modified", "checksum")


def ingest_files(
    spark: SparkSession,
    input_path: str,
    out_dir: str,
    separators: DataFrame | None = None,
    default_separator: str = text.DEFAULT_SEPARATOR,
) -> DataFrame:
    """Ingest new files and return the report for all files ingested so far.

    A file's ``n_dims`` is the number of fields on its first line, even if that line is invalid.
    The report counts each file's lines by ``verdict``. ``n_zero_filled`` counts the points in which
    a field was empty or a word, and so was parsed as zero.

    Args:
        separators: One row of ``file_name`` and ``sep_pattern``, a Java regular expression, for
            each file that does not use ``default_separator``.
    """
    files = text.TextFiles(spark, input_path)
    loaded = read_ingested(spark, out_dir, "report").select(
        "source", struct("*").alias("loaded")
    )
    new_or_modified = files.listing().join(loaded, "source", "left")
    new_or_modified = new_or_modified.filter(
        "NOT (bytes <=> loaded.bytes AND modified <=> loaded.modified)"
    )
    for batch in _batch_files(new_or_modified):
        _validate_files_unchanged(files, [file for file in batch if file.loaded])
        if new_files := [file for file in batch if not file.loaded]:
            patterns = _collect_declared_separators(
                separators,
                {text.file_name_from_path(file.source) for file in new_files},
            )
            file_metadata = (
                (
                    *file[:3],
                    patterns.get(
                        text.file_name_from_path(file.source), default_separator
                    ),
                )
                for file in new_files
            )
            lines = files.lines([file.source for file in new_files])
            columns = "bytes bigint, modified bigint, sep_pattern string"
            _ingest_batch(_with_file_columns(lines, columns, file_metadata), out_dir)
    return read_ingested(spark, out_dir, "report").drop(*METADATA_COLUMNS)


def read_ingested(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read the ``points``, ``quarantine`` or ``report`` table across all loads."""
    load_ids = list_partition_values(spark, out_dir, "load")
    if not load_ids:
        return create_small_dataframe(spark, [], SCHEMAS[table])
    paths = (f"{out_dir}/load={load_id}/{table}" for load_id in load_ids)
    return spark.read.schema(SCHEMAS[table]).parquet(*paths)


def _batch_files(files: DataFrame) -> Iterator[list[Row]]:
    """Yield batches of up to ``MAX_FILES_PER_LOAD`` files, ordered by path."""
    remaining = files
    while batch := first_rows(remaining, MAX_FILES_PER_LOAD, "source"):
        yield batch
        if len(batch) < MAX_FILES_PER_LOAD:
            return
        remaining = files.filter(col("source") > batch[-1].source)


def _validate_files_unchanged(files: text.TextFiles, modified_files: list[Row]) -> None:
    """Raise if a file modified since ingestion has a different size or checksum."""
    changed_paths = [
        file.source for file in modified_files if file.bytes != file.loaded["bytes"]
    ]
    if modified_files and not changed_paths:
        lines = files.lines([file.source for file in modified_files])
        checksums = dict(lines.groupBy("source").agg(_checksum()).collect())
        changed_paths = [
            f.source
            for f in modified_files
            if checksums.get(f.source) != f.loaded["checksum"]
        ]
    if changed_paths:
        raise ValueError(
            f"{changed_paths[0]} has changed since it was loaded; give it a new path"
        )


def _checksum() -> Column:
    return F.sum(F.hash("line_text").cast("decimal(10)")).alias("checksum")


def _collect_declared_separators(
    separators: DataFrame | None, names: set[str]
) -> dict[str, str]:
    if separators is None:
        return {}
    declared = separators.select("file_name", "sep_pattern").dropna().distinct()
    return dict(
        collect_bounded(declared.filter(col("file_name").isin(*names)), "separators")
    )


def _with_file_columns(
    lines: DataFrame, columns: str, file_metadata: Iterable[tuple]
) -> DataFrame:
    metadata_df = create_small_dataframe(
        lines.sparkSession, file_metadata, f"source string, {columns}"
    )
    return lines.join(broadcast(metadata_df), "source")


def _ingest_batch(lines: DataFrame, out_dir: str) -> None:
    """Ingest one load, parsing the lines once to infer field counts and write all three tables."""
    spark = lines.sparkSession
    zero_filled = array_contains("features", 0.0) & exists("fields", is_zero_filled)
    features_df = text.with_features(lines, col("sep_pattern")).withColumn(
        "zero_filled", zero_filled
    )
    with cached(features_df.drop("fields", "sep_pattern")) as parsed:
        if not (widths := _collect_first_line_widths(parsed)):
            return
        first_id = (
            read_ingested(spark, out_dir, "report").agg(F.max("last_id") + 1).first()[0]
            or 0
        )
        validated = _with_file_columns(parsed, "n_dims int", widths).withColumns(
            {
                "point_id": col("line_id") + first_id,
                "verdict": vectors.invalid_reason("features", col("n_dims")),
            }
        )
        load_id = max(list_partition_values(spark, out_dir, "load"), default=-1) + 1
        with publishing(spark, f"{out_dir}/load={load_id}") as staging_dir:
            _write_load(validated, staging_dir)


def _collect_first_line_widths(parsed: DataFrame) -> list[Row]:
    widths = (
        parsed.filter("block_start = 0")
        .groupBy("source", "file_path")
        .agg(min_by(array_size("features"), "line_id").alias("width"))
        .groupBy("source")
        .agg(min_by("width", "file_path"))
    )
    return collect_bounded(widths, "files", MAX_FILES_PER_LOAD)


def _write_load(validated: DataFrame, load_dir: str) -> None:
    is_valid = col("verdict").isNull()
    points = validated.filter(is_valid).select(
        "file_name", "point_id", "features", "source"
    )
    quarantine = validated.filter(~is_valid).select(
        "file_name", "line_text", "verdict", "source"
    )
    report = validated.groupBy(
        "source", "file_name", "n_dims", "bytes", "modified"
    ).agg(
        count("*").alias("n_lines"),
        *(
            count_if(col("verdict") == reason).alias(f"n_{reason}")
            for reason in REJECTION_REASONS
        ),
        count_if(is_valid).alias("n_points"),
        count_if(is_valid & col("zero_filled")).alias("n_zero_filled"),
        F.max("point_id").alias("last_id"),
        _checksum(),
    )
    run_concurrently(
        validated.sparkSession,
        lambda: points.write.parquet(f"{load_dir}/points"),
        lambda: quarantine.write.parquet(f"{load_dir}/quarantine"),
        lambda: report.write.parquet(f"{load_dir}/report"),
    )

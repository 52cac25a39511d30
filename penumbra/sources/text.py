"""Read points, centers and memberships from delimited text.

Every line is treated as data: headers, quotes and comments are not supported. See
:mod:`penumbra.functions.text` for the field parsing rules.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    replace,
    split,
    unix_millis,
    url_decode,
    when,
)

from penumbra.centers import to_center_matrix
from penumbra.functions import text, vectors
from penumbra.functions.expressions import with_column_no_pushdown
from penumbra.functions.text import DEFAULT_SEPARATOR
from penumbra.runtime.frames import collect_bounded, create_small_dataframe

# Sort keys that order lines by file path, then by position within the file.
LINE_ORDER_COLUMNS = ("file_path", "block_start", "line_id")
GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


class TextFiles:
    """A reader for a text file, directory or glob that lists its input files once.

    A large file may be stored as part files under ``file_name=<name>`` and is identified by that
    name. As usual in Spark, files whose names begin with ``_`` or ``.`` are ignored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        scan = spark.read.text(path)
        self._source = col("_metadata.file_path")
        if "file_name" not in scan.columns:
            scan = scan.withColumn("file_name", source_file_name())
        else:
            self._source = regexp_extract(self._source, "^.*/file_name=[^/]*", 0)
            if dict(scan.dtypes)["file_name"] != "string":
                scan = spark.read.schema("value string, file_name string").text(path)
        self._scan, self._path = scan, path

    def listing(self) -> DataFrame:
        """Return each file's full path (``source``), size (``bytes``) and mtime (``modified``).

        No files are opened, and empty files are excluded.
        """
        parts = self._scan.sparkSession.read.format("binaryFile").load(self._path)
        files = parts.filter("length > 0").groupBy(self._source.alias("source"))
        return files.agg(
            F.sum("length").alias("bytes"),
            F.max(unix_millis("modificationTime")).alias("modified"),
        )

    def lines(self, sources: Sequence[str] | None = None) -> DataFrame:
        """Read lines from all files, or only from ``sources`` if given.

        The result has ``source``, ``file_name``, ``line_text`` and the ``LINE_ORDER_COLUMNS``.
        ``line_id`` is unique, and deterministic for the same files and input splits.
        """
        scan = (
            self._scan
            if sources is None
            else self._scan.filter(self._source.isin(*sources))
        )
        return scan.select(
            self._source.alias("source"),
            "file_name",
            col("value").alias("line_text"),
            "_metadata.file_path",
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("line_id"),
        )

    def first_line(self) -> str | None:
        """Read only the first line of the first non-empty file in path order."""
        for url in sorted(self._scan.inputFiles()):
            file_df = self._scan.sparkSession.read.text(
                GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", unquote(url))
            )
            if rows := file_df.filter("_metadata.file_block_start = 0").take(1):
                return rows[0].value
        return None


def file_name_from_path(source: str) -> str:
    """Extract the URL-decoded ``file_name`` from a full path."""
    basename = unquote(posixpath.basename(source))
    return (
        unquote(basename.removeprefix("file_name="))
        if basename.startswith("file_name=")
        else basename
    )


def source_file_name() -> Column:
    """Return the URL-decoded base name of each row's source file."""
    encoded = col("_metadata.file_name")
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)


def with_fields(
    lines: DataFrame, separator: Column | str = DEFAULT_SEPARATOR
) -> DataFrame:
    """Add a ``fields`` column by splitting ``line_text``."""
    return with_column_no_pushdown(
        lines, "fields", text.split_fields("line_text", separator)
    )


def with_features(
    lines: DataFrame, separator: Column | str = DEFAULT_SEPARATOR
) -> DataFrame:
    """Split ``line_text`` into ``fields`` and parse them into a ``features`` column."""
    fast_path_df = with_fields(lines, separator).withColumn(
        "features", text.parse_numbers("fields")
    )
    features = when(vectors.is_usable("features"), col("features"))
    return with_column_no_pushdown(
        fast_path_df, "features", features.otherwise(text.parse_fields("fields"))
    )


def read_points(
    spark: SparkSession, path: str, separator: str = DEFAULT_SEPARATOR
) -> DataFrame:
    """Read each line, valid or not, with a unique ``point_id``, ``features`` and file metadata."""
    parsed_df = with_features(TextFiles(spark, path).lines(), separator)
    return parsed_df.withColumn("point_id", col("line_id")).drop("fields", "source")


def infer_field_count(
    spark: SparkSession, path: str, separator: str = DEFAULT_SEPARATOR
) -> int:
    """Return the field count of the first line in file path order, or 0 if there are no lines."""
    line = TextFiles(spark, path).first_line()
    if line is None:
        return 0
    fields = text.split_fields("line", separator)
    return (
        create_small_dataframe(spark, [(line,)], "line string")
        .select(array_size(fields))
        .first()[0]
    )


def validate_lines(parsed_df: DataFrame, dim: Column | int) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid points with ``dim`` features.

    Only rejected lines keep their ``line_text``, which makes the result cheap to cache.
    """
    validated_df = parsed_df.withColumn(
        "reason", vectors.invalid_reason("features", dim)
    )
    rejected_text = when(col("reason").isNotNull(), col("line_text"))
    return validated_df.withColumn("line_text", rejected_text).drop(
        "fields", *LINE_ORDER_COLUMNS
    )


def accepted_lines(validated_df: DataFrame) -> DataFrame:
    """Return the valid points from the output of :func:`validate_lines`."""
    return validated_df.filter("reason IS NULL").drop("line_text", "reason")


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation as ``(file_name, line_text, reason)`` rows."""
    return validated_df.filter("reason IS NOT NULL").select(
        "file_name", "line_text", "reason"
    )


def read_centers(spark: SparkSession, path: str) -> np.ndarray:
    """Load centers from comma-separated lines in cluster order. Every field must be numeric."""
    center = split("line_text", ",").try_cast("array<double>")
    lines = (
        TextFiles(spark, path)
        .lines()
        .select(*LINE_ORDER_COLUMNS, center.alias("center"))
    )
    return to_center_matrix(
        [row.center for row in sorted(collect_bounded(lines, "centers"))]
    )


def read_center_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read center files partitioned by set as ``(set_name, cluster_id, line_text)`` rows."""
    files = spark.read.schema("value string, set_name string").text(
        path, wholetext=True
    )
    lines = text.split_fields("value", "\n")
    return files.fillna("").select(
        "set_name", posexplode(lines).alias("cluster_id", "line_text")
    )


def read_memberships(spark: SparkSession, path: str) -> DataFrame:
    """Load a membership matrix, as one ``memberships`` array per line."""
    return spark.read.text(path).select(
        text.parse_memberships("value").alias("memberships")
    )


def read_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Read points partitioned by cluster as ``(cluster_id, line_text)`` rows."""
    lines = spark.read.text(path)
    cluster_id = col("cluster_id") if "cluster_id" in lines.columns else lit(None)
    return lines.select(
        cluster_id.cast("int").alias("cluster_id"), lines.value.alias("line_text")
    )

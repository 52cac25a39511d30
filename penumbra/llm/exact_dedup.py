"""Exact deduplication by progressive refinement, with built-in functions only.

Texts are grouped by length, those that share a length by a hash of their beginning, and only those
that still have company are hashed in full. No text is shuffled to find the copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from penumbra.llm.tables import (
    document_key,
    filter_documents,
    flag_members,
    salted_join_groups,
    materialize_with_row_ids,
    work_tables,
)
from penumbra.llm.texts import text_or_empty, without_white_space
from penumbra.runtime.storage import stored

PREFIX_CHARS = 64

Normaliser = Callable[[Column], Column]


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_white_space,
    *,
    hash_all: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are copies if they are equal once normalised, and a null text is a copy of an empty one.
    In each group exactly one row is kept, even among identical rows: that with the most code
    points before normalising, and then the smallest id.

    Args:
        hash_all: Whether to report the SHA-256 of every normalised text. Otherwise it is null
            for texts that were found to be unique without it.
    """
    return _group_exact_duplicates(docs, normalise, hash_all, id_col, text_col).select(
        col("key.id").alias(id_col),
        col("winner.key.id").alias("keep_id"),
        "group_size",
        (col("row") == col("winner.row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_white_space,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows that :func:`find_copies` keeps."""
    rows = _group_exact_duplicates(docs, normalise, False, id_col, text_col)
    kept = rows.filter(col("row") == col("winner.row"))
    contested = rows.filter("group_size > 1")
    return filter_documents(docs, document_key(id_col, text_col), kept, contested)


def _group_exact_duplicates(
    docs: DataFrame, normalise: Normaliser, hash_all: bool, id_col: str, text_col: str
) -> DataFrame:
    text = text_or_empty(text_col)
    contents = docs.select(
        document_key(id_col, text_col).alias("key"),
        length(text).alias("n_chars"),
        normalise(text).alias("content"),
    ).withColumns(
        {
            "length": octet_length("content"),
            "prefix": xxhash64(substring("content", 1, PREFIX_CHARS)),
        }
    )

    with work_tables(docs.sparkSession) as keep:
        sketches = keep(contents.select("length", "prefix"))
        same_length = flag_members(
            sketches, _find_duplicate_keys(sketches, "length"), "shared"
        ).filter("shared")
        flagged = flag_members(
            contents,
            keep(_find_duplicate_keys(same_length, "length", "prefix")),
            "suspect",
        )
        digest = when(col("suspect") | lit(hash_all), unhex(sha2("content", 256)))
        rows = materialize_with_row_ids(
            flagged.select("key", "n_chars", "suspect", digest.alias("digest"))
        )

    claim = struct((-col("n_chars")).alias("shortness"), "key", "row")
    suspects = rows.filter("suspect")
    groups = suspects.groupBy("digest").agg(
        F.min(claim).alias("winner"), count("*").alias("group_size")
    )
    grouped = salted_join_groups(
        suspects, stored(groups), "digest", size="group_size", spread_by="row"
    )
    alone = {"winner": claim, "group_size": lit(1).cast("long")}
    return grouped.unionByName(rows.filter("not suspect").withColumns(alone))


def _find_duplicate_keys(rows: DataFrame, *columns: str) -> DataFrame:
    """The values of some columns that more than one row has."""
    return rows.groupBy(*columns).count().filter(col("count") > 1).drop("count")

"""Intermediate table materialization, and skew-resistant joins and running totals."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from penumbra.llm.texts import text_or_empty
from penumbra.runtime.frames import session_defaults
from penumbra.runtime.storage import scratch, stored

# Writes a DataFrame to shared storage and reads it back.
Materializer = Callable[[DataFrame], DataFrame]

MAX_SALTED_KEYS = 2**14
ROWS_PER_SALT = 64
BITMAP_WORDS = 2**21
# Upstream shuffle files are no longer needed once a table is materialized.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that truncates a DataFrame's lineage by writing it to shared storage.

    The tables survive executor loss and are deleted when the context exits.
    """
    table_ids = itertools.count()
    with scratch(spark) as scratch_dir, session_defaults(spark, SHUFFLE_CLEANUP_CONF):

        def materialize(frame: DataFrame) -> DataFrame:
            path = f"{scratch_dir}/{next(table_ids)}"
            frame.write.parquet(path, compression="zstd")
            return spark.read.schema(frame.schema).parquet(path)

        yield materialize


def materialize_with_row_ids(
    frame: DataFrame, materialize: Materializer = stored
) -> DataFrame:
    """Materialize a DataFrame with a ``row`` id column that is unique even for identical rows."""
    return materialize(frame.withColumn("row", monotonically_increasing_id()))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a document key that handles null and duplicate ids. Keys sort by id, nulls last."""
    return struct(
        col(id_col).isNull().alias("no_id"),
        col(id_col).alias("id"),
        xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )


def select_documents_by_key(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one row of ``docs`` for each row of ``selected_keys`` with a matching ``key`` column.

    Documents that share a key are deduplicated deterministically before the shuffle.
    """
    rows = docs.select(key.alias("key"), struct("*").alias("row"))
    distinct = rows.groupBy("key").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    key_counts = selected_keys.groupBy("key").count()
    copy_index = explode(sequence(lit(1), "count"))
    return distinct.join(key_counts, "key").select("row", copy_index).select("row.*")


def filter_documents(
    docs: DataFrame, key: Column, kept: DataFrame, affected_keys: DataFrame
) -> DataFrame:
    """Select the documents in ``kept``, given that only ``affected_keys`` can have rows dropped.

    Equivalent to :func:`select_documents_by_key`, but nearly all other rows avoid the shuffle.
    """
    rows = docs.select(key.alias("key"), struct("*").alias("row"))
    flagged = flag_members(rows, affected_keys.select("key"), "contested")
    selected = select_documents_by_key(
        flagged.filter("contested").select("row.*"), key, kept
    )
    return flagged.filter("not contested").select("row.*").union(selected)


def salted_join_groups(
    rows: DataFrame, groups: DataFrame, key: str, *, size: str, spread_by: str
) -> DataFrame:
    """Join rows to their groups, salting the keys of large groups to mitigate skew.

    Args:
        groups: One row per ``key``, with its row count in the ``size`` column. Only the
            ``MAX_SALTED_KEYS`` most frequent keys are broadcast; any other key accounts for a
            negligible share of the rows.
        spread_by: Column of ``rows`` hashed to derive the salt. It should vary within a group.
    """
    max_salts = 4 * shuffle_partitions(rows.sparkSession)
    hot_keys = broadcast(
        groups.filter(col(size) > ROWS_PER_SALT)
        .orderBy(desc(size), key)
        .limit(MAX_SALTED_KEYS)
        .select(
            key, least(ceil(col(size) / ROWS_PER_SALT), lit(max_salts)).alias("_salts")
        )
    )

    def add_salt(frame: DataFrame, salt: Column) -> DataFrame:
        return (
            frame.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_salts")
        )

    n_salts = coalesce("_salts", lit(1))
    salted_rows = add_salt(rows, pmod(xxhash64(spread_by), n_salts))
    replicated_groups = add_salt(groups, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_groups, [key, "_salt"]).drop("_salt")


def flag_members(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Flag rows that match a row of ``keys``, with some false positives but no false negatives.

    The keys are hashed into a broadcast bitmap of at most ``BITMAP_WORDS`` words, so ``rows`` is
    never shuffled. The false positive rate rises as more keys fill the bitmap.
    """
    bit_index = pmod(xxhash64(*keys.columns), lit(64 * BITMAP_WORDS))
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    is_set = coalesce(col("_bits").bitwiseAND(bit_mask) != 0, lit(False))
    return probed.withColumn(flag_col, is_set).drop("_word", "_bits")


def with_offsets(
    rows: DataFrame,
    name: str,
    amount: Column,
    *,
    group: str,
    chunk: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` per group, ordered by ``chunk`` then ``order``.

    Rows are summed within each chunk, and only the chunk totals are summed across the group, so
    no single task has to process every row of a group.
    """

    def sum_preceding(value: Column, window: Window) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(preceding), lit(0))

    rows = rows.withColumn("_chunk", chunk)
    totals = rows.groupBy(group, "_chunk").agg(F.sum(amount).alias("_total"))
    base = sum_preceding(col("_total"), Window.partitionBy(group).orderBy("_chunk"))
    local_offset = sum_preceding(
        amount, Window.partitionBy(group, "_chunk").orderBy(*order)
    )
    joined = rows.join(
        totals.select(group, "_chunk", base.alias("_base")), [group, "_chunk"]
    )
    return joined.withColumn(name, col("_base") + local_offset).drop("_chunk", "_base")

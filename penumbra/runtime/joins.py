"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)

from penumbra.runtime.frames import create_small_dataframe

MAX_BROADCAST_BYTES = 64 * 2**20
HOT_KEY_FRACTION = 0.001
MAX_SALTS = 1024


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``rows`` to a lookup table with unique keys, broadcasting it if it is small enough.

    Larger tables fall back to :func:`salted_join`, which documents the other arguments.
    """
    lookup_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if lookup_bytes <= max_broadcast_bytes:
        return rows.join(broadcast(lookup), key, how)
    return salted_join(
        rows, lookup, key, find_hot_keys(rows, key), spread_by=spread_by, how=how
    )


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return every key that occurs in more than ``HOT_KEY_FRACTION`` of the rows.

    The result may include false positives and has at most ``1 / HOT_KEY_FRACTION`` keys.
    """
    return rows.select(key).dropna().stat.freqItems([key], HOT_KEY_FRACTION).first()[0]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: Sequence,
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size, salting ``hot_keys`` to reduce skew.

    Only lookup rows for hot keys are replicated. Rows with a null join key are also salted.

    Args:
        hot_keys: Usually from :func:`find_hot_keys`. They affect partitioning, not the result.
        spread_by: A column of ``rows`` that varies within a key. The salt is its hash, so a
            retried task sends every row to the same partition as before.
        how: ``"inner"``, ``"left"`` or ``"left_anti"``.
    """
    spark = rows.sparkSession
    n_salts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS)
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, _hot boolean"
    hot_keys_df = broadcast(
        create_small_dataframe(
            spark, ((value, True) for value in set(hot_keys)), schema
        )
    )

    needs_salt = col("_hot") | col(key).isNull()
    salt = when(needs_salt, pmod(F.hash(spread_by), lit(n_salts))).otherwise(0)
    salt_values = sequence(lit(0), when(col("_hot"), n_salts - 1).otherwise(0))
    salted_rows = (
        rows.join(hot_keys_df, key, "left").withColumn("_salt", salt).drop("_hot")
    )
    salted_lookup = (
        lookup.join(hot_keys_df, key, "left")
        .withColumn("_salt", explode(salt_values))
        .drop("_hot")
    )
    return salted_rows.join(salted_lookup, [key, "_salt"], how).drop("_salt")

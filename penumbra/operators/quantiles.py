"""Exact quantiles of a few very large groups, without sorting them."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    log2,
    rint,
    signum,
)

from penumbra.runtime.frames import cached, collect_bounded, create_small_dataframe

BINS_PER_OCTAVE = 256
BINS_PER_BRACKET = 2**16
# Below the binary exponent of every positive double.
MIN_EXPONENT = -1075


def exact_quantile(
    df: DataFrame, group_col: str, value_col: str, share: float
) -> dict[int, float]:
    """Return each group's smallest value with at least ``share`` of its values at or below it.

    The first scan builds a log-scale histogram that brackets the quantile. The second caches the
    values in the bracket, which is narrowed with equal-width bins until it has one distinct value.
    Only bin counts are shuffled, so large groups and frequent values do not cause skew.

    Args:
        group_col: A low-cardinality integer column, such as a cluster id.
        value_col: A double column without nulls or NaN.
        share: From 0 to 1. It is read as a decimal, so that 0.99 of 100 values is exactly 99.
    """
    return resolve_quantiles(
        df, group_col, value_col, quantile_brackets(df, group_col, value_col, share)
    )


def quantile_brackets(
    df: DataFrame, group_col: str, value_col: str, share: float
) -> list[Row]:
    """Return ``low`` and ``high`` bounds on each ``key``'s quantile, and its rank within them."""
    if not 0 <= share <= 1:
        raise ValueError(f"share must be from 0 to 1, not {share}")
    return _find_bins_at_rank(
        _group_by_log_bins(_select_key_value(df, group_col, value_col)),
        _quantile_rank(share),
    )


def resolve_quantiles(
    df: DataFrame, group_col: str, value_col: str, brackets: list[Row]
) -> dict[int, float]:
    """Compute exact quantiles in one scan of ``df``, which must contain all bracketed values."""
    quantiles = {row.key: row.low for row in brackets}
    brackets = _unresolved_brackets(brackets)
    with cached(
        _filter_to_brackets(
            _select_key_value(df, group_col, value_col), brackets
        ).select("key", "value")
    ) as values_df:
        while brackets:
            refined = _find_bins_at_rank(
                _group_by_linear_bins(values_df, brackets), col("rank")
            )
            quantiles |= {row.key: row.low for row in refined}
            brackets = _unresolved_brackets(refined)
    return quantiles


def _select_key_value(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    return df.select(col(group_col).alias("key"), col(value_col).alias("value"))


def _unresolved_brackets(brackets: list[Row]) -> list[Row]:
    return [row for row in brackets if row.low < row.high]


def _filter_to_brackets(df: DataFrame, brackets: list[Row]) -> DataFrame:
    schema = "key bigint, start double, end double, rank bigint"
    bounds_df = broadcast(create_small_dataframe(df.sparkSession, brackets, schema))
    return df.join(bounds_df, "key").filter("value BETWEEN start AND end")


def _quantile_rank(share: float) -> Column:
    """Return the 1-based rank of the ``share`` quantile among a group's ``total`` values."""
    numer, denom = Fraction(str(share)).as_integer_ratio()
    return expr(
        f"greatest((CAST(total AS decimal(20)) * {numer} + {denom - 1}) div {denom}, 1)"
    )


def _group_by_log_bins(df: DataFrame) -> GroupedData:
    """Group by key and a log-scale bin that is monotonic in the value for any sign or magnitude."""
    log_bin = rint((log2(F.abs("value")) - MIN_EXPONENT) * BINS_PER_OCTAVE)
    return df.groupBy(
        "key", coalesce(signum("value") * log_bin, lit(0.0)).alias("cell")
    )


def _group_by_linear_bins(df: DataFrame, brackets: list[Row]) -> GroupedData:
    """Group the values within each key's bracket into equal-width bins."""
    linear_bin = expr(f"rint((value - start) / (end - start) * {BINS_PER_BRACKET})")
    return _filter_to_brackets(df, brackets).groupBy(
        "key", "rank", linear_bin.alias("cell")
    )


def _find_bins_at_rank(bins: GroupedData, rank: Column) -> list[Row]:
    """For each key, return the bounds of the bin containing ``rank`` and the rank within it."""
    key_window = Window.partitionBy("key")
    bounds = F.min("value").alias("low"), F.max("value").alias("high")
    histogram_df = (
        bins.agg(count("*").alias("size"), *bounds)
        .withColumn("total", F.sum("size").over(key_window))
        .withColumn(
            "before", F.sum("size").over(key_window.orderBy("cell")) - col("size")
        )
    )
    rank_in_bin = rank - col("before")
    matched_df = histogram_df.filter(rank_in_bin.between(1, col("size"))).select(
        "key", "low", "high", rank_in_bin
    )
    return collect_bounded(matched_df, "groups")

"""Streaming jobs that monitor a feed of points against fixed cluster centers.

Redelivered points are deduplicated. Results do not depend on arrival order or batch boundaries:
late-arriving points update the affected rows instead of being dropped.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from penumbra.centers import Centers
from penumbra.functions import vectors
from penumbra.operators.profiles import membership_mix
from penumbra.operators.scoring import assign_clusters
from penumbra.operators.updates import candidate_centers, weighted_sums
from penumbra.operators.validation import invalid_points, valid_points
from penumbra.runtime.storage import read_or_empty
from penumbra.settings import Settings
from penumbra.streaming.context import StreamContext, TableSpec

ASSIGNMENTS_SCHEMA = (
    "point_id bigint, source_id bigint, cluster_id int, membership double"
)
HOURLY_SIZES = TableSpec(
    "hourly_sizes",
    "obs_date date, obs_hour int, cluster_id int, n_points bigint, fuzzy_size double",
    keys=("obs_date", "obs_hour", "cluster_id"),
)
DAILY_DRIFT = TableSpec(
    "daily_drift",
    "obs_date date, cluster_id int, total_weight double, shift double, drifted boolean,"
    " weighted_sum array<double>",
    keys=("obs_date", "cluster_id"),
)
SOURCE_STATES = TableSpec(
    "source_states",
    "source_id bigint, n_points bigint, last_point_id bigint, cluster_id int, membership double,"
    " n_in_cluster bigint, last_observed_at timestamp_ntz, per_cluster array<bigint>",
    keys=("source_id",),
)


def score_feed(
    context: StreamContext,
    feed: DataFrame,
    centers: Centers,
    settings: Settings = Settings(),
) -> list[StreamingQuery]:
    """Append scored valid points to ``assignments`` and invalid points to ``quarantine``."""
    centers = context.pin(centers, settings)

    def write_assignments(points: DataFrame, batch_id: int) -> None:
        assignments = assign_clusters(points, centers, settings)
        columns = ["point_id", "source_id", "cluster_id", "membership"]
        context.append("assignments", assignments.select(columns), batch_id)

    def write_quarantine(points: DataFrame, batch_id: int) -> None:
        context.append("quarantine", invalid_points(points, centers.shape[1]), batch_id)

    return [context.each_new_batch(feed, write_assignments, write_quarantine)]


def read_assignments(context: StreamContext) -> DataFrame:
    """Read the cluster assignments written by :func:`score_feed` so far."""
    assignments = read_or_empty(
        context.spark, context.path("assignments"), ASSIGNMENTS_SCHEMA
    )
    return assignments.drop("batch")


def track_hourly_sizes(
    context: StreamContext,
    feed: DataFrame,
    centers: Centers,
    settings: Settings,
    max_delay: timedelta,
) -> list[StreamingQuery]:
    """Maintain each cluster's hard and fuzzy size per ``observed_at`` hour.

    Valid points with no event time, or that arrived more than ``max_delay`` after it, are written
    to ``set_aside`` instead. Lateness is computed from each point's own timestamps rather than a
    watermark, so the result does not depend on read order.
    """
    centers = context.pin(centers, settings)
    is_late = col("arrived_at") - col("observed_at") > lit(max_delay)
    exclusion_reason = when(col("observed_at").isNull(), "undated").when(
        is_late, "late"
    )

    def upsert_sizes(points: DataFrame, batch_id: int) -> None:
        on_time_points = points.filter("reason IS NULL").selectExpr(
            "features", "date(observed_at) AS obs_date", "hour(observed_at) AS obs_hour"
        )
        sizes = membership_mix(
            on_time_points, centers, ["obs_date", "obs_hour"], settings
        )
        totals = context.with_stored(HOURLY_SIZES, sizes).select(
            *HOURLY_SIZES.keys, _running_total("n_points"), _running_total("fuzzy_size")
        )
        context.table(HOURLY_SIZES).upsert(totals, batch_id)

    def write_excluded(points: DataFrame, batch_id: int) -> None:
        context.append("set_aside", points.filter("reason IS NOT NULL"), batch_id)

    flagged_df = valid_points(feed, centers.shape[1]).withColumn(
        "reason", exclusion_reason
    )
    return [context.each_new_batch(flagged_df, upsert_sizes, write_excluded)]


def read_hourly_sizes(context: StreamContext) -> DataFrame:
    """Read the output of :func:`track_hourly_sizes`. Fuzzy size is the sum of memberships."""
    return context.table(HOURLY_SIZES).read()


def track_drift(
    context: StreamContext,
    feed: DataFrame,
    centers: Centers,
    settings: Settings,
    max_shift: float,
) -> list[StreamingQuery]:
    """Track each center's distance to the weighted mean of the points per ``observed_at`` date."""
    centers = context.pin(centers, settings)

    def upsert_drift(points: DataFrame, batch_id: int) -> None:
        sums = weighted_sums(points, centers, settings, by=["obs_date"])
        totals = context.with_stored(DAILY_DRIFT, sums).select(
            *DAILY_DRIFT.keys,
            "center",
            _running_total("total_weight"),
            _running_total("weighted_sum", vectors.add),
        )
        drift_df = (
            candidate_centers(totals)
            .withColumn("shift", vectors.distance("center", "candidate"))
            .withColumn("drifted", col("shift") > max_shift)
        )
        context.table(DAILY_DRIFT).upsert(drift_df, batch_id)

    valid_df = valid_points(
        feed.filter("observed_at IS NOT NULL"), centers.shape[1]
    ).selectExpr("point_id", "arrived_at", "features", "date(observed_at) AS obs_date")
    return [context.each_new_batch(valid_df, upsert_drift)]


def read_drift(context: StreamContext) -> DataFrame:
    """Read the output of :func:`track_drift`. ``drifted`` marks shifts above ``max_shift``."""
    return context.table(DAILY_DRIFT).read().drop("weighted_sum")


def track_sources(
    context: StreamContext,
    feed: DataFrame,
    centers: Centers,
    settings: Settings = Settings(),
) -> list[StreamingQuery]:
    """Track the cluster of each source's latest reading, breaking ties by highest ``point_id``.

    Source state is a mergeable aggregate, so skewed keys are pre-aggregated before the shuffle.
    """
    centers = context.pin(centers, settings)
    reading = struct("observed_at", "point_id", "cluster_id", "membership")
    stored_reading = struct(
        col("stored.last_observed_at").alias("observed_at"),
        col("stored.last_point_id").alias("point_id"),
        "stored.cluster_id",
        "stored.membership",
    )
    counts_sql = ", ".join(
        f"count_if(cluster_id = {cluster_id})" for cluster_id in range(len(centers))
    )

    def upsert_states(points: DataFrame, batch_id: int) -> None:
        updates = (
            assign_clusters(points, centers, settings)
            .groupBy("source_id")
            .agg(
                count("*").alias("n_points"),
                F.max(reading).alias("latest"),
                expr(f"array({counts_sql})").alias("per_cluster"),
            )
        )
        merged_df = context.with_stored(SOURCE_STATES, updates).select(
            "source_id",
            _running_total("n_points"),
            _running_total("per_cluster", vectors.add),
            greatest("latest", stored_reading).alias("latest"),
        )
        states = merged_df.selectExpr(
            "*",
            "latest.point_id AS last_point_id",
            "latest.observed_at AS last_observed_at",
            "latest.cluster_id",
            "latest.membership",
            "per_cluster[latest.cluster_id] AS n_in_cluster",
        )
        context.table(SOURCE_STATES).upsert(states, batch_id)

    valid_df = valid_points(
        feed.dropna(subset=["source_id", "observed_at"]), centers.shape[1]
    )
    return [context.each_new_batch(valid_df, upsert_states)]


def read_source_states(context: StreamContext) -> DataFrame:
    """Read the output of :func:`track_sources`, with total and latest-cluster point counts."""
    return context.table(SOURCE_STATES).read().drop("last_observed_at", "per_cluster")


def _running_total(
    column: str, add: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Add the current batch's sum to the stored total, if one exists."""
    return coalesce(add(col(column), col("stored")[column]), column).alias(column)

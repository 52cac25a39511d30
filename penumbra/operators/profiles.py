"""Summary statistics for features, clusters, and the distribution of groups across clusters.

Every broadcast table has at most one row per cluster and feature, so it is bounded by model size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    stddev_pop,
    when,
)

from penumbra.centers import Centers, to_center_matrix, center_table
from penumbra.functions import kernels
from penumbra.functions.expressions import is_finite
from penumbra.operators.blocks import Statistic, scan_blocks
from penumbra.operators.quantiles import exact_quantile
from penumbra.operators.scoring import assign_clusters, score
from penumbra.runtime.frames import create_small_dataframe
from penumbra.settings import Settings

MEMBERSHIP_CELLS = 4096


def feature_profile(points: DataFrame, dim: int) -> DataFrame:
    """Profile each feature of length-``dim`` vectors: counts by kind and finite-value statistics.

    The median is exact, and is the lower middle value when the count is even.
    """
    values_df = points.filter(array_size("features") == dim).select(
        posexplode("features").alias("dim", "raw")
    )
    values_df = values_df.withColumn("value", when(is_finite("raw"), col("raw")))
    medians = exact_quantile(values_df.dropna(subset="value"), "dim", "value", 0.5)
    predicates = {
        "n_null": "raw IS NULL",
        "n_non_finite": "raw IS NOT NULL AND value IS NULL",
        "n_finite": "value IS NOT NULL",
        "n_zero": "value = 0",
    }
    profile_df = values_df.groupBy("dim").agg(
        *(
            count_if(expr(predicate)).alias(name)
            for name, predicate in predicates.items()
        ),
        *_value_aggregates("min", "max", "mean", "std"),
    )
    rows = ((position, medians.get(position)) for position in range(dim))
    medians_df = create_small_dataframe(
        points.sparkSession, rows, "dim int, median_value double"
    )
    joined_df = medians_df.join(broadcast(profile_df), "dim", "left")
    return joined_df.fillna(0, list(predicates)).select(
        *profile_df.columns, "median_value"
    )


def cluster_profiles(points: DataFrame, centers: Centers) -> DataFrame:
    """Return ``n_points`` and statistics (null if empty) for each ``cluster_id`` and ``dim``."""
    centers = to_center_matrix(centers)
    profile_df = (
        score(points, centers)
        .select("cluster_id", posexplode("features").alias("dim", "value"))
        .groupBy("cluster_id", "dim")
        .agg(
            count("*").alias("n_points"),
            *_value_aggregates("mean", "std", "min", "max"),
        )
    )
    keys_df = center_table(points.sparkSession, centers).select(
        "cluster_id", explode(sequence(lit(0), array_size("center") - 1)).alias("dim")
    )
    return keys_df.join(broadcast(profile_df), ["cluster_id", "dim"], "left").fillna(
        0, "n_points"
    )


def fuzzy_covariances(
    points: DataFrame, centers: Centers, settings: Settings = Settings()
) -> DataFrame:
    """Compute each cluster's u^m-weighted ``covariance`` about its center, for ``dim_a <= dim_b``.

    The covariance is null for a cluster with zero total weight.
    """
    centers = to_center_matrix(centers)
    k, dim = centers.shape
    scatter = Statistic(partial(_scatter_sums, settings=settings), centers)
    totals_df = scan_blocks(points, dim).total_table([scatter])
    return (
        points.sparkSession.range(k * dim, numPartitions=1)
        .selectExpr(
            "id AS row", f"int(id div {dim}) AS cluster_id", f"int(id % {dim}) AS dim_a"
        )
        .join(broadcast(totals_df), "row", "left")
        .withColumn("dim_b", expr(f"explode(sequence(dim_a, {dim - 1}))"))
        .selectExpr(
            "cluster_id",
            "dim_a",
            "dim_b",
            f"try_divide(sums[dim_b], sums[{dim}]) AS covariance",
        )
    )


def cluster_exemplars(
    points: DataFrame, centers: Centers, top_n: int, settings: Settings = Settings()
) -> DataFrame:
    """Return each cluster's ``top_n`` distinct vectors by ``membership``, with 1-based ``place``.

    A vector is identified by the lowest ``point_id`` among its ``n_copies``. The first scan finds
    the non-empty membership bins. The top ``top_n`` bins contain at least that many distinct
    vectors, so only their points need to be shuffled for deduplication.
    """
    membership_bin = floor(col("membership") * MEMBERSHIP_CELLS)
    labeled_df = assign_clusters(
        points.select("point_id", "features"), centers, settings
    )
    binned_df = labeled_df.withColumn("level", membership_bin)
    cluster_window = Window.partitionBy("cluster_id")
    cutoffs_df = (
        binned_df.select("cluster_id", "level")
        .distinct()
        .withColumn("place", row_number().over(cluster_window.orderBy(desc("level"))))
        .filter(col("place") <= top_n)
        .groupBy("cluster_id")
        .agg(F.min("level").alias("lowest_level"))
    )
    rank = row_number().over(cluster_window.orderBy(desc("membership"), "point_id"))
    return (
        binned_df.join(broadcast(cutoffs_df), "cluster_id")
        .filter("level >= lowest_level")
        .groupBy("cluster_id", "membership", "features")
        .agg(F.min("point_id").alias("point_id"), count("*").alias("n_copies"))
        .select("cluster_id", rank.alias("place"), "point_id", "membership", "n_copies")
        .filter(col("place") <= top_n)
    )


def membership_mix(
    points: DataFrame,
    centers: Centers,
    group_cols: list[str],
    settings: Settings = Settings(),
) -> DataFrame:
    """Aggregate hard assignments and fuzzy memberships by ``group_cols`` and cluster.

    ``n_points`` counts the group's points assigned to the cluster. ``fuzzy_size`` and
    ``mean_membership`` cover all the group's points. Also supports streaming DataFrames.
    """
    return (
        score(points, centers, settings)
        .select(
            *group_cols,
            col("cluster_id").alias("label"),
            posexplode_outer("memberships").alias("cluster_id", "share"),
        )
        .groupBy(*group_cols, "cluster_id")
        .agg(
            count_if(col("label") == col("cluster_id")).alias("n_points"),
            F.sum("share").alias("fuzzy_size"),
            avg("share").alias("mean_membership"),
        )
    )


def _value_aggregates(*names: str) -> list[Column]:
    agg_functions = {"min": F.min, "max": F.max, "mean": avg, "std": stddev_pop}
    return [agg_functions[name]("value").alias(f"{name}_value") for name in names]


def _scatter_sums(
    centers: np.ndarray, points: np.ndarray, settings: Settings
) -> np.ndarray:
    """Stack the clusters' weighted scatter matrices, with the total weight as the last column."""
    weights = kernels.compute_fit_weights(
        kernels.fast_distances(centers, points), settings
    )
    matrices = []
    for center, cluster_weights in zip(centers, weights):
        offsets = points - center[:, None]
        scatter = (offsets * cluster_weights) @ offsets.T
        matrices.append(
            np.column_stack([scatter, np.full(len(center), cluster_weights.sum())])
        )
    return np.vstack(matrices)

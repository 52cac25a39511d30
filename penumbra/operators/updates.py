"""One fuzzy c-means iteration as a chain of lazy DataFrame transformations.

``weighted_sums`` -> ``candidate_centers`` -> ``update_centers`` -> ``has_converged``. Each step
preserves its input columns, so the chain can also process many models or time slices at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    transform,
    when,
)

from penumbra.centers import MAX_COORDINATES, Centers, to_center_matrix, center_table
from penumbra.functions import vectors
from penumbra.functions.expressions import double_array
from penumbra.model import Model
from penumbra.operators.blocks import scan_blocks
from penumbra.operators.scoring import memberships
from penumbra.operators.training import iteration_statistic
from penumbra.runtime.frames import create_small_dataframe
from penumbra.settings import Settings


def weighted_sums(
    points: DataFrame,
    centers: Centers,
    settings: Settings = Settings(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each cluster's ``center``, ``weighted_sum`` and ``total_weight``, using weights u^m.

    Every point contributes to every cluster. The sums are additive across disjoint subsets of the
    input, so this also works as a streaming aggregation. It uses one aggregate per feature;
    with hundreds of features, :func:`weighted_sums_by_model` is much faster.

    Args:
        by: Additional columns to group by.
    """
    centers = to_center_matrix(centers)
    scored = memberships(points.select(*by, "features"), centers, settings)
    if not (by or points.isStreaming):
        # Add a zero-weight row per cluster so every cluster appears even if the input is empty.
        clusters = center_table(points.sparkSession, centers).coalesce(1)
        scored = scored.union(clusters.selectExpr("center", "cluster_id", "0D"))
    sum_exprs = ", ".join(
        f"sum(weight * features[{i}])" for i in range(centers.shape[1])
    )
    return (
        scored.withColumn("weight", F.pow("membership", lit(settings.fuzziness)))
        .groupBy(*by, "cluster_id")
        .agg(
            expr(f"array({sum_exprs})").alias("weighted_sum"),
            F.sum("weight").alias("total_weight"),
        )
        .withColumn("center", double_array(centers)[col("cluster_id")])
    )


def weighted_sums_by_model(
    points: DataFrame, dim: int, models: Mapping[str, Model], name_column: str = "model"
) -> DataFrame:
    """Compute :func:`weighted_sums` for many models in one scan, adding name and ``epsilon``."""
    if sum(model.centers.size for model in models.values()) > MAX_COORDINATES:
        raise ValueError(
            f"the models must have at most {MAX_COORDINATES} coordinates in all"
        )
    blocks = scan_blocks(points, dim)
    totals = blocks.total_table(
        [iteration_statistic(blocks, model) for model in models.values()]
    )
    clusters = create_small_dataframe(
        points.sparkSession,
        (
            (model_index, cluster_id, name, float(model.settings.epsilon), center)
            for model_index, (name, model) in enumerate(models.items())
            for cluster_id, center in enumerate(model.centers)
        ),
        f"statistic int, row int, {name_column} string, epsilon double, center array<double>",
    )
    sums = coalesce("sums", array_repeat(lit(0.0), dim + 1))
    return clusters.join(broadcast(totals), ["statistic", "row"], "left").select(
        name_column,
        "epsilon",
        col("row").alias("cluster_id"),
        F.slice(sums, 1, dim).alias("weighted_sum"),
        sums[dim].alias("total_weight"),
        "center",
    )


def candidate_centers(sums: DataFrame) -> DataFrame:
    """Add each cluster's ``candidate``: its weighted mean, or its center if the weight is zero."""
    mean = transform("weighted_sum", lambda total: total / col("total_weight"))
    candidate = when(col("total_weight") > 0, mean).otherwise(col("center"))
    return sums.withColumn("candidate", candidate)


def update_centers(
    candidates: DataFrame, epsilon: Column | float = Settings.epsilon
) -> DataFrame:
    """Add each center's ``shift`` to its candidate, a ``moved`` flag, and its ``new_center``.

    A center is updated only if its shift is strictly greater than ``epsilon`` squared.
    """
    return (
        candidates.withColumn("shift", vectors.distance("center", "candidate"))
        .withColumn("moved", col("shift") > epsilon * epsilon)
        .withColumn("new_center", expr("if(moved, candidate, center)"))
    )


def has_converged(updates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate updates into ``n_moved``, ``max_shift`` and ``converged`` per ``by`` group."""
    return (
        updates.groupBy(*by)
        .agg(
            count_if("moved").cast("int").alias("n_moved"),
            F.max("shift").alias("max_shift"),
        )
        .withColumn("converged", col("n_moved") == 0)
    )

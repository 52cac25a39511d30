"""The steps of a single fuzzy c-means iteration over the points table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from penumbra.model import Model
from penumbra.operators import updates
from penumbra.operators.requests import validate_requests
from penumbra.plans.common import coordinates, read_points_and_centers
from penumbra.sources.tables import READING_DIM, read_center_sets, read_table


def weighted_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mergeable sufficient statistics for one iteration from the initial centers."""
    sums = updates.weighted_sums(*read_points_and_centers(spark, data_dir, "start"))
    return coordinates(sums.drop("center"), "weighted_sum", "weighted_sum")


def candidate_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next candidate centers for every stored center set in a single scan."""
    center_sets = read_center_sets(spark, data_dir, dim=READING_DIM)
    models = {name: Model(centers) for name, centers in center_sets.items()}
    points = read_table(spark, data_dir, "points")
    sums = updates.weighted_sums_by_model(points, READING_DIM, models, "set_name")
    candidates = updates.candidate_centers(sums)
    return coordinates(
        candidates.select("set_name", "cluster_id", "candidate"), "candidate"
    )


def update_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one update of the ``live`` centers, with shifts, moved flags and new coordinates."""
    sums = updates.weighted_sums(*read_points_and_centers(spark, data_dir, "live"))
    updated_df = updates.update_centers(updates.candidate_centers(sums))
    return coordinates(updated_df, name="old_coord").selectExpr(
        "cluster_id",
        "dim",
        "old_coord",
        "candidate[dim] AS candidate_coord",
        "shift",
        "moved",
        "new_center[dim] AS new_coord",
    )


def has_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the centers of each valid requested run have already converged."""
    runs = read_table(spark, data_dir, "run_settings").drop("max_iter")
    models = validate_requests(
        runs, read_center_sets(spark, data_dir), READING_DIM
    ).accepted
    points = read_table(spark, data_dir, "points")
    sums = updates.weighted_sums_by_model(points, READING_DIM, models, "run_name")
    updated_df = updates.update_centers(updates.candidate_centers(sums), sums.epsilon)
    return updates.has_converged(updated_df, by=["run_name"])

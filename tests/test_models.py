"""Test decision rules, PCA projection, regression and retraining against NumPy references."""

import os
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import lit, raise_error

from penumbra import NoPointsError, Settings
from penumbra.jobs import refresh
from penumbra.operators.regression import MembershipRegressor
from penumbra.operators.rules import explain_clusters
from penumbra.plans import models
from tests import brute_force
from tests.brute_force import (
    center_sets,
    is_valid,
    feature_matrix,
    read_table_rows,
    valid_rows,
)
from tests.comparing import assert_same_rows
from tests.samples import INVALID_2D_VECTORS, TWO_BLOBS, create_points_df


@pytest.fixture(params=["small_dir", "odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_valid_feed_rows(data_dir) -> list[dict]:
    rows_by_id = {
        row["point_id"]: row for row in read_table_rows(data_dir, "point_feed")
    }
    return [row for _, row in sorted(rows_by_id.items()) if is_valid(row["features"])]


def count_correct_tree_predictions(points, labels, depth) -> int:
    """Count the points correctly classified by a Gini decision tree with exhaustive split search."""
    splits = []
    for values in points.T if depth else []:
        order = np.argsort(values)
        cumulative_counts = np.cumsum(np.eye(labels.max() + 1)[labels[order]], axis=0)
        split_indices = np.flatnonzero(np.diff(values[order]) > 0)
        child_counts = (
            cumulative_counts[split_indices],
            cumulative_counts[-1] - cumulative_counts[split_indices],
        )
        purity = sum(
            (counts**2).sum(axis=1) / counts.sum(axis=1) for counts in child_counts
        )
        if len(split_indices):
            splits.append(
                (purity.max(), values <= values[order][split_indices[purity.argmax()]])
            )
    if not splits:
        return np.bincount(labels).max()
    _, left_mask = max(splits, key=lambda split: split[0])
    return sum(
        count_correct_tree_predictions(points[mask], labels[mask], depth - 1)
        for mask in (left_mask, ~left_mask)
    )


def test_rules_partition_feature_space_with_accuracy_close_to_exact_tree(
    spark, data_dir
):
    points = feature_matrix(valid_rows(data_dir))
    labels = brute_force.labels(points, center_sets(data_dir)["live"])
    rows = sorted(models.explain_clusters(spark, data_dir).collect())
    bounds = np.array([row[2:4] for row in rows], float).reshape(-1, 1, 6, 2)
    assert len(bounds) <= 16

    def match_rules(vectors):
        return (~(vectors <= bounds[..., 0]) & ~(vectors > bounds[..., 1])).all(axis=2)

    synthetic_points = np.random.default_rng(0).permuted(points, axis=0) * 1.1
    assert (match_rules(synthetic_points).sum(axis=0) == 1).all()
    for rule, mask in zip(rows[::6], match_rules(points)):
        counts = np.bincount(labels[mask])
        assert rule[4:] == (counts.sum(), counts.argmax(), counts.max())
    n_correct = sum(rule.n_agree for rule in rows[::6])
    assert n_correct >= count_correct_tree_predictions(points, labels, 4) - 0.005 * len(
        points
    )


def test_explain_clusters_returns_minimal_rule_set(spark):
    centers = [[0, 0], [10, 10]]
    rules = explain_clusters(
        create_points_df(spark, TWO_BLOBS + INVALID_2D_VECTORS), centers
    ).collect()
    assert rules[::2] == [(0, 0, None, 2, 3, 0, 3), (1, 0, 2, None, 3, 1, 3)]
    duplicates_df = create_points_df(spark, [[1, 1]] * 3)
    assert explain_clusters(duplicates_df, centers).first() == (
        0,
        0,
        None,
        None,
        3,
        0,
        3,
    )
    assert explain_clusters(
        create_points_df(spark, INVALID_2D_VECTORS), centers
    ).isEmpty()


def test_map_clusters_projects_onto_first_two_principal_components(
    spark, data_dir, out_dir
):
    rows = [
        row
        for row in read_table_rows(data_dir, "wide_points")
        if is_valid(row["features"], 128)
    ]
    rows.sort(key=lambda row: row["point_id"])
    points = feature_matrix(rows)
    centers = center_sets(data_dir)["wide"]
    mean = points.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(points - mean, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])
    memberships = brute_force.memberships(points, centers, m=1.2)

    actual = sorted(models.map_clusters(spark, data_dir, out_dir).collect())
    assert [row.point_id for row in actual] == [row["point_id"] for row in rows]
    expected = [
        (points - mean) @ axes.T,
        memberships.argmax(axis=1),
        memberships.max(axis=1),
    ]
    assert_allclose([row[1:] for row in actual], np.column_stack(expected), atol=1e-7)
    projected_centers = sorted(spark.read.parquet(f"{out_dir}/centers").collect())
    assert_allclose(
        [row[1:] for row in projected_centers], (centers - mean) @ axes.T, atol=1e-7
    )
    saved_axes = sorted(spark.read.parquet(f"{out_dir}/axes").collect())
    assert_allclose(
        [row.variance_share for row in saved_axes],
        singular_values[:2] ** 2 / (singular_values**2).sum(),
    )


def test_predictions_weight_per_cluster_ridge_models_by_membership(
    spark, data_dir, out_dir
):
    points = feature_matrix(valid_rows(data_dir))
    feed_rows = load_valid_feed_rows(data_dir)
    centers = center_sets(data_dir)["live"][:, :5]
    feed_points = feature_matrix(feed_rows)
    design_matrix = np.column_stack([np.ones(len(points)), points[:, :5]])
    penalty = np.sqrt(0.001) * np.eye(6)[1:]
    coefficients = []
    for sqrt_weights in brute_force.memberships(points[:, :5], centers, m=2).T:
        augmented_matrix = np.vstack([design_matrix * sqrt_weights[:, None], penalty])
        coefficients.append(
            np.linalg.lstsq(
                augmented_matrix, np.append(points[:, 5] * sqrt_weights, [0] * 5)
            )[0]
        )
    cluster_predictions = np.column_stack(
        [np.ones(len(feed_points)), feed_points[:, :5]]
    ) @ np.transpose(coefficients)
    expected = (
        brute_force.memberships(feed_points[:, :5], centers, m=2) * cluster_predictions
    ).sum(axis=1)

    rows = sorted(models.regress_by_memberships(spark, data_dir, out_dir).collect())
    assert [row[:2] for row in rows] == [
        (row["point_id"], row["features"][5]) for row in feed_rows
    ]
    assert_allclose([row.predicted for row in rows], expected, rtol=1e-8, atol=1e-9)
    saved_models = sorted(spark.read.parquet(f"{out_dir}/models").collect())
    assert_allclose(
        [[row.intercept, *row.slopes] for row in saved_models],
        coefficients,
        rtol=1e-7,
        atol=1e-10,
    )


def test_regression_requires_at_least_one_valid_training_point(spark):
    points_df = create_points_df(
        spark, [[1, 2], [3, 4], None], goal=("double", [7.0, None, 1.0])
    )
    model = MembershipRegressor.train(points_df, "goal", [[0, 0], [5, 5]], Settings(2))
    assert [
        row.predicted for row in model.predict(points_df).collect()
    ] == pytest.approx([7, 7])
    with pytest.raises(NoPointsError):
        MembershipRegressor.train(
            points_df.filter("point_id > 0"), "goal", [[0, 0]], Settings(2)
        )


def test_release_matches_brute_force_refit(spark, data_dir, out_dir):
    stored_rows = valid_rows(data_dir)
    feed_rows = load_valid_feed_rows(data_dir)
    live = center_sets(data_dir)["live"]
    cutoff = datetime(2025, 4, 6)
    train_points = feature_matrix(
        stored_rows + [row for row in feed_rows if row["arrived_at"] < cutoff]
    )
    holdout_points = feature_matrix(
        [row for row in feed_rows if row["arrived_at"] >= cutoff]
    )
    refit, _ = brute_force.fit(train_points, live, m=2, max_iter=10)
    losses = [
        brute_force.objective(holdout_points, centers, m=2) for centers in (live, refit)
    ]
    promoted = losses[1] < 0.99 * losses[0]
    published = refit if promoted else live
    old_labels, new_labels = (
        brute_force.labels(feature_matrix(stored_rows + feed_rows), c)
        for c in (live, published)
    )
    sizes = Counter(new_labels)
    gained_counts = Counter(new_labels[old_labels != new_labels])
    expected = [
        (j, dim, coord, sizes[j], gained_counts[j], *losses, promoted)
        for (j, dim), coord in np.ndenumerate(published)
    ]
    assert_same_rows(models.refresh_model(spark, data_dir, out_dir).collect(), expected)

    output_dfs = [
        refresh.read_release(spark, out_dir, name)
        for name in ("assignments", "quarantine")
    ]
    tables = ("points", "point_feed")
    input_keys = {
        (name, row["point_id"])
        for name in tables
        for row in read_table_rows(data_dir, name)
    }
    assert sorted(row[:2] for df in output_dfs for row in df.collect()) == sorted(
        input_keys
    )


def test_refresh_promotes_only_improved_models_and_publishes_atomically(spark, out_dir):
    vectors = TWO_BLOBS * 2
    settings = Settings(fuzziness=2, epsilon=0.1)
    points_df = create_points_df(
        spark, vectors, held_out=("boolean", [False] * 6 + [True] * 6)
    )
    points_df = points_df.withColumn("table_name", lit("readings"))
    assert refresh.refresh_model(points_df, out_dir, [[-9, -9], [1, 1]], settings)
    first_release = sorted(refresh.summarize_release(spark, out_dir).collect())
    assert [(row.n_points, row.n_gained) for row in first_release] == [(6, 6), (6, 0)]

    failing_df = points_df.withColumn(
        "table_name", raise_error("stopped midway").cast("string")
    )
    with pytest.raises(Exception, match="stopped midway"):
        refresh.refresh_model(failing_df, out_dir, settings=settings)
    with pytest.raises(NoPointsError):
        refresh.refresh_model(points_df.filter("held_out"), out_dir, settings=settings)
    assert os.listdir(out_dir) == ["release=0"]

    assert not refresh.refresh_model(
        points_df.filter("NOT held_out"), out_dir, settings=settings
    )
    second_release = sorted(refresh.summarize_release(spark, out_dir).collect())
    assert [row[:2] + row[3:] for row in second_release] == [
        (*row[:2], 0, 0, 0, False) for row in first_release
    ]

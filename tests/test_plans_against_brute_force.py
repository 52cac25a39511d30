"""Test plans that have no SQL reference query, and the side outputs that plans write."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from penumbra import read_centers
from penumbra.operators.silhouette import silhouette_estimate
from penumbra.plans import (
    classes,
    diagnostics,
    fitting,
    preparation,
    seeding,
    selection,
)
from penumbra.sources.tables import read_table
from tests import brute_force
from tests.brute_force import center_sets, feature_matrix, read_table_rows, valid_rows
from tests.comparing import assert_same_rows


@pytest.fixture(params=["small_dir", "odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def extract_features(rows) -> list[list[float]]:
    return [[row[f"f{dim}"] for dim in range(6)] for row in rows]


def extract_centers(rows) -> np.ndarray:
    sorted_rows = sorted(rows, key=lambda row: (row.cluster_id, row.dim))
    return np.array([row.coord for row in sorted_rows]).reshape(-1, 6)


def test_weekly_fits_warm_start_from_previous_week(spark, data_dir):
    points_by_week = defaultdict(list)
    for row in valid_rows(data_dir):
        if observed_at := row["observed_at"]:
            points_by_week[
                observed_at.date() - timedelta(days=observed_at.weekday())
            ].append(row["features"])
    initial_centers = center_sets(data_dir)["start"]
    expected = []
    for week_start, points in sorted(points_by_week.items()):
        fitted_centers, n_passes = brute_force.fit(points, initial_centers, m=2)
        shifts = np.linalg.norm(fitted_centers - initial_centers, axis=1)
        for (j, dim), coord in np.ndenumerate(fitted_centers):
            expected.append(
                (week_start, j, dim, coord, shifts[j], len(points), n_passes)
            )
        initial_centers = fitted_centers
    assert_same_rows(fitting.track_centers_weekly(spark, data_dir).collect(), expected)


def test_empty_clusters_are_reseeded_from_farthest_points(spark, data_dir):
    rows = valid_rows(data_dir)
    initial_centers = center_sets(data_dir)["twins"]
    seed_ids = {}
    points = feature_matrix(rows)
    for cluster_id, size in enumerate(brute_force.sizes(points, initial_centers)):
        if size == 0:
            farthest_row = rows[
                brute_force.distances(points, initial_centers).min(axis=1).argmax()
            ]
            initial_centers[cluster_id], seed_ids[cluster_id] = (
                farthest_row["features"],
                farthest_row["point_id"],
            )
    centers, _ = brute_force.fit(points, initial_centers, m=2, max_iter=10)
    sizes = brute_force.sizes(points, centers)
    expected = [
        (j, dim, seed_ids.get(j), x, sizes[j])
        for (j, dim), x in np.ndenumerate(centers)
    ]
    assert_same_rows(seeding.reseed_empty_clusters(spark, data_dir).collect(), expected)


def test_sampled_centers_are_input_points_and_follow_input_distribution(
    spark, data_dir
):
    features_by_id = {row["point_id"]: row["features"] for row in valid_rows(data_dir)}
    samples = seeding.sample_centers(spark, data_dir).collect()
    assert sorted(row[:2] for row in samples) == [
        (s, j) for s in range(1, 41) for j in range(5)
    ]
    assert extract_features(samples) == [
        features_by_id[row.point_id] for row in samples
    ]
    population = np.sort(
        [[point_id, *features] for point_id, features in features_by_id.items()], axis=0
    )
    for sampled_values, values in zip(
        np.sort([row[2:] for row in samples], axis=0).T, population.T
    ):
        population_cdf = np.searchsorted(values, values) / len(values)
        assert (
            np.abs(np.searchsorted(sampled_values, values) / 200 - population_cdf).max()
            < 0.2
        )


def test_spread_seed_cost_is_within_tolerance_of_live_centers(spark, data_dir):
    rows = valid_rows(data_dir)
    features_by_id = {row["point_id"]: row["features"] for row in rows}
    seeds = seeding.spread_seed_centers(spark, data_dir).collect()
    assert extract_features(seeds) == [features_by_id[row.point_id] for row in seeds]
    assert len(np.unique(extract_features(seeds), axis=0)) == 5
    costs = [
        (brute_force.distances(feature_matrix(rows), centers).min(axis=1) ** 2).sum()
        for centers in (extract_features(seeds), center_sets(data_dir)["live"])
    ]
    assert [seeds[0].seed_cost, seeds[0].baseline_cost] == pytest.approx(
        costs, rel=1e-9
    )
    assert costs[0] <= 1.5 * costs[1]


def test_compress_points_approximates_objective_for_each_center_set(spark, data_dir):
    points = feature_matrix(valid_rows(data_dir))
    summary = seeding.compress_points(spark, data_dir).collect()
    weights = np.array([row.weight for row in summary])
    assert len(summary) <= 1000 and weights.sum() == pytest.approx(len(points))
    for centers in center_sets(data_dir).values():
        if centers.shape[1] == 6:
            estimate = brute_force.objective(
                extract_features(summary), centers, 2, weights
            )
            assert estimate == pytest.approx(
                brute_force.objective(points, centers, 2), rel=0.1
            )


def test_sample_fit_objective_is_within_two_percent_of_full_fit(spark, data_dir):
    points = feature_matrix(valid_rows(data_dir))
    rows = fitting.fit_from_sample(spark, data_dir).collect()
    assert (rows[0].n_points, rows[0].n_sampled) == (
        len(points),
        (len(points) + 1) // 2,
    )
    assert rows[0].objective == pytest.approx(
        brute_force.objective(points, extract_centers(rows), 2)
    )
    full_fit_centers, _ = brute_force.fit(
        points, center_sets(data_dir)["start"], 2, epsilon=0, max_iter=20
    )
    assert rows[0].objective <= 1.02 * brute_force.objective(
        points, full_fit_centers, 2
    )


def test_distance_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    distances = brute_force.distances(
        feature_matrix(valid_rows(data_dir)), center_sets(data_dir)["live"]
    )
    rows = diagnostics.distance_quantiles(spark, data_dir).collect()
    assert len(rows) == 25
    for row in rows:
        cluster_distances = distances[
            distances.argmin(axis=1) == row.cluster_id, row.cluster_id
        ]
        assert row.n_points == len(cluster_distances)
        assert 100 * np.mean(cluster_distances < row.distance) <= row.pct + 0.5
        assert 100 * np.mean(cluster_distances <= row.distance) >= row.pct - 0.5


def test_silhouette_estimates_are_close_to_brute_force(spark, data_dir):
    points = feature_matrix(valid_rows(data_dir))
    live_centers = center_sets(data_dir)["live"]
    rows = sorted(diagnostics.silhouette_estimate(spark, data_dir).collect())
    assert [row.n_points for row in rows] == brute_force.sizes(points, live_centers)
    estimates = {row.cluster_id: row.silhouette for row in rows}
    assert estimates == pytest.approx(
        brute_force.silhouettes(points, live_centers), abs=0.03
    )


def test_silhouettes_match_brute_force_for_hundreds_of_clusters(spark, small_dir):
    points = feature_matrix(valid_rows(small_dir))
    fine_centers = center_sets(small_dir)["fine"]
    rows = silhouette_estimate(
        read_table(spark, small_dir, "points"), fine_centers
    ).collect()
    estimates = {row.cluster_id: row.silhouette for row in rows}
    assert estimates == pytest.approx(
        brute_force.silhouettes(points, fine_centers), abs=1e-9
    )


def test_classifier_accuracy_is_comparable_to_nearest_centroid_baseline(
    spark, data_dir, out_dir
):
    classes_by_id = defaultdict(set)
    for label in read_table_rows(data_dir, "point_labels"):
        classes_by_id[label["point_id"]] |= {label["class_name"]} - {None}
    known_classes = {
        point_id: min(names)
        for point_id, names in classes_by_id.items()
        if len(names) == 1
    }
    train_by_class, test_rows = defaultdict(list), []
    for row in valid_rows(data_dir):
        if row["observed_at"] and row["observed_at"] >= datetime(2025, 3, 24):
            test_rows.append(row)
        elif row["observed_at"] and row["point_id"] in known_classes:
            train_by_class[known_classes[row["point_id"]]].append(row["features"])

    rows = sorted(classes.classify_by_memberships(spark, data_dir, out_dir).collect())
    assert [row[:2] for row in rows] == [
        (r["point_id"], known_classes.get(r["point_id"])) for r in test_rows
    ]
    baseline_labels = brute_force.labels(
        feature_matrix(test_rows),
        [np.mean(vectors, axis=0) for vectors in train_by_class.values()],
    )
    is_correct = [
        (
            row.known_class == row.predicted_class,
            row.known_class == list(train_by_class)[label],
        )
        for row, label in zip(rows, baseline_labels)
        if row.known_class
    ]
    accuracy, baseline_accuracy = np.mean(is_correct, axis=0)
    assert accuracy >= baseline_accuracy - 0.02
    assert spark.read.parquet(f"{out_dir}/accuracy").first().accuracy == pytest.approx(
        accuracy
    )
    shares = [
        row.share for row in spark.read.parquet(f"{out_dir}/classifier").collect()
    ]
    assert len(shares) == len(train_by_class) ** 2 and all(
        0 < share < 1 for share in shares
    )


def test_random_point_count_matches_input_row_count(spark, small_dir):
    n_points = len(read_table_rows(small_dir, "points"))
    keys = sorted(preparation.random_points(spark, small_dir).drop("coord").collect())
    assert keys == [(point_id, dim) for point_id in range(n_points) for dim in range(4)]


def test_bootstrap_stability_reports_full_dataset_clusters(spark, odd_dir):
    rows = selection.bootstrap_stability(spark, odd_dir).collect()
    sizes = brute_force.sizes(
        feature_matrix(valid_rows(odd_dir)), extract_features(rows)
    )
    assert [row.n_points for row in rows] == sizes
    assert all(0 <= row.min_jaccard <= row.mean_jaccard <= 1 for row in rows)


def test_merged_clusters_do_not_exceed_max_overlap(spark, data_dir):
    points = feature_matrix(valid_rows(data_dir))
    rows = selection.merge_overlapping_clusters(
        spark, data_dir, max_overlap=0.25
    ).collect()
    assert sorted(",".join(row.merged_from for row in rows[::6]).split(",")) == [
        *"01234567"
    ]
    assert [row.n_points for row in rows[::6]] == brute_force.sizes(
        points, extract_centers(rows)
    )
    for a, b in combinations(
        brute_force.memberships(points, extract_centers(rows), m=2).T, 2
    ):
        assert np.minimum(a, b).sum() / np.maximum(a, b).sum() <= 0.25


def test_gap_statistic_detects_cluster_structure(spark, small_dir):
    points = feature_matrix(valid_rows(small_dir))
    rows = selection.gap_statistic(spark, small_dir).collect()
    assert rows[0].log_dispersion < np.log(points.var(axis=0).sum() * len(points))
    assert [row.has_clusters for row in rows if row.is_best] == [True]


@pytest.mark.parametrize("plan", [preparation.add_vectors, preparation.scale_vectors])
def test_points_without_a_result_are_quarantined(spark, odd_dir, out_dir, plan):
    result_ids = {row.point_id for row in plan(spark, odd_dir, out_dir).collect()}
    quarantined_rows = spark.read.parquet(f"{out_dir}/quarantine").collect()
    assert all(row.reason for row in quarantined_rows)
    input_ids = sorted(row["point_id"] for row in read_table_rows(odd_dir, "points"))
    assert (
        sorted([*result_ids, *(row.point_id for row in quarantined_rows)]) == input_ids
    )


def test_each_run_saves_centers_or_rejection_record(spark, small_dir, out_dir):
    runs = selection.fit_run_settings(spark, small_dir, out_dir).collect()
    for table, is_rejected in (("rejected", True), ("centers", False)):
        saved_run_names = {
            row.run_name for row in spark.read.parquet(f"{out_dir}/{table}").collect()
        }
        assert saved_run_names == {
            run.run_name for run in runs if (run.status == "rejected") == is_rejected
        }


def test_best_restart_centers_are_saved(spark, small_dir, out_dir):
    best_rows = (
        selection.best_of_restarts(spark, small_dir, out_dir)
        .filter("is_best")
        .collect()
    )
    assert np.array_equal(
        read_centers(spark, f"{out_dir}/centers"), extract_centers(best_rows)
    )


def test_novelty_detection_saves_cluster_radii(spark, small_dir, out_dir):
    used_radii_df = diagnostics.flag_novel_points(spark, small_dir, out_dir).select(
        "cluster_id", "radius"
    )
    saved_radii_df = spark.read.parquet(f"{out_dir}/clusters").select(
        "cluster_id", "radius"
    )
    assert set(used_radii_df.collect()) <= set(saved_radii_df.collect())

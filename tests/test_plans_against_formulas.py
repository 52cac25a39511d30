"""Check transforms that also have SQL equivalents against NumPy or hand-computed values."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from penumbra.plans import diagnostics, fitting, preparation, segments, selection
from penumbra.runtime.frames import create_small_dataframe
from penumbra.sources.tables import SCHEMAS
from tests import brute_force
from tests.brute_force import center_sets, feature_matrix, read_table_rows, valid_rows
from tests.comparing import assert_same_rows


def compute_min_center_distance(centers) -> float:
    return min((np.linalg.norm(a - b) for a, b in combinations(centers, 2)), default=0)


def test_validity_indices(spark, small_dir):
    points = feature_matrix(valid_rows(small_dir))
    expected = []
    for name, centers in center_sets(small_dir).items():
        if centers.shape[1] == 6:
            n = len(points)
            memberships = brute_force.memberships(points, centers, m=2)
            objective = brute_force.objective(points, centers, m=2)
            xie_beni = (
                objective / (n * compute_min_center_distance(centers) ** 2)
                if compute_min_center_distance(centers)
                else None
            )
            entropy = -(memberships * np.log(memberships)).sum() / n
            expected.append(
                (name, n, objective, (memberships**2).sum() / n, entropy, xie_beni)
            )
    assert_same_rows(selection.validity_indices(spark, small_dir).collect(), expected)


def test_crispness_by_fuzziness(spark, small_dir):
    points = feature_matrix(valid_rows(small_dir))
    expected = []
    for m in (1.25, 1.5, 2.0, 3.0, 5.0, 10.0):
        centers, n_iter = brute_force.fit(points, center_sets(small_dir)["start"], m)
        memberships = brute_force.memberships(points, centers, m)
        crispness = (memberships**2).sum(axis=1).mean(), memberships.max(axis=1).mean()
        expected.append((m, n_iter, *crispness, compute_min_center_distance(centers)))
    assert_same_rows(selection.compare_fuzziness(spark, small_dir).collect(), expected)


def test_fuzzy_covariances(spark, small_dir):
    points = feature_matrix(valid_rows(small_dir))
    centers = center_sets(small_dir)["live"]
    expected = []
    for j, weights in enumerate(brute_force.memberships(points, centers, m=2).T ** 2):
        offsets = (points - centers[j]).T
        for a, b in zip(*np.triu_indices(6)):
            expected.append(
                (j, a, b, np.average(offsets[a] * offsets[b], weights=weights))
            )
    assert_same_rows(
        diagnostics.fuzzy_covariances(spark, small_dir).collect(), expected
    )


def test_cluster_overlap_and_border_counts(spark, small_dir):
    points = feature_matrix(valid_rows(small_dir))
    centers = center_sets(small_dir)["next"]
    memberships = brute_force.memberships(points, centers, m=2).T
    two_nearest = np.argsort(brute_force.distances(points, centers), kind="stable")[
        :, :2
    ]
    border_counts = Counter(map(frozenset, two_nearest.tolist()))
    expected = []
    for a, b in combinations(range(len(centers)), 2):
        overlap = (
            np.minimum(memberships[a], memberships[b]).sum()
            / np.maximum(memberships[a], memberships[b]).sum()
        )
        distance = np.linalg.norm(centers[a] - centers[b])
        expected.append((a, b, distance, overlap, border_counts[frozenset((a, b))]))
    assert_same_rows(diagnostics.cluster_overlap(spark, small_dir).collect(), expected)


def test_coerce_features_classifies_each_field(spark, tmp_path):
    # Synthetic test data, including deliberately malformed fields.
    fields_by_outcome = {
        ("empty", 0.0): [""],
        ("word", 0.0): ["NA", "approx.", "NaN", "Infinity"],
        ("number", 8.0): ["8", " +8. ", "0.8e1", "8d", "0x1p3"],
        ("non_finite", None): ["-Infinity", "-NaN", " NaN", "1e999"],
        ("bad", None): ["N/A", "x1", "1_000", "-inf", '"8"', " ", "８"],
    }
    cases = [
        (field, outcome)
        for outcome, fields in fields_by_outcome.items()
        for field in fields
    ]
    line = (1, "a.csv", ",".join(field for field, _ in cases))
    lines_df = create_small_dataframe(spark, [line], SCHEMAS["point_lines"])
    lines_df.write.parquet(f"{tmp_path}/point_lines.parquet")
    expected = [(1, index, *outcome) for index, (_, outcome) in enumerate(cases)]
    assert_same_rows(
        preparation.coerce_features(spark, str(tmp_path)).collect(), expected
    )


def test_customer_segments(spark, small_dir):
    orders_by_customer = defaultdict(list)
    for order in read_table_rows(small_dir, "orders"):
        orders_by_customer[order["o_custkey"]].append(
            (order["o_orderdate"].toordinal(), order["o_totalprice"])
        )
    latest_order_day = max(max(orders)[0] for orders in orders_by_customer.values())
    rfm_by_customer = {
        customer: (
            latest_order_day - max(orders)[0],
            len(orders),
            sum(price for _, price in orders),
        )
        for customer, orders in sorted(orders_by_customer.items())
    }
    raw = np.array(list(rfm_by_customer.values()))
    scaled = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    centers, _ = brute_force.fit(scaled, scaled[:5], m=2, epsilon=0.1, max_iter=20)
    memberships = brute_force.memberships(scaled, centers, m=2)
    expected = [
        (key, *rfm_by_customer[key], u.argmax(), u.max())
        for key, u in zip(rfm_by_customer, memberships)
    ]
    assert_same_rows(segments.segment_customers(spark, small_dir).collect(), expected)


def test_fit_subclusters(spark, small_dir):
    points = feature_matrix(valid_rows(small_dir))
    expected = []
    parent_labels = brute_force.labels(points, center_sets(small_dir)["live"])
    for parent in np.unique(parent_labels):
        cluster_points = points[parent_labels == parent]
        initial_centers = list(dict.fromkeys(map(tuple, cluster_points)))[:3]
        centers, _ = brute_force.fit(
            cluster_points, initial_centers, m=1.5, max_iter=10
        )
        sizes = brute_force.sizes(cluster_points, centers)
        expected += [
            (parent, j, dim, x, sizes[j]) for (j, dim), x in np.ndenumerate(centers)
        ]
    assert_same_rows(fitting.fit_subclusters(spark, small_dir).collect(), expected)


def test_fit_standardized(spark, small_dir):
    points = feature_matrix(valid_rows(small_dir))
    mean = points.mean(axis=0)
    std = points.std(axis=0)
    scaled, initial_centers = (
        (raw - mean) / std for raw in (points, center_sets(small_dir)["start"])
    )
    centers, n_iter = brute_force.fit(
        scaled, initial_centers, m=2, epsilon=0.1, max_iter=20
    )
    sizes = brute_force.sizes(scaled, centers)
    unscaled_centers = centers * std + mean
    expected = [
        (j, dim, x, sizes[j], n_iter)
        for (j, dim), x in np.ndenumerate(unscaled_centers)
    ]
    assert_same_rows(fitting.fit_standardized(spark, small_dir).collect(), expected)


def test_label_changes(spark, small_dir):
    points = feature_matrix(valid_rows(small_dir))
    initial_centers = center_sets(small_dir)["start"]
    _, n_iter = brute_force.fit(points, initial_centers, m=10)
    center_history = [
        brute_force.fit(points, initial_centers, m=10, max_iter=n)[0]
        for n in range(n_iter + 1)
    ]
    labels = [brute_force.labels(points, centers) for centers in center_history]
    transitions = Counter(
        (n, *transition)
        for n in range(n_iter)
        for transition in zip(labels[n], labels[n + 1])
    )
    assert any(before != after for _, before, after in transitions)
    expected = [(*transition, count) for transition, count in transitions.items()]
    assert_same_rows(
        fitting.label_changes_by_pass(spark, small_dir).collect(), expected
    )

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from penumbra import random_points
from penumbra.operators import (
    agreement,
    outliers,
    overlap,
    profiles,
    sequences,
    summaries,
)
from penumbra.operators.quantiles import exact_quantile
from penumbra.operators.silhouette import silhouette_estimate
from penumbra.runtime.frames import session_options, create_small_dataframe
from penumbra.runtime.storage import stored
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.samples import (
    INVALID_2D_VECTORS,
    TWO_BLOBS,
    make_blobs,
    create_points_df,
    with_read_counter,
)

RNG = np.random.default_rng(0)
EDGE_CASE_GROUPS = [
    RNG.normal(size=3000),
    RNG.normal(size=500) * 10.0 ** RNG.integers(-300, 300, size=500),
    np.append(1 + np.arange(2000) * 2.0**-52, [0.9999, 1.0001]),
    np.array([0.0] * 900 + [-0.0, 5e-324, -5e-324, math.inf, -math.inf] * 20),
    np.arange(100.0),
    np.array([7.0]),
]


@pytest.mark.parametrize("percent", [0, 7, 50, 99, 100])
def test_exact_quantile_handles_edge_case_groups(spark, percent):
    rows = [
        (group, value)
        for group, values in enumerate(EDGE_CASE_GROUPS)
        for value in values
    ]
    actual = exact_quantile(
        create_small_dataframe(spark, rows, "g int, v double"), "g", "v", percent / 100
    )
    for group, values in enumerate(EDGE_CASE_GROUPS):
        assert (
            actual[group]
            == np.sort(values)[max(-(-len(values) * percent // 100), 1) - 1]
        )


def test_quantiles_and_outliers_use_two_scans_for_nearly_equal_values(spark):
    values = np.sort(EDGE_CASE_GROUPS[2])
    points_df, rows_read = with_read_counter(create_points_df(spark, values[:, None]))
    first_feature_df = points_df.selectExpr("0 AS g", "features[0] AS v")
    assert exact_quantile(first_feature_df, "g", "v", 0.5) == {0: values[1000]}
    assert rows_read.value == 2 * len(values)
    outlier_rows = outliers.distance_outliers(points_df, [[0]], coverage=0.5).collect()
    assert sorted(row.point_id for row in outlier_rows) == list(
        range(1001, len(values))
    )
    assert rows_read.value == 4 * len(values)


def test_outliers_require_distance_above_radius_and_min_cluster_size(spark):
    vectors = [[offset] for offset in range(100)] + [
        [1000 + offset] for offset in range(99)
    ]
    outliers_df = outliers.distance_outliers(
        create_points_df(spark, vectors), [[0], [1000], [9999]]
    )
    assert outliers_df.select(
        "point_id", "cluster_id", "distance", "radius"
    ).collect() == [(99, 0, 99, 98)]


def test_flag_outliers_flags_all_points_in_cluster_without_radius(spark):
    flagged_df = outliers.flag_outliers(
        create_points_df(spark, [[1], [2], [9]]), [[0], [9]], {0: 1.0}
    )
    assert flagged_df.select("radius", "is_beyond").collect() == [
        (1, False),
        (1, True),
        (None, True),
    ]


def test_profiles_keep_rows_for_empty_clusters_and_features(spark):
    points_df = create_points_df(
        spark, [[1, None], [0, math.nan], [3, math.inf], [4, None], [9]]
    )
    assert_same_rows(
        profiles.feature_profile(points_df, 2).collect(),
        [
            (0, 0, 0, 4, 1, 0.0, 4.0, 2.0, math.sqrt(2.5), 1.0),
            (1, 2, 2, 0, 0, *[None] * 5),
        ],
    )
    rows = profiles.cluster_profiles(points_df, [[9], [9]]).collect()
    assert sorted(rows) == [(0, 0, 1, 9, 0, 9, 9), (1, 0, 0, None, None, None, None)]


def test_overlap_and_covariance_are_null_without_valid_points(spark):
    invalid_df = create_points_df(spark, INVALID_2D_VECTORS)
    centers = [[0, 0], [3, 4]]
    assert overlap.cluster_overlap(invalid_df, centers).collect() == [
        (0, 1, 5, None, 0)
    ]
    covariances = profiles.fuzzy_covariances(invalid_df, centers).collect()
    assert [row.covariance for row in covariances] == [None] * 6


def test_exemplars_deduplicate_points_and_break_ties_by_id(spark):
    vectors = [[0, 1], [0, -1], [0, 2], [99, 0]] + [[-0.0, 0], [0, 0]] * 200
    exemplars_df = profiles.cluster_exemplars(
        create_points_df(spark, vectors), [[0, 0], [99, 0]], 2
    )
    expected = [(0, 1, 4, 400), (0, 2, 0, 1), (1, 1, 3, 1)]
    assert sorted(exemplars_df.drop("membership").collect()) == expected


def test_agreement_is_invariant_to_cluster_relabeling(spark):
    points_df = create_points_df(spark, TWO_BLOBS)
    centers = [[0, 0], [10, 10]]
    comparison_df = agreement.compare_center_sets(
        points_df, centers, [[50, 50], *centers[::-1]]
    )
    assert comparison_df.collect() == [(0, 2, 3, 1, 1), (1, 1, 3, 1, 1)]


def test_adjusted_rand_index_handles_small_and_large_counts():
    assert agreement.adjusted_rand({(0, 0): 1}) == 1
    assert agreement.adjusted_rand({(0, 0): 2, (1, 1): 1, (1, 2): 1}) == pytest.approx(
        4 / 7
    )
    independent_counts = {(a, b): 10**13 for a in range(2) for b in range(3)}
    assert agreement.adjusted_rand(independent_counts) == pytest.approx(0, abs=1e-12)


@pytest.mark.parametrize(
    "classes, expected",
    [
        ("aaabbb", [(0, 3, "a", 1.0, 1.0), (1, 3, "b", 1.0, 1.0)]),
        (
            ["b", "B", None, "b", "B", None],
            [(0, 2, "B", 0.5, 0.0), (1, 2, "B", 0.5, 0.0)],
        ),
        (["a", "a", "a", None, None, None], [(0, 3, "a", 1.0, None)]),
    ],
)
def test_agreement_with_class_labels(spark, classes, expected):
    points_df = create_points_df(spark, TWO_BLOBS, class_name=("string", classes))
    assert_same_rows(
        agreement.label_agreement(points_df, [[0, 0], [10, 10]]).collect(), expected
    )


@pytest.mark.parametrize("centers", [[[0, 0], [7, 7], [0, 0], [90, 90]], [[0, 0]]])
def test_silhouettes_of_small_clusters_are_exact(spark, centers):
    vectors = [
        *make_blobs([[0, 0], [7, 7]], [60, 3], spread=2),
        [1, 1],
        [1, 1],
        [90, 90],
    ]
    estimate_df = silhouette_estimate(
        create_points_df(spark, vectors + INVALID_2D_VECTORS), centers
    )
    sizes = brute_force.sizes(vectors, centers)
    exact = brute_force.silhouettes(vectors, centers)
    assert_same_rows(
        estimate_df.collect(), [(j, sizes[j], value) for j, value in exact.items()]
    )


@pytest.mark.parametrize("seed", range(3))
def test_silhouettes_are_robust_to_outliers_and_duplicates(spark, seed):
    centers = [[0, 0], [4, 0], [0, 9]]
    outlier_vectors = make_blobs([[0, 0]], 25, spread=300, seed=seed)
    vectors = np.vstack(
        [
            make_blobs(centers, [1500, 1200, 40], 1.5),
            outlier_vectors,
            np.ones((1300, 2)),
        ]
    )
    rows = silhouette_estimate(
        create_points_df(spark, vectors), centers, seed=seed
    ).collect()
    estimates = {row.cluster_id: row.silhouette for row in rows}
    assert estimates == pytest.approx(
        brute_force.silhouettes(vectors, centers), abs=0.02
    )


def test_silhouettes_of_many_large_high_dimensional_clusters(spark):
    centers = 30 * np.eye(128)[:17]
    noise_df = random_points(spark, 17 * 2100, 128, low=-1, high=1)
    shift_expr = (
        "transform(features, (x, at) -> x + if(at = point_id % 17, 30, 0)) AS features"
    )
    rows = silhouette_estimate(
        stored(noise_df.selectExpr("point_id", shift_expr)), centers
    ).collect()
    # Noise adds 2/3 per feature to the mean squared distance; distinct centers add 1800 in total.
    expected = 1 - math.sqrt(128 * 2 / 3 / (128 * 2 / 3 + 1800))
    assert [row.n_points for row in rows] == [2100] * 17
    assert [row.silhouette for row in rows] == pytest.approx([expected] * 17, abs=0.01)


@pytest.mark.parametrize("size", [1, 7, 500])
def test_compress_points_respects_size_limit_and_preserves_total_weight(spark, size):
    outlier_vectors = make_blobs([[0, 0]], 30, spread=500)
    vectors = np.vstack(
        [
            make_blobs([[0, 0], [30, 0]], [5000, 1000], 3),
            outlier_vectors,
            np.ones((3000, 2)),
        ]
    )
    rows = summaries.compress_points(
        create_points_df(spark, vectors), 2, size
    ).collect()
    weights = np.array([row.weight for row in rows])
    assert len(rows) <= size and weights.min() >= 1
    assert weights.sum() == pytest.approx(len(vectors))
    if size == 500:
        for centers in ([[5, 5]], [[0, 0], [30, 0]], vectors[:50]):
            estimate = brute_force.objective(
                [row.features for row in rows], centers, 2, weights
            )
            assert estimate == pytest.approx(
                brute_force.objective(vectors, centers, 2), rel=0.1
            )


@pytest.mark.parametrize("vectors", [TWO_BLOBS, []])
def test_compress_points_keeps_all_valid_points_of_small_input(spark, vectors):
    summary_df = summaries.compress_points(
        create_points_df(spark, vectors + INVALID_2D_VECTORS), 2, 6
    )
    assert sorted(summary_df.select("features", "weight").collect()) == [
        (v, 1) for v in vectors
    ]


def test_mean_memberships_sum_to_one_per_group(spark):
    points_df = create_points_df(spark, TWO_BLOBS, sender=("string", "aaaabb"))
    rows = sorted(
        profiles.membership_mix(points_df, [[0, 0], [9, 9]], ["sender"]).collect()
    )
    assert [row.n_points for row in rows] == [3, 1, 0, 2]
    assert rows[0].mean_membership + rows[1].mean_membership == pytest.approx(1)


def test_transitions_for_skewed_key_are_counted_across_partitions(spark):
    senders = ["busy" if i % 4 else f"quiet {i % 28}" for i in range(600)] + [
        None,
        "busy",
    ]
    times = RNG.integers(3, size=601).tolist() + [None]
    cluster_ids = RNG.integers(3, size=602).tolist()
    rows = list(zip(senders, times, range(602), cluster_ids))
    labeled_df = create_small_dataframe(
        spark, rows, "sender string, time int, point_id bigint, cluster_id int"
    )
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = sequences.cluster_transitions(labeled_df, "sender", "time").collect()
    expected = Counter(
        (a[3], b[3]) for a, b in pairwise(sorted(rows[:600])) if a[0] == b[0]
    )
    assert {
        (row.from_cluster, row.to_cluster): row.n_steps for row in actual
    } == expected

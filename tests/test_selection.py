import math

import numpy as np
import pytest

from penumbra import NoPointsError, Settings
from penumbra.operators import supervised
from penumbra.operators.requests import validate_requests
from penumbra.operators.sampling import sample_centers
from penumbra.operators.selection import (
    bootstrap_stability,
    gap_statistic,
    repeat_counts,
)
from penumbra.runtime.frames import create_small_dataframe
from tests import brute_force
from tests.samples import INVALID_2D_VECTORS, make_blobs, create_points_df

THREE_CLUSTER_CENTERS = [[0, 0], [40, 0], [10, 40]]
LOW_FUZZINESS_SETTINGS = Settings(fuzziness=1.25, epsilon=0.1, max_iter=8)


def test_gap_statistic_finds_true_cluster_count(spark):
    vectors = make_blobs(THREE_CLUSTER_CENTERS, [500, 300, 200], spread=2)
    rows = gap_statistic(
        create_points_df(spark, [*vectors, *INVALID_2D_VECTORS]),
        2,
        5,
        LOW_FUZZINESS_SETTINGS,
        4,
    ).collect()
    assert [(row.k, row.has_clusters) for row in rows if row.is_best] == [(3, True)]
    assert rows[0].log_dispersion == pytest.approx(
        math.log(vectors.var(axis=0).sum() * 1000)
    )
    assert rows[0].expected_log_dispersion == pytest.approx(
        rows[0].log_dispersion, abs=0.05
    )


def select_best_k(spark, vectors) -> tuple[int, bool]:
    rows = gap_statistic(
        create_points_df(spark, vectors), 6, 8, Settings(fuzziness=1.25), 5
    ).collect()
    [best] = [(row.k, row.has_clusters) for row in rows if row.is_best]
    return best


SINGLE_BLOB = make_blobs([[100] * 6], 5000, spread=10)
OUTLIERS = make_blobs([[0] * 6], 50, spread=1e5)
UNCLUSTERED_DATASETS = {
    "correlated": SINGLE_BLOB @ (np.ones((6, 6)) + np.eye(6)),
    "one spike": [*SINGLE_BLOB, [1e9, 0, 0, 0, 0, 0]],
    "many spikes": [*SINGLE_BLOB, *OUTLIERS],
    "uniform": np.random.default_rng(1).uniform(0, [9, 9, 20, 50, 50, 300], (5000, 6)),
    "all equal": np.full((50, 6), 3.0),
}


@pytest.mark.parametrize("shape", UNCLUSTERED_DATASETS)
def test_gap_statistic_finds_no_clusters_in_unclustered_data(spark, shape):
    assert select_best_k(spark, UNCLUSTERED_DATASETS[shape]) == (1, False)


def test_gap_statistic_finds_clusters_despite_outliers(spark):
    assert select_best_k(
        spark, [*make_blobs(60 * np.eye(6)[:4], 1200, spread=4), *OUTLIERS]
    ) == (4, True)


def test_gap_statistic_finds_no_clusters_in_single_blob(spark):
    points_df = create_points_df(spark, make_blobs([[0, 0]], 1000, spread=10))
    rows = gap_statistic(points_df, 2, 3, LOW_FUZZINESS_SETTINGS, 4).collect()
    assert [(row.k, row.has_clusters) for row in rows if row.is_best] == [(1, False)]


def test_bootstrap_stability_distinguishes_true_from_spurious_clusters(spark):
    settings = Settings(fuzziness=2, epsilon=0.2, max_iter=15)
    separated_df = create_points_df(
        spark,
        [
            *make_blobs(THREE_CLUSTER_CENTERS, [400, 300, 200], spread=2),
            *INVALID_2D_VECTORS,
        ],
    )
    stable = bootstrap_stability(separated_df, 2, 3, settings, n_resamples=12).collect()
    assert sorted(row.n_points for row in stable) == [200, 300, 400]
    assert all(row.recovered_share > 0.8 and row.mean_shift > 0 for row in stable)

    single_blob_df = create_points_df(spark, make_blobs([[0, 0]], 900, spread=10))
    unstable = bootstrap_stability(
        single_blob_df, 2, 3, settings, n_resamples=12
    ).collect()
    assert (
        max(row.mean_jaccard for row in unstable)
        < min(row.mean_jaccard for row in stable) - 0.1
    )


def test_bootstrap_stability_matches_explicit_resampling(spark):
    vectors = make_blobs(THREE_CLUSTER_CENTERS, [90, 60, 30], spread=9)
    points_df = create_points_df(spark, [*vectors, *INVALID_2D_VECTORS])
    rows = bootstrap_stability(
        points_df, 2, 3, Settings(fuzziness=2), n_resamples=4, seed=5
    ).collect()

    baseline_masks = brute_force.labels(vectors, [row.center for row in rows])[
        :, None
    ] == range(3)
    samples = sorted(sample_centers(points_df, 2, 3, seeds=range(6, 10)).collect())
    resample_counts = repeat_counts(
        {"point_id": np.arange(len(vectors))}, "abcd", seed=5
    ).values()
    jaccard_scores = []
    for initial_centers, counts in zip(
        np.reshape([row.center for row in samples], (4, 3, 2)), resample_counts
    ):
        centers, _ = brute_force.fit(
            np.repeat(vectors, counts, axis=0), initial_centers, m=2
        )
        resample_masks = brute_force.labels(vectors, centers)[:, None] == range(3)
        jaccard_scores.append(
            [
                max((a & b).sum() / (a | b).sum() for b in resample_masks.T)
                for a in baseline_masks.T
            ]
        )
    assert [row.mean_jaccard for row in rows] == pytest.approx(
        np.mean(jaccard_scores, axis=0)
    )
    assert [row.min_jaccard for row in rows] == pytest.approx(
        np.min(jaccard_scores, axis=0)
    )


def test_repeat_counts_have_unit_mean_and_variance():
    [counts] = repeat_counts(
        {"point_id": np.arange(100_000)}, ["only"], seed=1
    ).values()
    assert (counts.mean(), counts.var()) == pytest.approx((1, 1), abs=0.02)


def test_validate_requests_applies_defaults_and_reports_rejection_reasons(spark):
    rows = [
        ("a", "flat", None),
        ("b", "Flat", 2.0),
        ("c", "deep", 2.0),
        ("d", "flat", math.nan),
    ]
    requests_df = create_small_dataframe(
        spark, rows, "run_name string, set_name string, fuzziness double"
    )
    requests = validate_requests(
        requests_df, {"flat": np.zeros((1, 2)), "deep": np.zeros((1, 3))}, dim=2
    )
    assert {name: model.settings for name, model in requests.accepted.items()} == {
        "a": Settings()
    }
    assert requests.rejected == {
        "b": "there is no center set named 'Flat'",
        "c": "the centers of set 'deep' do not have 2 coordinates",
        "d": "fuzziness must be finite and above 1, not nan",
    }


def test_point_classes_excludes_conflicting_and_missing_labels(spark):
    rows = [(1, "a"), (1, "a"), (1, None), (2, "a"), (2, "A"), (3, None)]
    labels_df = create_small_dataframe(
        spark, rows, "point_id bigint, class_name string"
    )
    assert supervised.point_classes(labels_df).collect() == [(1, "a")]


def test_labeled_points_contribute_only_to_their_class_center(spark):
    points_df = create_points_df(
        spark, [[-1], [1], [0], [40]], class_name=("string", [*"aab", None])
    )
    classes, model = supervised.fit_semi_supervised(
        points_df, 1, Settings(2, max_iter=1)
    )
    assert classes == ["a", "b"]
    assert model.centers.ravel() == pytest.approx([10 / 2.25, 10 / 1.25])
    [propagated] = supervised.propagate_classes(points_df, classes, model).collect()
    assert (propagated.point_id, propagated.class_name) == (3, "b")


def test_classifier_is_robust_to_large_unlabeled_cluster(spark):
    means = [[0, 0], [8, 0]]
    train_vectors = make_blobs(means, 100, seed=1)
    test_vectors = make_blobs(means, 200, seed=2)
    train_labels = ["ab"[label] for label in brute_force.labels(train_vectors, means)]
    unlabeled_vectors = make_blobs([[60, 0]], 2000)
    points_df = create_points_df(
        spark,
        [*train_vectors, *unlabeled_vectors],
        class_name=("string", train_labels + [None] * 2000),
    )
    classifier = supervised.MembershipClassifier.train(
        points_df, 2, Settings(fuzziness=1.5)
    )

    test_labels = ["ab"[label] for label in brute_force.labels(test_vectors, means)]
    predictions_df = classifier.predict(
        create_points_df(spark, test_vectors, class_name=("string", test_labels))
    )
    assert supervised.accuracy_report(predictions_df).first().accuracy > 0.99
    assert all(0.5 <= row.confidence <= 1 for row in predictions_df.collect())


@pytest.mark.parametrize("copies", [1, 40])
def test_classifier_centers_and_class_shares_are_invariant_to_data_replication(
    spark, copies
):
    vectors = [[-2], [2], [9], [8], [12], [2], [3]]
    labels = [*"aaabb", None, None]
    points_df = create_points_df(
        spark, vectors * copies, class_name=("string", labels * copies)
    )
    settings = Settings(fuzziness=2, epsilon=0, max_iter=1)
    classifier = supervised.MembershipClassifier.train(points_df, 1, settings)

    # The class means are 3 and 10; labeled points average a distance of 2.2 to the nearest mean.
    distances = np.column_stack(
        [brute_force.distances(vectors, [[3], [10]]), [4.4] * 7]
    )
    inv_sq_distances = (distances + 0.001) ** -2
    weights = (inv_sq_distances / inv_sq_distances.sum(axis=1, keepdims=True))[
        :, :2
    ] ** 2
    weighted_sums = np.ravel(vectors) @ weights
    total_weights = weights.sum(axis=0)
    centers = (weighted_sums + 7 / 5 * np.array([9, 20])) / (
        total_weights + 7 / 5 * np.array([3, 2])
    )
    assert classifier.centers.ravel() == pytest.approx(centers)
    labeled_weights = brute_force.memberships(vectors[:5], centers[:, None], m=2) ** 2
    assert classifier.shares[:, 0] == pytest.approx(
        labeled_weights[:3].sum(axis=0) / labeled_weights.sum(axis=0)
    )


def test_classifier_training_requires_a_valid_labeled_point(spark):
    points_df = create_points_df(spark, [[1], None], class_name=("string", [None, "a"]))
    with pytest.raises(NoPointsError, match="class"):
        supervised.MembershipClassifier.train(points_df, 1, Settings())

from datetime import date

import numpy as np
import pytest
from numpy.testing import assert_allclose

from penumbra import Model, Settings
from penumbra.operators import noise, refits
from penumbra.operators.blocks import packed
from penumbra.operators.overlap import merge_overlapping
from tests import brute_force
from tests.samples import INVALID_2D_VECTORS, make_blobs, create_points_df

TRUE_CENTERS = np.array([[0.0, 0.0], [30.0, 0.0]])
INITIAL_CENTERS = np.array([[5.0, 5.0], [20.0, 5.0]])
CLEAN_POINTS = make_blobs(TRUE_CENTERS, 500)
OUTLIERS = [[0, 4000], [35, 5000], [40, 3000]]
SETTINGS = Settings(fuzziness=2, epsilon=0.1, max_iter=10)


def fit_brute_force(points, start) -> np.ndarray:
    return brute_force.fit(points, start, m=2, epsilon=0.1, max_iter=10)[0]


@pytest.mark.parametrize("max_points, size", [(10_000, 500), (120, 120)])
def test_fit_from_sample_respects_size_limits_and_recovers_centers(
    spark, max_points, size
):
    points_df = create_points_df(spark, [*CLEAN_POINTS[1:], *INVALID_2D_VECTORS])
    model, n_sampled = refits.fit_from_sample(
        points_df, INITIAL_CENTERS, SETTINGS, max_share=0.5, max_points=max_points
    )
    assert n_sampled == size
    assert_allclose(
        model.centers, fit_brute_force(CLEAN_POINTS, INITIAL_CENTERS), atol=0.4
    )


def test_refit_excludes_outliers(spark):
    points_df = create_points_df(spark, [*CLEAN_POINTS, *OUTLIERS, *INVALID_2D_VECTORS])
    result = refits.refit_without_outliers(points_df, INITIAL_CENTERS, SETTINGS)
    dropped_ids = [row.point_id for row in result.dropped.collect()]
    assert len(dropped_ids) == 10 and {1000, 1001, 1002} < set(dropped_ids)
    inliers = np.delete([*CLEAN_POINTS, *OUTLIERS], dropped_ids, axis=0)
    assert_allclose(
        result.final.centers, fit_brute_force(inliers, result.first.centers), rtol=1e-9
    )


def test_fit_with_noise_cluster_is_robust_to_outliers(spark):
    assert (
        np.abs(
            fit_brute_force([*CLEAN_POINTS, *OUTLIERS], INITIAL_CENTERS) - TRUE_CENTERS
        ).max()
        > 5
    )
    with packed(
        create_points_df(spark, [*CLEAN_POINTS, *OUTLIERS, *INVALID_2D_VECTORS]), 2
    ) as blocks:
        centers = noise.fit_with_noise(
            blocks, Model(INITIAL_CENTERS, SETTINGS), noise_distance=10
        ).centers
        assert noise.count_signal_and_noise(blocks, centers, 10).tolist() == [
            [500, 500],
            [1, 2],
        ]
    assert_allclose(centers, TRUE_CENTERS, atol=0.15)


def test_each_period_warm_starts_from_previous_centers(spark):
    week_starts = [date(2025, 1, 13), None, date(1969, 12, 29)] * 300 + [
        date(2025, 1, 6)
    ]
    vectors = CLEAN_POINTS[:900] + np.tile([[6, 0], [99, 99], [0, 0]], (300, 1))
    points_df = create_points_df(spark, [*vectors, None], monday=("date", week_starts))
    first, second = refits.track_centers(
        points_df, points_df.monday, INITIAL_CENTERS, SETTINGS
    )
    assert [(period.first_day, period.n_points) for period in (first, second)] == [
        (date(1969, 12, 29), 300),
        (date(2025, 1, 13), 300),
    ]
    expected = fit_brute_force(
        vectors[::3], fit_brute_force(vectors[2::3], INITIAL_CENTERS)
    )
    assert_allclose(second.model.centers, expected, rtol=1e-9)


def test_overlapping_clusters_are_merged(spark):
    initial_centers = np.array([[-1.0, 0], [29, 0], [1, 0], [29, 0], [31, 1]])
    with packed(
        create_points_df(spark, [*CLEAN_POINTS, *INVALID_2D_VECTORS]), 2
    ) as blocks:
        model, merged_ids = merge_overlapping(
            blocks, Model(initial_centers, SETTINGS), max_overlap=0.15
        )
        _, unmerged_ids = merge_overlapping(
            blocks, Model(initial_centers, SETTINGS), max_overlap=1
        )
        _, fully_merged_ids = merge_overlapping(
            blocks, Model(TRUE_CENTERS, SETTINGS), max_overlap=0
        )
    assert (merged_ids, len(unmerged_ids), fully_merged_ids) == (
        [[0, 2], [1, 3, 4]],
        5,
        [[0, 1]],
    )
    assert_allclose(
        model.centers, fit_brute_force(CLEAN_POINTS, TRUE_CENTERS), atol=0.02
    )

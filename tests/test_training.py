import math

import numpy as np
import pytest
from numpy.testing import assert_allclose

from penumbra import Model, NoPointsError, Settings, fit
from penumbra.operators import blocks as blocks_module
from penumbra.operators import updates
from penumbra.operators.blocks import packed, scan_blocks
from penumbra.operators.evaluation import evaluate_model, cluster_sizes
from penumbra.operators.training import advance, fit_blocks, fit_many
from penumbra.runtime.frames import create_small_dataframe
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.samples import (
    INVALID_2D_VECTORS,
    TWO_BLOBS,
    make_blobs,
    get_query_plan,
    create_points_df,
)

TRAINING_POINTS = make_blobs([[0, 0], [20, 5], [5, 30]], [300, 200, 100], spread=4)
INITIAL_CENTERS = np.array([[1.0, 9.0], [9.0, 1.0], [12.0, 12.0]])


@pytest.fixture
def cloud(spark):
    return create_points_df(spark, [*TRAINING_POINTS, *INVALID_2D_VECTORS])


@pytest.mark.parametrize(
    "settings, start, final, passes",
    [
        pytest.param(Settings(2), [0, 10], [0.657718, 10.655660], 1, id="both move"),
        pytest.param(Settings(10), [0, 10], [0, 10], 0, id="settled at once"),
        pytest.param(
            Settings(2), [0.5, 7], [0.5, 10.636433], 1, id="one stays while one moves"
        ),
        pytest.param(
            Settings(2), [0, 0], [5.666667, 5.666667], 1, id="twins never part"
        ),
        pytest.param(
            Settings(2), [99], [5.666667], 1, id="one center goes to the mean"
        ),
    ],
)
def test_fit_converges_on_two_symmetric_blobs(spark, settings, start, final, passes):
    model = fit(create_points_df(spark, TWO_BLOBS), [[c, c] for c in start], settings)
    assert_allclose(model.centers, [[c, c] for c in final], atol=1e-6)
    assert (model.passes, model.stop_reason) == (passes, "converged")


def test_center_moves_only_when_shift_exceeds_epsilon_squared():
    def center_moves(shift: float) -> bool:
        model = Model(np.zeros((1, 1)), Settings(epsilon=0.5))
        return not model.advanced(np.array([[shift, 1.0]])).converged

    assert [center_moves(shift) for shift in (0.25, 0.26)] == [False, True]


def test_zero_weight_center_is_unchanged(spark):
    model = fit(
        create_points_df(spark, TWO_BLOBS), [[0, 0], [1e9, 0]], Settings(fuzziness=1.01)
    )
    assert model.centers[1].tolist() == [1e9, 0]
    assert model.summary(spark).select("n_candidates", "stop_reason").collect() == [
        (1, None),
        (1, "converged"),
    ]


@pytest.mark.parametrize(
    "m, epsilon, max_iter", [(10, 0.7, 5), (2, 0, 3), (1.2, 0.1, 30), (2, 1, 0)]
)
def test_fit_matches_reference_implementation(cloud, m, epsilon, max_iter):
    model = fit(cloud, INITIAL_CENTERS, Settings(m, epsilon, max_iter))
    centers, passes = brute_force.fit(
        TRAINING_POINTS, INITIAL_CENTERS, m, epsilon, max_iter
    )
    assert_allclose(model.centers, centers, rtol=1e-9)
    assert (model.passes, model.converged) == (passes, passes < max_iter)


def test_fit_is_consistent_under_translation_reordering_and_repartitioning(
    spark, cloud
):
    translated_df = create_points_df(spark, TRAINING_POINTS[::-1] + 1e6).repartition(7)
    assert_allclose(
        fit(translated_df, INITIAL_CENTERS + 1e6).centers - 1e6,
        fit(cloud, INITIAL_CENTERS).centers,
        atol=1e-7,
    )


def test_weight_of_two_is_equivalent_to_duplicating_point(spark):
    weights = [2.0, None, 0.0, -1.0, math.nan, math.inf] * 100
    weighted_df = create_points_df(spark, TRAINING_POINTS, count=("double", weights))
    centers, _ = brute_force.fit(
        [*TRAINING_POINTS[::6], *TRAINING_POINTS[::6], *TRAINING_POINTS[1::6]],
        INITIAL_CENTERS,
        m=2,
    )
    assert_allclose(
        fit(weighted_df, INITIAL_CENTERS, Settings(2), weight="count").centers,
        centers,
        rtol=1e-9,
    )


def test_missing_features_are_excluded_from_means(spark):
    points_df = create_points_df(
        spark, [[2, None, None], [4, 10, None], [None] * 3, [math.nan, 1, 1]]
    )
    assert_allclose(
        fit(points_df, [[0, 0, 7]], allow_missing=True).centers, [[3, 10, 7]]
    )


def test_random_initialization_is_reproducible_and_accepts_float_features(spark):
    points_df = create_points_df(spark, TWO_BLOBS).selectExpr(
        "point_id", "CAST(features AS array<float>) AS features"
    )
    model, refit_model = (
        fit(df, k=8, seed=3) for df in (points_df, points_df.repartition(4))
    )
    assert np.array_equal(model.start, refit_model.start)
    assert len(model.start) == 8 and all(
        center in TWO_BLOBS for center in model.start.tolist()
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"fuzziness": 1},
        {"fuzziness": math.nan},
        {"epsilon": -0.1},
        {"max_iter": -1},
        {"smoothing": 0},
        {"smoothing": math.inf},
    ],
)
def test_rejects_out_of_range_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)


def test_fit_rejects_invalid_inputs(spark, cloud):
    missing_cluster_df = create_small_dataframe(
        spark, [(1, [0.0, 0.0])], "cluster_id int, center array<double>"
    )
    for initial_centers in ([], [[1, 2], [3]], [[1, math.nan]], missing_cluster_df):
        with pytest.raises(ValueError, match="center"):
            fit(cloud, initial_centers)
    with pytest.raises(ValueError, match="invalid points"):
        fit(cloud, INITIAL_CENTERS, strict=True)
    with pytest.raises(NoPointsError):
        fit(create_points_df(spark, INVALID_2D_VECTORS), INITIAL_CENTERS)
    with pytest.raises(NoPointsError):
        fit(create_points_df(spark, []))


def test_fit_many_matches_individual_fits(cloud):
    models = {
        m: Model(INITIAL_CENTERS[: int(m)], Settings(m, max_iter=int(m) * 3))
        for m in (1.5, 2, 3)
    }
    with packed(cloud, 2) as blocks:
        fitted_models = fit_many(blocks, models)
    for m, model in fitted_models.items():
        centers, passes = brute_force.fit(
            TRAINING_POINTS, model.start, m, max_iter=int(m) * 3
        )
        assert_allclose(model.centers, centers, rtol=1e-9)
        assert model.passes == passes


@pytest.mark.parametrize(
    "limit", ["MAX_UNMERGED_VALUES", "SPREAD_PAIRS", "BLOCK_VALUES"]
)
def test_large_input_code_paths_match_reference_implementation(
    cloud, monkeypatch, limit
):
    monkeypatch.setattr(blocks_module, limit, 8)
    centers, _ = brute_force.fit(TRAINING_POINTS, INITIAL_CENTERS, m=2)
    with packed(cloud, 2) as blocks:
        model = fit_blocks(blocks, Model(INITIAL_CENTERS, Settings(2)))
        assert_allclose(model.centers, centers, rtol=1e-9)
        assert cluster_sizes(blocks, centers).tolist() == brute_force.sizes(
            TRAINING_POINTS, centers
        )


def test_fit_tolerates_cache_eviction_and_blocks_are_unpersisted_on_exit(cloud):
    with packed(cloud, 2) as blocks:
        model = advance(blocks, Model(INITIAL_CENTERS))
        blocks.frame.unpersist(blocking=True).persist()
        model = fit_blocks(blocks, model)
    assert_allclose(
        model.centers,
        brute_force.fit(TRAINING_POINTS, INITIAL_CENTERS, m=10)[0],
        rtol=1e-9,
    )
    assert not blocks.frame.storageLevel.useMemory


def test_model_save_load_round_trip(spark, cloud, out_dir):
    model = fit(cloud, INITIAL_CENTERS, Settings(2, max_iter=2))
    model.save(spark, out_dir)
    loaded_model = Model.load(spark, out_dir)
    assert loaded_model.settings == model.settings
    assert loaded_model.history(spark).collect() == model.history(spark).collect()


def test_dataframe_operators_match_single_fit_iteration(spark, cloud):
    settings = Settings(2, epsilon=1.4, max_iter=1)
    history = (
        fit(cloud, INITIAL_CENTERS, settings).history(spark).drop("iteration").collect()
    )
    assert {row.moved for row in history} == {True, False}
    single_model_df = updates.weighted_sums(cloud, INITIAL_CENTERS, settings)
    by_model_df = updates.weighted_sums_by_model(
        cloud, 2, {"only": Model(INITIAL_CENTERS, settings)}
    )
    assert get_query_plan(single_model_df).count("Exchange") == 1
    for sums_df in (single_model_df, by_model_df):
        updated_df = updates.update_centers(
            updates.candidate_centers(sums_df), settings.epsilon
        )
        columns = (
            "cluster_id center candidate new_center total_weight shift moved".split()
        )
        assert_same_rows(updated_df.select(columns).collect(), history)
        expected = (
            sum(row.moved for row in history),
            max(row.shift for row in history),
            False,
        )
        assert_same_rows(updates.has_converged(updated_df).collect(), [expected])


def test_no_valid_points_leaves_centers_unchanged_and_validity_indices_undefined(spark):
    invalid_df = create_points_df(spark, INVALID_2D_VECTORS)
    model = Model(INITIAL_CENTERS)
    sums_df = updates.weighted_sums_by_model(invalid_df, 2, {"only": model})
    convergence_df = updates.has_converged(
        updates.update_centers(updates.candidate_centers(sums_df))
    )
    assert convergence_df.collect() == [(0, 0, True)]
    metrics = evaluate_model(scan_blocks(invalid_df, 2), model)
    assert (metrics.n_points, metrics.partition_entropy, metrics.xie_beni) == (
        0,
        None,
        None,
    )

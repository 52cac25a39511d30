import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.testing import assert_allclose

from penumbra import Settings
from penumbra.functions import kernels
from tests import brute_force

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
coordinate = st.integers(-3, 3).map(float) | st.floats(-1e6, 1e6, width=32)
vectors = arrays(float, st.tuples(st.integers(1, 12), st.just(3)), elements=coordinate)
fuzziness = st.sampled_from([1.125, 1.25, 1.5, 2.0, 3.0, 10.0])


@hypothesis_settings
@given(vectors, vectors, st.sampled_from([0.0, 1e9]))
def test_fast_distances_are_accurate_far_from_origin(centers, points, offset):
    centers = centers + offset
    points = points + offset
    expected = brute_force.distances(points, centers).T
    assert_allclose(kernels.fast_distances(centers, points.T), expected, rtol=1e-10)


@hypothesis_settings
@given(vectors, vectors)
def test_nearest_center_is_exact_and_breaks_ties_by_lowest_index(centers, points):
    expected = brute_force.distances(points, centers)
    assert np.array_equal(
        kernels.nearest_center_indices(centers, points.T), expected.argmin(axis=1)
    )
    assert np.array_equal(
        kernels.nearest_distances(centers, points.T), expected.min(axis=1)
    )


@hypothesis_settings
@given(vectors, vectors, fuzziness)
def test_memberships_and_weights_match_brute_force(centers, points, m):
    expected = brute_force.memberships(points, centers, m).T
    distances = kernels.distances(centers, points.T)
    assert_allclose(kernels.memberships(distances, Settings(m)), expected, rtol=1e-10)
    assert_allclose(
        kernels.compute_fit_weights(distances, Settings(m)), expected**m, rtol=1e-10
    )


@hypothesis_settings
@given(vectors, vectors, fuzziness)
def test_candidate_centers_lie_within_bounding_box(centers, points, m):
    sums = kernels.weighted_sums(centers, points.T, settings=Settings(m))
    candidates = sums[:, :-1] / sums[:, -1:]
    assert (candidates >= points.min(axis=0) - 1e-6).all()
    assert (candidates <= points.max(axis=0) + 1e-6).all()


def test_fuzziness_near_one_neither_overflows_nor_divides_by_zero():
    distances = np.array([[0.0, 1e5], [1e5, 1e5]])
    assert kernels.memberships(distances, Settings(1.01)).tolist() == [
        [1, 0.5],
        [0, 0.5],
    ]


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 4)), min_size=1),
    st.integers(1, 4),
)
def test_selects_first_k_distinct_points_per_group(rows, k):
    groups, values = np.array(rows).T
    indices = kernels.first_k_distinct_indices(
        values[None], groups, -np.arange(len(rows)), k
    )
    for group in set(groups):
        expected = list(dict.fromkeys(values[groups == group][::-1]))[:k]
        assert [
            values[i] for i in np.concatenate(indices) if groups[i] == group
        ] == expected


def test_random_draws_are_uniform_independent_and_deterministic_per_id():
    ids = 5_000_000_000 + np.arange(40_000)
    draws = kernels.uniforms(ids, 6, 42, -1)
    assert np.abs(np.sort(draws) - np.linspace(0, 1, len(ids))).max() < 0.015
    assert np.abs(np.corrcoef(draws[:, 1:], draws[:, :-1]) - np.eye(12)).max() < 0.025
    assert np.array_equal(kernels.uniforms(ids[::-7], 6, 42, -1), draws[:, ::-7])
    assert not np.isin(kernels.uniforms(ids[:99], 6, 42, -2), draws).any()

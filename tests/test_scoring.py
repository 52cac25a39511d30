import re

import numpy as np
import pytest

from penumbra import Settings
from penumbra.operators import scoring
from penumbra.sources.tables import read_table
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.samples import (
    INVALID_2D_VECTORS,
    make_blobs,
    get_query_plan,
    create_points_df,
)


@pytest.fixture(params=["inline", "in batches"])
def either_method(request, monkeypatch):
    if request.param == "in batches":
        monkeypatch.setattr(scoring, "MAX_INLINE_CENTERS", 0)


@pytest.mark.usefixtures("either_method")
class TestScores:
    def test_matches_hand_computed_values(self, spark):
        points_df = create_points_df(spark, [[0], [1], [2], [3]])
        rows = scoring.score(points_df, [[0], [4]], Settings(fuzziness=3)).collect()
        expected_memberships = [4.001 / 4.002, 3.001 / 4.002, 0.5, 1.001 / 4.002]
        assert [row.memberships[0] for row in rows] == pytest.approx(
            expected_memberships, rel=1e-12
        )
        assert [(row.cluster_id, row.distance) for row in rows] == [
            (0, 0),
            (0, 1),
            (0, 2),
            (1, 1),
        ]

    def test_matches_brute_force_and_skips_invalid_points(self, spark):
        centers = [[0, 0], [5, 5], [0, 0], [9, -3]]
        points = make_blobs(centers, 50, spread=3)
        scored_df = scoring.score(
            create_points_df(spark, [*points, *INVALID_2D_VECTORS]), centers
        )
        distances = brute_force.distances(points, centers)
        memberships = brute_force.memberships(points, centers, m=10)
        expected = [
            (point_id, list(d), list(u), d.argmin(), d.min(), u.max())
            for point_id, (d, u) in enumerate(zip(distances, memberships))
        ]
        assert_same_rows(
            scored_df.select("point_id", *scoring.SCORE_COLUMNS).collect(), expected
        )

    def test_memberships_are_numerically_stable_at_extreme_distances(self, spark):
        points_df = create_points_df(spark, [[0], [1e300]])
        rows = scoring.score(
            points_df, [[0], [1e5]], Settings(fuzziness=1.01)
        ).collect()
        assert [row.memberships for row in rows] == [[1, 0], [0.5, 0.5]]

    def test_top_memberships_break_ties_by_cluster_and_are_not_rescaled(self, spark):
        centers = [[9], [1], [-1], [1]]
        top_df = scoring.top_memberships(
            create_points_df(spark, [[0]]), centers, 2, Settings(2)
        )
        membership = pytest.approx(brute_force.memberships([[0]], centers, m=2)[0, 1])
        assert top_df.drop("features").collect() == [
            (0, 1, 1, membership),
            (0, 2, 2, membership),
        ]
        assert (
            scoring.top_memberships(create_points_df(spark, [[0]]), centers, 9).count()
            == 4
        )

    def test_ambiguous_points_include_exact_ties(self, spark):
        points_df = create_points_df(spark, [[0], [2], [2.05], [3]])
        rows = scoring.ambiguous_points(
            points_df, [[0], [4]], 0.1, Settings(2)
        ).collect()
        assert [(row.point_id, row.first_cluster) for row in rows] == [(1, 0), (2, 1)]
        assert scoring.ambiguous_points(points_df, [[0]], 0.1).isEmpty()

    def test_overlapping_members_threshold_is_inclusive(self, spark):
        members_df = scoring.overlapping_members(
            create_points_df(spark, [[2], [3]]), [[0], [4]], 0.5
        )
        rows = members_df.select("point_id", "cluster_id", "n_clusters").collect()
        assert rows == [(0, 0, 2), (0, 1, 2), (1, 1, 1)]

    def test_cluster_members_preserves_input_columns(self, spark):
        points_df = create_points_df(
            spark, [[2], [3], None], distance=("string", "abc")
        )
        assert scoring.cluster_members(points_df, [[0], [4]], 1).collect() == [
            (1, [3], "b")
        ]


def test_scoring_is_single_stage_with_predicate_pushdown_and_column_pruning(
    spark, small_dir
):
    labeled_df = scoring.assign_clusters(
        read_table(spark, small_dir, "points"), np.eye(6)[:5]
    )
    plan = get_query_plan(
        labeled_df.filter("source_id = 7 AND cluster_id = 1").select("point_id")
    )
    assert not re.search("Exchange|Join|Python|Arrow|pow", plan)
    assert "EqualTo(source_id,7)" in plan and "observed_at" not in plan
    assert plan.count("SQRT") == 5


@pytest.mark.parametrize("k", [7, 200])
def test_predicate_pushdown_with_many_centers(spark, small_dir, k):
    centers = np.random.default_rng(0).normal(size=(k, 6))
    labeled_df = scoring.assign_clusters(
        read_table(spark, small_dir, "points"), centers
    )
    filtered_df = labeled_df.filter("source_id = 7 AND cluster_id = 1").select(
        "point_id", "membership"
    )
    plan = get_query_plan(filtered_df, "formatted")
    assert "EqualTo(source_id,7)" in plan and "observed_at" not in plan
    assert plan.count("score_batch") == 1


@pytest.mark.parametrize("k, dim", [(8, 4), (6, 6), (1, 36)])
def test_largest_inline_expressions_stay_under_jit_method_size_limit(
    spark, small_dir, k, dim
):
    centers = np.random.default_rng(0).normal(size=(k, dim))
    top_df = scoring.top_memberships(read_table(spark, small_dir, "points"), centers, 3)
    [method_size] = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(top_df, "codegen")
    )
    assert int(method_size) < 8000

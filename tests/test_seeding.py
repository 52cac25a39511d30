from collections import Counter

import numpy as np
import pytest

from penumbra import NoPointsError
from penumbra.operators import sampling, seeding
from penumbra.operators.blocks import packed
from penumbra.operators.sampling import sample_centers
from tests import brute_force
from tests.samples import INVALID_2D_VECTORS, TWO_BLOBS, make_blobs, create_points_df


def test_sampling_is_uniform_over_rows_including_duplicates(spark):
    vectors = [[0, 0]] * 3 + [[1, 1], [2, 2], *INVALID_2D_VECTORS]
    samples = sample_centers(
        create_points_df(spark, vectors), 2, k=10, seeds=range(500)
    ).collect()
    assert len({(row.seed, row.cluster_id) for row in samples}) == len(samples) == 5000
    assert all(row.center == vectors[row.point_id] for row in samples)
    counts = Counter(row.point_id for row in samples)
    assert set(counts) == set(range(5)) and all(880 < n < 1120 for n in counts.values())


def test_sampling_is_independent_of_partitioning_and_bucket_depth(spark, monkeypatch):
    points_df = create_points_df(spark, make_blobs([[0, 0]], 3000))
    expected = sorted(sample_centers(points_df, 2, seeds=[1, -2]).collect())
    assert sorted(sample_centers(points_df, 2, seeds=[1]).collect()) == expected[5:]
    monkeypatch.setattr(sampling, "BUCKET_BITS", 3)
    deep_bucket_samples_df = sample_centers(
        points_df.repartition(5), 2, seeds=[1, -2], max_bucket_rows=20
    )
    assert sorted(deep_bucket_samples_df.collect()) == expected


def test_sampling_without_replacement(spark):
    points_df = create_points_df(spark, TWO_BLOBS)
    samples = sample_centers(points_df, 2, k=6, replace=False).collect()
    assert sorted(row.center for row in samples) == TWO_BLOBS
    with pytest.raises(ValueError, match="7 different points from 6"):
        sample_centers(points_df, 2, k=7, replace=False)


def test_sampling_requires_a_valid_point(spark):
    with pytest.raises(NoPointsError):
        sample_centers(create_points_df(spark, INVALID_2D_VECTORS), 2)


def test_seeding_finds_small_distant_cluster_despite_many_duplicates(spark):
    true_centers = [[0, 0], [40, 0], [0, 40], [300, 300]]
    vectors = np.vstack(
        [make_blobs(true_centers, [900, 600, 300, 12]), np.zeros((1000, 2))]
    )
    selected_ids = []
    for points_df in (
        create_points_df(spark, vectors),
        create_points_df(spark, vectors).repartition(5),
    ):
        with packed(points_df, 2, "point_id") as blocks:
            point_ids, seed_centers = seeding.select_seed_centers(blocks, 4)
        assert np.array_equal(seed_centers, vectors[point_ids])
        assert brute_force.distances(true_centers, seed_centers).min(axis=1).max() < 1.5
        selected_ids.append(sorted(point_ids))
    assert selected_ids[0] == selected_ids[1]


@pytest.mark.parametrize("k, expected", [(3, 3), (7, 7), (9, 7)])
def test_seed_centers_are_unique_and_capped_at_distinct_point_count(spark, k, expected):
    vectors = [[1000.0**power] for power in range(-3, 4)] * 100
    with packed(create_points_df(spark, vectors), 1, "point_id") as blocks:
        _, seed_centers = seeding.select_seed_centers(blocks, k)
    assert len(np.unique(seed_centers)) == len(seed_centers) == expected


def test_empty_clusters_are_reseeded_sequentially_from_farthest_points(spark):
    points_df = create_points_df(spark, [[0], [9], [-10], [10], [10], None])
    with packed(points_df, 1, "point_id") as blocks:
        centers, point_id_by_cluster = seeding.reseed_empty(
            blocks, [[0], [0], [0], [0]]
        )
    assert (centers.ravel().tolist(), point_id_by_cluster) == (
        [0, -10, 10, 9],
        {1: 2, 2: 3, 3: 1},
    )

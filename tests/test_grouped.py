import numpy as np
import pytest

from penumbra import Settings, fit_groups
from penumbra.operators import grouped
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.samples import make_blobs, create_points_df, with_read_counter


def compute_expected_models(vectors, keys, k):
    for key in set(keys) - {None}:
        group_vectors = [
            vector for vector, row_key in zip(vectors, keys) if row_key == key
        ]
        if valid_vectors := [
            tuple(vector) for vector in group_vectors if brute_force.is_valid(vector, 2)
        ]:
            centers, n_passes = brute_force.fit(
                valid_vectors, list(dict.fromkeys(valid_vectors))[:k], m=2
            )
            for cluster_id, size in enumerate(
                brute_force.sizes(valid_vectors, centers)
            ):
                yield key, cluster_id, centers[cluster_id].tolist(), size, len(
                    valid_vectors
                ), n_passes


@pytest.mark.parametrize(
    "limits",
    [
        pytest.param({}, id="all light"),
        pytest.param({"max_light_rows": 100}, id="one heavy"),
        pytest.param({"max_light_rows": 1}, id="nearly all heavy"),
        pytest.param({"max_light_rows": 25, "wave_size": 4}, id="several waves"),
    ],
)
def test_fit_groups_matches_independent_per_group_fits(spark, monkeypatch, limits):
    monkeypatch.setattr(grouped, "BATCH_ROWS", 64)
    vectors = make_blobs([[0, 0], [30, 0], [0, 30]], 200, spread=5).tolist()
    source_ids = np.random.default_rng(0).integers(15, size=len(vectors))
    keys = [
        "busy" if i % 3 == 0 else f"source {source_id}"
        for i, source_id in enumerate(source_ids)
    ]
    edge_case_rows = [
        ("copies", [0.0, 1.0]),
        ("copies", [-0.0, 1.0]),
        ("copies", [5.0, 5.0]),
        ("alone", [1.0, 1.0]),
        ("invalid", [1.0]),
        ("busy", None),
        (None, [2.0, 2.0]),
    ]
    keys += [key for key, _ in edge_case_rows]
    vectors += [vector for _, vector in edge_case_rows]

    input_df = create_points_df(spark, vectors, sender=("string", keys)).repartition(4)
    points_df, rows_read = with_read_counter(input_df)
    models_df = fit_groups(points_df, "sender", 2, 3, Settings(2), **limits)
    assert_same_rows(models_df.collect(), compute_expected_models(vectors, keys, 3))
    assert rows_read.value == len(vectors)


def test_fit_groups_returns_no_models_without_valid_points(spark):
    points_df = create_points_df(spark, [None], sender=("int", [1]))
    assert fit_groups(points_df, "sender", 2, 3).collect() == []

import math
from functools import partial

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from penumbra import (
    NoPointsError,
    Settings,
    random_points,
    valid_points,
    validate_points,
)
from penumbra.functions import vectors
from penumbra.operators import preparation
from penumbra.operators.validation import check_schema, invalid_points
from penumbra.plans import preparation as plans
from penumbra.runtime.joins import lookup_join
from tests.samples import (
    INVALID_2D_VECTORS,
    TWO_BLOBS,
    create_points_df,
    with_read_counter,
)


def test_validation_reports_first_applicable_error_per_row(spark):
    rows = validate_points(
        create_points_df(spark, [None, [], [1, 2], *INVALID_2D_VECTORS[2:]])
    ).collect()
    assert {row.expected_dims for row in rows} == {2}
    assert [(row.n_dims, row.error) for row in rows] == [
        (0, "empty"),
        (0, "empty"),
        (2, None),
        (1, "dimension"),
        (3, "dimension"),
        (2, "bad_token"),
        (2, "non_finite"),
        (2, "non_finite"),
    ]


def test_input_is_split_into_valid_and_invalid_points(spark):
    points_df = create_points_df(
        spark, [*TWO_BLOBS, *INVALID_2D_VECTORS, [None, math.nan], [0, None]]
    )
    assert [row.features for row in valid_points(points_df, 2).collect()] == TWO_BLOBS
    reasons = [row.reason for row in invalid_points(points_df, 2).collect()]
    assert (
        len(reasons) == len(INVALID_2D_VECTORS) + 2
        and reasons[-2:] == ["bad_token"] * 2
    )


def test_strict_validation_fails_on_errors_and_on_empty_input(spark):
    validate_points(create_points_df(spark, TWO_BLOBS), strict=True)
    with pytest.raises(ValueError, match="dimension: 1"):
        validate_points(create_points_df(spark, [[1, 2], [1, 2, 3]]), strict=True)
    with pytest.raises(NoPointsError):
        validate_points(create_points_df(spark, []), strict=True)


@pytest.mark.parametrize(
    "columns", ["1 point_id", "1 point_id, 'a' features", "array(1) features"]
)
def test_invalid_schema_is_rejected(spark, columns):
    with pytest.raises(TypeError):
        check_schema(spark.sql(f"SELECT {columns}"))


def test_vector_operators_return_value_or_error(spark):
    other_vectors = [[4.0, 6.0], [1.0], None, [1.0, 1.0]]
    pairs_df = create_points_df(
        spark,
        [[1, 2], [1, 2], [1, 2], [1, math.inf]],
        other=("array<double>", other_vectors),
        factor=("double", [-2.0, None, math.nan, 1.0]),
    )
    errors = [None, "dimension", "unusable", "unusable"]
    sums_df = preparation.add_vectors(pairs_df, "features", "other").select(
        "sum", "error"
    )
    assert sums_df.collect() == list(zip([[5, 8], None, None, None], errors))
    distances_df = preparation.vector_distances(pairs_df, "features", "other").select(
        "distance", "error"
    )
    assert distances_df.collect() == list(zip([5, None, None, None], errors))
    products = preparation.scale_vectors(pairs_df, "features", "factor").collect()
    assert [row.product or row.error for row in products] == [
        [-2, -4],
        "bad_factor",
        "bad_factor",
        "unusable",
    ]


@pytest.mark.parametrize("combine", [vectors.add, vectors.distance, vectors.dot])
def test_vector_functions_raise_on_length_mismatch(spark, combine):
    pair_df = create_points_df(spark, [[1, 2]], other=("array<double>", [[1.0]]))
    with pytest.raises(SparkRuntimeException, match="lengths 2 and 1"):
        pair_df.select(combine("features", "other")).collect()


def test_scaler_standardizes_features_and_zeroes_constant_ones(spark):
    points_df = create_points_df(
        spark, [[1, 0.1], [3, 0.1], [8, 0.1], *INVALID_2D_VECTORS]
    )
    scaler = preparation.Scaler.of(points_df, 2)
    scaled = np.array([row.features for row in scaler.transform(points_df).collect()])
    assert (scaled[:, 0].mean(), scaled[:, 0].std()) == pytest.approx((0, 1))
    assert scaled[:, 1].tolist() == [0, 0, 0]
    assert scaler.restore(scaled) == pytest.approx(
        np.array([[1, 0.1], [3, 0.1], [8, 0.1]])
    )


def test_missing_features_are_imputed_from_centers(spark):
    points_df = create_points_df(
        spark, [[5, None], [0, None], [None, None], [0, 0], [math.nan, None]]
    )
    imputed_df = preparation.impute_missing(
        points_df, [[0, 100], [10, 200]], Settings(2)
    )
    assert imputed_df.select("point_id", "dim", "n_known", "imputed").collect() == [
        (0, 1, 1, 150),
        (1, 1, 1, pytest.approx(100)),
    ]


def test_random_points_are_uniform_and_independent(spark):
    n = 20_000
    values = np.array(
        [row.features for row in random_points(spark, n, 4, -5, 5).collect()]
    )
    assert values.shape == (n, 4) and -5 <= values.min() and values.max() < 5
    uniform_cdf = (np.sort(values, axis=0) + 5) / 10
    assert np.abs(uniform_cdf - np.arange(n)[:, None] / n).max() < 3 / math.sqrt(n)
    correlations = np.corrcoef(np.hstack([values[:-1], values[1:]]).T) - np.eye(8)
    assert np.abs(correlations).max() < 5 / math.sqrt(n)


def test_random_points_depend_only_on_seed_and_id(spark):
    rows = random_points(spark, 50, 3, 0, 1, seed=1).collect()
    assert random_points(spark, 999, 3, 0, 1, seed=1).take(50) == rows
    assert not any(
        row in rows for row in random_points(spark, 50, 3, 0, 1, seed=2).collect()
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_corrections_are_joined_once(
    spark, small_dir, monkeypatch, max_broadcast_bytes
):
    join = partial(lookup_join, max_broadcast_bytes=max_broadcast_bytes)
    counters = []

    def join_with_counter(*args, **kwargs):
        joined_df, counter = with_read_counter(join(*args, **kwargs))
        counters.append(counter)
        return joined_df

    monkeypatch.setattr(plans, "lookup_join", join_with_counter)
    assert plans.add_vectors(spark, small_dir).collect()
    n_points = spark.read.parquet(f"{small_dir}/points.parquet").count()
    assert [counter.value for counter in counters] == [n_points]

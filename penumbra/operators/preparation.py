"""Feature preprocessing for clustering: vector arithmetic, scaling and imputation."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    avg,
    col,
    greatest,
    isnull,
    least,
    posexplode,
    stddev_pop,
    when,
)

from penumbra.centers import Centers, to_center_matrix
from penumbra.functions import vectors
from penumbra.functions.expressions import (
    double_array,
    is_finite,
    with_column_no_pushdown,
)
from penumbra.operators.scoring import score
from penumbra.operators.validation import NoPointsError, valid_points
from penumbra.settings import Settings


def add_vectors(df: DataFrame, left: str, right: str) -> DataFrame:
    """Add the element-wise ``sum`` of two vector columns, or an ``error`` for invalid input."""
    error = vectors.pair_invalid_reason(left, right)
    return _with_result_or_error(df, error, "sum", vectors.add(left, right))


def scale_vectors(df: DataFrame, vector: str, factor: str) -> DataFrame:
    """Add the ``product`` of a vector and a scalar column, or an ``error`` for invalid input."""
    error = when(~vectors.is_usable(vector), "unusable").when(
        ~is_finite(factor), "bad_factor"
    )
    return _with_result_or_error(df, error, "product", vectors.scale(vector, factor))


def vector_distances(df: DataFrame, left: str, right: str) -> DataFrame:
    """Add the ``distance`` between two vector columns, or an ``error`` for invalid input."""
    error = vectors.pair_invalid_reason(left, right)
    return _with_result_or_error(df, error, "distance", vectors.distance(left, right))


class FeatureStats(NamedTuple):
    """The range, mean and population standard deviation of each feature."""

    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray


def compute_feature_stats(points: DataFrame, dim: int) -> FeatureStats:
    """Compute feature statistics over the valid points in one scan, raising if there are none."""
    rows = (
        valid_points(points, dim)
        .select(posexplode("features").alias("dim", "value"))
        .groupBy("dim")
        .agg(F.min("value"), F.max("value"), avg("value"), stddev_pop("value"))
        .collect()
    )
    if not rows:
        raise NoPointsError()
    return FeatureStats(*np.array(sorted(rows)).T[1:])


@dataclass(frozen=True, eq=False)
class Scaler:
    """Standardizes features so that none dominates distances because of its scale.

    Attributes:
        means: Each feature's mean.
        scales: Each feature's population standard deviation, or 1 for a constant feature.
    """

    means: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, points: DataFrame, dim: int) -> Scaler:
        """Fit a scaler to the valid points of a DataFrame."""
        low, high, mean, stddev = compute_feature_stats(points, dim)
        has_variance = (low < high) & (stddev > 0)
        return cls(np.clip(mean, low, high), np.where(has_variance, stddev, 1.0))

    def transform(self, points: DataFrame) -> DataFrame:
        """Return the valid points with standardized features."""
        means = double_array(self.means)
        scales = double_array(self.scales)
        scaled = F.transform(
            "features", lambda value, i: (value - means[i]) / scales[i]
        )
        return with_column_no_pushdown(
            valid_points(points, len(self.means)), "features", scaled
        )

    def standardize(self, centers: np.ndarray) -> np.ndarray:
        """Convert centers from original units to standardized units."""
        return (centers - self.means) / self.scales

    def restore(self, centers: np.ndarray) -> np.ndarray:
        """Convert centers from standardized units back to original units."""
        return centers * self.scales + self.means


def impute_missing(
    points: DataFrame, centers: Centers, settings: Settings = Settings()
) -> DataFrame:
    """Return a row per missing feature with its ``dim``, the point's ``n_known``, and ``imputed``.

    The imputed value is the u^m-weighted mean of the centers' coordinates, with memberships from
    the known features. Points need at least one known feature, and all known ones must be finite.
    """
    centers = to_center_matrix(centers)
    coords = double_array(centers.T)[col("dim")]
    # Dividing by the maximum membership preserves the ratios and avoids underflow in the powers.
    max_membership = array_max("memberships")
    weights = F.transform(
        "memberships", lambda u: (u / max_membership) ** settings.fuzziness
    )
    mean = vectors.dot("_weights", coords) / vectors.total("_weights")
    incomplete_df = points.filter(vectors.has_null("features"))
    return (
        score(
            incomplete_df,
            centers,
            settings,
            columns=["memberships"],
            allow_missing=True,
        )
        .withColumns(
            {"_weights": weights, "n_known": array_size(array_compact("features"))}
        )
        .select("*", posexplode("features").alias("dim", "_given"))
        .filter(col("_given").isNull())
        .withColumn(
            "imputed", least(greatest(mean, array_min(coords)), array_max(coords))
        )
        .drop("memberships", "_weights", "_given")
    )


def _with_result_or_error(
    df: DataFrame, error: Column, name: str, value: Column
) -> DataFrame:
    return df.withColumn("error", error).withColumn(name, when(isnull("error"), value))

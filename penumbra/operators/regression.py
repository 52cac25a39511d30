"""Regression with one linear model per cluster, weighting their predictions by membership.

This is the fuzzy model of Takagi and Sugeno (1985), with each local model fitted independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from penumbra.centers import Centers, to_center_matrix
from penumbra.functions import kernels, vectors
from penumbra.functions.expressions import double_array, is_finite
from penumbra.operators.blocks import Statistic, scan_blocks
from penumbra.operators.scoring import score
from penumbra.operators.validation import NoPointsError
from penumbra.runtime.frames import create_small_dataframe
from penumbra.settings import Settings

DEFAULT_RIDGE = 0.001


@dataclass(frozen=True, eq=False)
class MembershipRegressor:
    """A linear model for each fixed center, with an intercept and one slope per feature."""

    centers: np.ndarray
    intercepts: np.ndarray
    slopes: np.ndarray
    settings: Settings

    @classmethod
    def train(
        cls,
        points: DataFrame,
        target_col: str,
        centers: Centers,
        settings: Settings,
        ridge: float = DEFAULT_RIDGE,
    ) -> MembershipRegressor:
        """Train in one scan on the valid points with a finite target, raising if there are none.

        A cluster's model minimizes the squared errors of all points, weighted by u^m, plus
        ``ridge`` times its squared slopes.
        """
        if not ridge > 0:
            raise ValueError(f"ridge must be above 0, not {ridge}")
        centers = to_center_matrix(centers)
        k, dim = centers.shape
        training_df = points.select(
            "features", col(target_col).cast("double").alias("target")
        )
        blocks = scan_blocks(training_df.filter(is_finite("target")), dim, "target")
        statistic = Statistic(
            partial(_weighted_moments, settings=settings),
            centers,
            ("features", "target"),
        )
        moments = blocks.total(statistic).reshape(k, dim + 2, dim + 2)
        if not moments.any():
            raise NoPointsError()

        sums = moments[:, :-1, -1]
        weights = moments[:, -1:, -1]
        means = np.divide(sums, weights, out=np.zeros_like(sums), where=weights > 0)
        scatter = moments[:, :-1, :-1] - sums[:, :, None] * means[:, None, :]
        regularized = scatter[:, :dim, :dim] + ridge * np.eye(dim)
        slopes = np.array(
            [
                _solve_least_squares(*system)
                for system in zip(regularized, scatter[:, :dim, dim])
            ]
        )
        intercepts = means[:, dim] - (slopes * (centers + means[:, :dim])).sum(axis=1)
        return cls(centers, intercepts, slopes, settings)

    def predict(self, points: DataFrame) -> DataFrame:
        """Add a ``predicted`` column to the valid points, without a shuffle."""
        intercepts = double_array(self.intercepts)
        predictions = transform(
            double_array(self.slopes),
            lambda slopes, cluster: intercepts[cluster]
            + vectors.dot("features", slopes),
        )
        scored_df = score(points, self.centers, self.settings, columns=["memberships"])
        predicted_df = scored_df.withColumn(
            "predicted", vectors.dot("memberships", predictions)
        )
        return predicted_df.drop("memberships")

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cluster_id``, with its ``center``, ``intercept`` and ``slopes``."""
        rows = zip(range(len(self.centers)), self.centers, self.intercepts, self.slopes)
        schema = "cluster_id int, center array<double>, intercept double, slopes array<double>"
        return create_small_dataframe(spark, rows, schema)


def _weighted_moments(
    centers: np.ndarray, points: np.ndarray, targets: np.ndarray, settings: Settings
) -> np.ndarray:
    """Stack each cluster's weighted Gram matrix of (offsets from its center, target, 1).

    Offsets lose less precision than raw features would when the means are subtracted.
    """
    weights = kernels.compute_fit_weights(kernels.distances(centers, points), settings)
    terms = np.vstack([points, targets, np.ones_like(targets)])
    matrices = []
    for center, cluster_weights in zip(centers, weights):
        terms[: len(center)] = points - center[:, None]
        matrices.append((terms * cluster_weights) @ terms.T)
    return np.vstack(matrices)


def _solve_least_squares(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a linear system after scaling it to a unit diagonal.

    Uses least squares because an extreme value can make the ridge term numerically negligible.
    """
    scales = 1 / np.sqrt(np.abs(np.diag(matrix)))
    scaled_matrix = matrix * scales * scales[:, None]
    return scales * np.linalg.lstsq(scaled_matrix, rhs * scales, rcond=None)[0]

"""Fuzzy c-means training.

Each iteration computes every point's memberships u from the current centers, then computes each
candidate center as the u^m-weighted mean of all points (Bezdek, Ehrlich and Full, 1984). It takes
one scan of the cached points, regardless of the number of clusters or models. Every iteration
reads from the same cache, so lineage does not grow with the number of iterations.
"""

from __future__ import annotations

import logging
from collections.abc import Hashable, Mapping, Sequence
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from penumbra.centers import Centers, to_center_matrix
from penumbra.functions import kernels
from penumbra.functions.expressions import is_finite
from penumbra.model import Model
from penumbra.operators.blocks import Blocks, Kernel, Statistic, packed
from penumbra.operators.sampling import sample_centers
from penumbra.operators.validation import NoPointsError, infer_dim, validate_points
from penumbra.settings import DEFAULT_CLUSTER_COUNT, DEFAULT_SEED, Settings

log = logging.getLogger(__name__)

Name = TypeVar("Name", bound=Hashable)


def fit(
    points: DataFrame,
    start: Centers | None = None,
    settings: Settings = Settings(),
    *,
    k: int = DEFAULT_CLUSTER_COUNT,
    seed: int = DEFAULT_SEED,
    weight: str | None = None,
    allow_missing: bool = False,
    strict: bool = False,
) -> Model:
    """Fit centers to the valid points of a DataFrame, raising if there are none.

    Args:
        start: The initial centers. Defaults to ``k`` points sampled with ``seed``.
        weight: The name of the sample weight column; see :func:`with_weights`.
        allow_missing: Also train on points with null features, using their non-null features.
        strict: Raise if any row is not a complete, valid point, instead of skipping it.
    """
    start = (
        random_initial_centers(points, k, seed)
        if start is None
        else to_center_matrix(start)
    )
    k, dim = start.shape
    if strict:
        validate_points(points, dim, strict=True)
    extra_columns = ()
    if weight is not None:
        points = with_weights(points, weight)
        extra_columns = ("weight",)
    with packed(
        points, dim, *extra_columns, allow_missing=allow_missing, n_centers=k
    ) as blocks:
        return fit_blocks(blocks, Model(start, settings))


def random_initial_centers(
    points: DataFrame, k: int, seed: int, dim: int | None = None
) -> np.ndarray:
    """Sample initial centers uniformly, with replacement, from the valid points."""
    dim = dim or infer_dim(points)
    if dim is None:
        raise NoPointsError()
    return to_center_matrix(sample_centers(points, dim, k, [seed]))


def with_weights(points: DataFrame, column: str = "weight") -> DataFrame:
    """Copy ``column`` to ``weight`` (1 if null) and keep rows where it is positive and finite."""
    weighted = points.withColumn(
        "weight", coalesce(col(column).cast("double"), lit(1.0))
    )
    return weighted.filter(is_finite("weight") & (col("weight") > 0))


def fit_blocks(blocks: Blocks, model: Model, kernel: Kernel | None = None) -> Model:
    """Run a model's remaining iterations over packed points, raising if there are no points.

    Args:
        kernel: A variant of :func:`penumbra.functions.kernels.weighted_sums` to use instead.
    """
    blocks.require_points()
    while not model.finished:
        model = advance(blocks, model, kernel)
    return model


def advance(blocks: Blocks, model: Model, kernel: Kernel | None = None) -> Model:
    """Run one iteration and return the updated model."""
    updated = model.advanced(
        blocks.total(iteration_statistic(blocks, model, kernel=kernel))
    )
    moved = updated.steps[-1].moved
    log.info(
        "pass %d moved %d of %d centers", len(model.steps), moved.sum(), len(moved)
    )
    return updated


def fit_many(
    blocks: Blocks,
    models: Mapping[Name, Model],
    columns: Mapping[Name, Sequence[str]] | None = None,
) -> dict[Name, Model]:
    """Fit several models in shared scans, excluding each from later scans once it finishes.

    Args:
        columns: Per-model overrides for the block columns that hold the features and,
            optionally, the sample weights.
    """
    models, columns = dict(models), columns or {}
    while running := [name for name, model in models.items() if not model.finished]:
        log.info("%d of %d models are still running", len(running), len(models))
        statistics = [
            iteration_statistic(blocks, models[name], columns.get(name))
            for name in running
        ]
        for name, sums in zip(running, blocks.totals(statistics)):
            models[name] = models[name].advanced(sums)
    return models


def iteration_statistic(
    blocks: Blocks,
    model: Model,
    columns: Sequence[str] | None = None,
    kernel: Kernel | None = None,
) -> Statistic:
    """Build the statistic that :meth:`Model.advanced` uses for the model's next update."""
    kernel = kernel or (
        kernels.incomplete_sums if blocks.allow_missing else kernels.weighted_sums
    )
    settings = model.settings
    # Duplicate centers share one row of sums so that floating-point error cannot make them diverge.
    _, first_indices, inverse = np.unique(
        model.centers, axis=0, return_index=True, return_inverse=True
    )
    canonical_indices = first_indices[inverse.ravel()]

    def compute_sums(*arrays: np.ndarray) -> np.ndarray:
        return kernel(*arrays, settings=settings)[canonical_indices]

    return Statistic(compute_sums, model.centers, columns or blocks.point_columns)

"""Composite fitting workflows: sampled fits, outlier-trimmed refits and per-period fits."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_date

from penumbra.centers import Centers, to_center_matrix
from penumbra.model import Model
from penumbra.operators.blocks import packed
from penumbra.operators.outliers import (
    DEFAULT_COVERAGE,
    flag_outliers,
    cluster_radii_from_blocks,
    mask_outliers,
)
from penumbra.operators.summaries import stratified_sample
from penumbra.operators.training import fit_blocks
from penumbra.operators.validation import valid_points
from penumbra.runtime.storage import scratch, materialize_partitions
from penumbra.settings import DEFAULT_SEED, Settings

EPOCH = date(1970, 1, 1)


def fit_from_sample(
    points: DataFrame,
    start: Centers,
    settings: Settings,
    *,
    max_points: int,
    max_share: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> tuple[Model, int]:
    """Fit on a random sample of the valid points, and return the model and the sample size.

    The sample is stratified by distance from the initial centers and weighted accordingly, so rare
    distant points are represented. Sampling takes two scans; the cost of each iteration is then
    independent of the input size.
    """
    start = to_center_matrix(start)
    sample_df = stratified_sample(
        points, start, max_points, max_share=max_share, seed=seed
    )
    with packed(sample_df, start.shape[1], "weight") as blocks:
        return fit_blocks(blocks, Model(start, settings)), blocks.n_points


@dataclass(frozen=True)
class TrimmedFit:
    """The ``first`` fit, the points ``dropped`` as outliers, and the ``final`` fit."""

    first: Model
    dropped: DataFrame
    final: Model


def refit_without_outliers(
    points: DataFrame,
    start: Centers,
    settings: Settings,
    coverage: float = DEFAULT_COVERAGE,
) -> TrimmedFit:
    """Fit, drop the points beyond each cluster's ``coverage`` distance quantile, and refit.

    The dropped points include their ``cluster_id``, ``distance`` and ``radius`` from the first fit.
    Both fits and the radii share one scan of the source.
    """
    start = to_center_matrix(start)
    with packed(points, start.shape[1], n_centers=len(start)) as blocks:
        first_model = fit_blocks(blocks, Model(start, settings))
        radii = cluster_radii_from_blocks(blocks, first_model.centers, coverage)
        trimmed_blocks = mask_outliers(blocks, first_model.centers, radii)
        final_model = fit_blocks(trimmed_blocks, Model(first_model.centers, settings))
    flagged_df = flag_outliers(points, first_model.centers, radii)
    return TrimmedFit(
        first_model, flagged_df.filter("is_beyond").drop("is_beyond"), final_model
    )


@dataclass(frozen=True)
class PeriodFit:
    """The model for one period, warm-started from the previous period's centers."""

    first_day: date
    n_points: int
    model: Model


def track_centers(
    points: DataFrame, period_start: Column, start: Centers, settings: Settings
) -> list[PeriodFit]:
    """Fit each period in order, warm-starting from the previous one to keep cluster ids stable.

    Args:
        period_start: The start date of a point's period. Points where it is null are skipped.
    """
    centers = to_center_matrix(start)
    k, dim = centers.shape
    dated_df = valid_points(points, dim).select(
        "features", unix_date(period_start).alias("day")
    )
    fits = []
    with scratch(points.sparkSession) as scratch_dir:
        for day, period_df in materialize_partitions(
            dated_df.dropna(subset="day"), "day", scratch_dir
        ):
            with packed(period_df, dim, n_centers=k) as blocks:
                model = fit_blocks(blocks, Model(centers, settings))
            fits.append(PeriodFit(EPOCH + timedelta(days=day), blocks.n_points, model))
            centers = model.centers
    return fits

"""Assess cluster stability and choose ``k`` by refitting on resampled or reference data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from penumbra.centers import to_center_matrices
from penumbra.functions import kernels
from penumbra.model import Model
from penumbra.operators.blocks import Block, packed
from penumbra.operators.evaluation import count_label_transitions, nearest_costs
from penumbra.operators.sampling import make_rng, sample_centers
from penumbra.operators.seeding import reduce_to_centers, build_sketch
from penumbra.operators.shape import PrincipalAxes, principal_axes, clip_outliers
from penumbra.operators.training import fit_many
from penumbra.runtime.frames import create_small_dataframe
from penumbra.settings import DEFAULT_SEED, Settings

# Hennig, "Cluster-wise assessment of cluster stability" (2007): a cluster is recovered if its best
# Jaccard index is at least the first threshold, and dissolved if it is at most the second.
RECOVERED_JACCARD = 0.75
DISSOLVED_JACCARD = 0.5
# Standard errors approach zero on large tables, so a larger k must also raise the gap by this much.
MIN_GAP_GAIN = 0.1
BOX_SKETCH_SIZE = 4000
# Negative RNG stream ids avoid collisions with the sketch's sampling rounds, which count from 0.
RESAMPLING_STREAM, BASELINE_STREAM = -1, -2


def bootstrap_stability(
    points: DataFrame,
    dim: int,
    k: int,
    settings: Settings,
    n_resamples: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit ``k`` clusters and report the stability of each across bootstrap resamples.

    Each resample is as large as the data and has its own uniformly sampled initial centers. It is
    a column of Poisson(1) repeat counts rather than a copy, so all fits share their scans. Each
    cluster is matched to the resample's cluster with the highest Jaccard index. The result has one
    row per ``cluster_id``, with its ``center`` and ``n_points``, the ``mean_jaccard`` and
    ``min_jaccard`` of its matches, the ``recovered_share`` and ``dissolved_share`` of the
    resamples, and the ``mean_shift`` from its center to the matched center.
    """
    resample_cols = [f"repeats_{i}" for i in range(n_resamples)]
    sampled_centers = sample_centers(
        points, dim, k, range(seed + 1, seed + 1 + n_resamples)
    )
    init_centers = to_center_matrices(
        sampled_centers.withColumnRenamed("seed", "set_name")
    ).values()
    models = {
        name: Model(init, settings) for name, init in zip(resample_cols, init_centers)
    }

    with packed(points, dim, "point_id", n_centers=k * n_resamples) as blocks:
        models["all"] = Model(build_sketch(blocks, k, seed).centers(k, seed), settings)
        resampled = blocks.with_columns(
            partial(repeat_counts, names=resample_cols, seed=seed)
        )
        refits = fit_many(
            resampled, models, {name: ("features", name) for name in resample_cols}
        )
        centers = refits.pop("all").centers
        refit_centers = np.array([refit.centers for refit in refits.values()])
        overlaps = np.array(
            count_label_transitions(
                blocks, [(centers, other) for other in refit_centers]
            )
        )

    sizes = overlaps.sum(axis=2, keepdims=True)
    jaccard = overlaps / np.maximum(
        sizes + overlaps.sum(axis=1, keepdims=True) - overlaps, 1
    )
    matched_centers = np.take_along_axis(
        refit_centers, jaccard.argmax(axis=2, keepdims=True), axis=1
    )
    best_jaccard = jaccard.max(axis=2)
    columns = {
        "cluster_id int": range(len(centers)),
        "center array<double>": centers,
        "n_points bigint": sizes[0, :, 0],
        "n_resamples int": [n_resamples] * len(centers),
        "mean_jaccard double": best_jaccard.mean(axis=0),
        "min_jaccard double": best_jaccard.min(axis=0),
        "recovered_share double": (best_jaccard >= RECOVERED_JACCARD).mean(axis=0),
        "dissolved_share double": (best_jaccard <= DISSOLVED_JACCARD).mean(axis=0),
        "mean_shift double": np.linalg.norm(matched_centers - centers, axis=2).mean(
            axis=0
        ),
    }
    return create_small_dataframe(
        points.sparkSession, zip(*columns.values()), ", ".join(columns)
    )


def gap_statistic(
    points: DataFrame,
    dim: int,
    max_k: int,
    settings: Settings,
    n_baselines: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare fits of 1 to ``max_k`` clusters with fits on uniform baselines of the same size.

    This follows Tibshirani, Walther and Hastie (2001). The dispersion of a fit is the sum of
    squared distances to the nearest center. Baselines are sampled from a box aligned with the
    data's principal axes, with the same variances, so correlation is not mistaken for clustering.
    All points are used, but outliers are clipped first so that none dominates a dispersion.

    The result has one row per ``k``, with the ``log_dispersion``, the baselines'
    ``expected_log_dispersion``, their ``gap`` and its ``std_error``. ``is_best`` marks the smallest
    ``k`` that no other clearly improves on, and ``has_clusters`` is true if that ``k`` is above 1.
    """
    if max_k < 1 or n_baselines < 1:
        raise ValueError("max_k and n_baselines must be at least 1")
    baseline_cols = [f"baseline_{i}" for i in range(n_baselines)]
    k_values = range(1, max_k + 1)
    runs = list(product(["features", *baseline_cols], k_values))

    with packed(
        points, dim, "point_id", n_centers=sum(k for _, k in runs)
    ) as raw_blocks:
        blocks = clip_outliers(raw_blocks)
        box = principal_axes(blocks)
        sketch = build_sketch(blocks, max_k, seed)
        rng = make_rng(seed)
        init_centers = {("features", k): sketch.centers(k, seed) for k in k_values}
        init_centers |= {
            (name, k): _initial_box_centers(box, k, rng)
            for name, k in product(baseline_cols, k_values)
        }
        with_baselines = blocks.with_columns(
            partial(_sample_box_points, names=baseline_cols, box=box, seed=seed)
        )
        models = {run: Model(init_centers[run], settings) for run in runs}
        fits = fit_many(with_baselines, models, {(name, k): [name] for name, k in runs})
        costs = nearest_costs(
            with_baselines, [(fits[name, k].centers, name) for name, k in runs]
        )

    log_costs = np.log(np.maximum(costs, np.finfo(float).tiny)).reshape(-1, max_k)
    observed = log_costs[0]
    expected = log_costs[1:].mean(axis=0)
    std_errors = log_costs[1:].std(axis=0) * math.sqrt(1 + 1 / n_baselines)
    gaps = expected - observed
    best_k = k_values[
        np.argmax(gaps >= gaps.max() - max(std_errors[gaps.argmax()], MIN_GAP_GAIN))
    ]
    rows = zip(k_values, observed, expected, gaps, std_errors)
    return create_small_dataframe(
        points.sparkSession,
        ((*row, row[0] == best_k, best_k > 1) for row in rows),
        "k int, log_dispersion double, expected_log_dispersion double, gap double,"
        " std_error double, is_best boolean, has_clusters boolean",
    )


def repeat_counts(block: Block, names: Sequence[str], seed: int) -> Block:
    """Draw a Poisson(1) count per point for each name, using inverse transform sampling."""
    uniforms = kernels.uniforms(block["point_id"], len(names), seed, RESAMPLING_STREAM)
    counts = np.zeros(uniforms.shape, dtype=np.int8)
    count = 0
    while (exceeds_count := 1 - uniforms < _poisson_tail(count)).any():
        counts += exceeds_count
        count += 1
    return dict(zip(names, counts))


def _poisson_tail(count: int) -> float:
    """Return the probability that a Poisson(1) variable exceeds ``count``, to double precision."""
    return math.fsum(
        math.exp(-1) / math.factorial(n) for n in range(count + 1, count + 20)
    )


def _map_to_box(box: PrincipalAxes, uniforms: np.ndarray) -> np.ndarray:
    """Map points of the unit cube into the box that has the given mean, axes and variances."""
    return box.mean[:, None] + (box.axes.T * np.sqrt(12 * box.variances)) @ (
        uniforms - 0.5
    )


def _sample_box_points(
    block: Block, names: Sequence[str], box: PrincipalAxes, seed: int
) -> Block:
    """For each name, sample one point uniformly from the box per input point."""
    draw_uniforms = partial(
        kernels.uniforms, block["point_id"], len(box.mean), seed, BASELINE_STREAM
    )
    return {name: _map_to_box(box, draw_uniforms(i)) for i, name in enumerate(names)}


def _initial_box_centers(
    box: PrincipalAxes, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize centers for a uniform baseline. Its distribution is known, so no scan is needed."""
    samples = _map_to_box(box, rng.random((len(box.mean), BOX_SKETCH_SIZE))).T
    return reduce_to_centers(samples, np.ones(BOX_SKETCH_SIZE), k, rng)

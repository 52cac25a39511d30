"""Score points against given centers: distances, memberships and labels.

All operations are row-wise, need no join or shuffle, support batch and streaming DataFrames,
and preserve the other input columns. Small center sets are inlined as SQL arithmetic for
whole-stage code generation. Large center sets, and points with missing features, are scored in
Arrow batches, with the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_size,
    arrow_udf,
    expr,
    get,
    posexplode_outer,
    sort_array,
    when,
)

from penumbra.centers import Centers, to_center_matrix
from penumbra.functions import kernels
from penumbra.functions.expressions import (
    double_array,
    double_sql,
    with_column_no_pushdown,
)
from penumbra.operators.validation import valid_points
from penumbra.settings import Settings

SCORE_COLUMNS = ("distances", "memberships", "cluster_id", "distance", "membership")
# Above these sizes the generated method exceeds the JVM's 8,000-byte JIT compilation limit.
MAX_INLINE_CENTERS = 8
MAX_INLINE_COORDINATES = 36


def score(
    points: DataFrame,
    centers: Centers,
    settings: Settings = Settings(),
    *,
    columns: Sequence[str] = SCORE_COLUMNS,
    allow_missing: bool = False,
) -> DataFrame:
    """Add score columns to each valid point, replacing existing columns with the same names.

    Args:
        columns: The score columns to add. ``distances`` and ``memberships`` are arrays in cluster
            order. ``cluster_id`` identifies the nearest center, with ties broken by lowest id.
            ``distance`` and ``membership`` are for that cluster. Distances are Euclidean, with no
            smoothing added.
        allow_missing: Also score points with null features. If p of d features are non-null, the
            distance is computed over those and scaled by ``sqrt(d / p)``.
    """
    centers = to_center_matrix(centers)
    points = valid_points(points, centers.shape[1], allow_missing=allow_missing)
    if _can_score_inline(centers) and not allow_missing:
        scored = _score_inline(points, centers, settings)
    else:
        scored = _score_in_batches(points, centers, settings, allow_missing, columns)
    passthrough_cols = (f"`{name}`" for name in points.columns if name not in columns)
    return scored.selectExpr(
        *passthrough_cols, *(f"_{name} AS {name}" for name in columns)
    )


def assign_clusters(
    points: DataFrame, centers: Centers, settings: Settings = Settings()
) -> DataFrame:
    """Label each point with its nearest ``cluster_id`` and its ``membership`` in that cluster."""
    return score(points, centers, settings, columns=["cluster_id", "membership"])


def center_distances(points: DataFrame, centers: Centers) -> DataFrame:
    """Return one row per point and ``cluster_id``, with the ``distance`` to that center."""
    scored = score(points, centers, columns=["distances"])
    return _explode_by_cluster(scored, "distances", "distance")


def memberships(
    points: DataFrame, centers: Centers, settings: Settings = Settings()
) -> DataFrame:
    """Return one row per point and ``cluster_id``, with the ``membership`` in that cluster."""
    scored = score(points, centers, settings, columns=["memberships"])
    return _explode_by_cluster(scored, "memberships", "membership")


def cluster_members(points: DataFrame, centers: Centers, cluster_id: int) -> DataFrame:
    """Return the points whose nearest center is ``cluster_id``."""
    labeled = score(points, centers, columns=["cluster_id"])
    return labeled.filter(F.col("cluster_id") == cluster_id).drop("cluster_id")


def top_memberships(
    points: DataFrame, centers: Centers, places: int, settings: Settings = Settings()
) -> DataFrame:
    """Return a row for each of a point's ``places`` nearest clusters, ranked by 1-based ``place``.

    Each ``membership`` is normalized over all centers, not only those returned.
    """
    ranked = _with_top_memberships(points, to_center_matrix(centers), places, settings)
    return (
        ranked.select(
            "*", posexplode_outer("_strongest.clusters").alias("place", "cluster_id")
        )
        .withColumn("membership", F.col("_strongest.memberships")[F.col("place")])
        .withColumn("place", F.col("place") + 1)
        .drop("_strongest")
    )


def ambiguous_points(
    points: DataFrame, centers: Centers, margin: float, settings: Settings = Settings()
) -> DataFrame:
    """Return the points whose two highest memberships differ by less than ``margin``.

    The result includes both clusters and their memberships.
    """
    top_two_cols = {
        "first_cluster": get("_strongest.clusters", 0),
        "second_cluster": get("_strongest.clusters", 1),
        "first_membership": get("_strongest.memberships", 0),
        "second_membership": get("_strongest.memberships", 1),
    }
    return (
        _with_top_memberships(points, to_center_matrix(centers), 2, settings)
        .withColumns(top_two_cols)
        .filter(F.col("first_membership") - F.col("second_membership") < margin)
        .drop("_strongest")
    )


def overlapping_members(
    points: DataFrame,
    centers: Centers,
    threshold: float,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return one row per point and cluster where ``membership`` is at least ``threshold``.

    ``n_clusters`` is the number of such rows for the point.
    """
    # Append the threshold and sort: its first position gives the number of memberships below it.
    sorted_values = sort_array(array_append("memberships", float(threshold)))
    n_clusters = (
        array_size("memberships") + 1 - array_position(sorted_values, float(threshold))
    )
    scored = score(points, centers, settings, columns=["memberships"])
    with_counts = scored.withColumn("n_clusters", n_clusters.cast("int"))
    exploded = _explode_by_cluster(with_counts, "memberships", "membership")
    return exploded.filter(F.col("membership") >= threshold)


def _explode_by_cluster(scored: DataFrame, array_col: str, name: str) -> DataFrame:
    # posexplode_outer avoids an inferred filter on the array, which would evaluate it twice.
    elements = posexplode_outer(array_col).alias("cluster_id", name)
    return scored.drop("cluster_id", name).select("*", elements).drop(array_col)


def _can_score_inline(centers: np.ndarray) -> bool:
    return len(centers) <= MAX_INLINE_CENTERS and centers.size <= MAX_INLINE_COORDINATES


def _score_inline(
    points: DataFrame, centers: np.ndarray, settings: Settings
) -> DataFrame:
    """Add the score columns, prefixed with an underscore, using unrolled SQL expressions."""
    coord_cols = [f"_x{i}" for i in range(centers.shape[1])]
    ratio_cols = [f"_pull{cluster_id}" for cluster_id in range(len(centers))]
    unpacked = points.selectExpr(
        "*",
        *(
            f"coalesce(features[{i}], double('NaN')) AS {x}"
            for i, x in enumerate(coord_cols)
        ),
    )
    distances_sql = ", ".join(_distance_sql(coord_cols, center) for center in centers)
    return (
        with_column_no_pushdown(unpacked, "_distances", expr(f"array({distances_sql})"))
        .selectExpr("*", "array_min(_distances) AS _distance")
        .selectExpr(
            "*",
            *(
                f"{_relative_membership_sql(j, settings)} AS {col}"
                for j, col in enumerate(ratio_cols)
            ),
        )
        .selectExpr("*", f"1 / ({' + '.join(ratio_cols)}) AS _membership")
        .selectExpr(
            "*",
            f"array({', '.join(f'{col} * _membership' for col in ratio_cols)}) AS _memberships",
            "int(array_position(_distances, _distance)) - 1 AS _cluster_id",
        )
    )


def _distance_sql(coord_cols: list[str], center: np.ndarray) -> str:
    diffs = (f"({x} - {double_sql(coord)})" for x, coord in zip(coord_cols, center))
    return f"sqrt({' + '.join(f'{diff} * {diff}' for diff in diffs)})"


def _relative_membership_sql(cluster_id: int, settings: Settings) -> str:
    """Build SQL for the ratio of a membership to the point's highest membership.

    The ratio lies in [0, 1], so it cannot overflow.
    """
    smoothing = double_sql(settings.smoothing)
    ratio_sql = f"nanvl((_distance + {smoothing}) / (_distances[{cluster_id}] + {smoothing}), 1D)"
    return f"pow({ratio_sql}, {double_sql(settings.exponent)})"


def _score_in_batches(
    points: DataFrame,
    centers: np.ndarray,
    settings: Settings,
    allow_missing: bool,
    columns: Sequence[str],
) -> DataFrame:
    """Score like :func:`_score_inline`, using three Arrow UDFs. Spark prunes the unused ones."""

    def compute_nearest(distances: np.ndarray) -> pa.Array:
        membership = kernels.memberships(distances, settings).max(axis=0)
        fields = [
            distances.argmin(axis=0).astype(np.int32),
            distances.min(axis=0),
            membership,
        ]
        return pa.StructArray.from_arrays(
            fields, ["_cluster_id", "_distance", "_membership"]
        )

    def compute_memberships(distances: np.ndarray) -> pa.Array:
        return kernels.to_vectors(kernels.memberships(distances, settings))

    def build_column(transform: Callable, result_type: str) -> Column:
        return _apply_distance_udf(centers, transform, result_type, allow_missing)

    scored = points.withColumns(
        {
            "_distances": build_column(kernels.to_vectors, "array<double>"),
            "_memberships": build_column(compute_memberships, "array<double>"),
        }
    )
    if set(columns) <= {"distances", "memberships"}:
        return scored
    labels = build_column(
        compute_nearest, "_cluster_id int, _distance double, _membership double"
    )
    return with_column_no_pushdown(scored, "_nearest", labels).select("*", "_nearest.*")


def _with_top_memberships(
    points: DataFrame, centers: np.ndarray, places: int, settings: Settings
) -> DataFrame:
    """Add a ``_strongest`` struct of the nearest ``clusters``, in order, and their ``memberships``."""
    if places < 1:
        raise ValueError(f"places must be at least 1, not {places}")
    places = min(places, len(centers))
    points = valid_points(points, centers.shape[1]).drop("cluster_id", "place")
    if not _can_score_inline(centers):
        top_k = _top_memberships_in_batches(centers, places, settings)
        return with_column_no_pushdown(points, "_strongest", top_k)

    pairs_sql = ", ".join(
        f"struct(_distances[{j}] AS far, {j} AS id)" for j in range(len(centers))
    )
    top_ids = expr(f"slice(sort_array(array({pairs_sql})), 1, {places}).id")
    memberships_sql = ", ".join(
        f"_memberships[_order[{rank}]]" for rank in range(places)
    )
    top_k = expr(f"struct(_order AS clusters, array({memberships_sql}) AS memberships)")
    ranked = _score_inline(points, centers, settings).withColumn("_order", top_ids)
    return with_column_no_pushdown(ranked, "_strongest", top_k)[
        [*points.columns, "_strongest"]
    ]


def _top_memberships_in_batches(
    centers: np.ndarray, places: int, settings: Settings
) -> Column:
    def select_top_k(distances: np.ndarray) -> pa.Array:
        top_ids = kernels.top_k_center_indices(distances, places)
        top_values = np.take_along_axis(
            kernels.memberships(distances, settings), top_ids, axis=0
        )
        fields = [kernels.to_vectors(top_ids), kernels.to_vectors(top_values)]
        return pa.StructArray.from_arrays(fields, ["clusters", "memberships"])

    return _apply_distance_udf(
        centers, select_top_k, "clusters array<int>, memberships array<double>"
    )


def _apply_distance_udf(
    centers: np.ndarray,
    transform: Callable,
    result_type: str,
    allow_missing: bool = False,
) -> Column:
    """Build an Arrow UDF column that applies ``transform`` to the center-to-point distances."""
    distance_fn = kernels.partial_distances if allow_missing else kernels.distances

    def score_batch(features: pa.Array) -> pa.Array:
        points = kernels.to_matrix(features, centers.shape[1])
        slices = kernels.slice_block(len(features), len(centers))
        return pa.concat_arrays(
            [transform(distance_fn(centers, points[:, s])) for s in slices]
        )

    # Spark may run the UDF before the validity filter, so wrong-length vectors get a placeholder.
    checked_features = when(
        array_size("features") == centers.shape[1], F.col("features")
    )
    return arrow_udf(score_batch, result_type)(
        checked_features.otherwise(double_array(centers[0]))
    )

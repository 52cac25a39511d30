"""Convert center sets between ``(cluster_id, center)`` tables and ``(k, dim)`` matrices.

Centers are serialized with every task, so their size is validated here on input.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Row, SparkSession

from penumbra.runtime.frames import collect_bounded, create_small_dataframe

Centers = DataFrame | ArrayLike

MAX_COORDINATES = 2**22


def to_center_matrix(centers: Centers) -> np.ndarray:
    """Validate a center table or list of vectors and return a matrix with one row per cluster."""
    if isinstance(centers, DataFrame):
        rows = collect_bounded(centers.select("cluster_id", "center"), "centers")
        centers = _sort_by_cluster_id(rows)
    if len(centers) == 0:
        raise ValueError("at least one center is needed")
    if any(
        np.ndim(center) != 1 or len(center) != len(centers[0]) for center in centers
    ):
        raise ValueError("centers must be vectors of one length")
    matrix = np.array(centers, dtype=float)
    if not 0 < matrix.size <= MAX_COORDINATES:
        raise ValueError(
            f"a center set must have 1 to {MAX_COORDINATES} coordinates in all"
        )
    if not np.isfinite(matrix).all():
        raise ValueError("centers must have finite coordinates")
    return matrix


def to_center_matrices(center_sets: DataFrame) -> dict[str, np.ndarray]:
    """Validate a ``(set_name, cluster_id, center)`` table and return matrices sorted by name."""
    rows_by_set = defaultdict(list)
    for row in collect_bounded(
        center_sets.select("set_name", "cluster_id", "center"), "centers"
    ):
        rows_by_set[row.set_name].append(row)
    return {
        name: to_center_matrix(_sort_by_cluster_id(rows_by_set[name]))
        for name in sorted(rows_by_set)
    }


def center_table(spark: SparkSession, centers: np.ndarray) -> DataFrame:
    """Convert a center matrix to a ``(cluster_id, center)`` table."""
    return create_small_dataframe(
        spark, enumerate(centers), "cluster_id int, center array<double>"
    )


def build_center_sets_table(
    spark: SparkSession,
    center_sets: Mapping[str, np.ndarray],
    name_column: str = "set_name",
) -> DataFrame:
    """Combine named center matrices into one ``(set_name, cluster_id, center)`` table."""
    rows = (
        (name, *cluster)
        for name, centers in center_sets.items()
        for cluster in enumerate(centers)
    )
    return create_small_dataframe(
        spark, rows, f"{name_column} string, cluster_id int, center array<double>"
    )


def min_separation(centers: np.ndarray) -> float | None:
    """Return the minimum pairwise distance between centers, or None if there is only one."""
    min_distances = (
        float(np.linalg.norm(centers[:cluster_id] - centers[cluster_id], axis=1).min())
        for cluster_id in range(1, len(centers))
    )
    return min(min_distances, default=None)


def _sort_by_cluster_id(rows: list[Row]) -> list:
    centers_by_id = {row.cluster_id: row.center for row in rows}
    if set(centers_by_id) != set(range(len(rows))):
        raise ValueError("the cluster ids of k centers must be 0 to k-1, once each")
    return [centers_by_id[cluster_id] for cluster_id in range(len(rows))]

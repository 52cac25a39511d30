"""Brute-force reference implementations of the clustering formulas, with one point per row."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq


def distances(points, centers) -> np.ndarray:
    diffs = np.asarray(points, dtype=float)[:, None] - np.asarray(centers, dtype=float)
    return np.sqrt((diffs**2).sum(axis=2))


def memberships(points, centers, m: float, smoothing: float = 0.001) -> np.ndarray:
    affinities = (distances(points, centers) + smoothing) ** (-2 / (m - 1))
    return affinities / affinities.sum(axis=1, keepdims=True)


def labels(points, centers) -> np.ndarray:
    return distances(points, centers).argmin(axis=1)


def sizes(points, centers) -> list[int]:
    return np.bincount(labels(points, centers), minlength=len(centers)).tolist()


def objective(points, centers, m: float, weights=1.0) -> float:
    costs = memberships(points, centers, m) ** m * distances(points, centers) ** 2
    return float((costs.sum(axis=1) * weights).sum())


def fit(points, start, m: float, epsilon: float = 0.7, max_iter: int = 5):
    """Return the final centers and the number of iterations that moved at least one center."""
    points, centers = np.asarray(points, dtype=float), np.array(start, dtype=float)
    for iteration in range(max_iter):
        weights = memberships(points, centers, m) ** m
        candidates = np.array(
            [np.average(points, axis=0, weights=w) for w in weights.T]
        )
        moved = np.linalg.norm(candidates - centers, axis=1) > epsilon * epsilon
        if not moved.any():
            return centers, iteration
        centers[moved] = candidates[moved]
    return centers, max_iter


def silhouettes(points, centers) -> dict[int, float]:
    """Compute the mean silhouette score of each non-empty cluster from all pairwise distances."""
    points = np.asarray(points, dtype=float)
    point_labels = labels(points, centers)
    clusters = {
        int(label): points[point_labels == label] for label in np.unique(point_labels)
    }

    def silhouette(point, label) -> float:
        sums = {
            other: distances([point], members).sum()
            for other, members in clusters.items()
        }
        if len(clusters[label]) == 1 or len(clusters) == 1:
            return 0.0
        intra_distance = sums.pop(label) / (len(clusters[label]) - 1)
        inter_distance = min(
            total / len(clusters[other]) for other, total in sums.items()
        )
        return (inter_distance - intra_distance) / max(intra_distance, inter_distance)

    return {
        j: float(np.mean([silhouette(p, j) for p in members]))
        for j, members in clusters.items()
    }


def is_valid(features, dim: int = 6) -> bool:
    finite = [
        value for value in features or () if value is not None and math.isfinite(value)
    ]
    return len(finite) == len(features or ()) == dim


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def valid_rows(data_dir: str) -> list[dict]:
    """Return the valid rows of the points table, sorted by ``point_id``."""
    rows = [
        row for row in read_table_rows(data_dir, "points") if is_valid(row["features"])
    ]
    return sorted(rows, key=lambda row: row["point_id"])


def feature_matrix(rows: list[dict]) -> np.ndarray:
    return np.array([row["features"] for row in rows])


def center_sets(data_dir: str) -> dict[str, np.ndarray]:
    centers_by_set = {}
    for row in sorted(
        read_table_rows(data_dir, "center_sets"), key=lambda row: row["cluster_id"]
    ):
        centers_by_set.setdefault(row["set_name"], []).append(row["center"])
    return {name: np.array(centers) for name, centers in centers_by_set.items()}

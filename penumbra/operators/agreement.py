"""Agreement metrics between two labelings of the same points."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from penumbra.centers import Centers
from penumbra.operators.scoring import score
from penumbra.runtime.frames import collect_bounded, create_small_dataframe


def compare_center_sets(points: DataFrame, old: Centers, new: Centers) -> DataFrame:
    """Count the points in each non-empty pair of ``old_cluster`` and ``new_cluster``.

    ``old_share`` is the fraction of the old cluster assigned to the new one. ``adjusted_rand`` is
    the same on all rows: 1 if the labelings are identical up to a permutation of cluster IDs, and
    near 0 if they are independent.
    """
    relabeled = score(
        score(points, old).selectExpr("features", "cluster_id AS old_cluster"), new
    )
    rows = collect_bounded(
        relabeled.groupBy("old_cluster", "cluster_id").count(), "cluster pairs"
    )
    contingency = {
        (old_id, new_id): n_points for old_id, new_id, n_points in sorted(rows)
    }
    old_sizes = _marginal_counts(contingency, 0)
    ari = adjusted_rand(contingency)
    return create_small_dataframe(
        points.sparkSession,
        (
            (*pair, size, size / old_sizes[pair[0]], ari)
            for pair, size in contingency.items()
        ),
        "old_cluster int, new_cluster int, n_points bigint, old_share double, adjusted_rand double",
    )


def adjusted_rand(contingency: Mapping[tuple[int, int], int]) -> float:
    """Compute a contingency table's adjusted Rand index, using Python ints to avoid overflow."""

    def count_pairs(sizes: Iterable[int]) -> int:
        return sum(math.comb(size, 2) for size in sizes)

    joint_pairs = count_pairs(contingency.values())
    total_pairs = count_pairs([sum(contingency.values())])
    row_pairs = count_pairs(_marginal_counts(contingency, 0).values())
    col_pairs = count_pairs(_marginal_counts(contingency, 1).values())
    divisor = (row_pairs + col_pairs) * total_pairs - 2 * row_pairs * col_pairs
    return (
        2 * (joint_pairs * total_pairs - row_pairs * col_pairs) / divisor
        if divisor
        else 1.0
    )


def label_agreement(points: DataFrame, centers: Centers) -> DataFrame:
    """Compare cluster assignments with ``class_name`` labels, ignoring unlabeled points.

    Returns one row per cluster with labeled points: ``n_labeled``, the ``majority_class`` (ties
    broken by ascending name), its fraction of those points as ``purity``, and ``nmi``, the
    normalized mutual information of cluster and class, which is the same on all rows.
    """
    contingency = (
        score(points.dropna(subset="class_name"), centers)
        .groupBy("cluster_id", "class_name")
        .agg(count("*").alias("size"))
        .withColumn("class_size", F.sum("size").over(Window.partitionBy("class_name")))
    )
    cluster_stats = contingency.groupBy("cluster_id").agg(
        count("*").alias("n_cells"),
        F.sum("size").alias("n_labeled"),
        F.max("size").alias("largest"),
        expr("min_by(class_name, struct(-size, class_name))").alias("majority"),
        expr("sum(size * ln(size))").alias("cell_term"),
        expr("sum(size * ln(class_size))").alias("class_term"),
    )
    rows = sorted(collect_bounded(cluster_stats, "clusters"))
    nmi = _normalized_mutual_information(rows)
    return create_small_dataframe(
        points.sparkSession,
        (
            (r.cluster_id, r.n_labeled, r.majority, r.largest / r.n_labeled, nmi)
            for r in rows
        ),
        "cluster_id int, n_labeled bigint, majority_class string, purity double, nmi double",
    )


def _marginal_counts(contingency: Mapping[tuple[int, int], int], axis: int) -> Counter:
    sizes = Counter()
    for pair, size in contingency.items():
        sizes[pair[axis]] += size
    return sizes


def _normalized_mutual_information(clusters: list) -> float | None:
    if sum(row.n_cells for row in clusters) < 2:
        return None
    total = sum(row.n_labeled for row in clusters)

    def entropy(terms: Iterable[float]) -> float:
        return math.log(total) - math.fsum(terms) / total

    cluster_entropy = entropy(
        row.n_labeled * math.log(row.n_labeled) for row in clusters
    )
    class_entropy = entropy(row.class_term for row in clusters)
    mutual_info = (
        cluster_entropy + class_entropy - entropy(row.cell_term for row in clusters)
    )
    return min(max(2 * mutual_info / (cluster_entropy + class_entropy), 0.0), 1.0)

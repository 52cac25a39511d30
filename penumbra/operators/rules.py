"""Explaining clusters with a small set of threshold rules on the features.

The rules are the leaves of a decision tree grown by Gini impurity, one level per scan. Tasks count
points by node, feature, quantile bin and cluster, and emit only these histograms. The tree is
grown one level deeper than the rule limit requires, then pruned to the leaves that classify the
most points correctly. This allocates the rules where the clusters are hardest to separate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx, posexplode

from penumbra.centers import Centers, to_center_matrix
from penumbra.operators.blocks import Statistic, packed
from penumbra.operators.scoring import score
from penumbra.operators.validation import valid_points
from penumbra.runtime.frames import create_small_dataframe

N_THRESHOLDS = 511
RULE_SCHEMA = (
    "rule_id int, dim int, lower_bound double, upper_bound double, n_points bigint, cluster_id int,"
    " n_agree bigint"
)


@dataclass(eq=False)
class _TreeNode:
    """A tree node covering ``lower < feature <= upper``, with its point counts per cluster."""

    lower: np.ndarray
    upper: np.ndarray
    counts: np.ndarray | None = None
    children: list[_TreeNode] = field(default_factory=list)


def explain_clusters(
    points: DataFrame, centers: Centers, max_rules: int = 16
) -> DataFrame:
    """Return up to ``max_rules`` rules that partition the feature space, or none without points.

    There is one row per ``rule_id`` and ``dim``. A rule covers the vectors with ``lower_bound <
    feature <= upper_bound`` in every dim, where null means unbounded. It covers ``n_points`` valid
    points, at least one, and ``n_agree`` of them are in its most frequent ``cluster_id``. A rule
    is split only if that classifies more points correctly.
    """
    if max_rules < 1:
        raise ValueError(f"max_rules must be at least 1, not {max_rules}")
    centers = to_center_matrix(centers)
    thresholds = _candidate_thresholds(points, centers.shape[1])
    leaves = []
    if len(thresholds):
        tree = _build_tree(
            points, centers, thresholds, depth=math.ceil(math.log2(max_rules)) + 1
        )
        leaves = _best_leaves(tree, max_rules)[-1]
    rows = (
        (
            rule_id,
            dim,
            *(None if math.isinf(bound) else bound for bound in bounds),
            *_leaf_stats(leaf),
        )
        for rule_id, leaf in enumerate(leaves)
        for dim, bounds in enumerate(zip(leaf.lower, leaf.upper))
    )
    return create_small_dataframe(points.sparkSession, rows, RULE_SCHEMA)


def _leaf_stats(leaf: _TreeNode) -> tuple[int, int, int]:
    return int(leaf.counts.sum()), int(leaf.counts.argmax()), int(leaf.counts.max())


def _candidate_thresholds(points: DataFrame, dim: int) -> np.ndarray:
    """Return one row of ascending candidate split thresholds per feature."""
    probabilities = lit([i / (N_THRESHOLDS + 1) for i in range(1, N_THRESHOLDS + 1)])
    values_df = valid_points(points, dim).select(
        posexplode("features").alias("dim", "value")
    )
    rows = (
        values_df.groupBy("dim")
        .agg(percentile_approx("value", probabilities, 4 * N_THRESHOLDS))
        .collect()
    )
    return np.array([quantiles for _, quantiles in sorted(rows)])


def _build_tree(
    points: DataFrame, centers: np.ndarray, thresholds: np.ndarray, depth: int
) -> _TreeNode:
    k, dim = centers.shape
    root = _TreeNode(np.full(dim, -np.inf), np.full(dim, np.inf))
    with packed(
        score(points, centers, columns=["cluster_id"]), dim, "cluster_id"
    ) as blocks:
        level_nodes, columns = [root], ("features", "cluster_id")
        for _ in range(depth):
            kernels = (
                partial(_histogram, node=node, thresholds=thresholds)
                for node in level_nodes
            )
            histograms = blocks.totals(
                [Statistic(kernel, centers, columns) for kernel in kernels]
            )
            for node, counts in zip(level_nodes, histograms):
                _split_node(node, counts.reshape(dim, -1, k), thresholds)
            children = (child for node in level_nodes for child in node.children)
            level_nodes = [
                child for child in children if np.count_nonzero(child.counts) > 1
            ]
    return root


def _histogram(
    centers: np.ndarray,
    points: np.ndarray,
    labels: np.ndarray,
    node: _TreeNode,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Count a node's points, with one row per feature and bin and one column per cluster."""
    in_node = ((points > node.lower[:, None]) & (points <= node.upper[:, None])).all(
        axis=0
    )
    k, labels = len(centers), labels[in_node]
    counts = [
        np.bincount(
            np.searchsorted(edges, values) * k + labels, minlength=(len(edges) + 1) * k
        )
        for edges, values in zip(thresholds, points[:, in_node])
    ]
    return np.reshape(counts, (-1, k))


def _split_node(node: _TreeNode, counts: np.ndarray, thresholds: np.ndarray) -> None:
    """Split a node into the two non-empty children with the lowest Gini impurity, if possible."""
    node.counts = counts[0].sum(axis=0)
    cumulative_counts = counts.cumsum(axis=1)[:, :-1]
    child_counts = np.array([cumulative_counts, node.counts - cumulative_counts])
    sizes = child_counts.sum(axis=-1)
    purity = (np.square(child_counts).sum(axis=-1) / np.maximum(sizes, 1)).sum(
        axis=0
    ) * sizes.all(axis=0)
    dim, bin_index = np.unravel_index(purity.argmax(), purity.shape)
    if purity[dim, bin_index]:
        dim_mask = np.arange(len(thresholds)) == dim
        left, right = child_counts[:, dim, bin_index]
        node.children = [
            _TreeNode(
                node.lower,
                np.where(dim_mask, thresholds[dim, bin_index], node.upper),
                left,
            ),
            _TreeNode(
                np.where(dim_mask, thresholds[dim, bin_index], node.lower),
                node.upper,
                right,
            ),
        ]


def _best_leaves(node: _TreeNode, max_leaves: int) -> list[list[_TreeNode]]:
    """Return the most accurate pruned subtree's leaves for each limit from 1 to ``max_leaves``."""
    if not node.children:
        return [[node]] * max_leaves
    left, right = (_best_leaves(child, max_leaves) for child in node.children)
    return [
        max(
            [[node], *(left[i] + right[max_splits - 1 - i] for i in range(max_splits))],
            key=lambda leaves: (
                sum(leaf.counts.max() for leaf in leaves),
                -len(leaves),
            ),
        )
        for max_splits in range(max_leaves)
    ]

"""Compute connected components of arbitrarily large graphs and group documents by component."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    struct,
    when,
)

from penumbra.llm.tables import Materializer, salted_join_groups
from penumbra.llm.texts import splitmix64
from penumbra.runtime.storage import stored

EDGES_PER_TASK = 500_000
MERGED_SCHEMA = "node long, root long, at_home boolean"


def connected_components(
    edges: DataFrame, materialize: Materializer, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each node in the edges ``(a, b)``, with one root per component.

    Uses iterative graph contraction. Edges are range-partitioned, which spreads the edges of a
    high-degree node across tasks. Each task contracts every local component into one of its nodes,
    chosen at random so that even long paths shrink by a constant factor per round. Once at most
    ``links_per_task`` edges remain, they are processed in a single partition and the resulting
    roots are propagated back through the earlier levels.
    """
    levels = []
    edges = materialize(edges.select("a", "b"))
    while (n_edges := edges.count()) > links_per_task:
        directed = edges.select(
            inline(array(_edge_struct("a", "b"), _edge_struct("b", "a")))
        )
        partitioned = directed.repartitionByRange(
            math.ceil(n_edges / links_per_task), "a", "b"
        )
        contracted = partitioned.mapInArrow(
            partial(_contract_partition, seed=len(levels)), MERGED_SCHEMA
        )
        level = materialize(
            contracted.groupBy("node").agg(
                F.min(when(col("at_home"), col("root"))).alias("root"),
                collect_set("root").alias("root_by_task"),
            )
        )
        levels.append(level.select("node", "root"))
        root_pairs = level.select("root", explode("root_by_task").alias("other"))
        edges = materialize(distinct_edges(root_pairs, "root", "other"))

    contracted = edges.coalesce(1).mapInArrow(
        partial(_contract_partition, seed=len(levels)), MERGED_SCHEMA
    )
    roots = materialize(contracted.drop("at_home"))
    for level in reversed(levels):
        groups = (
            level.groupBy("root")
            .count()
            .join(roots.toDF("root", "top"), "root", "left")
        )
        joined = salted_join_groups(
            level, groups, "root", size="count", spread_by="node"
        )
        roots = materialize(
            joined.select("node", coalesce("top", "root").alias("root"))
        )
    return roots


def distinct_edges(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops, returning ``(a, b)`` with a < b."""
    ordered = least(left_col, right_col).alias("a"), greatest(
        left_col, right_col
    ).alias("b")
    return pairs.filter(col(left_col) != col(right_col)).select(*ordered).distinct()


def with_component_leaders(
    documents: DataFrame, nodes: DataFrame, roots: DataFrame, join_key: str
) -> DataFrame:
    """Add a ``leader`` column with the smallest document key in each row's component.

    Args:
        documents: Documents with a ``row`` ID column.
        nodes: One row per ``join_key`` value, with its graph ``node``, its smallest document
            ``key`` and its document count ``copies``.
        roots: Output of :func:`connected_components`. Nodes missing from it are isolated.
    """
    members = nodes.select("node", "key").join(roots, "node")
    components = members.groupBy("root").agg(
        F.min("key").alias("leader"), count("*").alias("size")
    )
    connected_nodes = salted_join_groups(
        roots, components, "root", size="size", spread_by="node"
    )
    leaders = nodes.join(connected_nodes, "node", "left").select(
        join_key, "copies", coalesce("leader", "key").alias("leader")
    )
    return salted_join_groups(
        documents, stored(leaders), join_key, size="copies", spread_by="row"
    ).drop("copies")


def merge_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each ``left``/``right`` pair with vectorized union-find and return the updated roots.

    ``roots`` holds each element's current root. The root of a set is its smallest element.
    """
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _edge_struct(start: str, end: str) -> Column:
    return struct(col(start).alias("a"), col(end).alias("b"))


def _contract_partition(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield each node, its local root, and whether it has outgoing edges in this partition."""
    if not (input_batches := list(batches)):
        return
    edges = pa.Table.from_batches(input_batches)
    endpoints = np.concatenate([edges["a"], edges["b"]])
    ranks = splitmix64(splitmix64(endpoints.view(np.uint64)) + np.uint64(seed))
    _, first_indices, inverse_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes, (src_indices, dst_indices) = endpoints[first_indices], np.split(
        inverse_indices, 2
    )
    roots = merge_sets(np.arange(len(nodes)), src_indices, dst_indices)
    has_outgoing_edges = np.bincount(src_indices, minlength=len(nodes)) > 0
    yield pa.record_batch(
        {"node": nodes, "root": nodes[roots], "at_home": has_outgoing_edges}
    )

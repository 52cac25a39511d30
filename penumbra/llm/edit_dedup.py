"""Cluster near-duplicate documents by edit distance, using LSH banding on their fingerprints.

Two texts are a candidate pair if their fingerprints match on every slot of a band (Zhang and Zhang,
"EmbedJoin", 2017), and are linked if their exact edit distance confirms the match. The clusters are
the same as if every candidate pair were verified, but buckets are never expanded into all pairs.
Each member is compared with the bucket's first text, which resolves a bucket of near duplicates in
linear time. Only members left outside the bucket's largest cluster are then compared with the rest,
in groups of a few dozen.

Texts with no exact duplicate and no candidate need no further work once the buckets are counted.
Bounded-size bitmap filters exclude them and their fingerprints from all later shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from penumbra.llm.components import (
    connected_components,
    distinct_edges,
    with_component_leaders,
)
from penumbra.llm.edit_distance import is_within_edit_distance
from penumbra.llm.edit_embedding import NUM_SLOTS, fingerprint
from penumbra.llm.tables import (
    Materializer,
    document_key,
    flag_members,
    salted_join_groups,
    materialize_with_row_ids,
    work_tables,
)
from penumbra.llm.texts import text_or_empty
from penumbra.runtime.storage import stored

MIN_SIMILARITY = 0.8
BAND_SLOTS = 8
MEMBERS_PER_PART = 32


def find_near_duplicates(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    band_slots: int = BAND_SLOTS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``class_id`` (the smallest id in its cluster).

    Identical texts, including null and empty ones, always share a cluster. Other texts are linked
    only if ``1 - edit distance / longer length`` is at least ``min_similarity``. Candidate
    generation is probabilistic: recall is close to 1 for a few edits, and drops as the number of
    scattered edits approaches the square root of the length. Lower ``band_slots`` to raise recall.
    """
    key = document_key(id_col, text_col).alias("key")
    digest = _digest(text_or_empty(text_col))
    rows = materialize_with_row_ids(
        docs.select(key, digest, fingerprint(text_col).alias("fingerprint"))
    )

    with work_tables(docs.sparkSession) as materialize:
        nodes = materialize(
            rows.groupBy("digest", "fingerprint").agg(
                F.min("row").alias("node"),
                F.min("key").alias("key"),
                count("*").alias("copies"),
            )
        )
        members = _build_lsh_buckets(nodes, band_slots, materialize)
        pairs = materialize(distinct_edges(members, "first", "node"))
        candidates = materialize(
            _prefilter_by_keys(nodes, members.select("node")).join(
                _aggregate_candidates_by_node(pairs), "node"
            )
        )
        texts = materialize(_get_node_texts(candidates, docs, text_col))
        roots = connected_components(
            _verify_candidate_pairs(texts, min_similarity), materialize
        )

        def find_edges(group: pa.Table) -> pa.Table:
            return _find_edges_in_group(group, band_slots, min_similarity)

        extra_edges = _build_comparison_groups(
            members, roots, texts, materialize
        ).applyInArrow(find_edges, "a long, b long")
        roots = connected_components(extra_edges.union(roots), materialize)
        clustered = _assign_leaders(rows, nodes, candidates, roots)
    return clustered.select(
        col("key.id").alias(id_col), "fingerprint", col("leader.id").alias("class_id")
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256)).alias("digest")


def _prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` to rows matching ``keys`` without shuffling it. A few false positives may remain."""
    return flag_members(df, keys, "likely").filter("likely").drop("likely")


def _build_lsh_buckets(
    nodes: DataFrame, band_slots: int, materialize: Materializer
) -> DataFrame:
    """Return ``(bucket, band, node, first)`` for buckets that contain more than one text."""
    starts = range(1, NUM_SLOTS - band_slots + 2, band_slots)
    band_hashes = (
        xxhash64(lit(start), substring("fingerprint", start, band_slots))
        for start in starts
    )
    entries = nodes.select(
        "node", posexplode(array(*band_hashes)).alias("band", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    shared_buckets = materialize(buckets.filter("size > 1"))
    prefiltered = _prefilter_by_keys(entries, shared_buckets.select("bucket"))
    return materialize(
        salted_join_groups(
            prefiltered, shared_buckets, "bucket", size="size", spread_by="node"
        ).drop("size")
    )


def _aggregate_candidates_by_node(pairs: DataFrame) -> DataFrame:
    """Aggregate candidate pairs into one row per node.

    ``firsts`` lists the bucket representatives that the node is compared with, at most one per
    band. ``followers`` counts the nodes that have this node as their representative.
    """
    endpoints = pairs.selectExpr("b AS node", "a AS first").union(
        pairs.selectExpr("a", "NULL")
    )
    return endpoints.groupBy("node").agg(
        collect_list("first").alias("firsts"),
        count_if(isnull("first")).alias("followers"),
    )


def _get_node_texts(nodes: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """Join ``nodes`` to their texts, prefiltering so that few unrelated texts are shuffled."""
    texts = docs.select(text_or_empty(text_col).alias("text"))
    hashed = texts.withColumn("text_hash", xxhash64("text"))
    prefiltered = _prefilter_by_keys(hashed, nodes.select("key.text_hash"))
    distinct_texts = prefiltered.select(_digest(col("text")), "text").dropDuplicates(
        ["digest"]
    )
    columns = ["node", "text", "fingerprint", "firsts", "followers"]
    return distinct_texts.join(nodes, "digest").select(columns)


def _build_comparison_groups(
    members: DataFrame, roots: DataFrame, texts: DataFrame, materialize: Materializer
) -> GroupedData:
    """Build bounded-size groups that cover all candidate pairs still in different clusters.

    Every such pair includes an outlier: a member outside the bucket's largest cluster. Outliers and
    the remaining members are split into parts separately, and each outlier part is paired with
    every part, including itself.
    """
    followers = members.filter("node != first").join(roots, "node", "left")
    clustered = materialize(
        followers.withColumn("root", coalesce("root", "node")).drop("first")
    )
    cluster_sizes = clustered.groupBy("bucket", "root").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max(struct("count", "root")).alias("main"), F.sum("count").alias("members")
    )
    unresolved_buckets = materialize(bucket_stats.filter("main.count < members"))
    unresolved_members = materialize(
        salted_join_groups(
            clustered, unresolved_buckets, "bucket", size="members", spread_by="node"
        )
    )
    texts = _prefilter_by_keys(texts, unresolved_members.select("node"))

    is_outlier = col("root") != col("main.root")
    node_hash = xxhash64("node")
    num_outlier_parts = ceil(expr("members - main.count") / MEMBERS_PER_PART)
    num_main_parts = ceil(col("main.count") / MEMBERS_PER_PART)
    main_part = num_outlier_parts + pmod(node_hash, num_main_parts)
    part = when(is_outlier, pmod(node_hash, num_outlier_parts)).otherwise(main_part)
    target_parts = sequence(
        lit(0), num_outlier_parts + when(is_outlier, num_main_parts).otherwise(0) - 1
    )
    replicated = (
        unresolved_members.join(texts, "node")
        .withColumn("part", part)
        .withColumn("to", explode(target_parts))
    )
    part_pair = sort_array(array("part", "to")).alias("meeting")
    columns = ["bucket", part_pair, "part", "band", "root", "text", "fingerprint"]
    return replicated.select(columns).groupBy("bucket", "meeting")


def _find_edges_in_group(
    group: pa.Table, band_slots: int, min_similarity: float
) -> pa.Table:
    """Compare the texts of two parts and return a spanning forest of the clusters they link.

    Pairs that also match on an earlier band are skipped, because that band's bucket handles them.
    """
    rows = group.to_pylist()
    band, (low_part, high_part) = rows[0]["band"], rows[0]["meeting"]
    earlier_bands = b"".join(row["fingerprint"][: band * band_slots] for row in rows)
    earlier_bands = np.frombuffer(earlier_bands, np.uint8).reshape(
        len(rows), band, band_slots
    )
    shares_earlier_band = (
        (earlier_bands[:, None] == earlier_bands).all(axis=3).any(axis=2)
    )

    roots, edges = group["root"].to_numpy().copy(), []
    for (i, left), (j, right) in combinations(enumerate(rows), 2):
        should_compare = (
            low_part == high_part or left["part"] != right["part"]
        ) and not shares_earlier_band[i, j]
        if (
            should_compare
            and roots[i] != roots[j]
            and _is_similar(left["text"], right["text"], min_similarity)
        ):
            edges.append((roots[i], roots[j]))
            roots[roots == roots[j]] = roots[i]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _verify_candidate_pairs(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ``(a, b)`` pairs of bucket representative and member that meet ``min_similarity``."""

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = [
                _is_similar(left.as_py(), right.as_py(), min_similarity)
                for left, right in zip(batch["a_text"], batch["b_text"])
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))

    representatives = texts.filter("followers > 0").selectExpr(
        "node AS a", "text AS a_text", "followers"
    )
    followers = texts.selectExpr("explode(firsts) AS a", "node AS b", "text AS b_text")
    text_pairs = salted_join_groups(
        followers, representatives, "a", size="followers", spread_by="b"
    )
    return text_pairs.mapInArrow(filter_similar_pairs, "a long, b long")


def _assign_leaders(
    rows: DataFrame, nodes: DataFrame, candidates: DataFrame, roots: DataFrame
) -> DataFrame:
    """Add each row's ``leader``. Rows with no duplicate or candidate use their own key, without a join."""
    duplicate_digests = nodes.filter("copies > 1").select("digest")
    digests_to_resolve = stored(duplicate_digests.union(candidates.select("digest")))
    flagged = flag_members(rows, digests_to_resolve, "contested")
    # Rows and nodes are filtered by the same bitmap, so a false-positive row still joins to its node.
    with_leaders = with_component_leaders(
        flagged.filter("contested"),
        _prefilter_by_keys(nodes, digests_to_resolve),
        roots,
        "digest",
    )
    return with_leaders.unionByName(
        flagged.filter("not contested").withColumn("leader", col("key"))
    )


def _is_similar(text: str, other: str, min_similarity: float) -> bool:
    max_length = max(len(text), len(other))
    return is_within_edit_distance(
        text, other, int(round(max_length * (1 - min_similarity), 6))
    )

"""Near-duplicate detection using SimHash and an exact Hamming distance search.

One Gray-order index is built for each of a few bit permutations, chosen so that any two
fingerprints within the distance threshold share a prefix key in at least one. Larger corpora use
longer keys to limit collisions. Spark sorts the fingerprints by Gray rank and splits them into
blocks of bounded size, which form the upper nodes of the index. Two blocks are compared only if
they share a key and their common bits are within the threshold; a task then searches the lower
levels. Tasks emit a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    call_function,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    posexplode,
)

from penumbra.functions.expressions import ColumnOrName
from penumbra.llm.bit_orders import BitOrder, build_bit_orders, choose_segment_count
from penumbra.llm.components import (
    connected_components,
    distinct_edges,
    merge_sets,
    with_component_leaders,
)
from penumbra.llm.gray_index import GrayIndex, gray_rank, common_bits_mask
from penumbra.llm.tables import (
    Materializer,
    document_key,
    filter_documents,
    materialize_with_row_ids,
    shuffle_partitions,
    work_tables,
)
from penumbra.llm.texts import make_text_udf
from penumbra.runtime.storage import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BLOCK_SIZE = 2**18
BLOCK_SCHEMA = "tree int, first long, last long, mask long, codes binary"


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a long.

    ASCII letters are lowercased. Each shingle of ``shingle_words`` words, or the whole text if it
    is shorter, is joined by spaces and hashed with XXH64. A bit is set if it is set in more than
    half of the hashes, so ties give 0, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: list[str]) -> pa.Array:
        packed = b"".join(_fingerprint(text, shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, np.int64))

    return make_text_udf(compute_fingerprints, "long")(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, its ``fingerprint``, and the smallest id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and components are
    transitive. Null and blank texts have fingerprint 0 and are matched like any other text.
    ``component_id`` is null only if every id in the component is null.
    """
    return _group_near_duplicates(
        docs, shingle_words, max_distance, id_col, text_col
    ).select(
        col("key.id").alias(id_col),
        col("node").alias("fingerprint"),
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per component of near-duplicates: the one with the smallest id."""
    rows = _group_near_duplicates(docs, shingle_words, max_distance, id_col, text_col)
    keys = stored(rows.groupBy("key", expr("key = leader AS leads")).count())
    duplicates = keys.filter("not leads or count > 1")
    return filter_documents(
        docs, document_key(id_col, text_col), keys.filter("leads"), duplicates
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    materialize: Materializer,
    block_size: int = BLOCK_SIZE,
    segments: int | None = None,
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints within ``max_distance`` bits.

    The edges give the same connected components as the full set of matching pairs. ``block_size``
    and ``segments`` affect performance but not connectivity. ``segments`` defaults to the cheapest
    value for the number of fingerprints; see :mod:`penumbra.llm.bit_orders`.
    """
    spark = fingerprints.sparkSession
    segments = segments or choose_segment_count(fingerprints.count(), max_distance)
    orders = build_bit_orders(max_distance, segments)
    permuted = array(*(order.apply(fingerprints[0]) for order in orders))
    codes = fingerprints.select(posexplode(permuted).alias("tree", "code"))
    ranked = codes.withColumn("rank", gray_rank(col("code")))
    sorted_codes = ranked.repartitionByRange("tree", "rank").sortWithinPartitions(
        "tree", "rank"
    )
    blocks = materialize(
        sorted_codes.mapInArrow(
            partial(_split_into_blocks, size=block_size), BLOCK_SCHEMA
        )
    )

    def select_block_codes(side: str) -> DataFrame:
        return blocks.select("tree", "first", "codes").toDF(
            "tree", side, f"{side}_codes"
        )

    block_pairs = (
        _candidate_block_pairs(blocks.drop("codes"), orders, max_distance)
        .join(select_block_codes("probing"), ["tree", "probing"])
        .repartition(shuffle_partitions(spark), "tree", "indexed")
        .join(select_block_codes("indexed"), ["tree", "indexed"])
    )
    search = partial(_search_blocks, orders=orders, radius=max_distance)
    return distinct_edges(block_pairs.mapInArrow(search, "a long, b long"), "a", "b")


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    key = document_key(id_col, text_col).alias("key")
    rows = materialize_with_row_ids(
        docs.select(key, simhash(text_col, shingle_words).alias("node"))
    )
    with work_tables(docs.sparkSession) as materialize:
        nodes = rows.groupBy("node").agg(
            F.min("key").alias("key"), count("*").alias("copies")
        )
        nodes = materialize(nodes)
        roots = connected_components(
            find_hamming_edges(nodes.select("node"), max_distance, materialize),
            materialize,
        )
        return with_component_leaders(rows, nodes, roots, "node")


def _fingerprint(text: str, shingle_words: int) -> bytes:
    words = text.encode().lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition's sorted codes into blocks of at most ``size`` codes from one tree."""

    def iter_runs() -> Iterator[tuple[np.int32, np.ndarray]]:
        for batch in batches:
            trees, codes = batch["tree"].to_numpy(), batch["code"].to_numpy()
            yield from ((tree, codes[trees == tree]) for tree in np.unique(trees))

    def make_block(tree: np.int32, codes: np.ndarray) -> pa.RecordBatch:
        values = tree, codes[0], codes[-1], common_bits_mask(codes), codes.tobytes()
        names = ["tree", "first", "last", "mask", "codes"]
        return pa.record_batch([pa.array([value]) for value in values], names)

    for tree, runs in groupby(iter_runs(), key=lambda run: run[0]):
        buffer = np.empty(0, np.int64)
        for _, codes in runs:
            buffer = np.concatenate([buffer, codes])
            while len(buffer) > size:
                yield make_block(tree, buffer[:size])
                buffer = buffer[size:]
        yield make_block(tree, buffer)


def _candidate_block_pairs(
    headers: DataFrame, orders: list[BitOrder], radius: int
) -> DataFrame:
    """Return pairs of blocks that may contain codes within ``radius`` bits of each other.

    Each block is identified by its first code. Equal keys are adjacent in Gray order, so blocks
    can share only their boundary keys.
    """
    shift = get(lit([64 - order.key_bits for order in orders]), "tree")
    keys = (
        call_function("shiftrightunsigned", col(end), shift)
        for end in ("first", "last")
    )
    bounds = headers.select(
        "tree", explode(array_distinct(array(*keys))), "first", "mask"
    )
    pairs = bounds.toDF("tree", "key", "probing", "probing_mask").join(
        bounds.toDF("tree", "key", "indexed", "indexed_mask"), ["tree", "key"]
    )
    min_distance = bit_count(expr("(probing ^ indexed) & probing_mask & indexed_mask"))
    candidates = pairs.filter(
        (col("probing") <= col("indexed")) & (min_distance <= radius)
    )
    return candidates.select("tree", "probing", "indexed").distinct()


def _search_blocks(
    batches: Iterator[pa.RecordBatch], orders: list[BitOrder], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the matches in each block pair, as unpermuted fingerprints."""
    for pair in (pair for batch in batches for pair in batch.to_pylist()):
        order = orders[pair["tree"]]
        key_mask = 2**64 - 2 ** (64 - order.key_bits)
        indexed = np.frombuffer(pair["indexed_codes"], np.uint64)
        probing = np.frombuffer(pair["probing_codes"], np.uint64)
        codes = (
            indexed
            if pair["probing"] == pair["indexed"]
            else np.append(indexed, probing)
        )

        roots = np.arange(len(codes))
        for query_idx, match_idx in GrayIndex(indexed).search(
            probing, radius, key_mask
        ):
            roots = merge_sets(roots, query_idx + len(codes) - len(probing), match_idx)
        non_roots = np.flatnonzero(roots != np.arange(len(codes)))
        nodes = order.undo(codes).view(np.int64)
        yield pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})

"""Find candidate repeated passages using 64-bit hashes of sliding word windows.

Each occurrence of a hash is linked to the previous one, first within a batch and then across
batches. This limits skew: a passage in a third of all documents shuffles one record per batch, and
no window has more than three links. Links of consecutive windows are then merged into candidates.

Records are shuffled as packed integer arrays, one per batch and bucket, with a row for each field.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    sha2,
    unhex,
)

from penumbra.llm.tables import Materializer, shuffle_partitions
from penumbra.llm.texts import batch_slices, splitmix64
from penumbra.runtime.frames import union_all

BATCH_BYTES = 2**22
TEXT_BYTES_PER_BUCKET = 2**22
WINDOWS_PER_CANDIDATE = 256
PACKET_SCHEMA = "bucket long, linked boolean, records binary"
CANDIDATE_SCHEMA = "doc long, start long, other_doc long, other_start long, words long"


def find_repeat_candidates(
    texts: DataFrame, window: int, waves: int, materialize: Materializer
) -> DataFrame:
    """Return candidate pairs of identical passages that together cover every repeated window.

    Args:
        texts: Rows of ``(doc, text)``, where ``doc`` is a hash identifying each distinct row.
        waves: Number of sequential passes used to shuffle the hashes. Each pass rereads the
            texts, but needs disk space only for its share of the hashes.
    """
    digest = unhex(sha2("text", 256)).alias("digest")
    doc_sizes = texts.select("doc", digest, octet_length("text").alias("bytes"))
    doc_counts = materialize(
        doc_sizes.groupBy(doc_sizes.columns).count().drop("digest")
    )
    total_bytes = doc_counts.agg(F.sum("bytes")).first()[0] or 0
    buckets = max(
        shuffle_partitions(texts.sparkSession),
        total_bytes // (waves * TEXT_BYTES_PER_BUCKET),
    )

    def build_links(wave: int) -> DataFrame:
        partition = partial(
            _partition_windows, window=window, wave=wave, waves=waves, buckets=buckets
        )
        packets = (
            texts.select("doc", "text")
            .mapInArrow(partition, PACKET_SCHEMA)
            .groupBy("bucket")
        )
        return materialize(
            packets.applyInArrow(
                lambda group: _link_bucket(group, buckets), PACKET_SCHEMA
            )
        )

    links = union_all([build_links(wave) for wave in range(waves)]).groupBy("bucket")
    candidates = links.applyInArrow(
        lambda group: _merge_links(group, window), CANDIDATE_SCHEMA
    )

    # A duplicate row repeats in full. Its text has at most one word for every two bytes.
    starts = explode(sequence(lit(0), expr("bytes div 2"), lit(WINDOWS_PER_CANDIDATE)))
    duplicates = doc_counts.filter(col("count") > 1).withColumn("start", starts)
    word_count = lit(WINDOWS_PER_CANDIDATE + window - 1)
    return materialize(
        candidates.union(duplicates.select("doc", "start", "doc", "start", word_count))
    )


def hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start offset and hash, computed as a sum over 8-byte chunks."""
    padded = text + b" " * 8
    codes = np.frombuffer(padded, np.uint8)
    in_word = (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    chunk_counts = lengths + 7 >> 3
    first_chunks = np.cumsum(chunk_counts) - chunk_counts
    word_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    offsets = 8 * (np.arange(len(word_idx)) - first_chunks[word_idx])
    chunks = np.ndarray(len(text), "<u8", padded, strides=1)[starts[word_idx] + offsets]
    chunks <<= 8 * np.maximum(offsets + 8 - lengths[word_idx], 0).view(np.uint64)
    chunk_hashes = splitmix64(splitmix64(chunks) + offsets.view(np.uint64))
    return starts, np.add.reduceat(chunk_hashes, first_chunks) + lengths.view(np.uint64)


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Hash every ``window`` consecutive words by repeatedly combining hashes of shorter runs."""
    hashes, width = words, 1
    while width < window:
        step = min(width, window - width)
        hashes = splitmix64(hashes[:-step]) * np.uint64(2 * width + 1) + hashes[step:]
        width += step
    return splitmix64(hashes)


def _partition_windows(
    batches: Iterator[pa.RecordBatch], window: int, wave: int, waves: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in batch_slices(batch["text"], BATCH_BYTES):
            texts = batch["text"][row_slice].cast(pa.binary()).to_pylist()
            texts_by_doc = dict(zip(batch["doc"][row_slice].to_pylist(), texts))
            windows = _hash_windows(texts_by_doc, window, wave, waves)
            links, duplicate_idx = _link_equal_hashes(windows)
            unique_windows = np.delete(windows, duplicate_idx, axis=1)
            yield _pack(unique_windows, unique_windows[0] % buckets, linked=False)
            yield _pack(links, links[0] % buckets, linked=True)


def _hash_windows(
    texts: dict[int, bytes], window: int, wave: int, waves: int
) -> np.ndarray:
    """Return ``(hash, doc, start)`` for the windows assigned to shuffle pass ``wave``."""
    offsets, word_hashes = hash_words(b" ".join(texts.values()))
    bounds = np.searchsorted(
        offsets, np.cumsum([0, *(len(text) + 1 for text in texts.values())])
    )
    doc_idx = np.repeat(np.arange(len(texts)), np.diff(bounds))
    hashes = window_hashes(word_hashes, window)
    within_doc = doc_idx[: len(hashes)] == doc_idx[window - 1 :]
    selected = np.flatnonzero(within_doc & ((hashes >> 32) * waves >> 32 == wave))
    docs = np.array(list(texts), np.int64)
    doc_idx = doc_idx[selected]
    return np.stack(
        [hashes[selected].view(np.int64), docs[doc_idx], selected - bounds[doc_idx]]
    )


def _link_equal_hashes(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each window to the previous occurrence of its hash.

    Returns the links as ``(doc, start, other_doc, other_start)`` and the indices of all but the
    first occurrence of each hash. Occurrences are sorted by document and position, so consecutive
    windows tend to link to consecutive windows.
    """
    order = np.argsort(windows[0])
    equal = np.flatnonzero(np.diff(windows[0, order]) == 0)
    repeated = order[np.union1d(equal, equal + 1)]
    repeated = repeated[np.lexsort(windows[::-1, repeated])]
    pair_starts = np.flatnonzero(np.diff(windows[0, repeated]) == 0)
    previous_idx = repeated[pair_starts]
    duplicate_idx = repeated[pair_starts + 1]
    return (
        np.vstack([windows[1:, duplicate_idx], windows[1:, previous_idx]]),
        duplicate_idx,
    )


def _link_bucket(packets: pa.Table, buckets: int) -> pa.Table:
    new_links, _ = _link_equal_hashes(_unpack(packets, linked=False))
    endpoints_differ = (new_links[:2] != new_links[2:]).any(axis=0)
    links = np.hstack([new_links[:, endpoints_differ], _unpack(packets, linked=True)])
    return pa.table(_pack(links, links[0] % buckets, linked=True))


def _merge_links(packets: pa.Table, window: int) -> pa.Table:
    """Merge each run of links between consecutive windows of two documents into one candidate.

    Duplicate rows may have emitted the same link more than once.
    """
    doc, start, other_doc, other_start = _unpack(packets, linked=True)
    group_keys = np.stack([other_start - start, other_doc, doc])
    order = np.lexsort((start, *group_keys))
    same_run = (np.diff(group_keys[:, order]) == 0).all(axis=0) & (
        np.diff(start[order]) <= 1
    )
    same_run &= np.diff(start[order] // WINDOWS_PER_CANDIDATE) == 0
    run_starts = order[np.append(True, ~same_run)]
    run_ends = order[np.append(~same_run, True)]
    locations = (field[run_starts] for field in (doc, start, other_doc, other_start))
    word_counts = start[run_ends] - start[run_starts] + window
    return pa.table(
        [*locations, word_counts], ["doc", "start", "other_doc", "other_start", "words"]
    )


def _pack(records: np.ndarray, buckets: np.ndarray, linked: bool) -> pa.RecordBatch:
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    packed = [records[:, indices].tobytes() for indices in np.split(order, starts)[1:]]
    columns = (
        buckets[order[starts]],
        np.full(len(starts), linked),
        pa.array(packed, pa.binary()),
    )
    return pa.record_batch(list(columns), ["bucket", "linked", "records"])


def _unpack(packets: pa.Table, linked: bool) -> np.ndarray:
    packed = [row["records"] for row in packets.to_pylist() if row["linked"] == linked]
    n_fields = 4 if linked else 3
    return np.hstack(
        [np.frombuffer(buf, np.int64).reshape(n_fields, -1) for buf in [b"", *packed]]
    )

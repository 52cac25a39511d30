"""Remove every passage that occurs more than once in a corpus.

Window hashes generate candidate pairs, which are verified by comparing the words at both
locations. Each document is then joined with its verified passages. Documents are processed in
shards: a shard's passages are compiled into Aho-Corasick automata of bounded size, which scan its
documents for every occurrence. No automaton grows with the corpus or needs to be broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    stack,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from penumbra.llm.repeated_windows import CANDIDATE_SCHEMA, find_repeat_candidates
from penumbra.llm.tables import flag_members, work_tables
from penumbra.llm.texts import WORD, batch_slices, code_points, text_or_empty
from penumbra.runtime.storage import stored

WINDOW_WORDS = 35
SHARD_BYTES = 2**19
AUTOMATON_CHARS = 2**19

SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
RESULT_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(SPAN),
    }
)


def remove_repeats(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    *,
    waves: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, deduplicated ``text``, ``n_words``, ``n_removed`` and ``spans``.

    A word is removed if it is part of ``window_words`` consecutive words that also occur elsewhere
    in the input, including in the same document. All occurrences are removed, so a duplicate row
    loses all its words unless it is shorter than a window. Words must match exactly, but the
    whitespace between them may differ. ``spans`` lists the removed ranges by word index, with
    exclusive ends; their trailing whitespace is removed too. A null text is returned as empty.

    Hash matches are always verified before any word is removed. For ``waves`` see
    :func:`~penumbra.llm.repeated_windows.find_repeat_candidates`.
    """
    if window_words < 1 or waves < 1:
        raise ValueError("window_words and waves must be at least 1")
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    texts = texts.withColumn("doc", xxhash64("id", "text"))
    with work_tables(docs.sparkSession) as materialize:
        candidates = find_repeat_candidates(texts, window_words, waves, materialize)
        passages = stored(_verify_passages(texts, candidates, window_words))

    schema = StructType([texts.schema["id"], *from_arrow_schema(RESULT_SCHEMA)])
    deduplicated = texts.join(passages, "doc", "left").mapInArrow(
        _remove_passages, schema
    )
    return deduplicated.withColumnRenamed("id", id_col)


def _verify_passages(texts: DataFrame, candidates: DataFrame, window: int) -> DataFrame:
    """Return, per ``doc``, the ``passages`` that match exactly on both sides of a candidate."""
    endpoints = candidates.select(
        stack(lit(2), "doc", "start", "other_doc", "other_start").alias("holder", "at"),
        struct("*").alias("claim"),
    )
    endpoints_by_doc = endpoints.groupBy(col("holder").alias("doc")).agg(
        collect_list(struct("at", "claim")).alias("orders")
    )
    doc_keys = candidates.select(explode(array("doc", "other_doc")).alias("doc"))
    candidate_docs = flag_members(
        texts.select("doc", "text"), doc_keys, "claimed"
    ).where("claimed")
    extracted = (
        candidate_docs.dropDuplicates(["doc"])
        .join(endpoints_by_doc, "doc")
        .mapInArrow(
            partial(_extract_passages, window=window),
            f"{CANDIDATE_SCHEMA}, passage string",
        )
    )
    verified = extracted.groupBy(extracted.columns).count().where(col("count") == 2)
    doc_passages = verified.select(
        explode(array("doc", "other_doc")).alias("doc"), "passage"
    )
    return doc_passages.groupBy("doc").agg(collect_set("passage").alias("passages"))


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in batch_slices(batch["text"], SHARD_BYTES):
            records = []
            for row in batch[row_slice].to_pylist():
                words = row["text"].encode().split()
                for endpoint in row["orders"]:
                    passage = words[
                        endpoint["at"] : endpoint["at"] + endpoint["claim"]["words"]
                    ]
                    if len(passage) >= window:
                        records.append(
                            endpoint["claim"] | {"passage": b" ".join(passage).decode()}
                        )
            if records:
                yield pa.RecordBatch.from_pylist(records)


def _remove_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in batch_slices(batch["text"], SHARD_BYTES):
            shard = batch[row_slice]
            texts = shard["text"].to_pylist()
            # Surround every word with single spaces so that passages match only whole words.
            spaced = [
                b" ".join([b"", *text.encode().split(), b""]).decode() for text in texts
            ]
            matches = [[] for _ in texts]
            for automaton in _build_automata(
                shard["passages"].flatten().unique().to_pylist()
            ):
                for doc_matches, spaced_text in zip(matches, spaced):
                    doc_matches.extend(chain.from_iterable(automaton.iter(spaced_text)))
            results = pa.RecordBatch.from_pylist(
                [*map(_remove_matches, texts, spaced, matches)], RESULT_SCHEMA
            )
            yield results.add_column(0, "id", shard["id"])


def _build_automata(passages: Iterable[str]) -> Iterator[ahocorasick.Automaton]:
    """Yield automata of about ``AUTOMATON_CHARS`` states that together match all passages."""
    pending = sorted(passages)
    while pending:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        n_chars = 0
        while pending and n_chars < AUTOMATON_CHARS:
            n_chars += len(pending[-1])
            automaton.add_word(f" {pending.pop()} ")
        automaton.make_automaton()
        yield automaton


def _remove_matches(text: str, spaced: str, matches: list[int]) -> dict:
    """Remove matches, given as flattened ``(inclusive end, length)`` pairs within ``spaced``."""
    n_words = spaced.count(" ") - 1
    if not matches:
        return {"text": text, "n_words": n_words, "n_removed": 0, "spans": []}
    ends, lengths = np.reshape(matches, (-1, 2)).T
    spaces = np.flatnonzero(code_points(spaced) == ord(" "))
    start_counts = np.bincount(
        np.searchsorted(spaces, ends - lengths + 1), minlength=n_words + 1
    )
    end_counts = np.bincount(np.searchsorted(spaces, ends), minlength=n_words + 1)
    is_removed = np.cumsum(start_counts - end_counts) > 0
    boundaries = np.flatnonzero(np.diff(is_removed, prepend=False)).tolist()

    word_starts = [word.start() for word in re.finditer(WORD, text)] + [len(text)]
    offsets = [0, *(word_starts[boundary] for boundary in boundaries), len(text)]
    return {
        "text": "".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        ),
        "n_words": n_words,
        "n_removed": int(is_removed.sum()),
        "spans": list(zip(boundaries[::2], boundaries[1::2])),
    }

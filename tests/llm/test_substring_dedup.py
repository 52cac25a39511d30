"""Tests for substring deduplication against a brute-force count of every sliding window."""

import hashlib
import random
from collections import Counter

import pytest

from penumbra.llm import plans, repeated_windows, substring_dedup
from penumbra.llm.substring_dedup import remove_repeats
from tests.llm.corpus import documents, sort_rows, generate_text, split_words


def deduplicate_substrings(texts, window):
    docs = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(doc[i : i + window]) for i in range(len(doc) - window + 1)]
        for doc in docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduped_docs = []
    for doc, ngrams in zip(docs, ngrams_by_doc):
        removed_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(window)
        }
        deduped_docs.append(
            [word for i, word in enumerate(doc) if i not in removed_positions]
        )
    return deduped_docs


def test_plan_matches_brute_force(spark, corpus_dir, corpus):
    expected = []
    for row, remaining_words in zip(
        corpus, deduplicate_substrings([row.text for row in corpus], 35)
    ):
        word_count = len(split_words(row.text))
        digest = hashlib.sha256(" ".join(remaining_words).encode())
        expected.append(
            (
                row.doc_id,
                word_count,
                word_count - len(remaining_words),
                digest.hexdigest(),
            )
        )
    actual = plans.remove_repeated_passages(spark, corpus_dir).collect()
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("window, waves", [(1, 1), (7, 3)])
def test_removes_overlapping_repeats_across_many_small_automata(
    spark, monkeypatch, window, waves
):
    monkeypatch.setattr(substring_dedup, "AUTOMATON_CHARS", 300)
    monkeypatch.setattr(repeated_windows, "BATCH_BYTES", 500)
    rng = random.Random(window)
    vocabulary = (
        ["a", "aa", "é", "a\u00a0a"] if window > 1 else generate_text(0, 9000).split()
    )
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(150)
    ]
    rows = sorted(
        remove_repeats(
            documents(spark, enumerate(texts)), window, waves=waves
        ).collect()
    )
    assert [split_words(row.text) for row in rows] == deduplicate_substrings(
        texts, window
    )
    assert (
        0.1
        < sum(row.n_removed for row in rows) / sum(row.n_words for row in rows)
        < 0.9
    )


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    docs = documents(
        spark, [(1, " x\ty a b c\nz\n\nw"), (2, "a  b\nc"), (3, None), (4, "a b")]
    )
    rows = sorted(remove_repeats(docs, 3).collect())
    assert [(*row[:4], list(map(tuple, row.spans))) for row in rows] == [
        (1, " x\ty z\n\nw", 7, 3, [(2, 5)]),
        (2, "", 3, 3, [(0, 3)]),
        (3, "", 0, 0, []),
        (4, "a b", 2, 0, []),
    ]


def test_duplicate_rows_count_as_repeats(spark):
    docs = documents(
        spark, [(1, generate_text(1, 700))] * 2 + [(2, generate_text(2, 34))] * 2
    )
    assert sorted(row.n_removed for row in remove_repeats(docs).collect()) == [
        0,
        0,
        700,
        700,
    ]


def test_hash_collisions_do_not_remove_text(spark, monkeypatch):
    original_window_hashes = repeated_windows.window_hashes
    monkeypatch.setattr(
        repeated_windows,
        "window_hashes",
        lambda *args: original_window_hashes(*args) % 50,
    )
    docs = documents(spark, [(n, generate_text(n, 60)) for n in range(20)])
    assert {row.n_removed for row in remove_repeats(docs).collect()} == {0}


def test_handles_empty_input(no_docs):
    assert remove_repeats(no_docs).collect() == []

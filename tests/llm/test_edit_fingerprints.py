"""Tests for edit embeddings, the edit distance check and near-duplicate detection."""

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from penumbra.llm import edit_dedup, tables
from penumbra.llm.edit_dedup import find_near_duplicates
from penumbra.llm.edit_distance import is_within_edit_distance
from penumbra.llm.edit_embedding import (
    NUM_SLOTS,
    embed,
    fingerprint,
    fingerprint_similarity,
)
from penumbra.runtime.frames import create_small_dataframe
from penumbra.runtime.storage import stored
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    find_connected_components,
    documents,
    generate_text,
)
from tests.llm.shuffles import count_shuffled_values


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(right):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def apply_random_edits(text, num_edits, seed):
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", text[pos] + "#"]) + text[pos + 1 :]
    return text


def embed_texts(texts):
    return np.array([list(row) for row in embed(texts, 42).to_pylist()])


@given(st.text("ab😀", max_size=30), st.text("ab😀", max_size=30))
@settings(deadline=None, max_examples=300)
def test_edit_distance_threshold_is_exact(left, right):
    distance = edit_distance(left, right)
    assert is_within_edit_distance(left, right, distance) and is_within_edit_distance(
        left, right, distance + 40
    )
    assert not is_within_edit_distance(left, right, distance - 1)


def test_edit_distance_threshold_is_exact_for_near_duplicates():
    for num_edits in range(40):
        text = generate_text(num_edits, 30, "abc")
        distance = edit_distance(
            text, edited := apply_random_edits(text, num_edits, num_edits)
        )
        assert is_within_edit_distance(
            text, edited, distance
        ) and not is_within_edit_distance(text, edited, distance - 1)


def test_fingerprint_is_independent_of_other_texts_in_batch():
    texts = ["", "a", generate_text(1, 5), generate_text(2, 500), "é漢😀" * 30]
    assert [embed_texts([text])[0].tolist() for text in texts] == embed_texts(
        texts
    ).tolist()
    assert not embed_texts(texts)[0].any() and embed_texts(texts)[1:].all()


def test_similarity_decreases_with_edit_count():
    texts = [generate_text(seed, 300) for seed in range(40)]
    sim_1, sim_5, sim_50 = (
        (
            embed_texts(texts)
            == embed_texts(
                [apply_random_edits(text, num_edits, text) for text in texts]
            )
        ).mean()
        for num_edits in (1, 5, 50)
    )
    sim_unrelated = (embed_texts(texts) == embed_texts(texts[::-1])).mean()
    assert (
        sim_1 > 0.9 and sim_1 > sim_5 > sim_50 > sim_unrelated and sim_unrelated < 0.1
    )


def test_similarity_weights_prefix_and_suffix_equally(spark):
    pairs = [
        (
            generate_text(1, n) + generate_text(2, n),
            generate_text(1, n) + generate_text(3, n),
        )
        for n in (10, 300, 10_000)
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, (None, ""), ("", "a")], "one string, other string"
    )
    fingerprints = pairs_df.select(
        fingerprint("one").alias("one"), fingerprint("other").alias("other")
    )
    rows = fingerprints.select(fingerprint_similarity("one", "other")).collect()
    *shared_prefix_sims, both_empty_sim, one_empty_sim = (value for (value,) in rows)
    assert all(0.35 < value < 0.7 for value in shared_prefix_sims) and (
        both_empty_sim,
        one_empty_sim,
    ) == (1, 0)


def test_duplicate_classes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(edit_dedup, "MEMBERS_PER_PART", 5)
    # Groups with a long common prefix share buckets, but cross-group pairs fail the distance check.
    prefix = generate_text(0, 14)
    base_texts = [f"{prefix} {generate_text(seed, 7)}" for seed in range(1, 13)]
    texts = [
        apply_random_edits(base_texts[n % 12 if n < 60 else 0], n % 11, n)
        for n in range(180)
    ]
    bands = embed_texts(texts).reshape(len(texts), NUM_SLOTS // 8, 8)

    def is_linked(a, b):
        max_edits = max(len(texts[a]), len(texts[b])) // 10
        return (bands[a] == bands[b]).all(axis=1).any() and is_within_edit_distance(
            texts[a], texts[b], max_edits
        )

    expected = {
        n: min(group)
        for n, group in find_connected_components(range(len(texts)), is_linked).items()
    }
    result = find_near_duplicates(
        documents(spark, enumerate(texts)), min_similarity=0.9
    )
    assert {row.doc_id: row.class_id for row in result.collect()} == expected
    assert 12 <= len(set(expected.values())) < 120


def test_detects_near_duplicates_without_false_positives(spark):
    texts = [generate_text(seed, 400) for seed in range(60)]
    docs = documents(
        spark,
        enumerate([*texts, *(apply_random_edits(text, 3, text) for text in texts)]),
    )
    classes = {row.doc_id: row.class_id for row in find_near_duplicates(docs).collect()}
    assert all(classes[n] in (n, n - 60) for n in range(120))
    assert sum(classes[n + 60] == n for n in range(60)) >= 54


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = find_near_duplicates(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {
        len(row.fingerprint) for row in rows
    } == {NUM_SLOTS}
    duplicate_pairs = {
        (row.doc_id, row.class_id) for row in rows if row.doc_id != row.class_id
    }
    assert duplicate_pairs - {(6, 5)} == {(2, 1), (None, 1), (None, 5)}
    assert find_near_duplicates(no_docs).collect() == []


def test_bitmap_collisions_do_not_affect_classes(spark, monkeypatch):
    texts = [generate_text(seed, 100) for seed in range(100, 200)]
    duplicates = [*texts[:10], *(text + "!" for text in texts[5:15])]
    edge_cases = [
        (None, texts[0]),
        (None, "no id"),
        (7, texts[7]),
        (7, texts[50]),
        (-1, None),
        (-2, ""),
    ]
    monkeypatch.setattr(tables, "BITMAP_WORDS", 1)
    rows = find_near_duplicates(
        documents(spark, [*enumerate(texts + duplicates), *edge_cases])
    ).collect()
    expected = [*enumerate([*range(50), 7, *range(51, 100), *range(10), *range(5, 15)])]
    expected += [(None, 0), (None, None), (7, 7), (7, 7), (-1, -2), (-2, -2)]
    assert Counter((row.doc_id, row.class_id) for row in rows) == Counter(expected)


def test_shuffles_only_duplicates_and_candidates_after_first_grouping(
    spark, monkeypatch
):
    texts, num_exact, num_near = (
        [generate_text(seed, 100) for seed in range(500)],
        10,
        20,
    )
    texts += [
        *texts[:num_exact],
        *(text + "!" for text in texts[num_exact : num_exact + num_near]),
    ]
    original_write = DataFrameWriter.parquet
    shuffle_counts = Counter()

    def count_and_write(writer, *args, **options):
        shuffle_counts.update(count_shuffled_values(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    docs = create_small_dataframe(spark, enumerate(texts), "doc_id long, text string")
    assert (
        stored(find_near_duplicates(docs)).filter("class_id != doc_id").count()
        == num_exact + num_near
    )
    assert (
        0
        < shuffle_counts["fingerprint"]
        <= len(texts) + 2 * num_exact + 3 * 2 * num_near
    )
    # Once fetched, candidate texts are shuffled only as the two sides of a candidate pair.
    assert (
        shuffle_counts["text"],
        shuffle_counts["a_text"],
        shuffle_counts["b_text"],
    ) == (0, num_near, num_near)

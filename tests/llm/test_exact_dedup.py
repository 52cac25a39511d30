"""Tests for exact deduplication, covering SQL parity and each refinement stage."""

from penumbra.llm import plans, plans_sql
from penumbra.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import assert_matches_sql
from tests.llm.corpus import documents, sort_rows


def test_plan_matches_sql(spark, corpus_dir):
    result = plans.group_exact_copies(spark, corpus_dir)
    assert_matches_sql(result, plans_sql.EXACT_COPY_GROUPS, corpus_dir)


def test_hashes_only_texts_with_same_length_and_prefix(spark):
    prefix = "s" * 100
    texts = [
        "unique length",
        "x" + prefix,
        prefix + "y",
        prefix + "z",
        prefix + " z",
        prefix + "\tz",
    ]
    rows = sorted(find_exact_duplicates(documents(spark, enumerate(texts))).collect())
    assert [row.text_sha256 is not None for row in rows] == [False] * 2 + [True] * 4
    assert [row.keep_id for row in rows] == [0, 1, 2, 4, 4, 4]
    assert [row.kept for row in rows] == [True, True, True, False, True, False]


def test_large_duplicate_group_keeps_one_row(spark):
    docs = documents(
        spark, [(n, "same" if n % 3 == 1 else f"text {n}") for n in range(900)]
    )
    duplicates = (
        find_exact_duplicates(docs, lambda text: text)
        .filter("group_size > 1")
        .collect()
    )
    assert {row[1:3] for row in duplicates} == {(1, 300)} and len(duplicates) == 300
    assert [row.doc_id for row in duplicates if row.kept] == [1]


def test_returns_retained_rows_unchanged(odd_docs, no_docs):
    deduped_rows = drop_exact_duplicates(odd_docs).collect()
    assert set(deduped_rows) <= set(odd_docs.collect())
    expected_ids = [3, 4, 5, 6, None, -7, 2**62, 9, 10, 11]
    assert sort_rows(row[:1] for row in deduped_rows) == sort_rows(
        (n,) for n in expected_ids
    )
    assert drop_exact_duplicates(no_docs).collect() == []

"""End-to-end and per-stage tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from penumbra.runtime.storage import stored
from penumbra.sources.tables import read_table
from tests.llm.corpus import find_connected_components, sort_rows, split_words
from tests.llm.test_simhash import compute_reference_simhash


def test_each_stage_produces_expected_output(spark, corpus_dir, corpus):
    docs = read_table(spark, corpus_dir, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, corpus_dir))
        outputs.append(docs.collect())
    lang_filtered, exact_deduped, near_deduped, mixed, encoded = outputs
    assert (
        set(mixed)
        < set(near_deduped)
        <= set(exact_deduped)
        < set(lang_filtered)
        < set(corpus)
    )

    assert all(any(map(str.isalpha, row.text)) for row in lang_filtered)
    assert {
        row for row in corpus if row.n_chars and len(split_words(row.text)) > 20
    } <= set(lang_filtered)

    normalized_texts = {"".join(split_words(row.text)) for row in lang_filtered}
    assert sorted("".join(split_words(row.text)) for row in exact_deduped) == sorted(
        normalized_texts
    )

    fingerprints = {row: compute_reference_simhash(row.text) for row in exact_deduped}
    components = find_connected_components(
        exact_deduped, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert all(
        len(component.intersection(near_deduped)) == 1
        for component in components.values()
    )

    assert set(Counter(mixed).values()) == {1, 2}
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.round_trip for row in encoded)
    assert sort_rows(corpus_pipeline.run(spark, corpus_dir).collect()) == sort_rows(
        encoded
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, odd_docs, corpus_dir, name, stage
):
    rows = stage(spark, odd_docs, corpus_dir).collect()
    if name == "sentencepiece":
        assert [row.round_trip for row in rows] == [True] * odd_docs.count()
    else:
        assert rows and set(rows) < set(odd_docs.collect())


def test_empty_input_produces_no_tokens(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

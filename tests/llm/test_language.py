"""Tests for language identification: features, training, and held-out accuracy and calibration."""

import tracemalloc
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col, crc32, when

from penumbra.llm import language, plans
from penumbra.llm.language import TrainingConfig, train_language_model
from penumbra.llm.texts import SMALL_BATCH_CONF
from penumbra.runtime.frames import create_small_dataframe
from penumbra.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

BILINGUAL_ROWS = [
    (n, generate_text(n, 40, alphabet), lang)
    for n in range(60)
    for lang, alphabet in [("aa", "abcdefghijklmnopqrstuvwxyz"), ("bb", "αβγδεζ")]
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, BILINGUAL_ROWS), TrainingConfig(max_texts=50)
    )


def test_counts_ngrams_per_text():
    texts = ["", "a", "Abab abab", "héé😀é"]
    offsets, _, counts = language.count_ngrams(texts)
    for text, text_counts in zip(texts, np.split(counts, offsets[1:])):
        padded = f" {text.lower()} "
        ngrams = [
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        ]
        assert sorted(text_counts) == sorted(Counter(ngrams).values())


def extract_features(text):
    padded = f" {text.lower()} "
    feature_counts = Counter()
    for start in range(len(padded)):
        ngram_hash = 1
        for char in padded[start : start + language.MAX_NGRAM_LENGTH]:
            ngram_hash = (
                (ngram_hash ^ ngram_hash >> 15 ^ ord(char)) * 0x9E3779B1 % 2**32
            )
            feature_counts[ngram_hash >> 32 - language.FEATURE_BITS] += 1
    return feature_counts


def test_ngrams_do_not_cross_text_boundaries():
    texts = ["", "", "a", "", "İΣ", "ab ab\x00", "é😀", ""]
    offsets, *arrays = language.count_ngrams(texts)
    for text, features, counts in zip(
        texts, *(np.split(array, offsets[1:]) for array in arrays)
    ):
        assert list(zip(features, counts)) == sorted(extract_features(text).items())


def test_counting_does_not_copy_ngrams():
    text = "again " * 50_000
    tracemalloc.start()
    try:
        language.count_ngrams([text])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * language.MAX_NGRAM_LENGTH * len(text) * np.uint32().nbytes


def test_idf_counts_each_labelled_row_with_letters_once(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    texts_with_letters = [
        b"abab abab",
        b"abab abab",
        b"a",
        b"1 " * 50 + "é".encode(),
        b"\xff\xc3 \xe2x",
    ]
    rows = [
        (text, "aa") for text in [*texts_with_letters, None, b"", b"1 " * 50, b"\xff"]
    ] + [(b"ab", None)]
    binary_df = create_small_dataframe(spark, rows, "text binary, lang string")
    docs = binary_df.selectExpr("7 AS doc_id", "string(text) AS text", "lang").coalesce(
        2
    )
    model = train_language_model(docs)
    doc_frequencies = np.zeros(language.NUM_FEATURES)
    for text in texts_with_letters:
        doc_frequencies[list(extract_features(text.decode(errors="replace")))] += 1
    expected = 1 + np.log((1 + len(texts_with_letters)) / (1 + doc_frequencies))
    np.testing.assert_array_equal(model.idf, expected.astype(np.float32))
    predictions = language.identify_languages(docs, model).collect()
    assert Counter(row.lang_pred for row in predictions) == {"aa": 6, "und": 4}


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    rows = (
        plans.identify_languages(spark, medium_dir).join(labels_df, "doc_id").collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and 0.15 < len(held_out) / len(rows) < 0.25
    accuracy = np.mean([row.lang == row.lang_pred for row in held_out])
    assert accuracy >= 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.02)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    label_col = when(crc32(col("doc_id").cast("string")) % 5 == 0, "leak").otherwise(
        col("lang")
    )
    docs = documents(spark, BILINGUAL_ROWS).withColumn("lang", label_col)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = plans.identify_languages(spark, str(tmp_path)).collect()
    assert {row.lang_pred for row in rows} == {"aa", "bb"}


def test_plan_does_not_change_session_batch_size(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    session = spark.newSession()
    assert plans.identify_languages(session, str(tmp_path)).collect() == []
    assert all(session.conf.get(key, None) is None for key in SMALL_BATCH_CONF)


def test_model_is_independent_of_partitioning(spark, model):
    docs = documents(spark, BILINGUAL_ROWS[::-1]).repartition(5)
    retrained_model = train_language_model(docs, TrainingConfig(max_texts=50))
    np.testing.assert_allclose(retrained_model.weights, model.weights, atol=1e-6)
    assert retrained_model.temperature == model.temperature != 1


def test_stronger_l1_penalty_increases_sparsity(spark, model):
    sparser_model = train_language_model(
        documents(spark, BILINGUAL_ROWS), TrainingConfig(max_texts=50, l1=0.05)
    )
    assert 1 < len(sparser_model.weights) < len(model.weights) / 2


def test_edge_case_rows_are_classified_or_undetermined(odd_docs):
    rows = language.identify_languages(
        odd_docs, train_language_model(odd_docs)
    ).collect()
    undetermined = Counter(
        row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and undetermined == Counter(
        [1, 2, 3, None, -7]
    )
    assert all(
        row.lang_pred in ("aa", "bb", "und") and 0 <= row.score <= 1 for row in rows
    )


def test_filter_drops_non_alphabetic_and_low_confidence_texts(spark, odd_docs, model):
    filtered_df = language.filter_by_language_score(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns
    assert filtered_df.count() == sum(
        bool(regex.search(r"\p{L}", row[1] or "")) for row in EDGE_CASE_ROWS
    )
    docs = documents(spark, [(1, generate_text(99, 30)), (2, "ხარისხიანიტექსტი")])
    assert [
        row.doc_id
        for row in language.filter_by_language_score(docs, model, 0.8).collect()
    ] == [1]


def test_empty_training_set_yields_undetermined_predictions(no_docs, odd_docs, model):
    empty_model = train_language_model(no_docs)
    predictions = language.identify_languages(odd_docs, empty_model).collect()
    assert {row[1:] for row in predictions} == {("und", 0)}
    assert (
        language.filter_by_language_score(odd_docs, empty_model).count()
        == len(EDGE_CASE_ROWS) - 5
    )
    assert language.identify_languages(no_docs, model).collect() == []

"""Tests for secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re
from string import ascii_letters, ascii_lowercase, digits

import pytest
from pyspark.sql.functions import inline, lit

from penumbra.llm import plans
from penumbra.llm.secret_samples import generate_labelled_tokens
from penumbra.llm.secret_scan import scan_secrets, train_secret_model
from penumbra.runtime.frames import create_small_dataframe
from penumbra.sources.tables import read_table
from tests.llm.corpus import documents, sort_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
HEX = "0123456789abcdef01234567"
EDGE_CASE_TEXTS = [
    f"😀 é token = \"{HEX}\" and API_KEY:short, ApiKey'  =  'long.enough",
    "token:token:abcdefgh password=12345 passwd=123456 ſecret=notasecret",
    f"AKIA{'A' * 15} AKIA{'B' * 16} xAKIAAKIA{'7' * 30}y secret=AKIA{'C' * 16}",
    f"{HEX[:-1]} {HEX}{HEX}g{HEX.upper()} {HEX}",
    f"secret={HEX} 漢 " * 5000,
]


def find_reference_spans(text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return train_secret_model(
        generate_labelled_tokens(read_table(spark, small_dir, "documents"))
    )


def compute_flagged_fraction(spark, model, tokens):
    scan_df = scan_secrets(
        documents(spark, enumerate(f"é {token} ." for token in tokens)), model
    )
    fully_flagged = [
        list(map(tuple, row.spans)) == [("random", 2, 2 + len(tokens[row.doc_id]))]
        for row in scan_df.collect()
    ]
    return sum(fully_flagged) / len(tokens)


def test_pattern_spans_match_regex_reference(spark, corpus_dir, tmp_path):
    docs = read_table(spark, corpus_dir, "documents").unionByName(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), allowMissingColumns=True
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for row in docs.collect():
        joined_spans = ",".join(find_reference_spans(row.text))
        counts = [joined_spans.count(kind) for kind in ("assign", "access", "hex")]
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(joined_spans.encode()).hexdigest(),
                joined_spans,
            )
        )
    actual = [
        (
            *row[:-1],
            ",".join(span for span in row.spans.split(",") if "random" not in span),
        )
        for row in plans.scan_secrets(spark, str(tmp_path)).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_assignment_span_starts_at_keyword_and_requires_min_value_length(spark, model):
    # These credentials are fake test data.
    expected = {
        "token=abcdef": [("assign", 0, 12)],
        "😀 \"Api_Key\" : 'abc.def'": [("assign", 3, 22)],
        "password=12345 passwd=123456": [("assign", 15, 28)],
        "token:token:abcdefgh": [],
        f"secret=AKIA{'C' * 16}": [("assign", 0, 27), ("access", 7, 27)],
        f"{HEX}apikey={HEX}": [
            ("hex", 0, 25),
            ("random", 0, 30),
            ("assign", 24, 55),
            ("hex", 31, 55),
        ],
    }
    rows = sorted(scan_secrets(documents(spark, enumerate(expected)), model).collect())
    assert [row.spans for row in rows] == list(expected.values())


def test_detects_unseen_random_keys_without_keyword(spark, model):
    rng = random.Random(3)
    alphabets = [ascii_letters + digits + "+/", ascii_lowercase + digits]
    keys = [
        "".join(rng.choices(alphabets[i % 2], k=rng.randint(20, 48)))
        for i in range(400)
    ]
    assert compute_flagged_fraction(spark, model, keys) >= 0.97


@pytest.mark.parametrize(
    "before, after",
    [
        (
            "😀 https://example.com/services/account/settings/download/request/",
            "/index",
        ),
        ("DATABASE_CONNECTION_STRING_FOR_THE_PRODUCTION_SERVER_", ""),
    ],
)
def test_detects_keys_embedded_in_paths_and_identifiers(spark, model, before, after):
    rng = random.Random(5)
    tokens = ["".join(rng.choices(ascii_letters + digits, k=20)) for _ in range(100)]
    tokens.append("internationalization")
    docs = documents(spark, enumerate(before + token + after for token in tokens))
    *key_spans, word_spans = (
        row.spans for row in sorted(scan_secrets(docs, model).collect())
    )
    start, end = len(before), len(before) + 20
    assert (
        sum(
            any(s.start <= start and end <= s.end for s in spans) for spans in key_spans
        )
        >= 97
    )
    assert [("random", start, end)] in key_spans and word_spans == []


def test_does_not_flag_unseen_identifiers_or_long_words(spark, model):
    non_secrets = """
        calculateMonthlyInterestRate MAXIMUM_PAYLOAD_BYTES internationalization XMLHttpRequestUpload
        convert_celsius_to_fahrenheit org/apache/spark/sql/catalyst 2024-01-15/weekly-summary
        Donaudampfschifffahrtsgesellschaft how-to-bake-sourdough-bread
        ArrayIndexOutOfBoundsException 4734663219866878 ----------------------
        aaaaaaaaaaaaaaaaaaaaaaaaaaaaaax snapshot_20240115_final
    """
    assert compute_flagged_fraction(spark, model, non_secrets.split()) == 0


def test_does_not_flag_ordinary_words_in_larger_corpus(spark, model, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    spans_df = scan_secrets(docs, model).select(inline("spans"))
    assert {row.kind for row in spans_df.collect()} == {"assign", "hex"}


def test_training_labels_determine_randomness_score(spark):
    rows = [("abababab", True), ("aabbaabb", False)] * 20
    rows += [(None, True), ("ab", None), ("é", True)]
    model = train_secret_model(
        create_small_dataframe(spark, rows, "token string, is_random boolean")
    )
    scores_df = spark.range(1).select(
        *(model.log_ratio(lit(t)) for t in ("abab", "aaaa", "", "é"))
    )
    alternating_score, repeated_score, *neutral_scores = scores_df.first()
    assert alternating_score > 0 > repeated_score and neutral_scores == [0, 0]


def test_scan_handles_empty_corpus_and_avoids_python_udfs_and_shuffles(
    spark, no_docs, small_dir
):
    model = train_secret_model(generate_labelled_tokens(no_docs))
    assert scan_secrets(no_docs, model).collect() == []
    scan_df = scan_secrets(read_table(spark, small_dir, "documents"), model)
    physical_plan = scan_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", physical_plan)

"""The corpus operators with their production settings, as functions of ``(spark, data_dir)``.

They read the tables ``documents`` (doc_id, text, lang, source) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from penumbra.llm import exact_dedup, language, mixing, secret_scan, simhash, url_filter
from penumbra.llm.html_extraction import extract_main_text
from penumbra.llm.piece_model import PieceModel, read_sentencepiece_model
from penumbra.llm.secret_samples import generate_labelled_tokens
from penumbra.llm.substring_dedup import remove_repeats
from penumbra.llm.texts import SMALL_BATCH_CONF, WHITE_SPACE
from penumbra.llm.tokenization import encode_documents
from penumbra.runtime.frames import session_defaults, create_small_dataframe
from penumbra.runtime.storage import stored
from penumbra.sources.tables import read_table

FOLDS = 5
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four folds and marking the fifth ``held_out``.

    Documents with a null id have no fold, so they are in neither the training nor the holdout set.
    """
    docs = read_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    # Materialize the predictions here because the batch size setting only applies in this block.
    with session_defaults(spark, SMALL_BATCH_CONF):
        model = language.train_language_model(docs.filter(fold != 0))
        predictions = stored(language.identify_languages(docs, model))
    held_out = coalesce(fold == 0, lit(False)).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a hash of its pattern spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train_secret_model(generate_labelled_tokens(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    kinds = [pattern.kind for pattern in secret_scan.PATTERNS]
    return secret_scan.scan_secrets(docs, model).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against ``URL_RULES``, allowing URLs that match no rule."""
    rules = create_small_dataframe(spark, URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words :func:`build_training_mix` samples from each document."""
    return build_training_mix(read_table(spark, data_dir, "documents")).usage()


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep per group."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents"), hash_all=True
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a hash of its deduplicated text."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"))
    whitespace_pattern = f"[{WHITE_SPACE}]{{2,}}|[{WHITE_SPACE.replace(' ', '')}]"
    digest = sha2(trim(regexp_replace("text", whitespace_pattern, " ")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    articles = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), load_piece_model(spark)
    )


def build_training_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix of 1.5x the corpus word count, cycling weights 5, 2, 1 over sorted sources."""
    return mixing.mix_sources(
        docs,
        lambda sources: [*islice(cycle(SOURCE_WEIGHTS), len(sources))],
        MIX_SHARE,
        MAX_EPOCHS,
    )


def load_piece_model(spark: SparkSession, model_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    model_dir = model_dir or os.environ["TOKENIZER_DIR"]
    return read_sentencepiece_model(spark, os.path.join(model_dir, PIECE_MODEL_FILE))

"""Pipeline that converts raw documents into token ids for a training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. A stage consumes the full output of the previous one, and all but the last preserve the
schema of ``docs``. The first stage drops null and empty texts, the second drops duplicate rows, and
empty input produces empty output. See the operators in :mod:`penumbra.llm` for tie-breaking rules.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from penumbra.llm import exact_dedup, language, plans, simhash, tokenization
from penumbra.llm.tables import work_tables
from penumbra.llm.texts import SMALL_BATCH_CONF
from penumbra.runtime.frames import session_defaults
from penumbra.runtime.storage import require_absent, stored
from penumbra.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the labelled documents and drop documents matching no language."""
    _configure_small_batches(spark)
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each connected component of SimHash near-duplicates."""
    _configure_small_batches(spark)
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents for the training mix, so that each appears zero, one or two times."""
    return plans.build_training_mix(docs).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row as SentencePiece ids and verify that they decode to the original text."""
    _configure_small_batches(spark)
    return tokenization.encode_documents(docs, plans.load_piece_model(spark))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory. Only the final output
    is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with work_tables(spark) as materialize, session_defaults(spark, SMALL_BATCH_CONF):
        for stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn documents into the token ids of a training mix."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    spark = SparkSession.builder.getOrCreate()
    require_absent(spark, args.output)
    run(spark, args.tables).write.parquet(args.output)


def _configure_small_batches(spark: SparkSession) -> None:
    """Apply small-batch defaults to unset options. They stay set because stage results are lazy."""
    for key, value in SMALL_BATCH_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))


if __name__ == "__main__":
    main()

"""Shared input fixtures that every corpus operator must handle."""

import pytest

from penumbra.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls, blank and very long texts, duplicate rows and IDs, column name conflicts."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def corpus_dir(spark, small_dir, odd_docs, tmp_path_factory):
    """Write the union of the sample and edge-case documents and return its data directory."""
    output_dir = tmp_path_factory.mktemp("corpus")
    sample_docs = read_table(spark, small_dir, "documents")
    combined_docs = sample_docs.unionByName(odd_docs, allowMissingColumns=True)
    combined_docs.write.parquet(str(output_dir / "documents.parquet"))
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir):
    return read_table(spark, corpus_dir, "documents").collect()

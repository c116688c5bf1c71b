"""Shared sample corpus fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(supplied):
    return supplied("sf0.01")


@pytest.fixture(scope="session")
def documents(corpus_dir):
    """Return the sample documents as dictionaries, keyed by ``doc_id``."""
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}

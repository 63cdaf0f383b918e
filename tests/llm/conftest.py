"""Shared fixtures for the corpus tests."""

import pytest

from epiloom.llm.tables import read_table


@pytest.fixture(scope="session")
def corpus_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def documents(spark, corpus_dir):
    return read_table(spark, corpus_dir, "documents")


@pytest.fixture(scope="session")
def docs_of(frame):
    """Return a factory that builds a DataFrame from ``(doc_id, text)`` tuples."""
    return lambda *rows: frame("doc_id bigint, text string", *rows)

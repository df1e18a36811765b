"""Shared corpus fixtures for the text operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from pricehouse.sources.tables import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture
def corpus(spark):
    """Build a DataFrame from texts (IDs start at 0) or (doc_id, text[, lang[, source]]) tuples."""

    def build_corpus(items):
        rows = [
            item if isinstance(item, tuple) else (i, item)
            for i, item in enumerate(items)
        ]
        return create_literal_df(
            spark,
            [row + ("en", "web")[len(row) - 2 :] for row in rows],
            DOCUMENT_SCHEMA,
        )

    return build_corpus


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_documents) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in sample_documents}

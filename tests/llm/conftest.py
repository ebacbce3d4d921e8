"""Small document fixtures for the text operators. All text in these tests is synthetic."""

from __future__ import annotations

import os

import pytest

from tests.llm.odd_rows import CLASHING_COLUMNS, EDGE_CASE_DOCUMENTS


@pytest.fixture
def documents(frame):
    """Return a DataFrame factory that accepts (ID, text) pairs or texts, numbered from 0."""

    def build_documents(rows):
        pairs = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return frame("doc_id bigint, text string", pairs)

    return build_documents


@pytest.fixture
def odd_documents(documents):
    """Return ``EDGE_CASE_DOCUMENTS`` plus columns that collide with the operators' column names."""
    return documents(EDGE_CASE_DOCUMENTS).selectExpr(
        "*", *(f"'x' AS {c}" for c in CLASHING_COLUMNS)
    )


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

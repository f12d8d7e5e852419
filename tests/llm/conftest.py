"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from feedloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from feedloom.llm.vocabulary import read_tokenizer


@pytest.fixture(scope="session")
def corpus(tables: str) -> dict[int, str]:
    """Return the texts of a thousand documents, keyed by document ID."""
    columns = pq.read_table(f"{tables}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return read_tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return read_tokenizer(WORD_TOKENIZER)

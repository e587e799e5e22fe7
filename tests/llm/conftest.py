"""Shared fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from tapehouse.llm.queries import WORD_TOKENIZER, tokenizer_path


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that gets token IDs directly from the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_corpus(sample_market) -> str:
    """Return the path to 1,000 synthetic documents, their labels and sample HTML pages."""
    return sample_market


@pytest.fixture(scope="session")
def sample_texts(spark, sample_corpus) -> dict[int, str]:
    docs_df = spark.read.parquet(f"{sample_corpus}/documents.parquet")
    return dict(docs_df.select("doc_id", "text").collect())

"""Shared DataFrame and tokenizer fixtures for the corpus operator tests."""

import os

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from nextbuy.llm.jobs import BYTE_TOKENIZER
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Return the edge-case documents, spread across several partitions."""
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    """Return an empty corpus."""
    return documents(spark, [])


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    """Load the reference byte-level tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    )

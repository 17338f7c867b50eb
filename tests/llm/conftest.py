"""Shared corpus and tokenizer fixtures."""

import os

import pytest
from tokenizers import Tokenizer

from landfall.llm import recipe
from landfall.llm.corpus import read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def sample_docs(spark, sample_data):
    return read_table(spark, sample_data, "documents")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture(params=["sample_docs", "odd_docs", "no_docs"])
def docs(request):
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenize():
    """Return a function that encodes a full text directly with the tokenizer and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE)
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        recipe.EOS_TOKEN_ID,
    ]

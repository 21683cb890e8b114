"""Shared sample corpus and tokenizer fixtures for the LLM tests."""

import os

import pytest
from tokenizers import Tokenizer

from adtally.llm.queries import default_tokenizer_file


@pytest.fixture(scope="session")
def corpus(warehouse):
    """Return the path to a corpus of a few hundred documents and their related tables."""
    return os.path.join(os.path.dirname(warehouse), "sf0.001")


@pytest.fixture(scope="session")
def tokenizer_file():
    return default_tokenizer_file()


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)

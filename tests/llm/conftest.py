"""Shared fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from chalkline.llm.vocabulary import default_tokenizer_file


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

"""Fixtures for the paths of the public tokenizer files in TOKENIZER_DIR."""

import pytest

from tillbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillbook.llm.vocabulary import get_tokenizer_path


@pytest.fixture(scope="session")
def word_file() -> str:
    return get_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_file() -> str:
    return get_tokenizer_path(BYTE_TOKENIZER)

"""Shared vocabulary fixtures for the text operator tests."""

import pytest

from cinelake.llm.tokenizing import END_ID, Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that tokenizes a full text in one call and appends ``END_ID``."""
    tokenizer = vocabulary.new_tokenizer()
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]

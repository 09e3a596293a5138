from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from greenlane.llm.vocabulary import WORD_BPE_FILE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE_FILE))

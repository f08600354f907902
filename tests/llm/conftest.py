"""Tokenizer files for the tests, from the folder that TOKENIZER_DIR names."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(folder, "byte_bpe_50k.json")

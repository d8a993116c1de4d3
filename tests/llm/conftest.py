"""The text operators' tests work on small tables that they build themselves."""

import os

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder

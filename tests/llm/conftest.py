import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    """Path of a tokenizer file by its name."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)

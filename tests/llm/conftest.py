import os

import pytest

from tillstar.llm import jobs
from tillstar.llm.tokenizing import get_tokenizer_path


def _tokenizer(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return str(get_tokenizer_path(name))


@pytest.fixture(scope="session")
def piece_model() -> str:
    return _tokenizer(jobs.PIECE_MODEL)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return _tokenizer(jobs.BYTE_TOKENIZER)

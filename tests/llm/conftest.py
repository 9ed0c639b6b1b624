import pytest
from tokenizers import Tokenizer

from tablewake.llm.queries import VOCABULARY
from tablewake.llm.tokens import TextEncoder, resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY))


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def encoder():
    return TextEncoder(resolve_tokenizer_path(VOCABULARY))

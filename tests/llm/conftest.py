import pytest
from tokenizers import Tokenizer

from matchsieve.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from matchsieve.llm.vocabulary import Vocabulary, resolve_tokenizer_path


def _load_tokenizer(name: str) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary(resolve_tokenizer_path(name)), Tokenizer.from_file(
        resolve_tokenizer_path(name)
    )


@pytest.fixture(scope="session")
def byte_bpe() -> tuple[Vocabulary, Tokenizer]:
    return _load_tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_bpe() -> tuple[Vocabulary, Tokenizer]:
    return _load_tokenizer(WORD_TOKENIZER)


@pytest.fixture(params=["byte_bpe", "word_bpe"])
def either_bpe(request) -> tuple[Vocabulary, Tokenizer]:
    return request.getfixturevalue(request.param)

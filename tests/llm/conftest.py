from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from skyledger.llm.queries import END_ID, TOKENIZER
from skyledger.llm.tokenizing import read_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return read_tokenizer(TOKENIZER)


@pytest.fixture(scope="session")
def plain_ids(tokenizer) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the tokenizers library directly and appends ``END_ID``."""
    reference_tokenizer = Tokenizer.from_str(tokenizer)
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]

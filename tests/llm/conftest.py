from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from tallyreel.llm.tokens import DocumentEncoder, tokenizer_path


@pytest.fixture(scope="session")
def encoder() -> DocumentEncoder:
    return DocumentEncoder.from_file(tokenizer_path("byte_bpe_50k.json"), end_id=2)


@pytest.fixture(scope="session")
def plain_ids(encoder: DocumentEncoder) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole document in one ``tokenizers`` call."""
    tokenizer = Tokenizer.from_str(encoder.definition)
    tokenizer.encode_special_tokens = True
    end_ids = [encoder.end_id]
    return (
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
        + end_ids
    )

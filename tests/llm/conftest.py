from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from auditlake.llm.plans import BYTE_LEVEL_TOKENIZER, load_corpus_tokenizer
from auditlake.llm.tokens import resolve_vocabulary_path


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_corpus_tokenizer(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Reference encoder that tokenizes a whole text with the `tokenizers` library and appends the EOS token ID."""
    reference_tokenizer = Tokenizer.from_file(
        resolve_vocabulary_path(BYTE_LEVEL_TOKENIZER)
    )
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        0,
    ]

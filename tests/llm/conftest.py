import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that tokenizes a whole text directly with ``tokenizers``."""
    tokenizer_cache = {}

    def encode(filename: str, text: str | None) -> list[int]:
        if filename not in tokenizer_cache:
            tokenizer_cache[filename] = Tokenizer.from_file(
                str(Path(os.environ["TOKENIZER_DIR"], filename))
            )
            tokenizer_cache[filename].encode_special_tokens = True
        return (
            tokenizer_cache[filename].encode(text or "", add_special_tokens=False).ids
        )

    return encode

"""Very long runs of white space get the token ids of the tokenizers library."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from waypulse.llm.tokenize import load_encoding, token_ids

LONG = " " * 1_000_000


@pytest.mark.parametrize("text", [f"a{LONG}b c", f"a{LONG}", f"{LONG}<|endoftext|>b", f"a{LONG[:150_000]}\n1{LONG[:150_000]}\t.", LONG[:99_999] + "b"])
def test_ids_equal_those_of_the_tokenizers_library(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert token_ids(load_encoding(path), text) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids

"""Byte-level BPE token ids from a vocabulary file in the ``tokenizers`` JSON format."""

from __future__ import annotations

import functools
import json
import re

import tiktoken

#: Split pattern of the vocabulary, written so that few places need a second look.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

#: Runs of white space that the splitter would look at too often; they are split by hand.
LONG_SPACE = 100_000
_LONG_SPACES = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONG_SPACE)


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary with its special tokens, read once per process."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    symbols, special = _byte_symbols(), {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(symbols[c] for c in word): i for word, i in content["model"]["vocab"].items()
             if word not in special}
    return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text; the string of a special token is that one token.

    The last character of a run of white space belongs to the word after it, so a
    long run is cut before that character, or at its end where no word follows.
    """
    ids, begin = [], 0
    for run in _LONG_SPACES.finditer(text) if len(text) >= LONG_SPACE else ():
        end = run.end()
        if end < len(text) and not text.startswith(tuple(encoding.special_tokens_set), end):
            end -= 1
        for part in (text[begin:run.start()], text[run.start():end]):
            ids += encoding.encode(part, allowed_special="all")
        begin = end
    return ids + encoding.encode(text[begin:], allowed_special="all")

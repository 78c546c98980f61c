"""Vectorised 64-bit hashes of words and word shingles for whole batches of texts.

A word is a run of bytes other than white space (space, tab, line feed,
vertical tab, form feed, carriage return); A-Z count as a-z. Words are hashed
with a rolling polynomial whose prefix sums give every word's value at once,
so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 2 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20_240_229).integers(0, 2**64, 256, dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64 bits)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def _geometric(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % 2**64, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if n > CHUNK_BYTES * 2:
        return _geometric(_BASE, n), _geometric(pow(_BASE, -1, 2**64), n)
    if len(_powers) < n:
        _powers = _geometric(_BASE, n)
        _inverse_powers = _geometric(pow(_BASE, -1, 2**64), n)
    return _powers, _inverse_powers


def polynomial_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums of a random value per byte times the powers of the base."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_tables(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges, from their data's ``polynomial_sums``."""
    return mix((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words begin.

    Text i owns ``hashes[bounds[i]:bounds[i + 1]]``; null texts own nothing.
    """
    encoded = [(t or "").encode("utf-8", "replace").lower() for t in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", dtype=np.uint8)
    lengths = np.fromiter((len(t) + 1 for t in encoded), dtype=np.int64, count=len(encoded))
    text_ends = np.cumsum(lengths)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space))))
    starts, ends = edges[::2], edges[1::2]
    hashes = span_hashes(polynomial_sums(data), starts, ends)
    return hashes, np.concatenate(([0], np.searchsorted(starts, text_ends)))


def chunks(texts: Sequence[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` characters; a longer text stands alone."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > begin and size + n > limit:
            yield begin, i
            begin, size = i, 0
        size += n
    if begin < len(texts):
        yield begin, len(texts)


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of k words, in order; a shorter sequence counts as one run."""
    if not len(words):
        return words
    k = min(k, len(words))
    value = words[:len(words) - k + 1].copy()
    for i in range(1, k):
        value = mix(value * np.uint64(3)) + words[i:len(words) - k + 1 + i]
    return mix(value + np.uint64(k))

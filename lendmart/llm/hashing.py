"""Hashes of all words and character n-grams of a text, computed on whole arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Characters per block; longer texts are read block by block.
BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(BLOCK + 1, _BASE, dtype=np.uint64))
_INVERSES = np.cumprod(np.full(BLOCK + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64))


def bucket(values: np.ndarray, bits: int) -> np.ndarray:
    """A bucket below ``2 ** bits`` for each 64-bit value."""
    return ((values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - bits)


def blocks(text: str) -> Iterator[np.ndarray]:
    """The text's code points, in blocks that end at a space where there is one."""
    at = 0
    while at < len(text):
        end = min(len(text), at + BLOCK)
        if end < len(text):
            end = text.rfind(" ", at, end) + 1 or end
        yield np.frombuffer(text[at:end].encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        at = end


def ngrams(chars: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` characters."""
    rolled = np.full(max(0, len(chars) - n + 1), n, dtype=np.uint64)
    for i in range(n if len(rolled) else 0):
        rolled = rolled * np.uint64(_BASE) + chars[i : len(chars) - n + 1 + i]
    return rolled


def words(chars: np.ndarray) -> np.ndarray:
    """A hash of every word between spaces or control characters.

    It is a difference of prefix sums, shifted back from the place of the word in the block.
    """
    inside = np.concatenate(([False], chars > 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(chars * _POWERS[: len(chars)], dtype=np.uint64)))
    return (sums[edges[1::2]] - sums[edges[::2]]) * _INVERSES[edges[::2]]

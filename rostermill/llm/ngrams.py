"""Words of long texts in parts, and hashes of word n-grams as numpy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)


def word_lists(text: bytes, most: int = 100_000) -> Iterator[list[bytes]]:
    """The words of ``text`` in lists of at most ``most``, so that a very long text is never held word by word."""
    while words := text.split(None, most):
        text = words.pop() if len(words) > most else b""
        yield words


def fold(values: np.ndarray, length: int, merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``merge`` over every run of ``length`` values, lengthening the run in each pass."""
    size = 1
    while size < length:
        step = min(size, length - size)
        values = merge(values[:-step], values[step:])
        size += step
    return values


def gram_hashes(words: list[bytes], gram: int) -> np.ndarray:
    """A 64-bit hash of every run of ``gram`` words (at least one run)."""
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)
    return fold(hashes, gram, lambda a, b: (a * MIX) ^ (b + (a >> np.uint64(29)))).view(np.int64)

"""Hashed features of words: the word itself and the byte n-grams inside it.

An n-gram may reach over one space on either side of its word, so that beginnings and endings
differ from the middle. Features are numbers below ``2 ** BITS``; a model holds a row of weights for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shiftlake.llm.words import Words, prefix_sums

BITS = 18
SIZES = (2, 3, 4, 5)


def _bucket(values: np.ndarray, kind: int) -> np.ndarray:
    return ((values + np.uint64(kind)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - BITS)).astype(np.int64)


def features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a feature array and the word index of each feature; ``words`` must be spaced."""
    sums, factors = prefix_sums(words.data)
    if not len(words.start):
        return
    yield _bucket((sums[words.end] - sums[words.start]) * factors[words.start], 0), np.arange(len(words.start))
    # Position i belongs to the word after the space at i, or that i is in.
    size = words.end - words.start + 1
    word = np.repeat(np.arange(len(size)), size)
    limit = words.end[word] + 1
    for n in SIZES:
        at = np.flatnonzero(np.arange(n, len(word) + n) <= limit)
        yield _bucket((sums[at + n] - sums[at]) * factors[at], n), word[at]

"""A learned index from ranks to values: straight pieces that predict, residuals that correct.

For a rising sequence such as the offsets of word boundaries, the value at a rank is close to a straight
line over a stretch of ranks. The index keeps the pieces and, for each rank, the small distance between
prediction and value in one byte, so that look-ups are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Largest distance between a prediction and its value; residuals then fit one signed byte.
BOUND = 127


@dataclass
class RankIndex:
    """Pieces from rank ``first[i]`` on, each a line through ``base[i]`` with ``slope[i]``."""

    first: np.ndarray
    base: np.ndarray
    slope: np.ndarray
    residual: np.ndarray

    @classmethod
    def fit(cls, values: np.ndarray, bound: int = BOUND) -> RankIndex:
        """Cover all ``values`` with pieces that are off by at most ``bound`` anywhere.

        Starts with one line through the first and the last value. Every piece that is off by more is
        halved and fitted again; a piece of two values is always exact.
        """
        values = values.astype(np.int64)
        n = len(values)
        residual = np.zeros(n, np.int8)
        first, end = np.array([0] if n else [], np.int64), np.array([n] if n else [], np.int64)
        done: list[tuple[np.ndarray, ...]] = []
        while len(first):
            base = values[first]
            slope = (values[end - 1] - base) / np.maximum(end - first - 1, 1)
            size = end - first
            piece = np.repeat(np.arange(len(first)), size)
            rank = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            off = values[first[piece] + rank] - base[piece] - np.rint(slope[piece] * rank).astype(np.int64)
            good = np.maximum.reduceat(np.abs(off), np.cumsum(size) - size) <= bound
            fits = good[piece]
            residual[(first[piece] + rank)[fits]] = off[fits]
            done.append((first[good], base[good], slope[good]))
            first, end = first[~good], end[~good]
            middle = (first + end) // 2
            first, end = np.append(first, middle), np.append(middle, end)
        parts = [np.concatenate(c) for c in zip(*done)] if done else [np.zeros(0, np.int64)] * 3
        order = np.argsort(parts[0])
        return cls(parts[0][order], parts[1][order], parts[2][order], residual)

    def values(self, ranks: np.ndarray) -> np.ndarray:
        """The exact values at ``ranks``."""
        piece = np.searchsorted(self.first, ranks, side="right") - 1
        predicted = self.base[piece] + np.rint(self.slope[piece] * (ranks - self.first[piece])).astype(np.int64)
        return predicted + self.residual[ranks]

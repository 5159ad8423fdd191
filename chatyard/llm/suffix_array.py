"""A suffix array over a sequence of integers, with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

from chatyard.llm.arrays import sizes_to_offsets, run_offsets


class SuffixArray:
    """The suffixes of ``symbols`` in sorted order. The last symbol must be a unique sentinel.

    Suffixes are sorted by prefix doubling, and each pass sorts only those that are still tied.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols
        self._by_first_symbol = sizes_to_offsets(np.bincount(symbols))
        #: Start position of each suffix, in sorted suffix order.
        self.positions = np.arange(len(symbols))
        rank = np.zeros(len(symbols), np.int64)
        tied = np.arange(len(symbols))
        keys = symbols.astype(np.int64) << 32 | np.append(symbols[1:], 0)
        prefix_length = 2
        while len(tied):
            order = np.argsort(keys)
            self.positions[tied] = self.positions[tied][order]
            bounds = run_offsets(keys[order])
            sizes = np.diff(bounds)
            rank[self.positions[tied]] = np.repeat(tied[bounds[:-1]], sizes)
            tied = tied[np.repeat(sizes > 1, sizes)]
            keys = (
                rank[self.positions[tied]] << 32
                | rank[self.positions[tied] + prefix_length]
            )
            prefix_length *= 2

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range to the suffixes whose symbol at ``depth`` equals its target.

        Each range must be non-empty, and its suffixes must share a prefix of length ``depth``.
        Use -1 as the target for a symbol that does not occur in the sequence.
        """
        if depth == 0:
            return (
                self._by_first_symbol[np.maximum(targets, 0)],
                self._by_first_symbol[targets + 1],
            )
        start = self._first_from(low, high, depth, targets)
        matched = np.flatnonzero(
            self._symbol(np.minimum(start, high - 1), depth) == targets
        )
        end = start.copy()
        end[matched] = self._first_from(
            start[matched], high[matched], depth, targets[matched] + 1
        )
        return start, end

    def _symbol(self, indices: np.ndarray, depth: int) -> np.ndarray:
        return self.symbols[depth:][self.positions[indices]]

    def _first_from(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix with a symbol >= target at ``depth``."""
        lower_bound = low.copy()
        active = np.arange(len(low))
        size = high - low
        while len(active):
            half = (size + 1) // 2
            low = low + half * (self._symbol(low + half - 1, depth) < targets)
            lower_bound[active], size = low, size - half
            pending = np.flatnonzero(size)
            active = active[pending]
            low = low[pending]
            size = size[pending]
            targets = targets[pending]
        return lower_bound

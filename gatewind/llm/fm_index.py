"""An FM-index over an integer sequence, with vectorized multi-pattern search.

Based on Ferragina and Manzini, "Opportunistic data structures with applications", 2000. The wavelet
tree is stored level by level, as in Claude, Navarro and Ordóñez, "The wavelet matrix", 2015.
"""

from __future__ import annotations

import numpy as np

from gatewind.llm.arrays import lengths_to_offsets
from gatewind.llm.suffixes import sort_suffixes

# Suffix array sampling interval, in text positions. Must be a power of two.
SAMPLE_RATE = 16


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, least significant bit first.

    Each level stably partitions the symbols with zero bits first, so they are sorted after the last
    level. Tracing a position through the levels along a symbol's bits therefore gives the number of
    smaller symbols plus the symbol's rank at that position, which is the FM-index's LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)).astype(bool)
            self._levels.append(RankedBits(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the total number of smaller symbols plus the equal symbols before each position.

        If `symbols` is omitted, the symbol stored at each position is used.
        """
        for level, bits in enumerate(self._levels):
            is_set = bits.at(positions) if symbols is None else symbols >> level & 1
            ranks = bits.rank(positions)
            positions = np.where(is_set, bits.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """An FM-index of positive symbols. Stores neither the input nor the full suffix array."""

    def __init__(self, symbols: np.ndarray):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = sort_suffixes(terminated)
        is_sampled = suffix_array & (SAMPLE_RATE - 1) == 0
        self._size = len(terminated)
        self._largest = terminated.max()
        self._preceding = WaveletTree(terminated[suffix_array - 1])
        self._sampled = RankedBits(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each pattern `symbols[start:stop]`. Symbols below 1 never match.

        Returns each pattern's first matching suffix array row and its number of matches.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active = np.flatnonzero(stops > starts)
        match_len = 0
        while len(active):
            match_len += 1
            next_symbols = symbols[stops[active] - match_len]
            in_range = (next_symbols > 0) & (next_symbols <= self._largest)
            low[active] = (
                self._preceding.sorted_rank(low[active], next_symbols) * in_range
            )
            high[active] = (
                self._preceding.sorted_rank(high[active], next_symbols) * in_range
            )
            active = active[
                (low[active] < high[active])
                & (stops[active] - match_len > starts[active])
            ]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Map suffix array rows to text positions by stepping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
        return positions

"""Suffix array construction by bucket-pointer refinement.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction", 2007.
"""

from __future__ import annotations

import numpy as np

from gatewind.llm.arrays import run_start_mask, sort_with_indices

# Approximate number of suffixes refined per vectorized step.
_STEP_SUFFIXES = 2**15


def sort_suffixes(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first `depth` symbols (default: all).

    Suffixes are first bucketed by their leading q-gram. Suffixes in a bucket share a prefix of
    length `offset`, so the bucket is refined by sorting on the bucket pointers `offset` positions
    ahead. Pointers are updated in place: each split improves the sort keys of buckets refined after
    it, and the offset doubles on every pass.
    """
    size = len(symbols)
    qgrams, offset = _encode_leading_qgrams(symbols)
    buckets = _SuffixBuckets(size)
    tied_slots = buckets.split(np.arange(size), np.arange(size), qgrams)
    while len(tied_slots) and offset < (depth or size):
        tied_slots = np.concatenate(
            [buckets.refine(slots, offset) for slots in buckets.steps(tied_slots)]
        )
        offset *= 2
    return buckets.suffixes


def _encode_leading_qgrams(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each suffix's packed leading q-gram, and q, the largest that fits in a sort key."""
    size = len(symbols)
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    q = max(1, min(size, (63 - size.bit_length()) // bits_per_symbol))
    qgrams = np.zeros(size, np.int64)
    codes = symbols.astype(np.int32) + 1
    for offset in range(q):
        qgrams <<= bits_per_symbol
        qgrams[: size - offset] |= codes[offset:]
    return qgrams, q


class _SuffixBuckets:
    """A partially sorted suffix array. A bucket is a range of slots whose suffixes are tied."""

    def __init__(self, size: int):
        self.suffixes = np.empty(size, np.int64)
        # 1-based start slot of each suffix's bucket. 0 is reserved for the empty suffix.
        self._pointers = np.zeros(size + 1, np.int32)

    def split(
        self, slots: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Write the suffixes to `slots` in key order and return the slots that are still tied."""
        keys, order = sort_with_indices(keys)
        suffixes = suffixes[order]
        is_bucket_start = run_start_mask(keys)
        self.suffixes[slots] = suffixes
        self._pointers[suffixes] = np.maximum.accumulate(slots * is_bucket_start) + 1
        is_bucket_start[:-1] &= is_bucket_start[1:]
        return slots.compress(~is_bucket_start)

    def refine(self, slots: np.ndarray, offset: int) -> np.ndarray:
        """Split complete buckets by the bucket pointer `offset` symbols into each suffix."""
        suffixes = self.suffixes[slots]
        keys = self._pointers[suffixes].astype(np.int64) * len(self._pointers)
        keys += self._pointers.take(suffixes + offset, mode="clip")
        return self.split(slots, suffixes, keys)

    def steps(self, slots: np.ndarray) -> list[np.ndarray]:
        """Split the tied slots into batches aligned to bucket boundaries."""
        split_points = np.arange(_STEP_SUFFIXES, len(slots), _STEP_SUFFIXES)
        offsets_in_bucket = (
            slots[split_points] + 1 - self._pointers[self.suffixes[slots[split_points]]]
        )
        return np.split(slots, np.unique(split_points - offsets_in_bucket))

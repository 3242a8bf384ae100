"""Fuzzy hashing of 64-bit fingerprints with the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, and decodes to its 12-bit
index. A fingerprint is split into three segments, and its keys are the decoded indices of all words
within a small radius of them. Two fingerprints that differ by at most twice that radius both
generate the key of a word halfway between them, so near-duplicates always share a key.

Based on Berkovich and El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant
indexing", 2000.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations
from math import ceil

import numpy as np

from gatewind.llm.arrays import lengths_to_offsets, concat_ranges

# The (bit offset, width) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b110001110101
_CHECK_BITS = 11
_INDEX_BITS = 12
_CORRECTED_BITS = 3
_WORD_BITS = _CHECK_BITS + _INDEX_BITS


def generate_fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int, key_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return blocking keys and the index of the fingerprint that each belongs to.

    Fingerprints within Hamming distance `max_distance` share at least one key. Keys are generated
    for every combination of `key_segments` segments. By the pigeonhole principle, one combination
    excludes the segments with the most differing bits. At distance 4, two segments give about 29
    keys of 24 bits, and three give about 119 keys of 36 bits.
    """
    max_errors = max_distance
    for num_segments in range(len(SEGMENTS), key_segments, -1):
        max_errors -= ceil(max_errors / num_segments)
    radius = ceil(max_errors / 2)
    corrections, costs, offsets, cumulative_counts = _build_correction_table(radius)
    words = [
        fingerprints >> bit_offset & (1 << width) - 1 for bit_offset, width in SEGMENTS
    ]
    segments = [(word, compute_syndromes(word)) for word in words]
    results = []
    for combination_idx, combination in enumerate(combinations(segments, key_segments)):
        row_indices = np.arange(len(fingerprints))
        keys, flips_left = np.full(len(row_indices), combination_idx), np.full(
            len(row_indices), radius
        )
        for word, syndrome in combination:
            counts = cumulative_counts[syndrome[row_indices], flips_left]
            pattern_indices = concat_ranges(offsets[syndrome[row_indices]], counts)
            row_indices, keys, flips_left = (
                arr.repeat(counts) for arr in (row_indices, keys, flips_left)
            )
            keys = (
                keys << _INDEX_BITS
                | (word[row_indices] ^ corrections[pattern_indices]) >> _CHECK_BITS
            )
            flips_left -= costs[pattern_indices]
        results.append((keys, row_indices))
    keys, row_indices = map(np.concatenate, zip(*results))
    return keys, row_indices


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


@cache
def _build_correction_table(
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Build the error patterns mapping a word to the codewords its neighbors within `radius` decode to.

    Returns the patterns sorted by syndrome and cost; their costs (bit flips needed beyond those the
    decoder corrects); each syndrome's start offset; and its count of patterns costing at most n.
    """
    patterns = np.zeros(1, np.int64)
    flip_masks = np.append(0, 1 << np.arange(_WORD_BITS))
    for _ in range(_CORRECTED_BITS + radius):
        patterns = np.unique(patterns[:, None] | flip_masks)
    costs = np.maximum(np.bitwise_count(patterns).astype(np.int64) - _CORRECTED_BITS, 0)
    buckets = compute_syndromes(patterns) * (radius + 1) + costs
    order = np.argsort(buckets, kind="stable")
    bucket_sizes = np.bincount(buckets, minlength=(radius + 1) << _CHECK_BITS)
    cumulative_counts = bucket_sizes.reshape(-1, radius + 1).cumsum(axis=1)
    return (
        patterns[order],
        costs[order],
        lengths_to_offsets(cumulative_counts[:, -1]),
        cumulative_counts,
    )

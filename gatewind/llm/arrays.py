"""NumPy steps for runs, ranges, words and bits, used inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# 2^64 over the golden ratio. Multiplying by it spreads a value's bits over all higher ones.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Lower-cases A to Z, and turns every ASCII byte but letters and digits into a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each item starts when all are laid end to end, and where the last one stops."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of each range from `start` to `start + length`, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads


def run_slices(values: np.ndarray) -> Iterator[slice]:
    """Where each run of equal values lies."""
    bounds = [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
    return map(slice, bounds, bounds[1:])


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative keys in stable order, and the place that each came from.

    Sorting values is several times faster than sorting indices, so where there is room the index
    rides along in a key's low bits.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys.astype(np.int64)
    packed <<= index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    order = packed & ((1 << index_bits) - 1)
    packed >>= index_bits
    return packed, order


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join half-open spans that overlap or touch. The result is in order."""
    if not len(starts):
        return starts, stops
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = starts[1:] > stops[:-1]
    return starts[np.append(True, gaps)], stops[np.append(gaps, True)]


def find_word_bounds(
    texts: list[bytes],
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The texts in one string, the starts and stops of its words, and the texts' `offsets_of`.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. All
    other bytes become spaces.
    """
    folded = b" ".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE)
    in_word = np.frombuffer(folded, np.uint8) != ord(" ")
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return (
        folded,
        edges[::2],
        edges[1::2],
        lengths_to_offsets([len(text) + 1 for text in texts]) + 1,
    )


def count_bits(masks: np.ndarray, owners: np.ndarray, n_owners: int) -> np.ndarray:
    """For each owner, how many of its masks have each bit. A mask is a row of bytes, low first."""
    bins = owners * 256
    tallies = (np.bincount(bins + plane, minlength=n_owners * 256) for plane in masks.T)
    return np.hstack([tally.reshape(-1, 256) @ _BYTE_TO_BITS for tally in tallies])


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most `limit`; a larger item goes alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop

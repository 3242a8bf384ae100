"""Bloom filter joins for key sets too large to broadcast, avoiding a shuffle of the whole table.

Spark estimates a join side from its compressed file size, and keys compress so well that it will
build a hash table of millions of them. A blocked Bloom filter is broadcast instead. Its size is
capped, and only the rows that pass it go on to the exact join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, shiftright, xxhash64

from gatewind.operators.sizing import (
    SizeEstimate,
    is_large_row_count,
    apply_join_hint,
    measure_size,
)

# The hash's high bits select a block. Each word in the block uses six other bits to pick one to set.
_BLOCK_BITS, _KEYS_PER_BLOCK = 18, 28
_BIT_MASK_EXPRS = {
    f"_word_{n}": f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
    for n in range(7)
}

# The false positive rate is about 0.1% up to this many keys, and rises gradually beyond it.
BLOOM_FILTER_CAPACITY = _KEYS_PER_BLOCK * 2**_BLOCK_BITS

# Memory multiplier: a hash table stores each key twice, and a load runs several such joins at once.
_KEY_COPIES = 8


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over key hashes, with no false negatives and few false positives."""

    words: DataFrame
    block: Column
    size: SizeEstimate

    @classmethod
    def of(cls, df: DataFrame, key_hash: Column, expected_keys: int) -> BloomFilter:
        """Build a filter from the rows' 64-bit hashes. `expected_keys` only determines its size."""
        num_blocks = 2 ** min(
            (expected_keys // _KEYS_PER_BLOCK).bit_length(), _BLOCK_BITS
        )
        block_id = shiftright("_hash", 64 - _BLOCK_BITS).bitwiseAND(num_blocks - 1)
        hashes_by_block = df.select(key_hash.alias("_hash")).groupBy(
            block_id.alias("_sieve_block")
        )
        word_exprs = (
            expr(f"bit_or({mask}) AS {word}") for word, mask in _BIT_MASK_EXPRS.items()
        )
        return cls(hashes_by_block.agg(*word_exprs), block_id, SizeEstimate(num_blocks))

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches. Each scans `df` separately."""
        words_df = apply_join_hint(self.words, self.size)
        join_condition = self.block == col("_sieve_block")
        joined_df = df.withColumn("_hash", key_hash).join(
            words_df, join_condition, "left"
        )
        all_bits_set = " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in _BIT_MASK_EXPRS.items()
        )
        might_contain = expr(f"coalesce({all_bits_set}, false)")
        temp_cols = ("_hash", "_sieve_block", *_BIT_MASK_EXPRS)
        return joined_df.filter(might_contain).drop(*temp_cols), joined_df.filter(
            ~might_contain
        ).drop(*temp_cols)


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], expected_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `other_df` and rows whose key definitely isn't."""
    cast_keys = (col(name).try_cast(df.schema[name].dataType) for name in key)
    return BloomFilter.of(other_df, xxhash64(*cast_keys), expected_keys).split(
        df, xxhash64(*key)
    )


def split_duplicate_candidates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized DataFrame into possible duplicates by key and definitely unique rows.

    Only the key hashes are shuffled. For small inputs this isn't worthwhile, so every row is
    returned as a possible duplicate.
    """
    if not is_large_row_count(row_count := df.count()):
        return df, df.filter("false")
    key_hash = xxhash64(*key)
    duplicate_hashes = (
        df.groupBy(key_hash.alias("_repeated")).count().filter("count > 1")
    )
    return BloomFilter.of(duplicate_hashes, col("_repeated"), row_count // 2).split(
        df, key_hash
    )


def bloom_filtered_join(
    df: DataFrame,
    other_df: DataFrame,
    key: Sequence[str],
    how: str,
    *,
    on: Column | None = None,
    size: SizeEstimate | None = None,
) -> DataFrame:
    """Run a 'semi' or 'anti' join with a materialized `other_df`, shuffling only possible matches.

    `on` replaces the key equality condition, and must imply it. If `size` is omitted, `other_df`
    is measured.
    """
    if on is None:
        other_df, on = other_df.select(*key), list(key)
    size = size or measure_size(other_df)
    if SizeEstimate(
        size.rows * _KEY_COPIES, size.text_bytes * _KEY_COPIES
    ).allows_broadcast(other_df.schema):
        return df.join(broadcast(other_df), on, how)
    candidates_df, unmatched_df = split_by_bloom_filter(df, other_df, key, size.rows)
    joined_df = candidates_df.join(other_df.hint("merge"), on, how)
    return joined_df if how == "semi" else joined_df.unionByName(unmatched_df)

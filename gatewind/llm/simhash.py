"""Near-duplicate detection with SimHash, using Golay-code keys to generate candidate pairs.

Only distinct fingerprints are shuffled. They are bucketed by fuzzy key and every pair in a bucket
is verified by Hamming distance, but a task emits only enough edges to preserve connectivity. Skewed
keys are split into blocks that are compared pairwise, which bounds task size without losing edges.

Based on Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from gatewind.llm.arrays import count_bits
from gatewind.llm.columns import ID, TEXT, row_key, utf8_bytes
from gatewind.llm.golay import SEGMENTS, generate_fuzzy_keys
from gatewind.llm.tasks import Batches, map_groups, ship_library, iter_text_chunks
from gatewind.operators.graphs import DST, NODE, SRC, connected_components
from gatewind.operators.sizing import broadcast_if_small
from gatewind.sources.files import materialize

# Target number of fingerprints per block when splitting a skewed key.
BLOCK_FINGERPRINTS = 1024

# Above this many distinct fingerprints, 24-bit keys produce too many random collisions.
_NARROW_KEYS_LIMIT = 100_000_000

_HASH_SEED = 42
_CHUNK_BYTES = 2**19
_CHUNK_ROWS = 2**16


def find_near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = 4,
    shingle_words: int = 4,
    *,
    id_column: str = ID,
    text_column: str = TEXT,
) -> DataFrame:
    """Return each row's id, 64-bit `fingerprint` and `component_id` (smallest id in its group).

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    The full text is fingerprinted (see `simhash_fingerprint`); null and empty texts have
    fingerprint zero and are matched like any other. Duplicate rows are preserved, and a shared id
    does not connect rows. `component_id` is null only if every id in the group is null. Other
    columns are ignored. Empty input produces empty output.
    """
    fingerprints, members, representatives = _build_group_tables(
        docs, max_distance, shingle_words, id_column, text_column
    )
    return fingerprints.join(
        members.join(representatives, "component"), "fingerprint"
    ).select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = 4,
    shingle_words: int = 4,
    *,
    id_column: str = ID,
    text_column: str = TEXT,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by the text hash, then by the remaining
    columns cast to string.
    """
    *_, representatives = _build_group_tables(
        docs, max_distance, shingle_words, id_column, text_column
    )
    key = row_key(id_column, text_column).cast(
        representatives.schema["leader"].dataType
    )
    keyed_df = docs.select(key.alias("key"), struct("*").alias("row"))
    tiebreaker = col("row").withField(text_column, lit(0)).cast("string")
    # Matching key types let the window and join share one shuffle, with map-side deduplication.
    return (
        keyed_df.withColumn(
            "copy", row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
        )
        .filter("copy = 1")
        .join(representatives, col("key") == col("leader"))
        .select("row.*")
    )


def simhash_fingerprint(data: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of UTF-8 bytes as a signed integer.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of `shingle_words` words
    (or the whole text, if shorter) is joined with spaces and hashed with XXH64. A fingerprint bit
    is set if it is set in more than half of the shingle hashes.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            _compute_fingerprints(chunk, shingle_words) for _, chunk in chunks
        )

    return simhash(data)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, key_segments: int | None = None
) -> DataFrame:
    """Return (`src`, `dst`) edges with the same connected components as all near-duplicate pairs.

    `fingerprints` must be materialized and distinct on `fingerprint`. `key_segments` affects only
    performance, and its default is chosen from the fingerprint count.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be from 0 to 8")
    ship_library(fingerprints.sparkSession)
    if key_segments is None:
        key_segments = len(SEGMENTS) - (fingerprints.count() <= _NARROW_KEYS_LIMIT)
    explode_keys = partial(
        _explode_fuzzy_keys, max_distance=max_distance, key_segments=key_segments
    )

    def with_fuzzy_keys(df: DataFrame) -> DataFrame:
        return df.select("fingerprint").mapInArrow(
            explode_keys, "key long, fingerprint long"
        )

    # Block counts do not affect the result, so estimating them from a sample is sufficient.
    sample_modulus = max(BLOCK_FINGERPRINTS // 32, 1)
    sample = fingerprints.filter(
        pmod(xxhash64("fingerprint", lit("sample")), sample_modulus) == 0
    )
    n_blocks = ceil(count("*") * sample_modulus / BLOCK_FINGERPRINTS).alias("blocks")
    skewed_keys = materialize(
        with_fuzzy_keys(sample).groupBy("key").agg(n_blocks).filter("blocks > 2")
    )
    bucket_expr = """explode(if(blocks IS NULL, array(key), transform(
        array_remove(sequence(0, blocks - 1), own),
        other -> xxhash64(key, least(own, other), greatest(own, other))))) AS meeting"""
    candidates = (
        with_fuzzy_keys(fingerprints)
        .join(broadcast_if_small(skewed_keys), "key", "left")
        .withColumn("own", pmod(xxhash64("fingerprint"), "blocks"))
        .selectExpr(bucket_expr, "fingerprint")
    )
    verify_candidates = partial(_link_within_buckets, max_distance=max_distance)
    return map_groups(
        candidates, "meeting", verify_candidates, f"{SRC} long, {DST} long", _CHUNK_ROWS
    )


def _build_group_tables(
    docs: DataFrame,
    max_distance: int,
    shingle_words: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build three mapping tables: row `key` -> `fingerprint` -> `component` -> `leader`.

    `leader` is the key of the component's representative row. All three tables are materialized so
    that they are shuffled the same way, which lets a join split a heavily skewed group.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    ship_library(docs.sparkSession)
    fingerprints = materialize(
        docs.select(
            row_key(id_column, text_column).alias("key"),
            simhash_fingerprint(utf8_bytes(text_column), shingle_words).alias(
                "fingerprint"
            ),
        )
    )
    nulls_last_key = struct(isnull("key.id").alias("nameless"), "key")
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("claim"))
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    )
    members = distinct_df.join(
        components, col("fingerprint") == col(NODE), "left"
    ).select(
        "fingerprint", "claim", coalesce("component", "fingerprint").alias("component")
    )
    members = materialize(members)
    representatives = members.groupBy("component").agg(
        F.min("claim")["key"].alias("leader")
    )
    return fingerprints, members, materialize(representatives)


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    hashes = [_hash_shingles(text, shingle_words) for text in texts]
    shingle_counts = np.array([len(text_hashes) for text_hashes in hashes])
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    bit_counts = count_bits(
        np.concatenate(hashes).view(np.uint8).reshape(-1, 8), text_indices, len(texts)
    )
    majority_bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8").ravel())


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )


def _explode_fuzzy_keys(
    batches: Batches, max_distance: int, key_segments: int
) -> Batches:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys, row_indices = generate_fuzzy_keys(
            fingerprints, max_distance, key_segments
        )
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _link_within_buckets(guests: pa.RecordBatch, max_distance: int) -> Batches:
    """Emit an edge from each fingerprint to the smallest one it connects to via these buckets."""
    bucket_ids = guests["meeting"].to_numpy()
    fingerprints = guests["fingerprint"].to_numpy()
    unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    for left, right in _find_close_pairs(
        bucket_ids, fingerprints.view(np.uint64), max_distance
    ):
        roots = _union_components(roots, nodes[left], nodes[right])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    yield pa.record_batch(
        {
            SRC: unique_fingerprints[non_roots],
            DST: unique_fingerprints[roots[non_roots]],
        }
    )


def _find_close_pairs(
    bucket_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within `max_distance`, comparing each bucket's rows at offset 1, 2, ..."""
    bucket_ends = np.searchsorted(bucket_ids, bucket_ids, "right")
    indices, offset = np.arange(len(bucket_ids)), 1
    while len(indices := indices[indices + offset < bucket_ends[indices]]):
        distances = np.bitwise_count(
            fingerprints[indices] ^ fingerprints[indices + offset]
        )
        matches = indices[distances <= max_distance]
        yield matches, matches + offset
        offset += 1


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each node's root, the smallest node in its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots

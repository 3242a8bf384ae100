"""Exact substring deduplication: remove long repeated strings from a corpus using suffix arrays.

A *window* is a substring of `min_bytes` bytes. A single suffix array over the whole corpus would be
many times its size, so it is built in independent partitions:

1. A window's *bucket* is its minimizer, the lowest hash among its q-grams, so equal windows share a
   bucket. Consecutive windows in one bucket form a *piece* of the text. Only piece locations are
   shuffled at this stage.
2. Buckets with a single non-periodic piece are pruned, which eliminates most of a corpus. Identical
   pieces are counted and deduplicated, so a million copies cost the same as two.
3. The pieces of each remaining bucket are collected in one task, which sorts their suffixes by
   bucket-pointer refinement. A window is a duplicate if it equals a neighbour in that suffix array.
4. Pieces from buckets too large for one task are treated as a smaller corpus and processed
   recursively with longer q-grams. At the last level, a q-gram is the whole window.

Digests are 128 bits. Collisions in any other hash cannot affect the result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    length,
    lit,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from gatewind.llm.arrays import (
    HASH_MULTIPLIER,
    bounded_slices,
    merge_spans,
    lengths_to_offsets,
    run_start_mask,
)
from gatewind.llm.columns import (
    ID,
    SPANS_TYPE,
    TEXT,
    let,
    row_key,
    utf8_bytes,
    remove_spans,
)
from gatewind.llm.suffixes import sort_suffixes
from gatewind.llm.tasks import Batches, ship_library, iter_text_chunks
from gatewind.operators.sizing import broadcast_if_small
from gatewind.operators.tallies import union_all
from gatewind.sources.files import ScratchDir, materialize

# Maximum distinct pieces of a bucket to sort together, and maximum windows per piece.
BUCKET_PIECES = 1024
_WINDOWS_PER_PIECE = 512

_CHUNK_BYTES = 2**16
_SORT_BATCH_PIECES = 256
_COMPARE_BATCH_WINDOWS = 2**12


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    id_column: str = ID,
    text_column: str = TEXT,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once.

    All occurrences are removed, even if they overlap or are in the same document. Matches never
    cross document boundaries. Returns one row per input row: its id, `n_bytes`, the maximal removed
    `spans`, and the remaining bytes as `kept`. A span boundary may split a multi-byte character, so
    `kept` is binary.

    A null text is treated as empty. Ids may be null or duplicated, and a duplicate row counts as
    another occurrence. Other columns are ignored. Empty input produces empty output. Texts of any
    length are processed in full.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    ship_library(docs.sparkSession)
    key = row_key(id_column, text_column)
    texts = docs.select(key.alias("key"), utf8_bytes(text_column).alias("data"))
    gram_sizes = sorted({min_bytes // 3 + 1, min_bytes - min_bytes // 25, min_bytes})
    repeated_spans = _find_repeated_spans(texts, min_bytes, gram_sizes)
    spans = coalesce("spans", array().cast(SPANS_TYPE))
    return texts.join(_merge_spans_by_text(repeated_spans), "key", "left").select(
        col("key.id").alias(id_column),
        length("data").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        remove_spans(col("data"), spans).alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, gram_sizes: list[int]
) -> DataFrame:
    """Return (`start`, `stop`) spans that together cover the repeated windows of each `key`."""
    gram, *longer_grams = gram_sizes
    pieces = _find_candidate_pieces(texts, window, gram)
    distinct_pieces = materialize(
        pieces.groupBy("bucket", "digest").agg(
            count("*").alias("copies"),
            F.min(struct("key", "at", "length")).alias("first"),
        )
    )
    # Materialize so that both join sides are shuffled, which lets AQE split skewed partitions.
    buckets = materialize(
        distinct_pieces.groupBy("bucket")
        .agg(count("*").alias("kinds"), F.min("copies").alias("fewest"))
        .filter("fewest = 1")
    )
    is_oversized = lit(bool(longer_grams)) & (col("kinds") > BUCKET_PIECES)
    # This join and the final join that removes the spans reuse the same shuffle of the texts.
    suffix_array_spans = (
        _fetch_piece_contents(
            texts, _build_piece_requests(distinct_pieces, buckets.filter(~is_oversized))
        )
        .groupBy("bucket")
        .agg(collect_set(struct("digest", "data")).alias("pieces"))
        .mapInArrow(
            partial(_find_repeats_in_buckets, window=window),
            "digest binary, start int, stop int",
        )
    )
    duplicate_spans = distinct_pieces.filter("copies > 1").selectExpr(
        "digest", "0 AS start", "first.length AS stop"
    )
    span_dfs = [duplicate_spans, suffix_array_spans]
    if not buckets.filter(is_oversized).isEmpty():
        requests = broadcast_if_small(
            materialize(
                _build_piece_requests(distinct_pieces, buckets.filter(is_oversized))
            )
        )
        subcorpus = _fetch_piece_contents(texts, requests).selectExpr(
            "digest AS key", "data"
        )
        subcorpus = materialize(subcorpus.distinct())
        span_dfs.append(
            _find_repeated_spans(subcorpus, window, longer_grams).withColumnRenamed(
                "key", "digest"
            )
        )
    return pieces.join(union_all(span_dfs), "digest").selectExpr(
        "key", "at + start AS start", "at + stop AS stop"
    )


def _find_candidate_pieces(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return the pieces in buckets that could contain duplicate windows."""
    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, at int, length int, "
        "bucket long, digest binary, periodic boolean"
    )
    split_fn = partial(_split_texts, window=window, gram=gram)
    is_candidate = expr("count(*) > 1 OR any(periodic)").alias("is_open")
    with ScratchDir(texts.sparkSession) as scratch:
        pieces = scratch.materialize(texts.mapInArrow(split_fn, schema))
        buckets = scratch.materialize(
            pieces.groupBy("bucket").agg(is_candidate).filter("is_open")
        )
        return materialize(pieces.drop("periodic").join(buckets, "bucket", "semi"))


def _split_texts(batches: Batches, window: int, gram: int) -> Batches:
    for batch in batches:
        pieces = [
            _split_chunk(batch["key"][rows], texts, window, gram)
            for rows, texts in iter_text_chunks(batch["data"], _CHUNK_BYTES)
            if max(map(len, texts)) >= window
        ]
        if pieces:
            yield pa.concat_batches(pieces)


def _split_chunk(
    keys: pa.Array, texts: list[bytes], window: int, gram: int
) -> pa.RecordBatch:
    """Split texts into pieces. A piece is `periodic` if two of its own windows could be equal."""
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    run_starts, buckets, recurrences = _find_bucket_runs(data, window, gram)
    limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    bounds = np.unique(np.concatenate([run_starts, offsets, limits]))
    long_runs = np.flatnonzero(np.diff(bounds) > _WINDOWS_PER_PIECE)
    extra_bounds = [
        np.arange(bounds[run], bounds[run + 1], _WINDOWS_PER_PIECE) for run in long_runs
    ]
    bounds = np.unique(np.concatenate([bounds, *extra_bounds]))
    text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_text = bounds[:-1] < limits[text_indices]
    starts = bounds[:-1][in_text]
    stops = bounds[1:][in_text]
    text_indices = text_indices[in_text]
    lengths = stops - starts + window - 1
    periodic = np.searchsorted(recurrences, stops) > np.searchsorted(
        recurrences, starts, "right"
    )
    return pa.record_batch(
        {
            "key": keys.take(text_indices),
            "at": (starts - offsets[text_indices]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "bucket": buckets[np.searchsorted(run_starts, starts, "right") - 1].view(
                np.int64
            ),
            "digest": _compute_digests(data, starts, starts + lengths),
            "periodic": periodic,
        }
    )


def _find_bucket_runs(
    data: bytes, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset and bucket of each run of consecutive windows that share a bucket.

    Also returns the offsets of windows whose last q-gram is their minimizer. Two windows in a run
    can only be equal if the run's minimizer recurs between them.
    """
    chunk_results = []
    for offset in range(0, len(data) - window + 1, _CHUNK_BYTES):
        hashes = _hash_qgrams(data[offset : offset + _CHUNK_BYTES + window - 1], gram)
        minimizers = _sliding_minimum(hashes, window - gram + 1)
        starts = np.flatnonzero(run_start_mask(minimizers))
        recurrences = np.flatnonzero(hashes[window - gram :] == minimizers)
        chunk_results.append(
            (offset + starts, minimizers[starts], offset + recurrences)
        )
    starts, buckets, recurrences = map(np.concatenate, zip(*chunk_results))
    is_run_start = run_start_mask(buckets)
    return starts[is_run_start], buckets[is_run_start], recurrences


def _hash_qgrams(data: bytes, gram: int) -> np.ndarray:
    """Hash the `gram` bytes starting at each offset, using prefix doubling."""
    width = 8 if gram >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    while width < gram:
        step = min(width, gram - width)
        mixed = hashes[:-step] * HASH_MULTIPLIER
        mixed ^= mixed >> 29
        mixed += hashes[step:]
        hashes, width = mixed, width + step
    hashes *= HASH_MULTIPLIER
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _compute_digests(data: bytes, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    bounds = zip(starts.tolist(), stops.tolist())
    return pa.array(
        [xxh3_128_digest(data[start:stop]) for start, stop in bounds], pa.binary()
    )


def _build_piece_requests(distinct_pieces: DataFrame, buckets: DataFrame) -> DataFrame:
    """List, for each text `key`, the pieces to fetch from that text for the given buckets."""
    requests = expr(
        "collect_list(struct(bucket, digest, first.at, first.length)) AS requests"
    )
    return (
        distinct_pieces.join(buckets, "bucket", "semi")
        .groupBy("first.key")
        .agg(requests)
    )


def _fetch_piece_contents(texts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each requested piece's `bucket`, `digest` and `data`, once per matching text row."""
    slices = "transform(requests, r -> struct(r.bucket, r.digest, substr(whole, r.at + 1, r.length)))"
    pieces = f"inline({let(slices, whole='data')}) AS (bucket, digest, data)"
    return texts.join(requests, "key").selectExpr(pieces)


def _find_repeats_in_buckets(batches: Batches, window: int) -> Batches:
    """Find repeated spans in buckets. Most are tiny, so many are batched into one suffix array."""
    for batch in batches:
        buckets = batch["pieces"]
        for rows in bounded_slices(
            buckets.value_lengths().to_numpy(), _SORT_BATCH_PIECES
        ):
            yield _find_repeats_in_pieces(buckets[rows].flatten(), window)


def _find_repeats_in_pieces(pieces: pa.StructArray, window: int) -> pa.RecordBatch:
    """Build a suffix array over the pieces and return their repeated spans."""
    digests = pieces.field("digest")
    contents = pieces.field("data").to_pylist()
    # The separator byte prevents spans from adjacent pieces from being merged.
    data = b"\0".join(contents)
    offsets = lengths_to_offsets([len(piece) + 1 for piece in contents])
    piece_indices = np.repeat(np.arange(len(contents)), np.diff(offsets))
    is_window_start = (
        np.arange(len(piece_indices)) + window < offsets[1:][piece_indices]
    )
    suffixes = sort_suffixes(np.frombuffer(data, np.uint8), window)
    suffixes = suffixes.compress(is_window_start[suffixes])
    matches_previous = _equals_previous(data, suffixes, window)
    repeated = suffixes[matches_previous | np.roll(matches_previous, -1)]
    starts, stops = merge_spans(repeated, repeated + window)
    piece_offsets = offsets[piece_indices[starts]]
    return pa.record_batch(
        {
            "digest": digests.take(piece_indices[starts]),
            "start": (starts - piece_offsets).astype(np.int32),
            "stop": (stops - piece_offsets).astype(np.int32),
        }
    )


def _equals_previous(data: bytes, suffixes: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the suffixes that start with the same window as the previous suffix."""
    windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=1)
    equal = np.zeros(len(suffixes), bool)
    for start in range(0, len(suffixes) - 1, _COMPARE_BATCH_WINDOWS):
        batch = windows[suffixes[start : start + _COMPARE_BATCH_WINDOWS + 1]]
        equal[start + 1 : start + len(batch)] = batch[1:] == batch[:-1]
    return equal


def _merge_spans_by_text(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    max_previous_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.withColumn("after_gap", col("start") > max_previous_stop)
        .withColumn("run", count_if("after_gap").over(cumulative_window))
        .groupBy("key", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )

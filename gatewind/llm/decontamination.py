"""Detect and remove benchmark contamination in training text, using one FM-index per shard.

Each task splits its documents into shards of a few megabytes and builds a word-level index of each.
Benchmark phrases are matched by backward search, and their occurrences are located and merged into
spans. The corpus is never shuffled, and words are matched exactly rather than by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from gatewind.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    find_word_bounds,
)
from gatewind.llm.columns import (
    SPANS_TYPE,
    TEXT,
    temp_column_name,
    utf8_bytes,
    remove_spans,
)
from gatewind.llm.fm_index import FMIndex
from gatewind.llm.tasks import ship_library, iter_text_chunks
from gatewind.operators.sizing import measure_size
from gatewind.sources.files import materialize

# Target bytes of document text per index, and of benchmark text per broadcast.
SHARD_BYTES = 2 * 2**20
BLOCK_BYTES = 8 * 2**20

_FINDINGS_TYPE = f"struct<n_words: long, n_hit: long, item_ids: array<string>, runs: {SPANS_TYPE}, spans: {SPANS_TYPE}>"

# Index symbols. Phrases never contain the end-of-text symbol, so matches can't span documents.
_UNKNOWN, _TEXT_END, _FIRST_WORD = 0, 1, 2


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    phrase_words: int = 10,
    *,
    text_column: str = TEXT,
    item_column: str = "item_id",
    item_text_column: str = TEXT,
) -> DataFrame:
    """Flag the words in each document that are part of a matching benchmark phrase.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    phrase is `phrase_words` consecutive words of an item, or the whole item if it is shorter.

    Adds `n_words`, `n_hit`, `item_ids` (matched item ids, as sorted strings), `spans` (byte ranges
    of consecutive matched words) and `clean_text` (the text with those spans removed), replacing
    any columns with those names. Each row's result depends only on its own full text, so duplicate
    rows and null ids need no special handling. A null text has no words and stays null. Items that
    share an id count as one; an item with a null id still matches but is omitted from `item_ids`.
    An empty benchmark produces no matches.

    A benchmark larger than `BLOCK_BYTES` is searched in multiple passes, with the same result.
    """
    if phrase_words < 1:
        raise ValueError("phrase_words must be positive")
    ship_library(docs_df.sparkSession)
    temp_name = temp_column_name()
    text_bytes = utf8_bytes(text_column)
    findings = col(temp_name)
    items_df = benchmark_df.select(
        col(item_column).cast("string").alias("id"),
        utf8_bytes(item_text_column).alias("data"),
    )
    docs_df = docs_df.withColumn(temp_name, lit(None).cast(_FINDINGS_TYPE))
    for block_idx, block in enumerate(_iter_item_blocks(items_df)):
        phrases_bc = docs_df.sparkSession.sparkContext.broadcast(
            _Phrases.of(block, phrase_words)
        )
        docs_df = (materialize(docs_df) if block_idx else docs_df).withColumn(
            temp_name, _search_phrases(text_bytes, findings, phrases_bc)
        )
    output_cols = {
        field: findings[field] for field in ("n_words", "n_hit", "item_ids", "spans")
    }
    clean_text = remove_spans(col(text_column).cast("binary"), findings["spans"]).cast(
        "string"
    )
    return docs_df.withColumns({**output_cols, "clean_text": clean_text}).drop(
        temp_name
    )


def _iter_item_blocks(items_df: DataFrame) -> Iterator[pa.Table]:
    """Collect the deduplicated items to the driver in blocks of about `BLOCK_BYTES`."""
    size = measure_size(items_df)
    num_blocks = max(1, ceil((size.text_bytes + size.rows) / BLOCK_BYTES))
    for block_idx in range(num_blocks):
        yield items_df.filter(
            pmod(xxhash64("id", "data"), num_blocks) == block_idx
        ).distinct().toArrow()


def _search_phrases(
    text_bytes: Column, prev_findings: Column, phrases_bc: Broadcast
) -> Column:
    """Search for the broadcast phrases and merge the matches with findings from previous passes."""
    shard_bytes = SHARD_BYTES

    @arrow_udf(_FINDINGS_TYPE)
    def search_shards(texts: pa.Array, prev_batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            _search_shard(_EncodedWords.of(shard), phrases_bc.value, prev_batch[rows])
            for rows, shard in iter_text_chunks(texts, shard_bytes)
        )

    return search_shards(text_bytes, prev_findings)


@dataclass(frozen=True)
class _EncodedWords:
    """Dictionary-encoded words: `codes` into a `vocabulary`, and byte ranges within each text.

    The words of text i are at indices `firsts[i]` up to, but excluding, `firsts[i + 1]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> _EncodedWords:
        normalized, starts, stops, text_offsets = find_word_bounds(texts)
        word_offsets = np.searchsorted(starts, text_offsets)
        word_bytes = normalized.translate(None, b" ")
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(stops - starts)),
            pa.py_buffer(word_bytes),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        codes = words.indices.to_numpy()
        shift = np.repeat(text_offsets[:-1], np.diff(word_offsets))
        return cls(words.dictionary, codes, starts - shift, stops - shift, word_offsets)


@dataclass(frozen=True)
class _Phrases:
    """Encoded benchmark phrases. Each is `codes[start:stop]`, from the item with id `ids[item]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    items: np.ndarray
    ids: list[str | None]

    @classmethod
    def of(cls, block: pa.Table, phrase_words: int) -> _Phrases:
        words = _EncodedWords.of(block["data"].to_pylist())
        word_counts = np.diff(words.firsts)
        lengths = np.minimum(word_counts, phrase_words)
        counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
        starts = concat_ranges(words.firsts[:-1], counts)
        items = np.repeat(np.arange(len(word_counts)), counts)
        ids = block["id"].to_pylist()
        return cls(
            words.vocabulary, words.codes, starts, starts + lengths[items], items, ids
        )


def _search_shard(
    words: _EncodedWords, phrases: _Phrases, prev_findings: pa.StructArray
) -> pa.StructArray:
    """Index and search one shard, merging the matches into each text's previous findings."""
    index = FMIndex(np.insert(words.codes + _FIRST_WORD, words.firsts[1:], _TEXT_END))
    text_offsets = words.firsts + np.arange(len(words.firsts))
    shard_codes = pc.index_in(phrases.vocabulary, words.vocabulary)
    symbols = (
        pc.add(shard_codes, _FIRST_WORD).fill_null(_UNKNOWN).to_numpy()[phrases.codes]
    )
    rows, counts = index.search(symbols, phrases.starts, phrases.stops)

    # Deduplicate matches so that a phrase shared by many items is located only once.
    matched_phrases = np.flatnonzero(counts)
    matches = np.stack([rows, counts, phrases.stops - phrases.starts])[
        :, matched_phrases
    ]
    (rows, counts, lengths), phrase_to_match = np.unique(
        matches, axis=1, return_inverse=True
    )
    item_ids_by_match = [set() for _ in rows]
    for match_idx, item_idx in zip(
        phrase_to_match.ravel(), phrases.items[matched_phrases]
    ):
        item_ids_by_match[match_idx].add(phrases.ids[item_idx])
    starts = index.locate(concat_ranges(rows, counts))
    match_indices = np.repeat(np.arange(len(rows)), counts)

    item_ids = [
        set(ids or ()) for ids in pc.struct_field(prev_findings, "item_ids").to_pylist()
    ]
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    for pair_key in np.unique(text_indices * len(rows) + match_indices).tolist():
        item_ids[pair_key // len(rows)] |= item_ids_by_match[pair_key % len(rows)]
    prev_starts, prev_stops = _runs_to_positions(
        pc.struct_field(prev_findings, "runs"), text_offsets
    )
    stops = starts + lengths[match_indices]
    runs = merge_spans(np.append(prev_starts, starts), np.append(prev_stops, stops))
    return _build_findings(
        words, text_offsets, *runs, [sorted(ids - {None}) for ids in item_ids]
    )


def _runs_to_positions(
    runs: pa.ListArray, text_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert per-text word ranges to start and stop positions in the shard's index."""
    shift = text_offsets[pc.list_parent_indices(runs).to_numpy()]
    return [bounds.to_numpy() + shift for bounds in runs.flatten().flatten()]


def _build_findings(
    words: _EncodedWords,
    text_offsets: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    item_ids: list,
) -> pa.StructArray:
    """Build one findings struct per text from the merged runs of matched index positions."""
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    run_offsets = np.searchsorted(starts, text_offsets)

    def group_by_text(*bounds: np.ndarray) -> pa.ListArray:
        bound_arrays = [pa.array(bound, pa.int32()) for bound in bounds]
        spans = pa.StructArray.from_arrays(bound_arrays, ["start", "stop"])
        return pa.ListArray.from_arrays(pa.array(run_offsets, pa.int32()), spans)

    fields = {
        "n_words": np.diff(words.firsts),
        "n_hit": np.diff(lengths_to_offsets(stops - starts)[run_offsets]),
        "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        "runs": group_by_text(
            starts - text_offsets[text_indices], stops - text_offsets[text_indices]
        ),
        "spans": group_by_text(
            words.starts[starts - text_indices], words.stops[stops - text_indices - 1]
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

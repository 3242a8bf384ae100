"""Pack documents into training sequences so that related documents share a context window.

Each document samples one of its terms as its *topic*, weighted by corpus-wide BM25, so related
documents tend to get the same topic. Topics are hash-partitioned into shards of bounded size, with
skewed topics salted across several shards, and each shard gets an inverted index. A window starts
with a seed document and is filled with the seed's highest-scoring unused neighbours from the index.
The document that overflows a window is split at the boundary and seeds the next window.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from gatewind.llm.arrays import bounded_slices, lengths_to_offsets, run_slices
from gatewind.llm.bm25 import NUM_TERM_SLOTS, Bm25Index, CorpusStatistics, sum_by_slot
from gatewind.llm.columns import ID, TEXT, row_key, utf8_bytes
from gatewind.llm.tasks import Batches, ship_library
from gatewind.llm.tokens import encoder_for

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Fixed overhead added to each document's size, which caps the number of documents per shard.
_DOC_BYTES = 512

# Skewed topics are salted into buckets, this many to a shard. A task packs one or more shards.
_BUCKETS_PER_SHARD = 8
MOST_TASKS = 2**17

_PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    sequence_tokens: int = 1024,
    tokenizer_path: str | None = None,
    *,
    end_id: int = 0,
    query_terms: int = 64,
    shard_bytes: int = 8 * 2**20,
    id_column: str = ID,
    text_column: str = TEXT,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and pack the token ids into sequences.

    Returns one row per document piece in a sequence: the document's id, the piece's `start` in the
    document, its `length`, the document's `doc_tokens`, `sequence_id`, the piece's `offset` in the
    sequence, and its `ids` as little-endian unsigned 32-bit integers. Only the last sequence of a
    shard can be short. Sequence ids are unique but not consecutive.

    The tokenizer is a `tokenizers` file that only needs to exist on the driver. It defaults to
    `DEFAULT_TOKENIZER` in the `TOKENIZER_DIR` directory. Neighbours are retrieved from the seed's
    shard, of about `shard_bytes`, by querying its `query_terms` highest-weighted terms. On a tie,
    or when a seed has no neighbours left, the smallest id is chosen. The result is independent of
    input partitioning. The input is scanned three times and shuffled once, so materialize it first.

    A null text is treated as empty and produces only `end_id`; a long text spans as many sequences
    as it needs. Every row is packed, including those with null or duplicate ids. Other columns are
    ignored. Empty input produces empty output.
    """
    if min(sequence_tokens, query_terms, shard_bytes) < 1:
        raise ValueError(
            "sequence_tokens, query_terms and shard_bytes must be positive"
        )
    ship_library(docs.sparkSession)
    broadcast = docs.sparkSession.sparkContext.broadcast
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer = broadcast(path.read_text(encoding="utf-8"))
    key = row_key(id_column, text_column)
    texts = docs.select(key.alias("key"), utf8_bytes(text_column).alias("data"))
    statistics = broadcast(CorpusStatistics.gather(texts))
    shards = _partition_into_shards(texts, statistics, shard_bytes).select(
        "shard", "key.id", expr("binary(make_valid_utf8(string(data))) AS data")
    )
    packer = _ShardPacker(
        tokenizer, statistics, sequence_tokens, end_id, query_terms, shard_bytes
    )
    schema = f"id {shards.schema['id'].dataType.simpleString()}, {_PIECE_SCHEMA}"
    return shards.mapInArrow(packer.pack, schema).withColumnRenamed("id", id_column)


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, piece start offsets as `boundaries`, and `ids`.

    A short sequence is padded to `sequence_tokens`, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = array_join(col("pieces.ids").cast("array<string>"), "").cast("binary")
    length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_tokens
    )
    padded = rpad(ids, (4 * length).cast("int"), lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("boundaries"),
        padded.alias("ids"),
    )


def _partition_into_shards(
    texts: DataFrame, statistics: Broadcast, shard_bytes: int
) -> DataFrame:
    """Assign each text a `shard`, repartition by shard, and sort each shard's rows by id."""
    corpus_stats = statistics.value
    n_shards = max(
        ceil((corpus_stats.n_bytes + _DOC_BYTES * corpus_stats.n_docs) / shard_bytes), 1
    )
    topic = arrow_udf(lambda data: pa.array(statistics.value.topics(data)), "long")(
        "data"
    )
    bucket_counts = _estimate_buckets_per_slot(
        texts, topic, ceil(shard_bytes / _BUCKETS_PER_SHARD)
    )

    @arrow_udf("topic long, lanes long")
    def route(data: pa.Array) -> pa.Array:
        topics = statistics.value.topics(data)
        fields = [topics, bucket_counts.value[topics % NUM_TERM_SLOTS]]
        return pa.StructArray.from_arrays(fields, ["topic", "lanes"])

    salt = pmod(xxhash64("key"), "route.lanes")
    n_tasks = min(n_shards, MOST_TASKS)
    return (
        texts.withColumn("route", route("data"))
        .select(
            "key", "data", pmod(xxhash64("route.topic", salt), n_shards).alias("shard")
        )
        .repartitionById(n_tasks, (col("shard") % n_tasks).cast("int"))
        .sortWithinPartitions("shard", "key.id", "key.text_hash")
    )


def _estimate_buckets_per_slot(
    texts: DataFrame, topic: Column, bucket_bytes: int
) -> Broadcast:
    """Estimate the number of salt buckets for the topics in each term slot.

    The estimate only affects shard balance, so sampling about eight documents per bucket is enough.
    """
    size = F.length("data") + _DOC_BYTES
    step = lit(ceil(bucket_bytes / 8))
    sample = texts.filter(pmod(xxhash64("key", lit("sample")), step) < size)
    sizes = sample.select(
        (topic % NUM_TERM_SLOTS).alias("slot"), greatest(size, step).alias("n")
    )
    return texts.sparkSession.sparkContext.broadcast(
        sum_by_slot(sizes) // bucket_bytes + 1
    )


@dataclass(frozen=True)
class _ShardPacker:
    """Tokenizes the shards in one partition and packs them into sequences."""

    tokenizer: Broadcast
    statistics: Broadcast
    sequence_tokens: int
    end_id: int
    query_terms: int
    shard_bytes: int

    def pack(self, batches: Batches) -> Batches:
        runs = (
            batch[run]
            for batch in batches
            for run in run_slices(batch["shard"].to_numpy())
        )
        for shard, shard_batches in groupby(
            runs, lambda docs: docs["shard"][0].as_py()
        ):
            next_sequence_id = shard << 32
            for docs in self._bounded(shard_batches):
                pieces = self._pack_shard(docs, next_sequence_id)
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    def _bounded(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the whole shard, or chunks if hash skew or duplicate rows made it far too large."""
        pending = []
        for batch in batches:
            docs = pa.concat_batches([*pending, batch])
            sizes = pc.binary_length(docs["data"]).to_numpy() + _DOC_BYTES
            chunks = [
                docs[rows] for rows in bounded_slices(sizes, self.shard_bytes * 3 // 2)
            ]
            yield from chunks[:-1]
            pending = chunks[-1:]
        yield from pending

    def _pack_shard(
        self, docs: pa.RecordBatch, first_sequence_id: int
    ) -> pa.RecordBatch:
        ids = encoder_for(self.tokenizer.value).encode(docs["data"])
        # Otherwise Arrow's pool retains the memory used for tokenizing while NumPy allocates more.
        pa.default_memory_pool().release_unused()
        sizes = np.array([len(token_ids) + 1 for token_ids in ids])
        index = Bm25Index(docs["data"], self.statistics.value)
        order = np.fromiter(self._fill_windows(index, sizes.tolist()), np.int64)
        eos = np.array([self.end_id], np.uint32)
        stream = np.concatenate(
            [part for doc in order for part in (ids[doc], eos)], dtype="<u4"
        )

        doc_offsets = lengths_to_offsets(sizes[order])
        boundaries = np.union1d(
            doc_offsets, np.arange(0, len(stream), self.sequence_tokens)
        )
        starts = boundaries[:-1]
        doc_positions = np.searchsorted(doc_offsets, starts, "right") - 1
        buffers = [
            None,
            pa.array(4 * boundaries, pa.int32()).buffers()[1],
            pa.py_buffer(stream),
        ]
        return pa.record_batch(
            {
                "id": docs["id"].take(order[doc_positions]),
                "start": starts - doc_offsets[doc_positions],
                "length": np.diff(boundaries),
                "doc_tokens": sizes[order[doc_positions]],
                "sequence_id": first_sequence_id + starts // self.sequence_tokens,
                "offset": starts % self.sequence_tokens,
                "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
            }
        )

    def _fill_windows(self, index: Bm25Index, sizes: list[int]) -> Iterator[int]:
        """Yield each document's index once, in packing order."""
        used = np.zeros(len(sizes), bool)
        scores = np.zeros(len(sizes))
        remaining_tokens = self.sequence_tokens
        for _ in sizes:
            doc = int(scores.argmax())
            yield doc
            is_new_seed = scores[doc] == 0 or sizes[doc] >= remaining_tokens
            used[doc] = True
            remaining_tokens = (
                remaining_tokens - sizes[doc] - 1
            ) % self.sequence_tokens + 1
            if is_new_seed:
                scores = np.where(used, -1, index.scores(doc, self.query_terms))
            scores[doc] = -1

"""BM25 over a sharded corpus, using global statistics and a per-shard inverted index.

Based on Robertson and Zaragoza, "The probabilistic relevance framework: BM25 and beyond", 2009.
Topics are sampled as in Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of
probability distributions", 2018.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewind.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    sort_with_indices,
    find_word_bounds,
)
from gatewind.llm.tasks import Batches, iter_text_chunks

# Number of hash buckets (slots) for term counts, which limits a count table to 2 MiB.
NUM_TERM_SLOTS = 2**18

K1, B = 1.2, 0.75

_TERM_BITS = 40
_CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class Postings:
    """Distinct (document, term) pairs and their term frequencies, sorted by document, then term.

    A term is the hash of a word from `find_word_bounds`. `lengths` is each document's word count.
    """

    docs: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Postings:
        normalized, starts, stops, text_offsets = find_word_bounds(texts)
        lengths = np.diff(np.searchsorted(starts, text_offsets))
        pairs = np.repeat(np.arange(len(texts)) << _TERM_BITS, lengths)
        pairs |= _hash_words(normalized, starts, stops)
        pairs, counts = np.unique(pairs, return_counts=True)
        docs = pairs >> _TERM_BITS
        terms = pairs & 2**_TERM_BITS - 1
        return cls(docs, terms, counts.astype(np.float32), lengths)


@dataclass(frozen=True)
class CorpusStatistics:
    """Inverse document frequency (`rarity`) per term slot, and corpus-wide totals."""

    rarity: np.ndarray
    n_docs: int
    n_words: int
    n_bytes: int

    @classmethod
    def gather(cls, texts_df: DataFrame) -> CorpusStatistics:
        """Compute statistics over the binary `data` column, pre-aggregating within each task."""
        partial_counts_df = texts_df.select("data").mapInArrow(
            _count_corpus_statistics, "slot long, n long"
        )
        doc_freqs, totals = np.split(
            sum_by_slot(partial_counts_df, NUM_TERM_SLOTS + 3), [NUM_TERM_SLOTS]
        )
        n_docs, n_words, n_bytes = totals.tolist()
        idf = np.log((n_docs + 1) / (np.minimum(doc_freqs, n_docs) + 0.5))
        return cls(idf.astype(np.float32), n_docs, n_words, n_bytes)

    def weights(self, postings: Postings) -> np.ndarray:
        """Return each posting's contribution to its document's BM25 score when its term is queried."""
        idf = self.rarity.take(postings.terms & NUM_TERM_SLOTS - 1)
        term_freqs = postings.counts
        length_norm = K1 * (
            1 - B + B * self.n_docs / (self.n_words or 1) * postings.lengths
        )
        return (
            idf
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm.astype(np.float32)[postings.docs])
        )

    def topics(self, texts: pa.Array) -> np.ndarray:
        """Sample one term per text in proportion to its BM25 weight, or 0 if the text has none.

        Sampling is consistent: a term's random value comes from its hash, so the probability that
        two texts select the same term approximates the overlap of their weights.
        """
        topics = np.zeros(len(texts), np.int64)
        for row_slice, chunk in iter_text_chunks(texts, _CHUNK_BYTES):
            postings = Postings.of(chunk)
            max_priorities = np.zeros(len(chunk))
            priorities = self.weights(postings) / -np.log(
                (postings.terms + 0.5) / 2**_TERM_BITS
            )
            np.maximum.at(max_priorities, postings.docs, priorities)
            sampled = np.flatnonzero(priorities == max_priorities[postings.docs])
            topics[row_slice.start + postings.docs[sampled]] = postings.terms[sampled]
        return topics


class Bm25Index:
    """Inverted index over one shard's documents, which also serve as the queries."""

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics):
        self._size, parts = len(texts), []
        for row_slice, chunk in iter_text_chunks(texts, _CHUNK_BYTES):
            postings = Postings.of(chunk)
            docs = postings.docs.astype(np.int32) + row_slice.start
            parts.append((docs, postings.terms, statistics.weights(postings)))
        docs, terms, weights = map(np.concatenate, zip(*parts))
        terms, term_order = sort_with_indices(terms)
        self._posted_docs = docs[term_order]
        self._posted_weights = weights[term_order]
        is_term_start = run_start_mask(terms)
        self._first_postings = np.flatnonzero(is_term_start)
        self._holders = np.diff(self._first_postings, append=len(terms))
        terms[term_order] = is_term_start.cumsum() - 1
        # A term that occurs in only one of the shard's documents can't match any other.
        is_shared = self._holders[terms] > 1
        self._terms = terms[is_shared]
        self._weights = weights[is_shared]
        self._first_terms = lengths_to_offsets(
            np.bincount(docs[is_shared], minlength=self._size)
        )

    def scores(self, query_doc: int, max_query_terms: int) -> np.ndarray:
        """Score every document against the highest-weighted terms of `query_doc`."""
        term_slice = slice(
            self._first_terms[query_doc], self._first_terms[query_doc + 1]
        )
        query = self._terms[term_slice]
        if len(query) > max_query_terms:
            query = query[
                np.argsort(self._weights[term_slice], kind="stable")[-max_query_terms:]
            ]
        postings = concat_ranges(self._first_postings[query], self._holders[query])
        return np.bincount(
            self._posted_docs[postings], self._posted_weights[postings], self._size
        )


def sum_by_slot(counts_df: DataFrame, n_slots: int = NUM_TERM_SLOTS) -> np.ndarray:
    """Sum `n` by `slot` and collect the totals into a dense array."""
    sums = counts_df.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_slots, np.int64)
    totals[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return totals


def _count_corpus_statistics(batches: Batches) -> Batches:
    """Count document frequency per slot, with document, word and byte totals in three extra slots."""
    counts = np.zeros(NUM_TERM_SLOTS + 3, np.int64)
    for batch in batches:
        for _, texts in iter_text_chunks(batch["data"], _CHUNK_BYTES):
            postings = Postings.of(texts)
            np.add.at(counts, postings.terms & NUM_TERM_SLOTS - 1, 1)
            counts[NUM_TERM_SLOTS:] += (
                len(texts),
                postings.lengths.sum(),
                sum(map(len, texts)),
            )
    slots = np.flatnonzero(counts)
    yield pa.record_batch({"slot": slots, "n": counts[slots]})


def _hash_words(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each word by summing its 8-byte chunk hashes, each salted with the remaining length."""
    n_chunks = (stops - starts + 7) >> 3
    chunk_offsets = lengths_to_offsets(n_chunks)
    positions = np.repeat(starts - 8 * chunk_offsets[:-1], n_chunks) + np.arange(
        0, 8 * chunk_offsets[-1], 8
    )
    remaining_bytes = (np.repeat(stops, n_chunks) - positions).view(np.uint64)
    hashes = np.ndarray(len(data), "<u8", data + bytes(7), strides=1)[positions]
    hashes <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    hashes += remaining_bytes
    for _ in range(2):
        hashes ^= hashes >> 32
        hashes *= HASH_MULTIPLIER
    return (np.add.reduceat(hashes, chunk_offsets[:-1]) >> 64 - _TERM_BITS).view(
        np.int64
    )

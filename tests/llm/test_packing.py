"""Tests for word-level tokenization, BM25 scoring, and lossless sequence packing."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import log

import numpy as np
import pyarrow as pa
import pytest

from gatewind.llm.bm25 import K1, B, Bm25Index, CorpusStatistics
from gatewind.llm.packing import DEFAULT_TOKENIZER, assemble_sequences, pack_documents
from gatewind.llm.tasks import ship_library
from gatewind.llm.tokens import Encoder
from tests.llm.brute_force import encode_texts, read_tokenizer_definition
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    to_multiset,
    create_documents_df,
    create_df,
    generate_text,
)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name):
    fragments = [*"  \n\n\t\r\x1c\x85\u00a0\u2003\u3000..,;?'!@[`{é日😀0\0"]
    fragments += ["the", "Z", "'s", "<|endoftext|>"]
    encoder = Encoder(read_tokenizer_definition(name))
    for seed in range(3):
        rng = random.Random(seed)
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)
        ]
        actual = encoder.encode(pa.array(texts).cast(pa.binary()))
        assert [ids.tolist() for ids in actual] == encode_texts(texts, name)


def test_shard_bm25_scores_use_global_corpus_statistics(spark):
    rng = random.Random(1)
    words = [f"{'é' * (n // 3)}{n % 3}{'x' * (n // 3)}" for n in range(30)]
    docs = [rng.choices(words, k=rng.randrange(25)) for _ in range(100)]
    texts = [
        rng.choice([str.upper, str])(", ".join(doc)).replace("É", "é") for doc in docs
    ]
    ship_library(spark)
    statistics = CorpusStatistics.gather(
        create_df(spark, zip(map(str.encode, texts)), "data binary")
    )
    index = Bm25Index(pa.array(texts[:40]).cast(pa.binary()), statistics)
    doc_freq = Counter(term for doc in docs for term in set(doc))
    mean_length = np.mean(list(map(len, docs)))

    def score_term(term: str, doc: list[str]) -> float:
        idf = log(1 + (len(docs) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        term_freq = doc.count(term)
        return (
            idf
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * len(doc) / mean_length))
        )

    for query_index, query in enumerate(docs[:40]):
        expected = [
            sum(score_term(term, doc) for term in set(query)) for doc in docs[:40]
        ]
        assert index.scores(query_index, 30) == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("shard_bytes", [2**23, 2**16])
def test_every_token_is_packed_exactly_once(spark, shard_bytes):
    docs = [
        *EDGE_CASE_DOCS,
        *((n, generate_text(n, 3 * n)) for n in range(100)),
        *[(200, "again")] * 300,
    ]
    docs_df = create_documents_df(spark, docs, "key", "shard", "start", "ids")
    pieces_df = pack_documents(docs_df, 128, shard_bytes=shard_bytes).orderBy(
        "sequence_id", "offset"
    )
    sequence_lengths, reassembled = Counter(), []
    for piece in pieces_df.collect():
        if piece.start == 0:
            reassembled.append((piece.doc_id, piece.doc_tokens, []))
        *doc_key, token_ids = reassembled[-1]
        assert [piece.doc_id, piece.doc_tokens, piece.start] == [
            *doc_key,
            len(token_ids),
        ]
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and len(piece.ids) == 4 * piece.length > 0
        )
        token_ids.extend(np.frombuffer(piece.ids, "<u4").tolist())
        sequence_lengths[piece.sequence_id] += piece.length
    expected = zip(docs, encode_texts([text or "" for _, text in docs]))
    assert to_multiset(reassembled) == to_multiset(
        (doc[0], len(ids) + 1, [*ids, 0]) for doc, ids in expected
    )
    assert max(
        sequence_lengths.values()
    ) == 128 and sequence_lengths.total() > 0.99 * 128 * len(sequence_lengths)


def test_related_documents_are_packed_into_same_sequence(spark):
    rng = random.Random(3)
    topics = [
        [f"{first_letter}{second_letter}x" for second_letter in "abcdefghijkl"]
        for first_letter in "mnopqrst"
    ]
    texts = [" ".join(rng.choices(topics[n % 8], k=15)) for n in range(320)]
    docs_df = create_documents_df(spark, enumerate(texts))
    pieces = pack_documents(docs_df, 128).collect()
    topics_by_sequence = defaultdict(set)
    for piece in pieces:
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 8)
    assert (
        len(topics_by_sequence) > 50
        and sum(len(topic_ids) > 1 for topic_ids in topics_by_sequence.values()) <= 7
    )
    assert to_multiset(pack_documents(docs_df.repartition(5), 128)) == to_multiset(
        pieces
    )


def test_sharding_colocates_related_documents_and_spreads_duplicates(
    spark, monkeypatch
):
    def make_article(doc_id: int) -> str:
        shared_words = (
            f"subject{doc_id % 300}word{position}" for position in range(18)
        )
        return " ".join([*shared_words, f"own{doc_id}", "the and of"])

    docs_df = create_documents_df(
        spark, [(n, make_article(n) if n < 600 else "one of many") for n in range(900)]
    )
    pieces = pack_documents(docs_df, 512, shard_bytes=2**15).collect()
    shard_by_doc = {piece.doc_id: piece.sequence_id >> 32 for piece in pieces}
    assert sum(shard_by_doc[n] == shard_by_doc[n + 300] for n in range(300)) > 0.8 * 300
    assert all(
        len({shard_by_doc[start_id + n] for n in range(300)}) > 10
        for start_id in (0, 600)
    )
    monkeypatch.setattr("gatewind.llm.packing.MOST_TASKS", 2)
    assert to_multiset(
        pack_documents(docs_df, 512, shard_bytes=2**15)
    ) == to_multiset(pieces)


@pytest.mark.parametrize(("n_words", "last_length"), [(8, 2), (9, 8)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, n_words, last_length):
    text = " ".join(["the"] * n_words)
    pieces_df = pack_documents(
        create_documents_df(spark, [(1, text), (2, None)]), 8, end_id=5
    )
    first, last = (
        assemble_sequences(pieces_df, 8, pad_id=300).orderBy("sequence_id").collect()
    )
    expected_ids = [*encode_texts([text])[0], 5, 5, *[300] * 8]
    assert (
        np.frombuffer(first.ids + last.ids, "<u4").tolist()
        == expected_ids[: 8 + last_length]
    )
    assert (last.n_tokens, last.boundaries) == (n_words - 6, [0, n_words - 7])

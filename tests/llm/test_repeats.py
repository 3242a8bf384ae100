"""Tests for suffix sorting and substring deduplication against brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatewind.llm.repeats import remove_repeats
from gatewind.llm.suffixes import sort_suffixes
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    to_multiset,
    create_documents_df,
    generate_text,
)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2**30]), max_size=60))
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert sort_suffixes(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize("depth", [None, 40])
def test_buckets_can_reuse_pointers_updated_in_same_pass(monkeypatch, depth):
    monkeypatch.setattr("gatewind.llm.suffixes._STEP_SUFFIXES", 7)
    data = (
        generate_text(1, 30) * 5 + "a" * 300 + "ab" * 100 + generate_text(1, 20)
    ).encode()
    actual = [
        data[start:][:depth]
        for start in sort_suffixes(np.frombuffer(data, np.uint8), depth)
    ]
    assert actual == sorted(data[start:][:depth] for start in range(len(data)))


def test_removes_only_repeats_meeting_minimum_length(spark):
    long_enough, too_short = (
        random.Random(seed).randbytes(200).hex() for seed in (1, 2)
    )
    docs = [
        (1, f"<{long_enough}>"),
        (2, f"[{long_enough}]"),
        (3, f"<{too_short[1:]}>"),
        (4, f"[{too_short[1:]}]"),
        (5, long_enough[:200]),
        (6, long_enough[200:]),
    ]
    retained_by_doc = dict(
        remove_repeats(create_documents_df(spark, docs))
        .select("doc_id", "kept")
        .collect()
    )
    assert retained_by_doc == {
        1: b"<>",
        2: b"[]",
        **{doc_id: text.encode() for doc_id, text in docs[2:]},
    }


def test_handles_duplicates_shared_passages_periodic_text_and_edge_cases(spark):
    passage = generate_text(1, 120)
    original = generate_text(2, 600)
    docs = [
        *EDGE_CASE_DOCS,
        *(
            (n, f"{generate_text(n, 9 * n)} {passage[n:]} {generate_text(-n, 80)}")
            for n in range(10, 20)
        ),
        (20, original),
        (21, original[:1500] + "X" + original[1500:1800] + "Y" + original[1800:]),
        (22, "a" * 400),
        (23, "b" * 401),
        (24, "é" * 70_000),
        (25, generate_text(25, 50) + "line of text\n" * 33 + generate_text(26, 50)),
        (26, generate_text(27, 90) + " between " + generate_text(27, 90)),
        (27, EDGE_CASE_DOCS[-1][1][60_000:70_000]),
        *[(28, generate_text(28, 100))] * 2,
    ]
    result_df = remove_repeats(
        create_documents_df(spark, docs, "key", "data", "spans", "kept", "digest")
    )
    assert to_multiset(result_df) == to_multiset(brute_force.repeats(docs, 400))


@pytest.mark.parametrize("width", [1, 13, 50])
def test_finds_all_repeats_in_oversized_buckets(
    spark, monkeypatch, without_broadcasts, width
):
    monkeypatch.setattr("gatewind.llm.repeats.BUCKET_PIECES", 2)
    rng = random.Random(width)
    shared_text = generate_text(3, 14)

    def generate_noise() -> str:
        return "".join(rng.choices("ab\0", k=rng.randrange(40)))

    docs = [
        (
            n,
            generate_noise()
            + shared_text[n % 9 : n % 9 + width - 3 + n % 5]
            + generate_noise(),
        )
        for n in range(150)
    ]
    result_df = remove_repeats(create_documents_df(spark, docs), width)
    assert to_multiset(result_df) == to_multiset(brute_force.repeats(docs, width))

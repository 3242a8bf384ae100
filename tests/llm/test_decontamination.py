"""Tests for the FM-index and benchmark contamination detection against brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatewind.llm.decontamination import find_contamination
from gatewind.llm.fm_index import FMIndex
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    to_multiset,
    create_documents_df,
    create_df,
    physical_plan,
    generate_text,
)

RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "clean_text"]


def create_benchmark_df(spark, items):
    return create_df(spark, items, "item_id long, text string")


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 5), max_size=200),
    st.lists(st.integers(0, 9), min_size=1, max_size=3),
)
def test_fm_index_locates_all_occurrences(text, pattern):
    index = FMIndex(np.array(text, np.int64))
    (start,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(start, start + count))) == expected


def test_flags_ten_word_overlap_but_not_nine(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [
        (1, "Zero: ONE, two-three (four) five_six seven\neight nine TEN! Twelve."),
        (2, "one two three four five six seven eight nine"),
        (3, "ten eleven"),
    ]
    result_df = find_contamination(
        create_documents_df(spark, docs).coalesce(1),
        create_benchmark_df(spark, [(7, item)]),
    )
    assert to_multiset(result_df.select(*RESULT_COLUMNS, "spans")) == to_multiset(
        [
            (1, 12, 10, ["7"], "Zero: ! Twelve.", [(6, 57)]),
            (2, 9, 0, [], docs[1][1], []),
            (3, 2, 0, [], docs[2][1], []),
        ]
    )
    assert "Exchange" not in physical_plan(result_df)


def test_handles_edge_case_documents_and_items(spark):
    items = [
        (9, generate_text(1, 25)),
        (10, generate_text(1, 12)),
        (10, "ÀB c"),
        (11, "àb c"),
        (12, None),
        (13, "?!"),
        (None, generate_text(9004, 11)),
        *[(14, EDGE_CASE_DOCS[-1][1][-200:])] * 2,
    ]
    docs = [
        *EDGE_CASE_DOCS,
        (
            1,
            f"{generate_text(2, 5)} {generate_text(1, 25)} {generate_text(1, 10)}, {generate_text(3, 5)}",
        ),
    ]
    docs_df = create_documents_df(spark, docs, "n_hit", "spans", "id", "a.b")
    result_df = find_contamination(docs_df, create_benchmark_df(spark, items))
    assert to_multiset(result_df.select(RESULT_COLUMNS)) == to_multiset(
        brute_force.compute_contamination(docs, items, 10)
    )
    assert result_df.columns == [*docs_df.columns, "n_words", "item_ids", "clean_text"]


@pytest.mark.parametrize(("shard_bytes", "block_bytes"), [(2**20, 2**20), (900, 150)])
def test_result_is_independent_of_shard_and_block_size(
    spark, monkeypatch, shard_bytes, block_bytes
):
    monkeypatch.setattr("gatewind.llm.decontamination.SHARD_BYTES", shard_bytes)
    monkeypatch.setattr("gatewind.llm.decontamination.BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    docs = [
        (n, " ".join(rng.choices("abcdeF", k=rng.randrange(60)))) for n in range(80)
    ]
    items = [
        (n, ",".join(rng.choices("abcDefg", k=rng.randint(3, 7)))) for n in range(30)
    ]
    result_df = find_contamination(
        create_documents_df(spark, docs),
        create_benchmark_df(spark, items),
        phrase_words=4,
    )
    assert to_multiset(result_df.select(RESULT_COLUMNS)) == to_multiset(
        brute_force.compute_contamination(docs, items, 4)
    )


def test_empty_benchmark_yields_no_matches(spark):
    result_df = find_contamination(
        create_documents_df(spark, EDGE_CASE_DOCS), create_benchmark_df(spark, [])
    )
    assert to_multiset(result_df.select(RESULT_COLUMNS)) == to_multiset(
        brute_force.compute_contamination(EDGE_CASE_DOCS, [], 10)
    )

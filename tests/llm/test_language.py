"""Tests for language identification on held-out and edge-case texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gatewind.llm.language import (
    SLOT_BITS,
    LanguageFilters,
    identify_languages,
    train_language_filters,
)
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    to_multiset,
    create_documents_df,
    create_df,
    physical_plan,
    generate_text,
)

LABELLED_SCHEMA = "lang string, text string"


def generate_language_text(language_id: int, seed: int, n_words: int = 40) -> str:
    """Generate text in a synthetic language. Each has its own syllables over a shared alphabet."""
    syllable_rng = random.Random(language_id)
    text_rng = random.Random(f"{language_id} {seed}")
    syllables = [
        "".join(syllable_rng.choices("abcdefghijklmnopqrstuüя", k=3)) for _ in range(25)
    ]
    words = (
        text_rng.choices(syllables, k=text_rng.randint(1, 3)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


@pytest.fixture(scope="module")
def filters(spark) -> LanguageFilters:
    """Train filters on 70 languages, so that the bitmask spans more than one machine word."""
    rows = [
        (f"l{n:02d}", generate_language_text(n, seed))
        for n in range(70)
        for seed in range(20)
    ]
    rows += [
        (None, "unlabelled"),
        ("blank", "123"),
        ("blank", None),
        ("odd", generate_text(1, 2000)),
    ]
    labelled_df = create_df(spark, rows, LABELLED_SCHEMA).selectExpr("*", "1 AS label")
    return train_language_filters(labelled_df, sample_docs=15)


def test_identifies_language_of_held_out_texts(spark, filters):
    assert filters.languages == (*(f"l{n:02d}" for n in range(70)), "odd")
    docs = [
        (n, generate_language_text(n, seed, 12).upper())
        for n in range(70)
        for seed in range(100, 105)
    ]
    result_df = identify_languages(create_documents_df(spark, docs), filters)
    rows = result_df.collect()
    assert all(
        row.lang_pred == f"l{row.doc_id:02d}" and 0.6 < row.score <= 1 for row in rows
    )
    assert "Exchange" not in physical_plan(result_df)


def test_handles_edge_case_texts(spark, filters):
    mixed_language_text = (
        f"{generate_language_text(1, 0, 20_000)} {generate_language_text(2, 0, 60_000)}"
    )
    docs = [*EDGE_CASE_DOCS, (1, "12 + ½ Ⅷ 😀"), (2, "日"), (3, mixed_language_text)]
    rows = identify_languages(
        create_documents_df(spark, docs, "score", "lang"), filters
    ).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(docs)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter and 0 <= row.score <= has_letter
    predictions = {row.doc_id: (row.lang_pred, round(row.score)) for row in rows}
    assert (predictions[2][1], predictions[3], predictions[2**62]) == (
        0,
        ("l02", 1),
        ("odd", 1),
    )


def test_false_positives_do_not_favour_saturated_filter(filters):
    saturated_bits = np.random.default_rng(1).random(2**SLOT_BITS) < 0.9
    slots = filters.slots[:1] & 1 | saturated_bits.astype(np.uint8) << 1
    mixed_language_text = f"{generate_language_text(0, 7, 300)} {' '.join(generate_language_text(n, 7, 10) for n in range(100, 130))}"
    candidate_filters = LanguageFilters.of(["true", "crowded"], slots)
    (prediction,) = candidate_filters.identify(
        [mixed_language_text.encode()]
    ).to_pylist()
    assert (
        prediction["lang_pred"] == "true"
        and prediction["score"] < candidate_filters.false_positive_rates[1]
    )


def test_handles_ties_missing_labels_and_language_limit(spark):
    tied_filters = train_language_filters(
        create_df(spark, [("b", "same text"), ("a", "same text")], LABELLED_SCHEMA)
    )
    assert tied_filters.identify([b"text"]).to_pylist() == [
        {"lang_pred": "a", "score": 1.0}
    ]
    empty_filters = train_language_filters(
        create_df(spark, [(None, "text")], LABELLED_SCHEMA)
    )
    assert empty_filters.identify([b"text"]).to_pylist() == [
        {"lang_pred": "und", "score": 0.0}
    ]
    with pytest.raises(ValueError, match="more than 256"):
        train_language_filters(
            create_df(spark, [(str(n), "text") for n in range(257)], LABELLED_SCHEMA)
        )

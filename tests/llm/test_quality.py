"""Tests for the quality ledger, filtering policies, and rule ablations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from gatewind.llm.quality import (
    MINIMAL,
    RULE_BITS,
    STANDARD,
    STRICT,
    Policy,
    apply_policy,
    build_ledger,
    compare_policies,
    rules_to_mask,
    compute_rule_ablations,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    to_multiset,
    create_documents_df,
    create_df,
    generate_text,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
PHRASE = "alpha beta gamma delta omega"


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "a", "b", "😀#", " ", " ", " ", "\n", "\t\r"]
    docs = [(n, "".join(rng.choices(fragments, k=3 * n))) for n in range(200)]
    docs += [
        *EDGE_CASE_DOCS,
        *((-n, "x " * n) for n in range(4, 8)),
        (300, "same line\n" * 20_000),
    ]
    ledger_df = build_ledger(
        create_documents_df(spark, docs, "words", "lines", "n_words", "keep", "i")
    )
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in docs
    ]
    assert to_multiset(ledger_df.select("doc_id", *BASE_METRIC_COLUMNS)) == to_multiset(
        expected
    )


def test_each_rule_at_its_threshold(spark):
    def make_lines(n_repeats: int) -> str:
        distinct_lines = "".join(
            f"{generate_text(n, 12)}.\n" for n in range(9 - n_repeats)
        )
        return distinct_lines + "x.\n" * (n_repeats + 1)

    cases = {
        f"{generate_text(1, 50)}.": [],
        f"{generate_text(1, 10)}.": ["short_text"],
        f"{generate_text(1, 9)}.": ["too_few_words", "short_text"],
        f"{PHRASE} {generate_text(1, 40)} {PHRASE} end.": [],
        f"{PHRASE} {generate_text(1, 39)} {PHRASE} end.": [],
        f"{PHRASE} {generate_text(1, 38)} {PHRASE} end.": [
            "repeated_phrases",
            "short_text",
        ],
        make_lines(3): [],
        make_lines(4): ["repeated_lines"],
        f"#*$%&{generate_text(1, 50)}.": [],
        f"#*$|<>{generate_text(1, 50)}.": ["many_symbols"],
        f"{generate_text(1, 50)}.".upper(): ["shouting"],
        f"{generate_text(1, 50)}.".replace(" ", "abcdefghij "): ["long_words"],
        " ".join(map(chr, range(0x4E00, 0x4E40))) + "。": ["short_words"],
        " ".join(map(str, range(100, 160))) + ".": ["few_letters"],
        f"\ufffd\ufffd\ufffd\ufffd{generate_text(1, 50)}.": ["broken_encoding"],
        generate_text(1, 50): ["unfinished_lines"],
        f"{generate_text(1, 100_001)}.": ["huge_text"],
        None: ["too_few_words", "short_text"],
    }
    ledger_df = build_ledger(create_documents_df(spark, enumerate(cases))).orderBy(
        "doc_id"
    )
    failure_masks = [row.failure_bits for row in ledger_df.collect()]
    failed_rules = [
        [rule for rule, bit in RULE_BITS.items() if mask & bit]
        for mask in failure_masks
    ]
    assert failed_rules == list(cases.values())


def test_stored_ledger_is_reusable_across_policies(spark, tmp_path):
    texts = [
        f"{generate_text(1, 60)}.",
        f"{generate_text(1, 20)}.",
        generate_text(1, 20),
        "too short",
    ]
    docs_df = create_documents_df(spark, enumerate(texts), "kept", "n_words")
    build_ledger(docs_df, str(tmp_path / "ledger"), keep=["doc_id", "kept", "n_words"])
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    for policy, expected_ids in [
        (MINIMAL, [0, 1, 2]),
        (STANDARD, [0, 1]),
        (STRICT, [0]),
    ]:
        accepted_df = (
            apply_policy(ledger_df, policy)
            .filter("kept")
            .select("doc_id", "policy_version")
        )
        assert to_multiset(accepted_df) == to_multiset(
            (doc_id, policy.version) for doc_id in expected_ids
        )
    changed_df = compare_policies(ledger_df, MINIMAL, STRICT).filter(
        "kept_before != kept_after"
    )
    any_failed = rules_to_mask(["short_text", "unfinished_lines"])
    all_failed = rules_to_mask(["short_text"])
    assert to_multiset(changed_df) == to_multiset(
        [(True, False, 2, 40, any_failed, all_failed)]
    )


@pytest.mark.parametrize("by", [(), ("source",)])
def test_ablations_match_policies_with_rule_removed(spark, by):
    rng = random.Random(2)
    failure_masks = [
        rules_to_mask(rng.sample(list(RULE_BITS), rng.randrange(4))) for _ in range(300)
    ]
    rows = [(None, 7, mask) for mask in failure_masks]
    ledger_df = create_df(spark, rows, "source string, n_words long, failure_bits long")

    def count_accepted(hard_rules, soft_rules) -> int:
        policy = Policy(0, tuple(hard_rules), tuple(soft_rules), STANDARD.tolerance)
        return sum(
            not mask & rules_to_mask(policy.hard)
            and (mask & rules_to_mask(policy.soft)).bit_count() <= 1
            for mask in failure_masks
        )

    hard_rules = set(STANDARD.hard)
    soft_rules = set(STANDARD.soft)
    assert apply_policy(ledger_df).filter(col("kept")).count() == count_accepted(
        hard_rules, soft_rules
    )
    expected = []
    for rule, bit in RULE_BITS.items():
        n_recovered = count_accepted(
            hard_rules - {rule}, soft_rules - {rule}
        ) - count_accepted(hard_rules, soft_rules)
        n_lost = count_accepted(hard_rules, soft_rules) - count_accepted(
            hard_rules | {rule}, soft_rules
        )
        n_failing = sum(mask & bit > 0 for mask in failure_masks)
        expected.append(
            (*[None] * len(by), rule, n_failing, n_recovered, 7 * n_recovered, n_lost)
        )
    assert to_multiset(compute_rule_ablations(ledger_df, STANDARD, by)) == to_multiset(
        expected
    )

"""Tests for Golay keys, SimHash fingerprints, and near-duplicate groups against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from gatewind.llm.golay import generate_fuzzy_keys, compute_syndromes
from gatewind.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    to_multiset,
    create_documents_df,
    create_df,
    physical_plan,
    generate_text,
)


def flip_bits(fingerprint: int, bits) -> int:
    return ((fingerprint ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


def test_golay_code_is_perfect():
    error_patterns = [
        flip_bits(0, bits) for n in range(4) for bits in combinations(range(23), n)
    ]
    assert sorted(compute_syndromes(np.array(error_patterns))) == list(range(2048))


@pytest.mark.parametrize("key_segments", [1, 2, 3])
@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
def test_fingerprints_within_hamming_distance_share_a_key(distance, key_segments):
    rng = random.Random(distance)
    originals = [rng.getrandbits(64) - 2**63 for _ in range(1500)]
    perturbed = [
        flip_bits(fingerprint, rng.sample(range(64), distance))
        for fingerprint in originals
    ]
    keys_by_side = [
        generate_fuzzy_keys(np.array(side), distance, key_segments)
        for side in (originals, perturbed)
    ]
    shared_keys = np.intersect1d(
        *(indices << 40 | keys for keys, indices in keys_by_side), assume_unique=True
    )
    assert len(np.unique(shared_keys >> 40)) == len(originals)


@pytest.mark.parametrize(("block", "key_segments"), [(1024, None), (16, 2), (16, 3)])
def test_edges_yield_same_connected_components_as_brute_force(
    spark, monkeypatch, block, key_segments
):
    monkeypatch.setattr("gatewind.llm.simhash.BLOCK_FINGERPRINTS", block)
    rng = random.Random(block)
    dense_cluster = {
        flip_bits(-77, rng.sample(range(21), rng.randrange(21))) for _ in range(250)
    }
    chain = [5]
    for step in range(250):
        chain.append(
            flip_bits(chain[-1], rng.sample(range(64), 5 if step % 9 == 0 else 4))
        )
    nodes = dense_cluster | set(chain)
    edges = find_near_duplicate_edges(
        create_df(spark, zip(nodes), "fingerprint long"), 4, key_segments
    ).collect()
    expected = brute_force.connected_components(
        nodes, brute_force.find_close_pairs(nodes, 4)
    )
    assert brute_force.connected_components(nodes, edges) == expected


def generate_near_duplicates() -> list:
    docs = [
        *EDGE_CASE_DOCS,
        (1, "One"),
        (2, "a b c"),
        (3, "A  b\tc\n"),
        (4, "a b c d e"),
    ]
    for group in range(5):
        words = generate_text(group, 400).split()
        for step in range(8):
            words[17 * step] = "changed"
            docs.append((100 * group + 90 - step, " ".join(words)))
    return docs


def test_groups_match_brute_force(spark, each_join_strategy):
    docs = generate_near_duplicates()
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, docs, "fingerprint", "key", "component_id")
    )
    expected = brute_force.find_near_duplicates(docs)
    assert to_multiset(groups_df) == to_multiset(expected)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10


def test_deduplication_keeps_one_row_per_group(spark, without_broadcasts):
    docs = generate_near_duplicates()
    docs_df = create_documents_df(spark, docs, "key", "row", "copy", "leader")
    representatives = {
        doc
        for doc, row in zip(docs, brute_force.find_near_duplicates(docs))
        if row[0] == row[2]
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    # Expect one shuffle for the input rows and one for the retained keys.
    assert physical_plan(deduplicated_df).count("Exchange") == 2
    assert to_multiset(deduplicated_df) == to_multiset(
        (*doc, *["extra"] * 4) for doc in representatives
    )

"""Tests that shuffling into shards gives exact shard sizes and a uniform random permutation."""

from __future__ import annotations

from collections import Counter
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gatewind.llm.sharding import (
    CommunicationMatrix,
    draw_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from gatewind.sources.files import materialize
from tests.llm.samples import EDGE_CASE_DOCS, to_multiset, create_documents_df


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    population = np.array([3, 0, 2, 4])
    n_samples = 20_000
    sample_counts = Counter(
        tuple(draw_hypergeometric(rng, population, 4)) for _ in range(n_samples)
    )
    assert len(sample_counts) == 11
    for sample, count in sample_counts.items():
        probability = np.prod(list(map(comb, population, sample))) / comb(9, 4)
        assert (
            abs(count - n_samples * probability) < 4 * (n_samples * probability) ** 0.5
        )


def test_communication_matrix_has_exact_marginals_for_a_trillion_rows():
    source_sizes = np.array([4 * 10**11, 0, 1, 10**11 - 1, 5 * 10**11])
    target_sizes = np.full((2, 4), 10**12 // 8)
    matrix = CommunicationMatrix(
        np.append(0, source_sizes.cumsum()), target_sizes, seed=-3
    )
    rows = np.array([matrix.row(source) for source in range(len(source_sizes))])
    assert rows.min() >= 0
    assert rows.sum(axis=1).tolist() == source_sizes.tolist()
    assert rows.sum(axis=0).tolist() == target_sizes.ravel().tolist()


@pytest.mark.parametrize(("n_rows", "n_shards"), [(0, 20), (1000, 8), (50, 1)])
def test_shard_sizes_are_exact_and_slots_are_contiguous(spark, n_rows, n_shards):
    docs = [
        *EDGE_CASE_DOCS,
        *((n, "copy" if n % 3 == 0 else f"text {n}") for n in range(n_rows)),
    ]
    sharded_df = shuffle_into_shards(
        create_documents_df(spark, docs, "shard", "block", "_metadata"), n_shards
    )
    rows = sharded_df.collect()
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "shard",
        "block",
        "_metadata",
        "slot",
    ]
    assert to_multiset(row[:2] for row in rows) == to_multiset(docs)
    expected_positions = [(n % n_shards, n // n_shards) for n in range(len(docs))]
    assert to_multiset((row.shard, row.slot) for row in rows) == to_multiset(
        expected_positions
    )


def test_shuffle_is_uniform_and_depends_only_on_seed(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr("gatewind.llm.sharding.SOURCE_ROWS", 900)
    for name, ids in [("large", range(3000)), ("small", range(3000, 4000))]:
        pq.write_table(
            pa.table({"doc_id": ids}), tmp_path / f"{name}.parquet", row_group_size=250
        )
    run_shuffle = partial(
        shuffle_into_shards, spark.read.parquet(str(tmp_path)), 4, stored=True
    )
    baseline = sorted(run_shuffle(seed=1).collect())
    configure("spark.sql.files.maxPartitionBytes", "4k")
    assert to_multiset(run_shuffle(seed=1)) == to_multiset(baseline)
    assert (to_multiset(run_shuffle(seed=2)) & to_multiset(baseline)).total() < 10
    positions = np.array([row.shard * 1000 + row.slot for row in baseline])
    # Chi-squared test: each ID decile should spread evenly across the output deciles.
    bin_counts = np.histogram2d(np.arange(4000), positions, bins=10)[0]
    assert 45 < ((bin_counts - 40) ** 2 / 40).sum() < 130
    assert abs(np.corrcoef(positions[:-1], positions[1:])[0, 1]) < 0.06


def test_stored_mode_rejects_filtered_scan(spark):
    materialized_df = materialize(
        create_documents_df(spark, [(n, str(n)) for n in range(30)])
    )
    with pytest.raises(ValueError, match="all the rows of their files"):
        shuffle_into_shards(materialized_df.filter("doc_id % 2 = 1"), 3, stored=True)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharded_df = shuffle_into_shards(
        create_documents_df(spark, [(n, str(n)) for n in range(30)]), 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    ) == to_multiset(sharded_df)

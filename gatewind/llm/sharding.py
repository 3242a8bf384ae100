"""Uniform shuffle into exactly sized shards, using a hypergeometric communication matrix.

Rows move from *source* blocks (contiguous row ranges of the input files) to fixed-size *target*
blocks, which make up the shards. The number of rows each source sends to each target is sampled
from the distribution induced by a uniform permutation. Each source permutes its rows locally and
assigns them to targets by those counts. After one exchange, each target permutes the rows it
received. A task handles only a few blocks, regardless of file or shard size.

Based on Gustedt, "Efficient sampling of random permutations", 2008.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    floor,
    lit,
    row_number,
    struct,
    xxhash64,
)

from gatewind.llm.arrays import lengths_to_offsets
from gatewind.llm.columns import temp_column_name
from gatewind.llm.tasks import ship_library
from gatewind.sources.files import materialize

# Max rows per source block and max block count. At the limit, 64 MiB of metadata covers a petabyte.
SOURCE_ROWS = 2**20
MAX_SOURCES = 2**22

# Approximate rows per target block, subject to the min and max block counts below.
_TARGET_BLOCK_ROWS = 100_000
_FEWEST_TARGETS, _MOST_TARGETS = 1024, 2**16


def shuffle_into_shards(
    rows: DataFrame, n_shards: int, seed: int = 0, *, stored: bool = False
) -> DataFrame:
    """Add `shard` and `slot` (position within the shard) columns, replacing any existing ones.

    Shard row counts differ by at most one, and slots are contiguous from 0. The input is
    materialized first, unless `stored` indicates that it is an unfiltered Parquet scan. The
    assignment depends only on the seed and each row's position in those files, so it is
    deterministic across task retries and split sizes.

    Column values are never inspected: nulls, long texts and duplicate rows get no special handling,
    and identical texts are not co-located. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    ship_library(rows.sparkSession)
    rows = rows if stored else materialize(rows)
    metadata = rows.metadataColumn("_metadata")
    block = struct(metadata["file_path"], floor(metadata["row_index"] / SOURCE_ROWS))
    index_in_block = metadata["row_index"] % SOURCE_ROWS
    block_hashes, sizes = _collect_source_blocks(rows, block, index_in_block)
    matrix = CommunicationMatrix(
        lengths_to_offsets(sizes), _compute_target_sizes(sizes.sum(), n_shards), seed
    )
    plan = rows.sparkSession.sparkContext.broadcast((block_hashes, matrix))

    temp_column = temp_column_name()
    shard, first_slot, input_index = (
        col(temp_column)[field] for field in ("shard", "first_slot", "number")
    )
    target_window = Window.partitionBy(shard, first_slot).orderBy(
        xxhash64(lit(seed), input_index)
    )
    return (
        rows.withColumn(
            temp_column, _assign_target_block(xxhash64(block), index_in_block, plan)
        )
        .withColumns(
            {"shard": shard, "slot": first_slot + row_number().over(target_window) - 1}
        )
        .drop(temp_column)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard` with each file sorted by `slot`."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@dataclass(frozen=True)
class CommunicationMatrix:
    """Row counts sent from each source to each target. `target_sizes` has one row per shard.

    The matrix is never materialized. Each bisection of the sources splits the target totals with
    one random draw, so any task can recompute a source's row by replaying the draws on its path.
    """

    source_offsets: np.ndarray
    target_sizes: np.ndarray
    seed: int

    def row(self, source: int) -> np.ndarray:
        low = 0
        high = len(self.source_offsets) - 1
        counts = self.target_sizes.ravel()
        while high - low > 1:
            middle = (low + high) // 2
            left_size = self.source_offsets[middle] - self.source_offsets[low]
            left_counts = draw_hypergeometric(
                self._chance(low, high), counts, left_size
            )
            if source < middle:
                high, counts = middle, left_counts
            else:
                low, counts = middle, counts - left_counts
        return counts

    def targets(self, source: int) -> np.ndarray:
        """Return the randomly assigned target block for each row of a source block."""
        sorted_targets = np.repeat(np.arange(self.target_sizes.size), self.row(source))
        return self._chance(source, source + 1).permutation(sorted_targets)

    def _chance(self, low: int, high: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, low, high])


def draw_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. This one selects each item with equal
    probability, then corrects any shortfall or excess the same way until the total is exact. Every
    step treats items symmetrically, so all subsets of that size are equally likely.
    """
    sampled = np.zeros_like(population)
    while shortfall := sample_size - sampled.sum():
        pool = population - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def _collect_source_blocks(
    rows: DataFrame, block: Column, index_in_block: Column
) -> tuple[pa.Array, np.ndarray]:
    """Return the identifying hash and row count of each source block, in file order."""
    size = count("*").alias("size")
    is_complete = (count("*") == F.max(index_in_block) + 1).alias("is_whole")
    blocks_df = (
        rows.groupBy(block.alias("block")).agg(size, is_complete).orderBy("block")
    )
    block_stats = (
        blocks_df.withColumn("block", xxhash64("block"))
        .limit(MAX_SOURCES + 1)
        .toArrow()
    )
    if len(block_stats) > MAX_SOURCES:
        raise ValueError(
            f"the rows lie in more than {MAX_SOURCES} blocks; use larger files"
        )
    if not block_stats["is_whole"].to_numpy().all():
        raise ValueError("stored rows must be all the rows of their files")
    return block_stats["block"].combine_chunks(), block_stats["size"].to_numpy()


def _compute_target_sizes(n_rows: int, n_shards: int) -> np.ndarray:
    n_targets = min(
        max(ceil(n_rows / _TARGET_BLOCK_ROWS), _FEWEST_TARGETS), _MOST_TARGETS
    )
    targets_per_shard = ceil(n_targets / n_shards)
    return np.array(
        [
            _split_evenly(size, targets_per_shard)
            for size in _split_evenly(n_rows, n_shards)
        ]
    )


def _split_evenly(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def _assign_target_block(
    block_hash: Column, index_in_block: Column, plan: Broadcast
) -> Column:
    """Return each row's target block (`shard`, `first_slot`) and global input index (`number`)."""

    @arrow_udf("shard int, first_slot long, number long")
    def assign_targets(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        block_hashes, matrix = plan.value
        sizes = matrix.target_sizes
        get_targets = lru_cache(maxsize=2)(matrix.targets)
        first_slots = (sizes.cumsum(axis=1) - sizes).ravel()
        for batch_hashes, row_indices in batches:
            sources = pc.index_in(batch_hashes, block_hashes).to_numpy()
            row_indices = row_indices.to_numpy()
            targets = np.empty(len(row_indices), np.int64)
            for source in np.unique(sources).tolist():
                source_mask = sources == source
                targets[source_mask] = get_targets(source)[row_indices[source_mask]]
            shards = (targets // sizes.shape[1]).astype(np.int32)
            fields = [
                shards,
                first_slots[targets],
                matrix.source_offsets[sources] + row_indices,
            ]
            yield pa.StructArray.from_arrays(fields, ["shard", "first_slot", "number"])

    return assign_targets(block_hash, index_in_block)

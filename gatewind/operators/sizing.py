"""Size estimation for choosing a join strategy and deciding whether to repartition."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Maximum in-memory size at which a join side is broadcast.
BROADCAST_BYTES = 64 * 2**20

_ROW_BYTES, _VALUE_BYTES = 48, 16

# Minimum and maximum tasks per input split when repartitioning a scan. Below the minimum, the
# shuffle costs more than it saves.
_SMALLEST_SPREAD, _LARGEST_SPREAD = 4, 8


@dataclass(frozen=True)
class SizeEstimate:
    """Upper bounds on a DataFrame's row count and the total bytes of its variable-length values."""

    rows: int
    text_bytes: int = 0

    def allows_broadcast(self, schema: StructType) -> bool:
        bytes_per_row = _ROW_BYTES + _VALUE_BYTES * len(list(_iter_leaf_fields(schema)))
        return self.rows * bytes_per_row + self.text_bytes <= BROADCAST_BYTES


def is_large_row_count(rows: int) -> bool:
    """Return whether the row count is large enough to justify an extra scan to reduce a shuffle."""
    return rows * (_ROW_BYTES + _VALUE_BYTES) > BROADCAST_BYTES


def size_aggregates(schema: StructType, copies: Column | int = 1) -> list[Column]:
    """Return the row count and byte aggregates for a `SizeEstimate`, weighting rows by `copies`."""
    length_exprs = ["0L"]
    for path, data_type in _iter_leaf_fields(schema):
        if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
            length_exprs.append(f"coalesce(octet_length(CAST({path} AS string)), 0)")
    per_row_sizes = (lit(1), expr(" + ".join(length_exprs)))
    return [coalesce(F.sum(size * copies), lit(0)) for size in per_row_sizes]


def measure_size(rows: DataFrame, copies: Column | int = 1) -> SizeEstimate:
    """Run a job to measure a DataFrame. Materialize it first if it is expensive to compute."""
    return SizeEstimate(*rows.agg(*size_aggregates(rows.schema, copies)).first())


def apply_join_hint(rows: DataFrame, size: SizeEstimate) -> DataFrame:
    """Apply a join strategy hint, given an upper bound on the DataFrame's size.

    A small side is broadcast. Anything larger uses a sort-merge join, which can spill to disk and
    lets AQE split skewed partitions.
    """
    return rows.hint("broadcast" if size.allows_broadcast(rows.schema) else "merge")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure a DataFrame and apply a broadcast or sort-merge join hint accordingly."""
    return apply_join_hint(rows, measure_size(rows))


def repartition_if_underutilized(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan round-robin before expensive work if its splits leave most cores idle.

    A single load is often one file. A large input has enough splits and is returned unchanged.
    """
    num_splits = scan_df.rdd.getNumPartitions()
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    if not num_splits or num_cores < num_splits * _SMALLEST_SPREAD:
        return scan_df
    repartitioned_df = scan_df.repartition(min(num_cores, num_splits * _LARGEST_SPREAD))
    # This always-true filter stops the optimizer from pushing later filters below the shuffle.
    return repartitioned_df.filter("spark_partition_id() >= 0")


def _iter_leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    for field in schema:
        path = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, f"{path}.")
        else:
            yield path, field.dataType

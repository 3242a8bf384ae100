"""Checks for unique key, not-null and length constraints, which Parquet doesn't enforce."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    isnull,
    when,
    xxhash64,
)

from gatewind.functions.flags import any_of
from gatewind.spec import TableSpec

_MAX_ERROR_EXAMPLES = 5


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint of the target table. Nothing is published."""


def check_not_null(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return one row per null in a required column, identified by `column_name`."""
    null_cols = array_compact(
        array(*(when(isnull(name), name) for name in required_cols))
    )
    return df.filter(any_of(map(isnull, required_cols))).withColumn(
        "column_name", explode(null_cols)
    )


def check_unique_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, with their row counts in `copies`."""
    return df.groupBy(*key).agg(count("*").alias("copies")).filter(col("copies") > 1)


def raise_on_violations(violations_df: DataFrame, message: str) -> None:
    """Raise `ConstraintViolation` with a few example rows if `violations_df` is not empty."""
    examples = violations_df.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise ConstraintViolation(f"{message}: {[row.asDict() for row in examples]}")


def too_long(name: str, limit: int) -> Column:
    """Check whether a string exceeds `limit` code points, without decoding short values."""
    return expr(f"octet_length(`{name}`) > {limit} AND length(`{name}`) > {limit}")


def build_violation_conditions(spec: TableSpec) -> dict[str, Column]:
    """Map each not-null and length constraint of a table to the condition that violates it."""
    conditions = {name: isnull(name) for name in spec.required}
    for field in spec.fields:
        if field.max_length:
            conditions[f"length of {field.name}"] = too_long(
                field.name, field.max_length
            )
    return conditions


@cache
def is_unfit(spec: TableSpec) -> Column:
    return any_of(build_violation_conditions(spec).values())


def enforce_unique_key(df: DataFrame, spec: TableSpec) -> int:
    """Raise if the materialized `df` has duplicate keys; otherwise return its row count.

    Only key hashes are shuffled. The full keys are compared only if a hash occurs more than once.
    """
    hash_counts_df = df.groupBy(xxhash64(*spec.key)).count()
    row_count, max_per_hash = hash_counts_df.agg(F.sum("count"), F.max("count")).first()
    if row_count and max_per_hash > 1:
        raise_on_violations(
            check_unique_key(df, spec.key), f"{spec.name} can't repeat a key"
        )
    return row_count or 0

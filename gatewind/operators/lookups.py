"""Dimension tables and lookup joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, lpad, pmod, xxhash64

from gatewind.functions.flags import key_to_flags
from gatewind.operators.columns import create_literal_df
from gatewind.operators.constraints import check_unique_key, raise_on_violations
from gatewind.operators.sizing import SizeEstimate, apply_join_hint, size_aggregates
from gatewind.spec import TableSpec

_NUM_KEY_BUCKETS = 256


@dataclass(frozen=True)
class Dimension:
    """A dimension table in which each column listed in `unique` is a unique key.

    Its size is measured and its uniqueness validated before the first join. Pass `known_size` to
    skip this, but only if both the size and uniqueness are guaranteed by construction.
    """

    rows: DataFrame
    unique: tuple[str, ...]
    known_size: SizeEstimate | None = None

    @cached_property
    def size(self) -> SizeEstimate:
        return self.known_size or self.check()

    def check(self) -> SizeEstimate:
        """Return the measured size, raising if any `unique` column contains duplicates."""
        duplicate_exprs = [
            expr(f"count(`{name}`) - count(DISTINCT `{name}`)") for name in self.unique
        ]
        stats_df = self.rows.agg(*size_aggregates(self.rows.schema), *duplicate_exprs)
        row_count, text_bytes, *duplicate_counts = stats_df.first()
        for name, duplicate_count in zip(self.unique, duplicate_counts):
            if duplicate_count:
                violations = check_unique_key(self.rows.dropna(subset=name), [name])
                raise_on_violations(violations, f"a dimension can't repeat its {name}")
        return SizeEstimate(row_count, text_bytes)

    def keyed_by(self, key: str, alias: str, columns: Mapping[str, str]) -> DataFrame:
        """Select the unique `key` as `alias` and `columns` under their new names, with a join hint."""
        if key not in self.unique:
            raise ValueError(f"{key} isn't known to be unique in this dimension")
        select_exprs = [
            f"`{old}` AS `{new}`" for new, old in {alias: key, **columns}.items()
        ]
        return apply_join_hint(self.rows.selectExpr(*select_exprs), self.size)


def create_seed_dimension(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Sequence]
) -> Dimension:
    """Create a dimension from literal rows in the spec's column order, keyed by the first column."""
    rows = list(rows)
    if len({row[0] for row in rows}) < len(rows):
        raise ValueError(f"{spec.name} can't repeat its {spec.columns[0]}")
    size = SizeEstimate(len(rows), len(repr(rows).encode()))
    return Dimension(create_literal_df(spark, spec, rows), (spec.columns[0],), size)


def create_flag_dimension(
    spark: SparkSession, key: str, flags: Sequence[str]
) -> Dimension:
    """Create a junk dimension with one row per combination of flags, keyed by its bit string."""
    row_count = 2 ** len(flags)
    bit_string = lpad(F.bin("id"), len(flags), "0")
    keys_df = spark.range(row_count, numPartitions=1).select(bit_string.alias(key))
    flags_df = keys_df.withColumns(key_to_flags(col(key), flags))
    return Dimension(flags_df, (key,), SizeEstimate(row_count, row_count * len(flags)))


def left_join_using(df: DataFrame, dimension: Dimension, key: str) -> DataFrame:
    """Left join the dimension's attributes on `key`. Rows with unmatched or null keys are kept."""
    attribute_cols = {name: name for name in dimension.rows.columns if name != key}
    joined_df = df.join(dimension.keyed_by(key, key, attribute_cols), key, "left")
    return joined_df.select(*df.columns, *attribute_cols)


def role_playing_join(
    df: DataFrame,
    dimension: Dimension,
    key: str,
    value_col: str,
    roles: Mapping[str, str],
) -> DataFrame:
    """Look up `value_col` once per role. `roles` maps each output column to its foreign key column."""
    for output_col, fk_col in roles.items():
        lookup_df = dimension.keyed_by(key, "_key", {output_col: value_col})
        df = df.join(lookup_df, col(fk_col) == col("_key"), "left").drop("_key")
    return df


def lookup_surrogate_key(
    df: DataFrame,
    dimension: Dimension,
    natural_key: str,
    key: str,
    roles: Mapping[str, str],
) -> DataFrame:
    """Map natural keys to the dimension's surrogate `key`, or to null if there is no match.

    `roles` maps each output column to the column that holds its natural key.
    """
    return role_playing_join(df, dimension, natural_key, key, roles)


def lookup_constant_key(
    dimension_df: DataFrame, natural_key: str, value: str, key: str
) -> Column:
    """Return the `key` of the row whose `natural_key` equals `value`, as a scalar subquery.

    The result is null if no row matches, and the query fails if several do. The subquery is
    evaluated once, and a filter on it is pushed down to the Parquet scan.
    """
    return dimension_df.filter(col(natural_key) == value).select(key).scalar()


def attach_constant_key(
    df: DataFrame,
    dimension_df: DataFrame,
    natural_key: str,
    value: str,
    key: str,
    output_col: str,
) -> DataFrame:
    """Add the result of `lookup_constant_key` to every row as `output_col`."""
    return df.withColumn(
        output_col, lookup_constant_key(dimension_df, natural_key, value, key)
    )


def assign_surrogate_keys(
    new_df: DataFrame, existing_df: DataFrame, natural_key: str, key: str
) -> DataFrame:
    """Assign each distinct new natural key a unique surrogate key above the existing maximum.

    Natural keys are hashed into buckets that are numbered in parallel, each with its own
    interleaved key range, so the surrogate keys may have gaps. The assignment is deterministic, so
    a task retry can't change it.
    """
    bucket = pmod(xxhash64(natural_key), _NUM_KEY_BUCKETS)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(natural_key))
        .cast("bigint")
    )
    max_key = existing_df.agg(coalesce(F.max(key), lit(0))).scalar()
    numbered_df = new_df.withColumn(
        key, (row_number - 1) * _NUM_KEY_BUCKETS + bucket + 1
    )
    return numbered_df.withColumn(key, max_key + col(key))

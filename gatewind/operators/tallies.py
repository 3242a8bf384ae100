"""Unions and row counts across multiple DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows_by_key(keys: Sequence[str], dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per key in a single aggregation, returning one count column per DataFrame."""
    tagged_dfs = [df.select(*keys, lit(name).alias("_of")) for name, df in dfs.items()]
    count_exprs = [count_if(col("_of") == name).alias(name) for name in dfs]
    return union_all(tagged_dfs).groupBy(*keys).agg(*count_exprs)

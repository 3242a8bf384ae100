"""Helpers for conforming DataFrames to a table schema: defaults, renames and numeric casts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from gatewind.functions.clock import timestamp_ntz_lit
from gatewind.spec import LOADED_TS, TableSpec

_INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")


def create_empty_df(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Create an empty DataFrame with the table's schema. The optimizer prunes its joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {field.type}) AS `{field.name}`" for field in spec.fields
    ]
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def create_literal_df(
    spark: SparkSession, spec: TableSpec, rows: Sequence[Sequence]
) -> DataFrame:
    """Inline a few rows in the query plan, so their size is known and no Python worker is needed."""
    if not rows:
        return create_empty_df(spark, spec)
    literals = array(*(struct(*map(lit, row)) for row in rows))
    typed_literals = literals.cast(f"array<struct<{spec.ddl}>>")
    return spark.range(1, numPartitions=1).select(inline(typed_literals))


def apply_defaults(
    df: DataFrame, spec: TableSpec, load_ts: datetime | None = None
) -> DataFrame:
    """Add table columns missing from `df` with their default values. Existing nulls are preserved.

    `loaded_ts` defaults to `load_ts`. Columns without a default are set to null.
    """
    existing_cols = set(df.columns)
    missing_cols = {
        field.name: lit(field.default).cast(field.type)
        for field in spec.fields
        if field.name not in existing_cols
    }
    if load_ts and LOADED_TS in missing_cols:
        missing_cols[LOADED_TS] = timestamp_ntz_lit(load_ts)
    return df.withColumns(missing_cols) if missing_cols else df


def project_rename(
    df: DataFrame,
    mapping: Mapping[str, str | Column],
    constants: Mapping[str, str | int] | None = None,
) -> DataFrame:
    """Select and alias the columns in `mapping` (new name to source), then append `constants`."""
    exprs = {
        name: col(src) if isinstance(src, str) else src for name, src in mapping.items()
    }
    exprs |= {name: lit(value) for name, value in (constants or {}).items()}
    return df.select(*(expr.alias(name) for name, expr in exprs.items()))


def conform_to_schema(
    df: DataFrame, spec: TableSpec, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the table's columns in order and cast them to their declared types.

    A Spark cast to an integer type truncates, so numbers are first rounded as a SQL database would
    on insert: decimals half away from zero, and doubles half to even. Any `spec.notes` columns
    present in `df` are passed through unchanged, as are `extra_cols`.
    """
    dtypes = dict(df.dtypes)

    def build_cast_expr(name: str, target_type: str) -> str:
        expr = f"`{name}`"
        if target_type in _INTEGRAL_TYPES and dtypes[name].startswith("decimal"):
            expr = f"round({expr})"
        elif target_type in _INTEGRAL_TYPES and dtypes[name] in ("float", "double"):
            expr = f"rint({expr})"
        return (
            expr
            if dtypes[name] == target_type
            else f"CAST({expr} AS {target_type}) AS `{name}`"
        )

    note_cols = [note.name for note in spec.notes if note.name in dtypes]
    cast_exprs = (build_cast_expr(field.name, field.type) for field in spec.fields)
    return df.selectExpr(*cast_exprs, *note_cols, *extra_cols)


def fill_null_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with empty strings in the given string columns."""
    return df.withColumns({name: coalesce(name, lit("")) for name in columns})


def null_unless(df: DataFrame, condition: Column, columns: Iterable[str]) -> DataFrame:
    """Set the given columns to null in rows where `condition` is not true."""
    return df.withColumns({name: when(condition, col(name)) for name in columns})


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop `loaded_ts` and deduplicate rows across loads. Apply this after casting."""
    return df.drop(LOADED_TS).distinct()


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters don't re-evaluate it.

    Predicate pushdown would inline a regular column's expression into each filter. The optimizer
    can't do that with the output of a generator such as `explode`.
    """
    return df.withColumn(name, explode(array(expr)))

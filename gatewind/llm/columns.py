"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

ID, TEXT = "doc_id", "text"

# Sorted, disjoint, half-open byte ranges within a text.
SPANS_TYPE = "array<struct<start: int, stop: int>>"


def utf8_bytes(column_name: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column_name).cast("binary"), lit(b""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null document join key that distinguishes different texts with the same id."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))


def let(body: str, /, **bindings: str) -> str:
    """Build SQL that evaluates each binding once, in order, then `body` with those names in scope.

    The optimizer may inline an ordinary alias into a lambda, where it would be recomputed for
    every element. Binding the value as a lambda argument prevents that.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with any input column."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_name = temp_column_name()
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the byte ranges in `spans`, a `SPANS_TYPE` column, from `data`."""
    starts = concat(array(lit(0)), spans["stop"])

    def extract_gaps(value: Column) -> Column:
        stops = concat(spans["start"], array(length(value)))
        return zip_with(
            starts, stops, lambda start, stop: value.substr(start + 1, stop - start)
        )

    segments = transform(array(data), extract_gaps)[0].cast("array<string>")
    return when(size(spans) > 0, array_join(segments, "").cast("binary")).otherwise(
        data
    )

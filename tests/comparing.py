"""Helpers for inspecting DataFrames and comparing them with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def row_multiset(df: DataFrame) -> Counter:
    """Collect rows as a multiset of reprs, for order-independent comparison of any column type."""
    return Counter(map(repr, df.collect()))


def get_explain_plan(df: DataFrame) -> str:
    """Return the formatted `explain` output as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_operator_row_counts(
    df: DataFrame, operator_name: str, metric: str = "numOutputRows"
) -> list[int]:
    """Execute the plan and return the row count metric of each operator with the given name."""
    execution, counts = df._jdf.queryExecution(), []
    execution.toRdd().count()
    stack = [execution.executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack.extend(map(node.children().apply, range(node.children().size())))
        if node.nodeName() == operator_name:
            counts.append(node.metrics().apply(metric).value())
    return counts


def shuffle_records_written(df: DataFrame) -> list[int]:
    return get_operator_row_counts(df, "Exchange", "shuffleRecordsWritten")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert equal column names, types and rows. Doubles get a tolerance for summation order."""
    actual = _sort_rows(df.toArrow())
    expected = _sort_rows(run_sql(data_dir, sql))
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name in actual.column_names:
        if not actual[name].equals(expected[name].cast(actual[name].type)):
            for row_index, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_match(*pair), (
                    name,
                    *pair,
                    expected.slice(row_index, 1).to_pylist(),
                )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected

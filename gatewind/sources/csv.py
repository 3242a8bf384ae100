"""Strict parsing of incoming CSV files against a declared schema.

Spark's CSV reader skips blank lines, accepts stray quotes, drops some characters and can't report
the line number of a bad record. A raw layer must account for every line, so files are read as text
and each line is validated and split with built-in expressions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    struct,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from gatewind.functions.flags import any_of
from gatewind.functions.forms import ValueFormat
from gatewind.operators.columns import evaluate_once
from gatewind.operators.constraints import too_long
from gatewind.operators.sizing import broadcast_if_small
from gatewind.sources.files import ScratchDir
from gatewind.spec import Field

HEADER_LINE = 1

# Line offset of a file chunk: how many lines of the original file precede its first data line.
LINES_BEFORE = "lines_before"


@dataclass(frozen=True)
class CsvLayout:
    """Positional schema of a CSV line. Fields in `numbers` are cast; the rest remain strings."""

    fields: tuple[Field, ...]
    separator: str = ","
    numbers: Mapping[str, ValueFormat] = field(default_factory=dict)

    @property
    def header(self) -> str:
        return self.separator.join(f.name for f in self.fields)

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse `line_text` into one column per field, plus `problem` and `column_name`.

        An unquoted empty field is null and a quoted one is ''. Text is never trimmed. `problem` is
        null for a valid line, otherwise the first of 'shape', 'missing', 'too_long' and
        'not_number' that applies. `column_name` is the leftmost field with that error.
        """
        split_df = evaluate_once(lines_df, "_cells", self._cells)
        is_malformed = (~array_size("_cells").eqNullSafe(len(self.fields))).alias(
            "_misshapen"
        )
        unquoted_df = split_df.select(*lines_df.columns, is_malformed, *self._texts)
        validated_df = evaluate_once(unquoted_df, "_fault", self._first_fault)
        numeric_cols = {
            name: fmt.convert(col(name)) for name, fmt in self.numbers.items()
        }
        error_cols = {name: col("_fault")[name] for name in ("problem", "column_name")}
        return validated_df.withColumns(numeric_cols | error_cols).drop(
            "_misshapen", "_fault"
        )

    @cached_property
    def _cells(self) -> Column:
        """Array of raw field values, quotes included; null if the line can't be tokenized."""
        line = col("line_text")
        separator = re.escape(self.separator)
        # Possessive quantifiers prevent a regex stack overflow on very long lines.
        cell_regex = rf'(?:(?:"[^"\r\n]*+")++|[^"\r\n{separator}]*+)'
        line_regex = (
            rf"\A{cell_regex}(?:{separator}{cell_regex}){{{len(self.fields) - 1}}}\z"
        )
        terminated_line = concat(line, lit(self.separator))
        raw_cells = regexp_extract_all(
            terminated_line, lit(f"({cell_regex}){separator}")
        )
        is_plain = ~any_of(line.contains(char) for char in '"\r\n')
        return when(is_plain, split(line, separator)).when(
            line.rlike(line_regex), raw_cells
        )

    @cached_property
    def _texts(self) -> list[Column]:
        names = [f.name for f in self.fields]
        return [_unquote(get("_cells", i)).alias(name) for i, name in enumerate(names)]

    @cached_property
    def _first_fault(self) -> Column:
        error = when(col("_misshapen"), _error_struct("shape", None))
        for name in (f.name for f in self.fields if f.required):
            error = error.when(isnull(name), _error_struct("missing", name))
        for f in (f for f in self.fields if f.max_length):
            error = error.when(
                too_long(f.name, f.max_length), _error_struct("too_long", f.name)
            )
        for name, fmt in self.numbers.items():
            error = error.when(
                ~fmt.accepts(col(name)), _error_struct("not_number", name)
            )
        return error


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines of all files under `path`, with their source file and input split."""
    lines_df = reader.schema("value string").text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    value = col("value")
    without_cr = when(value.endswith("\r"), left(value, length(value) - 1))
    return lines_df.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_modification_time").alias("file_time"),
        col("_metadata.file_block_start").alias("split_start"),
        without_cr.otherwise(value).alias("line_text"),
    )


def parse_files(
    lines_df: DataFrame,
    layout: CsvLayout,
    scratch_dir: ScratchDir,
    file_columns: Mapping[str, Column],
) -> DataFrame:
    """Parse the output of `read_lines`, add each line's `line_no`, and drop the headers.

    No file is sorted or collected into a single task. A task reads its splits in order, so a line's
    number is its position in its split plus the line count of the file's earlier splits. Positions
    are only stable within one scan, so the parsed lines are materialized in `scratch_dir`; only
    rejected lines keep their `line_text`. `file_columns` are computed from `file_path` and
    `file_time`, once per split. If they include `LINES_BEFORE`, numbering resumes from that offset.
    """
    parsed_df = layout.parse(
        lines_df.withColumn("place", monotonically_increasing_id())
    )
    rejected_text = when(isnotnull("problem"), col("line_text"))
    materialized_df = scratch_dir.materialize(
        parsed_df.withColumn("line_text", rejected_text)
    )
    split_key = ["file_path", "split_start"]
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    offsets_df = scratch_dir.materialize(
        materialized_df.groupBy(*split_key, "file_time")
        .agg(count("*").alias("lines"), F.max("place").alias("last_place"))
        .withColumn("shift", F.sum("lines").over(cumulative_window) - col("last_place"))
        .select(
            *split_key,
            "shift",
            *(expr.alias(name) for name, expr in file_columns.items()),
        )
    )
    numbered_df = materialized_df.join(
        broadcast_if_small(offsets_df), split_key
    ).withColumn("line_no", col("place") + col("shift"))
    data_df = drop_headers(numbered_df)
    if LINES_BEFORE in file_columns:
        data_df = data_df.withColumn(
            "line_no", col("line_no") - HEADER_LINE + col(LINES_BEFORE)
        )
    return data_df.drop(*split_key, "file_time", "place", "shift", LINES_BEFORE)


def drop_headers(numbered_df: DataFrame) -> DataFrame:
    """Drop each file's first line. A header repeated later in the file is treated as data."""
    return numbered_df.filter(col("line_no") != HEADER_LINE)


def _unquote(cell: Column) -> Column:
    unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unescaped).when(cell != "", cell)


def _error_struct(error_code: str, field_name: str | None) -> Column:
    column_name = lit(field_name).cast("string").alias("column_name")
    return struct(lit(error_code).alias("problem"), column_name)

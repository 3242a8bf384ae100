"""Cast raw string columns to their target types and report values that fail validation."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline_outer,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from gatewind.functions.flags import any_of
from gatewind.functions.forms import ValueFormat
from gatewind.operators.constraints import too_long
from gatewind.spec import Field, TableSpec

FAULTS = Field(
    "faults", "array<struct<column_name:string,problem:string,raw_value:string>>"
)


@dataclass(frozen=True)
class CastSpec:
    """Rules for casting `source` rows to `target`: columns in `forms` are parsed, others copied.

    The expressions are large, so each is cached and reused across loads.
    """

    source: TableSpec
    target: TableSpec
    forms: Mapping[str, ValueFormat]

    @cached_property
    def fits(self) -> Column:
        """Whether a raw row passes validation. Never null."""
        failures = [
            condition
            for checks in self._tests.values()
            for problem, condition in checks.items()
            if problem
            != "overflow"  # Overflow is a special case of the "malformed" check.
        ]
        return ~any_of(failures).eqNullSafe(True)

    @cached_property
    def typed(self) -> dict[str, Column]:
        """Expressions that compute the target columns from a valid raw row."""
        columns = {name: col(name) for name in self.target.columns}
        for name, value_format in self.forms.items():
            value = value_format.convert(col(name))
            if name in self.target.key:
                # The fallback value is never used. It marks the key as non-nullable; otherwise the
                # optimizer adds a null check that re-parses the string for every downstream join.
                value = coalesce(value, value_format.convert(lit(value_format.example)))
            columns[name] = value.alias(name)
        return columns

    @cached_property
    def faults(self) -> Column:
        """A raw row's validation errors (`FAULTS`): 'missing', 'too_long', 'malformed' or 'overflow'."""
        results = array(
            *(self._verdict(name) for name, checks in self._tests.items() if checks)
        )
        return F.filter(results, lambda result: result["problem"].isNotNull())

    @cached_property
    def _tests(self) -> dict[str, dict[str, Column]]:
        return {field.name: self._problems_of(field) for field in self.target.fields}

    def _problems_of(self, field: Field) -> dict[str, Column]:
        """Return failure conditions in priority order, skipping constraints the source enforces."""
        value = col(field.name)
        source_field = self.source.field(field.name)
        checks = {}
        if (
            field.name in self.target.required
            and field.name not in self.source.required
        ):
            checks["missing"] = value.isNull()
        if field.max_length and field.max_length < (
            source_field.max_length or math.inf
        ):
            checks["too_long"] = too_long(field.name, field.max_length)
        if value_format := self.forms.get(field.name):
            if value_format.overflows:
                checks["overflow"] = value_format.overflows(value)
            checks["malformed"] = ~value_format.accepts(value)
        return checks

    def _verdict(self, name: str) -> Column:
        is_string = self.source.field(name).type == "string"
        problems = [
            when(condition, problem) for problem, condition in self._tests[name].items()
        ]
        return struct(
            lit(name).alias("column_name"),
            coalesce(*problems).alias("problem"),
            (col(name) if is_string else lit(None).cast("string")).alias("raw_value"),
        )


def cast_columns(
    raw_df: DataFrame, cast_spec: CastSpec, *, strict: bool = False
) -> DataFrame:
    """Cast valid rows to the target schema. Invalid rows are dropped, or fail the job if `strict`."""
    is_valid = cast_spec.fits
    if strict:
        message = concat(lit("values don't fit: "), to_json(cast_spec.faults))
        is_valid = when(is_valid, True).otherwise(raise_error(message))
    return raw_df.filter(is_valid).select(*cast_spec.typed.values())


def find_malformed_rows(raw_df: DataFrame, cast_spec: CastSpec) -> DataFrame:
    """Return the raw rows that `cast_columns` drops, with their validation errors in `faults`."""
    return raw_df.filter(~cast_spec.fits).withColumn(FAULTS.name, cast_spec.faults)


def check_type_fit(
    raw_df: DataFrame, cast_spec: CastSpec, context_cols: Sequence[str]
) -> DataFrame:
    """Return one row per invalid value: `context_cols`, `column_name`, `problem` and `raw_value`."""
    return find_malformed_rows(raw_df, cast_spec).select(
        *context_cols, inline_outer(FAULTS.name)
    )

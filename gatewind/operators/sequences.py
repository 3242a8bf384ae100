"""Skew-resistant window operations over each key's ordered rows.

A window partitioned by key alone sends all rows of a hot key to a single task. Here each key's rows
are split into consecutive blocks that are processed independently. A second window then links the
blocks using only one or two rows from each, so results are identical to those of a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from gatewind.functions.clock import DAY, MICROSECOND, interval_lit, period_number
from gatewind.sources.files import materialize

BLOCK_ROWS = 50_000

# AQE sizes tasks by compressed bytes, which is a poor estimate of the memory a sort needs.
_BLOCKS_PER_TASK = 5

_BLOCK = "_block"

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
Measure = tuple[Callable[[Column | str], Column], Column]


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key. `keys` and `order` must be non-null, and rows must not tie."""

    blocked: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool = True
    tasks: int | None = None

    @classmethod
    def by_day(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Sequences:
        """Split into daily blocks on the first `order_by` column, a timestamp. Runs no extra job.

        Suitable for time series with one row per key and timestamp, where a day's size is bounded.
        """
        block_id = period_number(col(order_by[0]), DAY)
        return cls(df.withColumn(_BLOCK, block_id), tuple(keys), tuple(order_by))

    @classmethod
    def by_size(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        limit: int = BLOCK_ROWS,
    ) -> Sequences:
        """Split into blocks of at most `limit` rows, regardless of key or timestamp skew.

        Rows are counted per key first, so pass a materialized DataFrame. If no key exceeds the
        limit, nothing is split. Otherwise the rows are sorted and materialized, which keeps the
        blocks stable across task retries. The number of tasks scales with the row count, so task
        size stays bounded.
        """
        total_rows, max_key_rows = (
            df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
        )
        num_blocks = (total_rows or 0) // limit + 1
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(min(num_blocks, num_cores), num_blocks // _BLOCKS_PER_TASK)
        if (max_key_rows or 0) <= limit:
            unsplit_df = df.repartition(num_tasks, *keys) if num_tasks > 1 else df
            return cls(
                unsplit_df.withColumn(_BLOCK, lit(0)),
                tuple(keys),
                tuple(order_by),
                is_cut=False,
            )
        block_id = call_function("div", monotonically_increasing_id(), lit(limit))
        sorted_df = df.orderBy(*keys, *order_by).withColumn(_BLOCK, block_id)
        return cls(
            materialize(sorted_df), tuple(keys), tuple(order_by), tasks=num_tasks
        )

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop(_BLOCK)

    def with_next(self, name: str, value: Column) -> Sequences:
        """Add `value` from the key's next row (lead), or null for the last row."""
        return self._with_neighbour(name, value, lead, "_closes")

    def with_previous(self, name: str, value: Column) -> Sequences:
        """Add `value` from the key's previous row (lag), or null for the first row."""
        return self._with_neighbour(name, value, lag, "_opens")

    def fill_forward(self, name: str, value: Column) -> Sequences:
        """Add the key's latest non-null `value` at or before each row."""
        return self._filled(name, value, asc, max_by)

    def fill_backward(self, name: str, value: Column) -> Sequences:
        """Add the key's earliest non-null `value` at or after each row."""
        return self._filled(name, value, desc, min_by)

    def summarise_runs(
        self,
        carried: Sequence[str],
        continues: Callable[[Column, Column], Column],
        measures: Mapping[str, Measure],
        having: Column | None = None,
    ) -> DataFrame:
        """Aggregate each maximal run of consecutive rows into one row (gaps and islands).

        A row extends the current run if `continues(previous_row, row)` is true. The result has the
        keys, the measures, and the run's `first` and `last` rows as structs of the order and
        `carried` columns. `until` is the first order column of the row after the run, or null if
        there is none. `having` filters the runs.
        """
        row_struct = struct(*self.order, *carried)
        input_df = self.blocked.select(
            *self.keys,
            _BLOCK,
            row_struct.alias("first"),
            *(value.alias(name) for name, (_, value) in measures.items()),
        )
        input_df = self._by_block(input_df) if self.is_cut else input_df
        agg_exprs = [
            agg_func(name).alias(name) for name, (agg_func, _) in measures.items()
        ]

        def merge_runs(
            df: DataFrame, group_col: str, window: WindowSpec, can_merge: Column
        ) -> DataFrame:
            previous_row = lag("last").over(window)
            new_run_flag = when(
                can_merge & continues(previous_row, col("first")), 0
            ).otherwise(1)
            next_start = lead(col("first")[self.order[0]]).over(window)
            boundary_cols = {
                "_breaks": new_run_flag,
                "_edge": previous_row.isNull() | next_start.isNull(),
                "until": coalesce("until", next_start),
            }
            return (
                df.withColumns(boundary_cols)
                .withColumn(
                    "_run",
                    F.sum("_breaks").over(_cumulative_frame(window, Window.currentRow)),
                )
                .groupBy(*self.keys, group_col, "_run")
                .agg(
                    F.min("first").alias("first"),
                    F.max("last").alias("last"),
                    when(count("until") == count("*"), F.max("until")).alias("until"),
                    F.max("_edge").alias("_edge"),
                    *agg_exprs,
                )
            )

        block_window = Window.partitionBy(*self.keys, _BLOCK).orderBy("first")
        partial_runs_df = input_df.withColumns(
            {"last": col("first"), "until": lit(None)}
        )
        runs_df = merge_runs(partial_runs_df, _BLOCK, block_window, lit(True))
        run_filter = lit(True) if having is None else having
        if self.is_cut:
            # A run that touches no block boundary is complete, so it gets its own window partition.
            complete_run_id = when(~col("_edge"), struct(_BLOCK, "_run"))
            partial_runs_df = runs_df.filter(run_filter | col("_edge")).withColumn(
                "_finished", complete_run_id
            )
            key_window = Window.partitionBy(*self.keys, "_finished").orderBy("first")
            runs_df = merge_runs(
                partial_runs_df,
                "_finished",
                key_window,
                lag(_BLOCK).over(key_window) != col(_BLOCK),
            )
        return runs_df.filter(run_filter).select(
            *self.keys, "first", "last", "until", *measures
        )

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartition(*([self.tasks] if self.tasks else []), *self.keys, _BLOCK)

    def _with_neighbour(
        self, name: str, value: Column, offset_func: Callable, boundary_col: str
    ) -> Sequences:
        block_window = Window.partitionBy(*self.keys, _BLOCK).orderBy(*self.order)
        if not self.is_cut:
            return replace(
                self,
                blocked=self.blocked.withColumn(
                    name, offset_func(value).over(block_window)
                ),
            )
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        input_df = self.blocked.withColumn("_value", value)
        flagged_df = (self._by_block(input_df) if self.tasks else input_df).withColumns(
            {
                name: offset_func("_value").over(block_window),
                "_opens": lag(_BLOCK).over(block_window).isNull(),
                "_closes": lead(_BLOCK).over(block_window).isNull(),
            }
        )
        boundary_df = flagged_df.filter(col("_opens") | col("_closes"))
        cross_block_df = boundary_df.withColumn(
            name, offset_func("_value").over(key_window)
        ).filter(col(boundary_col))
        result_df = flagged_df.filter(~col(boundary_col)).unionByName(cross_block_df)
        return replace(self, blocked=result_df.drop("_value", "_opens", "_closes"))

    def _filled(
        self, name: str, value: Column, sort_order: Callable, agg_func: Callable
    ) -> Sequences:
        block_keys = [*self.keys, _BLOCK]
        block_window = Window.partitionBy(*block_keys).orderBy(
            *map(sort_order, self.order)
        )
        running_window = _cumulative_frame(block_window, Window.currentRow)
        if not self.is_cut:
            filled_value = last(value, True).over(running_window)
            return replace(self, blocked=self.blocked.withColumn(name, filled_value))
        key_window = Window.partitionBy(*self.keys).orderBy(sort_order(_BLOCK))
        input_df = self._by_block(self.blocked.withColumn("_value", value))
        sort_key = when(col("_value").isNotNull(), struct(*self.order))
        carryover_df = (
            input_df.groupBy(*block_keys)
            .agg(agg_func("_value", sort_key).alias("_value"))
            .select(
                *block_keys,
                last("_value", True)
                .over(_cumulative_frame(key_window, -1))
                .alias("_inherited"),
            )
        )
        in_block_value = last("_value", True).over(running_window)
        joined_df = input_df.withColumn("_value", in_block_value).join(
            carryover_df, block_keys, "left"
        )
        result_df = joined_df.withColumn(name, coalesce("_value", "_inherited"))
        return replace(self, blocked=result_df.drop("_value", "_inherited"))


def add_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    lookback: timedelta,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add rolling aggregates per key over the time range `(ts - lookback, ts]`.

    Pre-aggregate to one row per key and timestamp to keep the window frames small.
    """

    def build_trailing_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(1 - lookback // MICROSECOND, Window.currentRow)
        return {name: aggregate.over(frame) for name, aggregate in aggregates.items()}

    return _apply_window_by_day(
        df, keys, ts, lookback, timedelta(0), build_trailing_columns
    )


def add_centered_window_sum(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    half_width: timedelta,
    value_col: str,
    name: str,
) -> DataFrame:
    """Add the sum of `value_col` per key over the time range `[ts - half_width, ts + half_width]`.

    The sum is the difference of two running totals, so dense time ranges cost no more per row.
    """
    half_width_micros = half_width // MICROSECOND

    def build_sum_column(window: WindowSpec) -> dict[str, Column]:
        sum_through_end, sum_before_start = (
            F.sum(value_col).over(
                window.rangeBetween(Window.unboundedPreceding, upper_bound)
            )
            for upper_bound in (half_width_micros, -half_width_micros - 1)
        )
        return {name: sum_through_end - coalesce(sum_before_start, lit(0))}

    return _apply_window_by_day(df, keys, ts, half_width, half_width, build_sum_column)


def _apply_window_by_day(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    lookback: timedelta,
    lookahead: timedelta,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Apply a window per key and day, replicating the rows that its frames need from other days."""
    event_time = col(ts)
    first_day = period_number(event_time - interval_lit(lookahead), DAY)
    last_day = period_number(event_time + interval_lit(lookback), DAY)
    exploded_df = df.withColumns(
        {
            "_tick": period_number(event_time, MICROSECOND),
            "_home": period_number(event_time, DAY),
        }
    ).withColumn(_BLOCK, explode(sequence(first_day, last_day)))
    return (
        exploded_df.withColumns(
            build_columns(Window.partitionBy(*keys, _BLOCK).orderBy("_tick"))
        )
        .filter(col(_BLOCK) == col("_home"))
        .drop(_BLOCK, "_tick", "_home")
    )


def _cumulative_frame(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)

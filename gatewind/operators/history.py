"""SCD Type 2 operators. Each version is valid over the interval [`date_start`, `date_end`)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_and,
    coalesce,
    col,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from gatewind.functions.clock import timestamp_ntz_lit, format_timestamp
from gatewind.operators.constraints import raise_on_violations
from gatewind.operators.merge import ACTION_COLUMN, INSERTED, KEPT, UPDATED, upsert
from gatewind.operators.sequences import Sequences
from gatewind.operators.sizing import SizeEstimate, apply_join_hint, size_aggregates

START, END = "date_start", "date_end"

# Sentinel end date for an open (current) version.
OPEN_END = datetime(3000, 1, 1)

CLOSED = "closed"
SHORTENED = "shortened"
REPAIRED = "repaired"


def is_open(end: Column | None = None) -> Column:
    return (col(END) if end is None else end) == timestamp_ntz_lit(OPEN_END)


def format_end_date(history_df: DataFrame) -> DataFrame:
    """Format `date_end` as a string, for clients whose nanosecond timestamps overflow on `OPEN_END`."""
    return history_df.withColumn(END, format_timestamp(col(END)))


def with_next_start(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `next_start`, the start of the key's next version, or null for the latest version."""
    return (
        Sequences.by_day(history_df, keys, [START])
        .with_next("next_start", col(START))
        .rows
    )


def build_validity_intervals(
    observations_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Convert observations to versions that end at the key's next start. The latest stays open."""
    return (
        with_next_start(observations_df, keys)
        .withColumn(END, _expected_end())
        .drop("next_start")
    )


def get_min_value(df: DataFrame, name: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return a column's minimum per key. Without keys, return one row, null for empty input."""
    return df.groupBy(*keys).agg(F.min(name).alias(name))


def scd2_close_open(
    history_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Close each open version at the first later start in the batch, without inserting the batch.

    `load_action` is 'closed' or 'kept'. A key may have any number of open versions.
    """
    open_df = history_df.filter(is_open()).withColumn("_stored", lit(True))
    starts_df = batch_df.select(*keys, START, lit(False).alias("_stored"))
    combined_df = open_df.unionByName(starts_df, allowMissingColumns=True)
    backfilled = Sequences.by_day(combined_df, keys, [START, "_stored"]).fill_backward(
        "next_start", when(~col("_stored"), col(START))
    )
    action = when(col("next_start").isNull(), KEPT).otherwise(CLOSED)
    updated_df = backfilled.rows.filter("_stored").withColumns(
        {END: _expected_end(), ACTION_COLUMN: action}
    )
    unchanged_df = history_df.filter(~is_open()).withColumn(ACTION_COLUMN, lit(KEPT))
    return unchanged_df.unionByName(updated_df.drop("_stored", "next_start"))


def scd2_apply(
    history_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    *,
    replace_stored: bool = False,
) -> DataFrame:
    """Merge a batch of versions, including late-arriving ones, into a contiguous history.

    A new version ends the one that was valid at its start. A version whose key and start already
    exist is skipped, or overwrites the stored values if `replace_stored` is set. `load_action` is
    'inserted', 'updated' (values changed), 'closed', 'shortened' or 'kept'. `history_df` may be
    limited to the batch's `AffectedHistory`.
    """
    merge_keys = [*keys, START]
    value_cols = [name for name in history_df.columns if name not in (*merge_keys, END)]
    incoming_df = batch_df.withColumn(END, timestamp_ntz_lit(OPEN_END))
    merged_df = upsert(
        history_df,
        incoming_df,
        merge_keys,
        value_cols if replace_stored else (),
        previous=value_cols,
    )
    is_changed = struct(*value_cols) != struct(
        *(f"previous_{name}" for name in value_cols)
    )
    merged_df = merged_df.select(
        *history_df.columns, ACTION_COLUMN, is_changed.alias("replaced")
    )
    new_end = when(is_open(), _expected_end()).otherwise(least(END, "next_start"))
    action = (
        when(col(ACTION_COLUMN) == INSERTED, INSERTED)
        .when(col("replaced"), UPDATED)
        .when(new_end == col(END), KEPT)
        .when(is_open(), CLOSED)
        .otherwise(SHORTENED)
    )
    versions_df = with_next_start(merged_df, keys).withColumns(
        {END: new_end, ACTION_COLUMN: action}
    )
    return versions_df.drop("next_start", "replaced")


class AffectedHistory:
    """The subset of a history that can be affected by changes at the given start timestamps.

    For each key in `starts`, this covers the versions that are open or end at or after the key's
    earliest start. `since` is the earliest start across all keys, or None if `starts` is empty.
    `materialize` is called to persist an aggregate with one row per key.
    """

    def __init__(
        self,
        starts: DataFrame,
        keys: Sequence[str],
        materialize: Callable[[DataFrame], DataFrame],
    ):
        self._keys = list(keys)
        earliest_df = materialize(
            starts.groupBy(*keys).agg(F.min(START).alias("_since"))
        )
        key_bounds = (array(F.min(name), F.max(name)) for name in keys)
        stats_df = earliest_df.agg(
            *size_aggregates(earliest_df.schema), F.min("_since"), *key_bounds
        )
        self._count, text_bytes, self.since, *self._limits = stats_df.first()
        self._earliest = apply_join_hint(
            earliest_df, SizeEstimate(self._count, text_bytes)
        )

    def of(self, history_df: DataFrame) -> DataFrame:
        """Return the affected versions in `history_df`."""
        return self._reaching(history_df).select(history_df.columns)

    def begin_in(self, history_df: DataFrame) -> bool:
        """Check whether a recent slice of history goes back far enough to cover all affected versions."""
        earlier_df = self._reaching(history_df).filter(col(START) < col("_since"))
        return earlier_df.select(self._keys).distinct().count() == self._count

    def _reaching(self, history_df: DataFrame) -> DataFrame:
        """Filter to the affected versions, using literal global bounds for predicate pushdown."""
        pruned_df = history_df.filter(
            col(END) >= timestamp_ntz_lit(min(self.since or OPEN_END, OPEN_END))
        )
        for name, bounds in zip(self._keys, self._limits):
            pruned_df = pruned_df.filter(col(name).between(*bounds))
        is_affected = (col(END) >= col("_since")) | is_open()
        return pruned_df.join(self._earliest, self._keys).filter(is_affected)


def scd2_repair_chain(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reset each version's end to the key's next start. `load_action` is 'repaired' or 'kept'."""
    action = when(_expected_end() == col(END), KEPT).otherwise(REPAIRED)
    repaired_df = with_next_start(history_df, keys).withColumns(
        {END: _expected_end(), ACTION_COLUMN: action}
    )
    return repaired_df.drop("next_start")


def check_scd2_chain(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the versions with an invalid validity interval, each with its first `problem`."""
    end, next_start = col(END), col("next_start")
    problem = (
        when(end <= col(START), "inverted")
        .when(is_open() & next_start.isNotNull(), "open_not_last")
        .when(end > next_start, "overlap")
        .when(end < next_start, "gap")
        .when(next_start.isNull() & ~is_open(), "last_not_open")
    )
    versions_df = with_next_start(history_df.select(*keys, START, END), keys)
    return versions_df.withColumn("problem", problem).filter(col("problem").isNotNull())


def enforce_scd2_chain(history_df: DataFrame, keys: Sequence[str]) -> None:
    """Raise unless each key's versions are contiguous and end with an open version.

    This runs on every load, so it avoids sorting the history. Provided every closed version ends
    after it starts, the versions are contiguous exactly when the set of ends equals the set of
    starts, minus the first start, plus `OPEN_END`. An XOR checksum compares the two sets, shuffling
    only one row per key per task.
    """
    checksum = bit_xor(xxhash64(START).bitwiseXOR(xxhash64(END)))
    expected = xxhash64(F.min(START)).bitwiseXOR(xxhash64(timestamp_ntz_lit(OPEN_END)))
    intervals_valid = bool_and(is_open() | (col(END) > col(START)))
    checks_df = history_df.groupBy(*keys).agg(
        (intervals_valid & (checksum == expected)).alias("whole")
    )
    raise_on_violations(
        checks_df.filter("NOT whole").drop("whole"), "the chain of versions is broken"
    )


def _expected_end() -> Column:
    return coalesce("next_start", timestamp_ntz_lit(OPEN_END))

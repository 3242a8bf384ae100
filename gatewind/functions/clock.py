"""Arithmetic on wall-clock time (`timestamp_ntz`).

Spark's `date_format`, `date_trunc` and `timestampdiff` first convert to the session time zone,
which shifts times that fall in a daylight saving gap. These functions are independent of that zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    lpad,
    month,
    substring_index,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)
MINUTES_PER_DAY = DAY // MINUTE


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal. `lit` would create a time-zone-aware timestamp."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def interval_lit(value: timedelta) -> Column:
    """Create a day-time interval literal."""
    seconds = f"{value.seconds}.{value.microseconds:06d}"
    return expr(f"make_dt_interval({value.days}, 0, 0, {seconds})")


def add_minutes(ts: Column, minutes: Column | int) -> Column:
    """Add possibly negative or fractional minutes to `ts`, rounding to the nearest microsecond."""
    return ts + interval_lit(MINUTE) * minutes


def combine_date_time(day: Column, minute_of_day: Column | int) -> Column:
    """Build a timestamp from a date and a time given as minutes since midnight."""
    return add_minutes(day.cast("timestamp_ntz"), minute_of_day)


def shifted_date(base: Column, minutes: Column) -> Column:
    """Return the date `minutes` after `base`, a timestamp or a date (treated as midnight)."""
    return add_minutes(base.cast("timestamp_ntz"), minutes).cast("date")


def whole_units_between(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole units between two timestamps."""
    return call_function("div", end - start, interval_lit(unit))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional number of minutes from `start` to `end`."""
    return whole_units_between(start, end, MICROSECOND) / (MINUTE // MICROSECOND)


def period_number(ts: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing `ts`, counted from 0001-01-01."""
    return whole_units_between(timestamp_ntz_lit(datetime.min), ts, width)


def hour_start(ts: Column) -> Column:
    return combine_date_time(ts.cast("date"), hour(ts) * 60)


def year_month(ts: Column) -> Column:
    """Format a date or timestamp as year and month, e.g. '2024-01'."""
    return substring_index(ts.cast("date").cast("string"), "-", 2)


def month_label(ts: Column) -> Column:
    """Return the zero-padded month number, '01' to '12'."""
    return lpad(month(ts).cast("string"), 2, "0")


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp without fractional seconds, e.g. '3000-01-01 00:00:00'."""
    return substring_index(ts.cast("string"), ".", 1)

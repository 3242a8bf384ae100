"""Column expressions and aggregates shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from gatewind.functions.clock import year_month
from gatewind.plans.schemas import CLEAR_WEATHER

# A departure is late if it is at least this many minutes behind schedule.
LATE_THRESHOLD_MINUTES = 15


def is_cancelled() -> Column:
    return col("cancelled") != 0


def is_clear_weather() -> Column:
    return col("weather_type_dk") == CLEAR_WEATHER


def has_tail_number() -> Column:
    return col("tail_number") != ""


def delay_unless_cancelled(col_name: str = "dep_delay_min") -> Column:
    """Return the delay, or null for a cancelled flight even if it has a recorded delay."""
    return when(~is_cancelled(), col(col_name))


def scheduled_month() -> Column:
    """Return the `year_month` of a fact row's scheduled departure."""
    return year_month(col("flight_scheduled_ts")).alias("year_month")


def flight_counts() -> list[Column]:
    """Return the `flights` and `cancelled_flights` aggregates."""
    return [
        count("*").alias("flights"),
        count_if(is_cancelled()).alias("cancelled_flights"),
    ]


def delay_totals() -> list[Column]:
    """Return the `timed_flights` and `delay_sum` aggregates, which are additive, unlike a mean."""
    return [
        count(delay_unless_cancelled()).alias("timed_flights"),
        F.sum(delay_unless_cancelled()).alias("delay_sum"),
    ]


def cancel_rate() -> Column:
    return avg(is_cancelled().cast("int")).alias("cancel_rate")

"""Reports on consecutive flights of the same aircraft.

A placeholder tail number can cause arbitrary data skew. In that case its flights are split into
blocks instead of being processed by a single task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit, struct

from gatewind.functions.clock import add_minutes, interval_lit, minutes_between
from gatewind.operators.sequences import Sequences
from gatewind.plans.schemas import FACT_DEPARTURE
from gatewind.reports.measures import (
    LATE_THRESHOLD_MINUTES,
    has_tail_number,
    is_cancelled,
    scheduled_month,
)

IDLE_TIME_VIEW = "aircraft_idle_time"

# Delays are assumed not to propagate between departures scheduled further apart than this.
MAX_DELAY_PROPAGATION_GAP = timedelta(hours=12)


def compute_idle_time(fact_df: DataFrame) -> DataFrame:
    """Aggregate ground time in minutes between a landing and the next departure, by airline and month.

    Each idle period is attributed to the departing flight. It counts only if that flight departs
    from the airport where the aircraft landed, and no earlier than the landing time.
    """
    order_cols = ["flight_actual_time", *FACT_DEPARTURE.key]
    departed_df = fact_df.filter(
        ~is_cancelled() & has_tail_number() & col("flight_actual_time").isNotNull()
    )
    legs_df = departed_df.select("tail_number", *order_cols, "airline", "air_time")
    landing = struct(
        col("airport_destination_dk").alias("place"),
        add_minutes(col("flight_actual_time"), col("air_time")).alias("time"),
    )
    lagged_df = (
        Sequences.by_size(legs_df, ["tail_number"], order_cols)
        .with_previous("landing", landing)
        .rows
    )
    idle_minutes = minutes_between(col("landing.time"), col("flight_actual_time"))
    return (
        lagged_df.filter(
            (col("landing.place") == col("airport_origin_dk")) & (idle_minutes >= 0)
        )
        .groupBy("airline", scheduled_month())
        .agg(
            count("*").alias("spells"),
            count_distinct("tail_number").alias("aircraft"),
            F.sum(idle_minutes).alias("idle_minutes"),
            avg(idle_minutes).alias("avg_idle_minutes"),
            F.max(idle_minutes).alias("max_idle_minutes"),
        )
    )


def inherits_delay(before: Column, flight: Column) -> Column:
    """Return whether a delay propagates from the aircraft's previous flight, `before`, to `flight`."""
    was_late, is_late = (
        leg["dep_delay_min"] >= LATE_THRESHOLD_MINUTES for leg in (before, flight)
    )
    scheduled_gap = flight["flight_scheduled_ts"] - before["flight_scheduled_ts"]
    is_connected = before["airport_destination_dk"] == flight["airport_origin_dk"]
    return (
        was_late
        & is_late
        & is_connected
        & (scheduled_gap <= interval_lit(MAX_DELAY_PROPAGATION_GAP))
    )


def find_delay_chains(fact_df: DataFrame) -> DataFrame:
    """Return one row per chain of two or more connected late flights, keyed by its first flight."""
    key_cols = FACT_DEPARTURE.key
    value_cols = ["weather_type_dk", "dep_delay_min"]
    legs_df = fact_df.filter(~is_cancelled() & has_tail_number()).select(
        "tail_number", *key_cols, *value_cols
    )
    chains_df = Sequences.by_size(legs_df, ["tail_number"], key_cols).summarise_runs(
        value_cols,
        inherits_delay,
        {"chain_flights": (F.sum, lit(1)), "minutes": (F.sum, col("dep_delay_min"))},
        having=col("chain_flights") > 1,
    )
    first_delay = col("first.dep_delay_min")
    return chains_df.select(
        *(f"first.{name}" for name in key_cols),
        "tail_number",
        "first.weather_type_dk",
        "chain_flights",
        first_delay.alias("first_delay"),
        (col("minutes") - first_delay).alias("knock_on_minutes"),
        col("last.flight_scheduled_ts").alias("last_scheduled_ts"),
    )

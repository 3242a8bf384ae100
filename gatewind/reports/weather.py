"""Reports on weather history, on its own and joined to the detail-layer flights."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from gatewind.functions.clock import (
    MICROSECOND,
    MINUTE,
    MINUTES_PER_DAY,
    combine_date_time,
    interval_lit,
    timestamp_ntz_lit,
    whole_units_between,
)
from gatewind.operators.columns import null_unless
from gatewind.operators.history import END, START, is_open, build_validity_intervals
from gatewind.operators.intervals import interval_join, interval_join_any_key
from gatewind.operators.sequences import Sequences, add_trailing_aggregates
from gatewind.operators.tallies import union_all
from gatewind.plans.detail import AIRPORT_KEY_COLUMNS, SCHEDULED_TS
from gatewind.plans.fact import AIRPORT_FK_COLUMNS, WEATHER_COLUMNS
from gatewind.plans.schemas import DETAIL_FLIGHTS, WEATHER_FLAGS
from gatewind.reports.measures import delay_unless_cancelled, is_cancelled
from gatewind.sources.files import materialize

SIX_HOURS = timedelta(hours=6)


def build_weather_episodes(observations_df: DataFrame) -> DataFrame:
    """Merge each airport's consecutive versions of the same weather type. The last episode is open-ended."""
    runs_df = Sequences.by_day(
        observations_df, AIRPORT_KEY_COLUMNS, [START]
    ).summarise_runs(
        carried=["weather_type_dk"],
        continues=lambda prev, curr: prev["weather_type_dk"] == curr["weather_type_dk"],
        measures={
            "versions": (F.sum, lit(1)),
            "min_t": (F.min, col("t")),
            "max_t": (F.max, col("t")),
            "max_gust": (F.max, col("max_gws")),
        },
    )
    return runs_df.select(
        "airport_dk",
        col("first")[START].alias("episode_start"),
        col("until").alias("episode_end"),
        "first.weather_type_dk",
        "versions",
        "min_t",
        "max_t",
        "max_gust",
    )


def compute_daily_exposure(history_df: DataFrame) -> DataFrame:
    """Sum the minutes of each weather condition per airport and day, excluding open versions."""
    inclusive_end = col(END) - interval_lit(MICROSECOND)
    covered_dates = explode(
        sequence(col(START).cast("date"), inclusive_end.cast("date"))
    )
    weather_date = col("weather_date")
    overlap_minutes = whole_units_between(
        greatest(START, combine_date_time(weather_date, 0)),
        least(END, combine_date_time(weather_date, MINUTES_PER_DAY)),
        MINUTE,
    )
    minutes = col("minutes")
    return (
        history_df.filter(~is_open())
        .withColumn("weather_date", covered_dates)
        .withColumn("minutes", overlap_minutes)
        .groupBy("airport_dk", "weather_date")
        .agg(
            F.sum(minutes).alias("covered_minutes"),
            *(
                F.sum(minutes * col(flag)).alias(f"{flag}_minutes")
                for flag in WEATHER_FLAGS
            ),
            (F.sum(minutes * col("t")) / F.sum(minutes)).alias("mean_t"),
        )
    )


def join_origin_and_dest_weather(
    flights_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Join each flight to the origin and destination weather versions valid at its scheduled departure."""
    versions_df = history_df.select("airport_dk", START, END, *WEATHER_COLUMNS)
    is_origin, is_destination = (
        col("airport_dk") == col(fk_col) for fk_col in AIRPORT_FK_COLUMNS
    )
    role = when(is_origin & is_destination, "both").when(is_origin, "origin")
    return interval_join_any_key(
        flights_df, versions_df, AIRPORT_FK_COLUMNS, "airport_dk", SCHEDULED_TS
    ).select(
        *DETAIL_FLIGHTS.key,
        role.otherwise("destination").alias("airport_role"),
        "airport_dk",
        START,
        *WEATHER_COLUMNS,
    )


def summarize_weather_change_during_delay(
    flights_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Aggregate delays by the origin's weather type at the scheduled and actual departure times."""
    join_key = "airport_origin_dk"
    versions_df = history_df.select(
        col("airport_dk").alias(join_key), START, END, "weather_type_dk"
    )
    joined_df = flights_df
    for output_col, ts_col in (
        ("scheduled_type", SCHEDULED_TS),
        ("actual_type", "flight_dep_actual_ts"),
    ):
        joined_df = interval_join(joined_df, versions_df, join_key, ts_col).drop(
            START, END
        )
        joined_df = joined_df.withColumnRenamed("weather_type_dk", output_col)
    return joined_df.groupBy(join_key, "scheduled_type", "actual_type").agg(
        count("*").alias("flights"),
        avg("dep_delay_minutes").alias("avg_delay"),
        F.max("dep_delay_minutes").alias("max_delay"),
    )


def summarize_pre_departure_weather(
    flights_df: DataFrame, observations_df: DataFrame, lookback: timedelta = SIX_HOURS
) -> DataFrame:
    """Summarize each flight's origin observations in the `lookback` window up to its scheduled departure.

    The summary only changes when an observation enters or leaves the window. It is computed at
    those timestamps and converted to validity intervals, so each flight joins to at most one row.
    """
    is_wet = greatest("rain", "snow", "drizzle") == 1
    event_times = {True: col(START), False: col(START) + interval_lit(lookback)}
    events = [
        struct(ts.alias(START), lit(is_entry).alias("enters"))
        for is_entry, ts in event_times.items()
    ]
    exploded_events = inline(array(*events))
    readings = {"wet": is_wet, "t": col("t"), "max_gws": col("max_gws")}
    events_df = observations_df.withColumns(readings).select(
        "airport_dk", exploded_events, *readings
    )
    events_df = null_unless(events_df, col("enters"), readings)
    reading_aggs = [F.max(name).alias(name) for name in readings]
    merged_df = events_df.groupBy("airport_dk", START).agg(*reading_aggs)
    summary_aggs = {
        "observations": count("wet"),
        "wet_observations": count_if("wet"),
        "min_t": F.min("t"),
        "max_gust": F.max("max_gws"),
    }
    trailing_df = add_trailing_aggregates(
        merged_df, AIRPORT_KEY_COLUMNS, START, lookback, summary_aggs
    ).drop(*readings)
    summaries_df = build_validity_intervals(trailing_df, AIRPORT_KEY_COLUMNS).filter(
        "observations > 0"
    )
    joined_df = interval_join(
        _key_by_origin(flights_df), summaries_df, "airport_dk", SCHEDULED_TS, "left"
    )
    filled_df = joined_df.fillna(0, ["observations", "wet_observations"])
    return filled_df.select(*DETAIL_FLIGHTS.key, *summary_aggs)


def find_reporting_gaps(
    flights_df: DataFrame, history_df: DataFrame, max_gap: timedelta = SIX_HOURS
) -> DataFrame:
    """Find reporting gaps longer than `max_gap` and count the departures with stale weather in each."""
    stale_after = col(START) + interval_lit(max_gap)
    gaps_df = materialize(
        history_df.filter(~is_open() & (stale_after < col(END))).select(
            "airport_dk",
            col(START).alias("gap_start"),
            col(END).alias("gap_end"),
            whole_units_between(col(START), col(END), MINUTE).alias("gap_minutes"),
            (stale_after + interval_lit(MICROSECOND)).alias(START),
            END,
        )
    )
    return (
        _match_departures_to_periods(gaps_df, flights_df)
        .groupBy("airport_dk", "gap_start", "gap_end", "gap_minutes")
        .agg(count(SCHEDULED_TS).alias("stale_departures"))
    )


def summarize_storm_departures(
    flights_df: DataFrame,
    observations_df: DataFrame,
    recovery_period: timedelta = SIX_HOURS,
) -> DataFrame:
    """Aggregate departures during each snow or thunderstorm episode and the `recovery_period` after it."""
    flagged_df = observations_df.withColumn(
        "stormy", greatest("snow", "thunderstorm") == 1
    )
    runs_df = Sequences.by_day(flagged_df, AIRPORT_KEY_COLUMNS, [START]).summarise_runs(
        carried=["stormy"],
        continues=lambda prev, curr: prev["stormy"] == curr["stormy"],
        measures={},
        having=col("first.stormy"),
    )
    storms_df = runs_df.select(
        "airport_dk",
        col("first")[START].alias("storm_start"),
        col("until").alias("storm_end"),
    )

    def build_phase(during_storm: bool, start: Column, end: Column) -> Column:
        return struct(
            lit(during_storm).alias("during"), start.alias(START), end.alias(END)
        )

    storm_start = col("storm_start")
    storm_end = col("storm_end")
    phases = array(
        build_phase(
            True, storm_start, coalesce(storm_end, timestamp_ntz_lit(datetime.max))
        ),
        build_phase(False, storm_end, storm_end + interval_lit(recovery_period)),
    )
    is_flight = col(SCHEDULED_TS).isNotNull()
    is_during = is_flight & col("during")
    is_after = is_flight & ~col("during")
    delay_minutes = delay_unless_cancelled("dep_delay_minutes")
    return (
        _match_departures_to_periods(
            materialize(storms_df.select("*", inline(phases))), flights_df
        )
        .groupBy(storms_df.columns)
        .agg(
            count_if(is_during).alias("flights"),
            count_if(is_during & is_cancelled()).alias("cancelled_flights"),
            avg(when(is_during, delay_minutes)).alias("avg_delay"),
            count_if(is_after).alias("flights_after"),
            avg(when(is_after, delay_minutes)).alias("avg_delay_after"),
        )
    )


def _key_by_origin(flights_df: DataFrame) -> DataFrame:
    return flights_df.withColumn("airport_dk", col("airport_origin_dk"))


def _match_departures_to_periods(
    periods_df: DataFrame, flights_df: DataFrame
) -> DataFrame:
    """Return one row per period, plus one row per flight scheduled to depart within it.

    `periods_df` must already be materialized.
    """
    matched_df = interval_join(
        _key_by_origin(flights_df), periods_df, "airport_dk", SCHEDULED_TS, stored=True
    )
    return union_all([periods_df, matched_df])

"""Streaming aggregations that maintain running metrics, with one state row per output row.

Each micro-batch emits the new totals of the groups it changed. Upserting totals rather than deltas
makes replaying a batch idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct
from pyspark.sql.streaming import StreamingQuery

from gatewind.functions.clock import MINUTE, hour_start, period_number
from gatewind.plans.detail import weather_condition_columns
from gatewind.plans.fact import WEATHER_COLUMNS
from gatewind.plans.feeds import WEATHER
from gatewind.plans.schemas import FACT_DEPARTURE, STAGING_WEATHER, WEATHER_HISTORY
from gatewind.plans.settings import DEFAULT_SETTINGS, Settings
from gatewind.plans.warehouse import Warehouse
from gatewind.reports.measures import (
    LATE_THRESHOLD_MINUTES,
    delay_unless_cancelled,
    flight_counts,
)
from gatewind.sources.streams import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    read_row_stream,
    start_stream,
)
from gatewind.spec import LOADED_TS, Field, TableSpec

HOURLY_DEPARTURES = TableSpec(
    "mart/hourly_departures",
    (
        Field("airport_origin_dk", "bigint"),
        Field("hour_start", "timestamp_ntz"),
        Field("flights", "bigint"),
        Field("cancelled_flights", "bigint"),
        Field("late_flights", "bigint"),
        Field("avg_delay", "double"),
    ),
    key=("airport_origin_dk", "hour_start"),
    month_of="hour_start",
)

CURRENT_WEATHER = TableSpec(
    "mart/current_weather",
    (
        *map(STAGING_WEATHER.field, STAGING_WEATHER.key),
        *map(WEATHER_HISTORY.field, (*WEATHER_COLUMNS, LOADED_TS)),
        Field("reports", "bigint"),
    ),
    key=("icao_code",),
)


def hourly_departures(fact_df: DataFrame) -> DataFrame:
    """Aggregate flights, cancellations and delays by origin and scheduled hour (batch or stream)."""
    scheduled_hour = hour_start(col("flight_scheduled_ts")).alias("hour_start")
    return fact_df.groupBy("airport_origin_dk", scheduled_hour).agg(
        *flight_counts(),
        count_if(delay_unless_cancelled() >= LATE_THRESHOLD_MINUTES).alias(
            "late_flights"
        ),
        avg(delay_unless_cancelled()).alias("avg_delay"),
    )


def current_weather(
    raw_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each station's latest observation, breaking ties by earliest load (batch or stream)."""
    age = -period_number(col("local_datetime"), MINUTE)
    observation = struct(
        age.alias("age"), LOADED_TS, *STAGING_WEATHER.values, "local_datetime"
    )
    return (
        WEATHER.typed(raw_df)
        .groupBy("icao_code")
        .agg(F.min(observation).alias("current"), count("*").alias("reports"))
        .select("icao_code", "current.*", "reports")
        .withColumns(weather_condition_columns(settings))
        .select(CURRENT_WEATHER.columns)
    )


def stream_hourly_departures(
    warehouse: Warehouse, folder: str, pace: TriggerConfig = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Start a stream that updates `HOURLY_DEPARTURES` from fact rows arriving in `folder`."""
    fact_df = read_row_stream(warehouse.spark, FACT_DEPARTURE, folder, pace)
    return _start_upsert_stream(
        warehouse, HOURLY_DEPARTURES, hourly_departures(fact_df), pace
    )


def stream_current_weather(
    warehouse: Warehouse, folder: str, pace: TriggerConfig = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Start a stream that updates `CURRENT_WEATHER` from raw observations arriving in `folder`."""
    raw_df = read_row_stream(warehouse.spark, WEATHER.raw, folder, pace)
    return _start_upsert_stream(
        warehouse, CURRENT_WEATHER, current_weather(raw_df, warehouse.settings), pace
    )


def _start_upsert_stream(
    warehouse: Warehouse, spec: TableSpec, aggregated_df: DataFrame, pace: TriggerConfig
) -> StreamingQuery:
    return start_stream(
        aggregated_df,
        lambda batch_df, _: warehouse.table(spec).upsert(batch_df, spec.columns),
        warehouse.checkpoint_path(spec.name),
        pace,
        output_mode="update",
    )

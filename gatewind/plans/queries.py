"""Load entry points that take a Spark session and a directory of input tables.

Each builds the tables it needs in a new warehouse in the shared directory. An incremental load
first restores its target table as of the flow's watermark, then runs the flow once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from gatewind.functions.clock import timestamp_ntz_lit, year_month
from gatewind.operators import increments
from gatewind.operators.history import CLOSED, REPAIRED, format_end_date
from gatewind.operators.lookups import role_playing_join
from gatewind.operators.merge import ACTION_COLUMN, UPDATED, mark_resent_keys
from gatewind.operators.sieves import split_by_bloom_filter
from gatewind.operators.tallies import union_all
from gatewind.plans import archive, schemas
from gatewind.plans.airports import sync_airports
from gatewind.plans.dataset import Dataset
from gatewind.plans.detail import DDS_FLIGHTS, DDS_WEATHER
from gatewind.plans.dimensions import (
    build_airport_dimension,
    extend_airports,
    summarize_weather_type_usage,
)
from gatewind.plans.fact import FACT_FLOW, backfill_month
from gatewind.plans.feeds import FEEDS, FLIGHTS, WEATHER
from gatewind.plans.flows import Flow
from gatewind.plans.gate import stage_all_or_nothing
from gatewind.plans.hub import run_hub_job
from gatewind.plans.refresh import register_unknown_airports, refresh_layers
from gatewind.plans.staging import (
    STAGE_FLIGHTS,
    STAGE_WEATHER,
    snapshot_flight_increment,
)
from gatewind.plans.warehouse import Warehouse
from gatewind.plans.withdrawal import roll_back_loads
from gatewind.session import run_concurrently
from gatewind.sources.files import ScratchDir, create_scratch_path
from gatewind.spec import LOADED_TS, TableSpec

_TABLE_BUILDERS: Mapping[TableSpec, Callable[[Dataset], DataFrame]] = {
    schemas.STAGING_FLIGHTS: lambda data: data.staged(FLIGHTS),
    schemas.STAGING_WEATHER: lambda data: data.staged(WEATHER),
    schemas.DETAIL_FLIGHTS: lambda data: data.flights,
    schemas.WEATHER_HISTORY: lambda data: data.history,
    schemas.FACT_DEPARTURE: lambda data: data.departures,
}


def _restore_warehouse(
    data: Dataset, *specs: TableSpec, resuming: Flow | None = None
) -> Warehouse:
    """Build a warehouse with the given tables up to date and `resuming` at its watermark."""
    warehouse = data.warehouse()

    def restore_table(spec: TableSpec, source: Dataset) -> None:
        warehouse.table(spec).restore(_TABLE_BUILDERS[spec](source))

    def restore_flow_state() -> None:
        data_at_watermark = data.at_marker(resuming.name)
        restore_table(resuming.target, data_at_watermark)
        warehouse.markers.advance(resuming.name, data_at_watermark.through)

    tasks = [partial(restore_table, spec, data) for spec in specs]
    run_concurrently(data.spark, *tasks, *([restore_flow_state] if resuming else []))
    return warehouse


def stage_flights_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging flights after a full load, typed and with all corrections applied."""
    return STAGE_FLIGHTS.run(Dataset(spark, data_dir).warehouse()).rows()


def stage_weather_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging weather after a full load, keeping the first report per station and time."""
    return STAGE_WEATHER.run(Dataset(spark, data_dir).warehouse()).rows()


def dds_flights_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detail flights after a full load from the staging table."""
    return DDS_FLIGHTS.run(
        _restore_warehouse(Dataset(spark, data_dir), schemas.STAGING_FLIGHTS)
    ).rows()


def dds_weather_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather history after a full load from the staging table."""
    warehouse = _restore_warehouse(Dataset(spark, data_dir), schemas.STAGING_WEATHER)
    return format_end_date(DDS_WEATHER.run(warehouse).rows())


def fact_departure_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a full load from the detail tables."""
    data = Dataset(spark, data_dir)
    return FACT_FLOW.run(
        _restore_warehouse(data, schemas.DETAIL_FLIGHTS, schemas.WEATHER_HISTORY)
    ).rows()


def stage_flights_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging flights after one incremental load, with each row's merge action."""
    warehouse = _restore_warehouse(Dataset(spark, data_dir), resuming=STAGE_FLIGHTS)
    return STAGE_FLIGHTS.run(warehouse).rows_with_actions()


def stage_weather_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging weather after one incremental load, marking resent observations 'ignored'."""
    data = Dataset(spark, data_dir)
    load = STAGE_WEATHER.run(_restore_warehouse(data, resuming=STAGE_WEATHER))
    incoming_df = data.typed(WEATHER, after=data.marker(STAGE_WEATHER.name))
    return mark_resent_keys(load.rows_with_actions(), incoming_df, WEATHER.staging.key)


def dds_flights_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detail flights after one incremental load, which does not update the actual date."""
    warehouse = _restore_warehouse(
        Dataset(spark, data_dir), schemas.STAGING_FLIGHTS, resuming=DDS_FLIGHTS
    )
    return DDS_FLIGHTS.run(warehouse).rows_with_actions()


def dds_weather_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather history after one incremental load closes, shortens and adds versions."""
    warehouse = _restore_warehouse(
        Dataset(spark, data_dir), schemas.STAGING_WEATHER, resuming=DDS_WEATHER
    )
    return format_end_date(DDS_WEATHER.run(warehouse).rows_with_actions())


def fact_departure_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after one incremental load of changed flights and new weather."""
    data = Dataset(spark, data_dir)
    warehouse = _restore_warehouse(
        data, schemas.DETAIL_FLIGHTS, schemas.WEATHER_HISTORY, resuming=FACT_FLOW
    )
    return FACT_FLOW.run(warehouse).rows_with_actions()


def fact_month_backfill(
    spark: SparkSession, data_dir: str, month: str = "2024-02"
) -> DataFrame:
    """Return the incrementally loaded fact table after backfilling one month."""
    data = Dataset(spark, data_dir)
    warehouse = _restore_warehouse(
        data, schemas.DETAIL_FLIGHTS, schemas.WEATHER_HISTORY, resuming=FACT_FLOW
    )
    FACT_FLOW.run(warehouse)
    is_rebuilt = year_month(col("flight_scheduled_ts")) == month
    return backfill_month(warehouse, month).rows().withColumn("rebuilt", is_rebuilt)


def mart_takeover_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert our rows into a copy of the shared fact table and report each row's prior author."""
    data = Dataset(spark, data_dir)
    fact_table = data.warehouse().table(schemas.FACT_DEPARTURE)
    _, departures_df = run_concurrently(
        spark, lambda: fact_table.restore(data.mart), lambda: data.departures
    )
    return fact_table.upsert(departures_df, previous=["author"]).rows_with_actions(
        previous=["author"]
    )


def hub_flights_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flights to or from the hub with the hub station's weather, using the raw tables."""
    data = Dataset(spark, data_dir)
    return run_hub_job(data.warehouse(), data.raw(FLIGHTS), data.raw(WEATHER))


def increment_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's current watermark, pending load bounds and next watermark."""
    data = Dataset(spark, data_dir)
    staged_flights_df = data.staged(FLIGHTS)
    sources = {
        STAGE_FLIGHTS.name: data.raw(FLIGHTS),
        STAGE_WEATHER.name: data.raw(WEATHER),
        DDS_FLIGHTS.name: staged_flights_df,
        DDS_WEATHER.name: data.staged(WEATHER),
        FACT_FLOW.name: staged_flights_df,
    }
    watermarks = increments.read_watermarks(data.markers, list(sources))
    return union_all(
        increments.get_increment_bounds(source_df, watermarks[flow_name]).select(
            lit(flow_name).alias(increments.FLOW_NAME),
            timestamp_ntz_lit(watermarks[flow_name]).alias("marker_ts"),
            "*",
            coalesce("ts2", timestamp_ntz_lit(watermarks[flow_name])).alias(
                "next_marker_ts"
            ),
        )
        for flow_name, source_df in sources.items()
    )


def flight_increment_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a snapshot of the distinct typed flight records not yet staged."""
    data = Dataset(spark, data_dir)
    return snapshot_flight_increment(data.warehouse(), data.marker(STAGE_FLIGHTS.name))


def strict_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both feeds in all-or-nothing mode and report each load's validation result."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse()
    tasks = [
        partial(stage_all_or_nothing, warehouse, feed, data.raw(feed)) for feed in FEEDS
    ]
    return union_all(run_concurrently(spark, *tasks))


def guarded_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append non-conflicting versions to a copy of the archive and report results per airport."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse()
    history_table = warehouse.table(schemas.WEATHER_HISTORY)
    _, incoming_df = run_concurrently(
        spark, lambda: history_table.restore(data.archive), lambda: data.stored_history
    )
    return archive.append_non_conflicting_versions(warehouse, incoming_df)


def scd2_close_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the archive with open versions closed where the new observations begin."""
    data = Dataset(spark, data_dir)
    history_table = data.warehouse().table(schemas.WEATHER_HISTORY)
    history_table.restore(data.archive)
    df = archive.close_open_versions(
        history_table, data.observations
    ).rows_with_actions()
    return format_end_date(
        df.withColumn("closed_now", col(ACTION_COLUMN) == CLOSED).drop(ACTION_COLUMN)
    )


def scd2_repair_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the archive repaired so that each version ends where the next starts."""
    data = Dataset(spark, data_dir)
    history_table = data.warehouse().table(schemas.WEATHER_HISTORY)
    history_table.restore(data.archive)
    df = archive.repair_history(history_table).rows_with_actions()
    return format_end_date(
        df.withColumn("repaired", col(ACTION_COLUMN) == REPAIRED).drop(ACTION_COLUMN)
    )


def weather_type_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored dimension of all 64 weather types, with each type's usage in history."""
    data = Dataset(spark, data_dir)
    return summarize_weather_type_usage(
        data.warehouse().weather_types.rows, data.observations
    )


def extend_airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored airport dimension, adding surrogate keys for codes only seen in flights."""
    data = Dataset(spark, data_dir)
    table = data.warehouse().table(schemas.AIRPORTS)
    return extend_airports(table, data.airports.rows, data.staged(FLIGHTS))


def refresh_with_changed_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh with a partial airport dimension, then the full one, and return the fact table.

    The partial dimension holds the hub and its destinations; only the hub has a weather station.
    """
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse()
    iata_code = col("src_iata_id")
    hub = data.settings.hub
    hub_departures_df = FLIGHTS.typed(data.raw(FLIGHTS).filter(col("origin") == hub))
    destinations_df = hub_departures_df.select(
        col("destination").alias("src_iata_id"), lit(True).alias("served")
    )
    initial_airports_df = (
        data.airports.rows.join(destinations_df.distinct(), "src_iata_id", "left")
        .filter(col("served") | (iata_code == hub))
        .withColumn("icao_code", when(iata_code == hub, col("icao_code")))
    )
    refresh_layers(warehouse, initial_airports_df)
    return refresh_layers(warehouse, data.airports.rows).rows_with_actions()


def withdraw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the loads at the two staging watermarks and report the effect on each fact row."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_path(spark), data.airports)
    restore_tasks = (
        partial(warehouse.table(feed.raw).restore, data.raw(feed)) for feed in FEEDS
    )
    run_concurrently(spark, *restore_tasks)
    refresh_layers(warehouse)
    flow_names = [STAGE_FLIGHTS.name, STAGE_WEATHER.name]
    rollback_timestamps = increments.read_watermarks(
        data.markers, flow_names, default=None
    )
    df = roll_back_loads(warehouse, *rollback_timestamps.values()).rows_with_actions()
    return df.replace(UPDATED, "restated", ACTION_COLUMN)

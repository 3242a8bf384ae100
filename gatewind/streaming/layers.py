"""Streaming jobs that incrementally update staging, weather history and the fact table.

Each micro-batch is staged and then processed by the downstream flows, which resume from their own
load markers after a failure. Staging gives the same result even if a stream splits a load across
micro-batches or replays a batch.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from gatewind.operators.columns import deduplicate_rows
from gatewind.operators.tallies import union_all
from gatewind.plans.detail import DDS_FLIGHTS, DDS_WEATHER
from gatewind.plans.fact import FACT_FLOW
from gatewind.plans.feeds import FLIGHTS, WEATHER, Feed
from gatewind.plans.flows import Flow, write_with_quarantine
from gatewind.plans.ingest import file_metadata_columns, process_delivery
from gatewind.plans.staging import FLIGHT_RECORDS, stage_rows
from gatewind.plans.warehouse import Warehouse
from gatewind.session import run_concurrently
from gatewind.sources.csv import read_lines
from gatewind.sources.files import Location, ScratchDir
from gatewind.sources.streams import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    read_row_stream,
    start_stream,
)


def stream_upsert_flights(
    warehouse: Warehouse, landing_dir: str, trigger: TriggerConfig = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Start a stream that upserts staging flights from CSV files arriving in `landing_dir`."""
    return _stream_files(warehouse, FLIGHTS, landing_dir, trigger)


def stream_scd2_weather(
    warehouse: Warehouse, landing_dir: str, trigger: TriggerConfig = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Start a stream that updates staging weather and its SCD2 history from incoming CSV files."""
    return _stream_files(warehouse, WEATHER, landing_dir, trigger, DDS_WEATHER)


def stream_distinct_flights(
    warehouse: Warehouse, folder: str, trigger: TriggerConfig = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Cast and deduplicate incoming raw flights, appending only new records to `FLIGHT_RECORDS`."""

    def process_batch(raw_df: DataFrame, batch_label: str) -> None:
        distinct_df = deduplicate_rows(FLIGHTS.typed(raw_df))
        write_with_quarantine(
            lambda: warehouse.table(FLIGHT_RECORDS).insert_absent(distinct_df),
            warehouse.table(FLIGHTS.quarantine),
            FLIGHTS.malformed(raw_df),
            batch_label,
        )

    stream_df = read_row_stream(warehouse.spark, FLIGHTS.raw, folder, trigger)
    return start_stream(
        stream_df, process_batch, warehouse.checkpoint_path("distinct_flights"), trigger
    )


def stream_fact_departure(
    warehouse: Warehouse,
    flights_folder: str,
    weather_folder: str,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start a stream that updates the fact table from raw flights and weather, in either order.

    Both sources feed one query, so they share a checkpoint and two batches never race to update
    the same flight. All columns of affected rows are overwritten, so no value goes stale.
    """
    spark = warehouse.spark
    warehouse = warehouse.using(
        settings=replace(warehouse.settings, update_all_columns=True)
    )

    def load_detail_layer(
        batch_df: DataFrame, batch_label: str, feed: Feed, flow: Flow
    ) -> None:
        raw_df = batch_df.filter(col("feed") == feed.name).select(feed.raw.columns)
        stage_rows(warehouse, feed, raw_df, batch_label)
        flow.run(warehouse)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        with ScratchDir(spark) as scratch:
            load_feed = partial(
                load_detail_layer, scratch.materialize(batch_df), batch_label
            )
            run_concurrently(
                spark,
                lambda: load_feed(FLIGHTS, DDS_FLIGHTS),
                lambda: load_feed(WEATHER, DDS_WEATHER),
            )
        FACT_FLOW.run(warehouse)

    stream_df = union_all(
        read_row_stream(spark, feed.raw, folder, trigger).withColumn(
            "feed", lit(feed.name)
        )
        for feed, folder in [(FLIGHTS, flights_folder), (WEATHER, weather_folder)]
    )
    return start_stream(
        stream_df, process_batch, warehouse.checkpoint_path("fact_departure"), trigger
    )


def _stream_files(
    warehouse: Warehouse,
    feed: Feed,
    landing_dir: str,
    trigger: TriggerConfig,
    *downstream_flows: Flow,
) -> StreamingQuery:
    spark = warehouse.spark
    metadata_columns = file_metadata_columns(
        Location(spark, landing_dir), warehouse.settings.hub_station
    )

    def process_batch(lines_df: DataFrame, batch_label: str) -> None:
        stage = partial(stage_rows, warehouse, feed, label=batch_label)
        process_delivery(
            warehouse, feed, lines_df, metadata_columns, stage, batch_label
        )
        for flow in downstream_flows:
            flow.run(warehouse)

    checkpoint = warehouse.checkpoint_path(f"stage_{feed.name}")
    return start_stream(
        read_lines(trigger.reader(spark), landing_dir),
        process_batch,
        checkpoint,
        trigger,
    )

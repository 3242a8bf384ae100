"""Orchestrate an incremental refresh of all warehouse layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewind.plans.airports import sync_airports
from gatewind.plans.detail import DDS_FLIGHTS, DDS_WEATHER
from gatewind.plans.dimensions import extract_airport_codes, with_unknown_codes
from gatewind.plans.fact import FACT_FLOW
from gatewind.plans.feeds import FLIGHTS, WEATHER
from gatewind.plans.ingest import ingest_new_files
from gatewind.plans.settings import Settings
from gatewind.plans.staging import STAGE_FLIGHTS, STAGE_WEATHER
from gatewind.plans.submissions import SUBMISSIONS_FLOW
from gatewind.plans.views import publish_flights_view
from gatewind.plans.warehouse import Warehouse
from gatewind.session import run_concurrently
from gatewind.sources.files import ScratchDir
from gatewind.sources.streams import await_stream
from gatewind.sources.tables import Load

FLOWS = (STAGE_FLIGHTS, STAGE_WEATHER, DDS_FLIGHTS, DDS_WEATHER, FACT_FLOW)


def refresh_layers(warehouse: Warehouse, airports_df: DataFrame | None = None) -> Load:
    """Load all new raw rows through the staging and detail layers into the fact table.

    `airports_df` is the current external airport dimension; its changes are propagated to stored
    rows. Other teams' submissions are loaded into the fact table before our rows. Safe to retry
    after a failure: completed flows find no new data, and the others run again.
    """
    if airports_df is not None:
        warehouse = sync_airports(warehouse, airports_df)
    run_concurrently(
        warehouse.spark,
        lambda: [flow.run(warehouse) for flow in (STAGE_FLIGHTS, DDS_FLIGHTS)],
        lambda: [flow.run(warehouse) for flow in (STAGE_WEATHER, DDS_WEATHER)],
        lambda: SUBMISSIONS_FLOW.run(warehouse),
    )
    return FACT_FLOW.run(warehouse)


def register_unknown_airports(warehouse: Warehouse) -> Load:
    """Assign surrogate keys to unknown airport codes and load their flights into the fact table.

    If the external dimension later includes such a code, its key replaces the one assigned here.
    """
    codes_df = extract_airport_codes(warehouse.table(FLIGHTS.staging).read())
    with ScratchDir(warehouse.spark) as scratch_dir:
        extended_df = scratch_dir.materialize(
            with_unknown_codes(warehouse.airports.rows, codes_df)
        )
        return FACT_FLOW.run(sync_airports(warehouse, extended_df))


def refresh_warehouse(
    spark: SparkSession,
    flights_dir: str,
    weather_dir: str,
    airports_df: DataFrame,
    root: str,
    settings: Settings | None = None,
) -> DataFrame:
    """Load new CSV files from both landing directories into every layer and publish the view.

    Invalid lines and rows are quarantined and never fail the load. `airports_df` is re-read on each
    call. With no new files and unchanged airports, no table is modified. Do not run refreshes
    concurrently.
    """
    is_new = not Warehouse.exists(spark, root)
    warehouse = Warehouse.create(spark, root, airports_df, settings)
    run_concurrently(
        spark,
        lambda: await_stream(ingest_new_files(warehouse, FLIGHTS, flights_dir)),
        lambda: await_stream(ingest_new_files(warehouse, WEATHER, weather_dir)),
    )
    refresh_layers(warehouse, None if is_new else airports_df)
    return publish_flights_view(warehouse)

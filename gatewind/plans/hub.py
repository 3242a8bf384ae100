"""Single-station job that joins the hub's flights to the hub's weather directly from raw rows.

Airport and station are part of the deduplication keys, so their filters can be pushed down to the
raw scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gatewind.operators.lookups import Dimension, attach_constant_key
from gatewind.plans.detail import (
    classify_observations,
    build_detail_flights,
    build_weather_versions,
)
from gatewind.plans.dimensions import cancellation_codes, weather_types
from gatewind.plans.fact import departures, find_unkeyed_flights, build_weather_coverage
from gatewind.plans.feeds import FLIGHTS, WEATHER
from gatewind.plans.schemas import UNKEYED_FLIGHTS
from gatewind.plans.settings import DEFAULT_SETTINGS, Settings
from gatewind.plans.views import flights_view
from gatewind.plans.warehouse import Warehouse
from gatewind.session import run_concurrently
from gatewind.sources.files import materialize


def build_hub_flights(
    raw: DataFrame, airports: Dimension, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build detail rows for the flights to or from the hub."""
    is_hub_flight = (col("origin") == settings.hub) | (
        col("destination") == settings.hub
    )
    return build_detail_flights(
        FLIGHTS.staged(raw.filter(is_hub_flight)), airports, settings
    )


def build_hub_observations(
    raw: DataFrame, airports: Dimension, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the hub station's staged observations with the hub's `airport_dk` added."""
    staged = WEATHER.staged(raw.filter(col("icao_code") == settings.hub_station))
    return attach_constant_key(
        staged, airports.rows, "src_iata_id", settings.hub, "dwh_dk", "airport_dk"
    )


def build_hub_history(
    raw: DataFrame, airports: Dimension, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the hub's weather history and materialize it for reuse."""
    observations = classify_observations(
        build_hub_observations(raw, airports, settings), settings
    )
    return materialize(build_weather_versions(observations))


def build_hub_view(
    flights: DataFrame,
    history: DataFrame,
    airports: Dimension,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the hub's flights view. Inbound flights use hub weather at their local departure time."""
    spark = flights.sparkSession
    fact = departures(
        flights, history, build_weather_coverage(history, airports), settings
    )
    return flights_view(
        fact, airports, weather_types(spark), cancellation_codes(spark), settings
    )


def run_hub_job(
    warehouse: Warehouse, raw_flights: DataFrame, raw_weather: DataFrame
) -> DataFrame:
    """Return the hub view, and quarantine malformed rows and flights with an unknown airport."""
    spark = warehouse.spark
    airports = warehouse.airports
    settings = warehouse.settings
    label = f"hub:{settings.hub}"
    flights, history, *_ = run_concurrently(
        spark,
        lambda: materialize(build_hub_flights(raw_flights, airports, settings)),
        lambda: build_hub_history(raw_weather, airports, settings),
        lambda: warehouse.table(FLIGHTS.quarantine).append(
            FLIGHTS.malformed(raw_flights), label
        ),
        lambda: warehouse.table(WEATHER.quarantine).append(
            WEATHER.malformed(raw_weather), label
        ),
    )
    unkeyed = find_unkeyed_flights(flights, build_weather_coverage(history, airports))
    view, _ = run_concurrently(
        spark,
        lambda: build_hub_view(flights, history, airports, settings),
        lambda: warehouse.table(UNKEYED_FLIGHTS).append(unkeyed, label),
    )
    return view

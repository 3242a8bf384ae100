"""The airport, station, weather type and cancellation code dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    count,
    count_distinct,
    explode,
    lit,
)

from gatewind.operators.history import START
from gatewind.operators.lookups import (
    Dimension,
    assign_surrogate_keys,
    lookup_constant_key,
    create_flag_dimension,
    create_seed_dimension,
)
from gatewind.plans.schemas import AIRPORTS, CANCELLATION_CODES, WEATHER_FLAGS
from gatewind.sources.files import materialize
from gatewind.sources.tables import Load, Table

# The cancellation codes of US on-time reporting, with their meanings.
CANCELLATION_REASONS = {
    "A": "Carrier",
    "B": "Weather",
    "C": "National Air System",
    "D": "Security",
}


def cancellation_codes(spark: SparkSession) -> Dimension:
    return create_seed_dimension(
        spark, CANCELLATION_CODES, CANCELLATION_REASONS.items()
    )


def weather_types(spark: SparkSession) -> Dimension:
    return create_flag_dimension(spark, "weather_type_dk", WEATHER_FLAGS)


def build_airport_dimension(airports: DataFrame) -> Dimension:
    """Build the airport dimension. Joins to it fail on a duplicate surrogate key or IATA code."""
    return Dimension(airports, ("dwh_dk", "src_iata_id"))


def lookup_airport_key(airports: Dimension, iata_code: str) -> Column:
    """Return the surrogate key of the airport with this IATA code, or null if there is none."""
    return lookup_constant_key(airports.rows, "src_iata_id", iata_code, "dwh_dk")


def build_station_dimension(airports: Dimension) -> Dimension:
    """Map each station to its `airport_dk`, using the smallest key if airports share a station."""
    stations = airports.rows.groupBy("icao_code").agg(
        F.min("dwh_dk").alias("airport_dk")
    )
    return Dimension(stations, ("icao_code",), airports.size)


def summarize_weather_type_usage(types: DataFrame, versions: DataFrame) -> DataFrame:
    """Return every weather type with its version count, airport count and first/last seen times."""
    usage = versions.groupBy("weather_type_dk").agg(
        count("*").alias("versions"),
        count_distinct("airport_dk").alias("airport_count"),
        F.min(START).alias("first_seen"),
        F.max(START).alias("last_seen"),
    )
    return types.join(usage, "weather_type_dk", "left").fillna(
        0, ["versions", "airport_count"]
    )


def add_airports(table: Table, airports: DataFrame) -> Load:
    """Insert airports with new surrogate keys, failing if an IATA code would map to multiple keys."""
    return table.insert_absent(
        airports, audit=lambda load: build_airport_dimension(load.rows()).check()
    )


def with_unknown_codes(airports: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the airports plus a row with a new surrogate key for each unknown code in `codes`."""
    unknown_codes = (
        codes.select("src_iata_id").distinct().join(airports, "src_iata_id", "anti")
    )
    new_airports = assign_surrogate_keys(
        unknown_codes, airports, "src_iata_id", "dwh_dk"
    )
    return airports.select(AIRPORTS.columns).unionByName(
        new_airports, allowMissingColumns=True
    )


def extract_airport_codes(staged_flights: DataFrame) -> DataFrame:
    """Return one (`src_iata_id`, `flight_date`) row per distinct airport code of each flight."""
    airport_code = explode(array_distinct(array("origin", "destination")))
    return staged_flights.select(airport_code.alias("src_iata_id"), "flight_date")


def extend_airports(
    table: Table, airports: DataFrame, staged_flights: DataFrame
) -> DataFrame:
    """Store the airports, adding a surrogate key for each code that appears only in the flights.

    Returns the stored dimension with `is_new` and usage statistics. Existing keys never change.
    """
    usage = materialize(
        extract_airport_codes(staged_flights)
        .groupBy("src_iata_id")
        .agg(
            count("*").alias("flights"), F.min("flight_date").alias("first_flight_date")
        )
    )
    stored_airports = add_airports(table, with_unknown_codes(airports, usage)).rows()
    known_codes = airports.select("src_iata_id", lit(False).alias("is_new"))
    return (
        stored_airports.join(known_codes, "src_iata_id", "left")
        .join(usage, "src_iata_id", "left")
        .fillna({"is_new": True, "flights": 0})
    )

"""Table schemas for each warehouse layer.

Timestamps are wall-clock times without a time zone. Time of day is in minutes since midnight.
"""

from __future__ import annotations

from dataclasses import replace

from gatewind.operators.casting import FAULTS
from gatewind.operators.history import END, OPEN_END, START
from gatewind.operators.merge import rank_fields
from gatewind.spec import LOADED_TS, Field, TableSpec, text

DEFAULT_STATION = "KJFK"

# Weather condition flags, ordered by their digit position in a weather type key.
WEATHER_FLAGS = ("cold", "rain", "snow", "thunderstorm", "drizzle", "fog_mist")
CLEAR_WEATHER = "0" * len(WEATHER_FLAGS)

_LOADED_TS_FIELD = Field(LOADED_TS, "timestamp_ntz", required=True)

# Raw layer: source data as delivered, stored as text, including duplicates.

RAW_FLIGHTS = TableSpec(
    "src/flights",
    (
        text("flight_year", 5, required=True),
        text("flight_quarter", 5, required=True),
        text("flight_month", 5, required=True),
        text("flight_date", 30, required=True),
        text("reporting_airline", 5, required=True),
        text("tail_number", 10),
        text("flight_number", 10, required=True),
        text("origin", 5, required=True),
        text("destination", 5, required=True),
        text("crs_dep_time", 15, required=True),
        text("dep_time", 15),
        text("dep_delay_min", 10),
        Field("cancelled", "double", required=True),
        text("cancellation_code", 1),
        text("air_time", 10),
        text("distance", 10, required=True),
        text("weather_delay", 10),
        _LOADED_TS_FIELD,
    ),
    month_of=LOADED_TS,
)

RAW_WEATHER = TableSpec(
    "src/weather",
    (
        text("icao_code", 10, default=DEFAULT_STATION),
        text("local_datetime", 25, required=True),
        text("air_temp", 10, required=True),
        text("p0_station_lvl", 10, required=True),
        text("p_sea_lvl", 10, required=True),
        text("humidity", 5, required=True),
        text("wind_direction", 100),
        text("wind_speed", 5),
        text("max_gust_speed", 10),
        text("phenomena_observed", 50),
        text("phenomena_significant", 50),
        text("total_cloud_cover", 1000, required=True),
        text("visibility", 10, required=True),
        text("dewpoint_temp", 10),
        _LOADED_TS_FIELD,
    ),
    month_of=LOADED_TS,
)

# Staging layer: typed, one row per key.

STAGING_FLIGHTS = TableSpec(
    "staging/flights",
    (
        Field("flight_year", "int", required=True),
        Field("flight_quarter", "int", required=True),
        Field("flight_month", "int", required=True),
        Field("flight_date", "date"),
        text("reporting_airline", 5, required=True),
        text("tail_number", 10),
        text("flight_number", 10),
        text("origin", 5),
        text("destination", 5),
        Field("crs_dep_time", "int"),
        Field("dep_time", "int"),
        Field("dep_delay_min", "double"),
        Field("cancelled", "int", required=True),
        text("cancellation_code", 1),
        Field("air_time", "double"),
        Field("distance", "double", required=True),
        Field("weather_delay", "double"),
        _LOADED_TS_FIELD,
    ),
    key=("flight_date", "flight_number", "origin", "destination", "crs_dep_time"),
    month_of="flight_date",
    updates=(
        "tail_number",
        "dep_time",
        "dep_delay_min",
        "cancelled",
        "cancellation_code",
        "air_time",
        "distance",
        "weather_delay",
        LOADED_TS,
    ),
)
STAGING_FLIGHTS = replace(STAGING_FLIGHTS, notes=rank_fields(STAGING_FLIGHTS))

STAGING_WEATHER = TableSpec(
    "staging/weather",
    (
        text("icao_code", 10),
        Field("local_datetime", "timestamp_ntz"),
        Field("air_temp", "decimal(3,1)", required=True),
        Field("p0_station_lvl", "decimal(4,1)", required=True),
        Field("p_sea_lvl", "decimal(4,1)", required=True),
        Field("humidity", "int", required=True),
        text("wind_direction", 100),
        Field("wind_speed", "int"),
        Field("max_gust_speed", "int"),
        text("phenomena_observed", 100),
        text("phenomena_significant", 50),
        text("total_cloud_cover", 200, required=True),
        Field("visibility", "decimal(3,1)", required=True),
        Field("dewpoint_temp", "decimal(3,1)"),
        _LOADED_TS_FIELD,
    ),
    key=("icao_code", "local_datetime"),
    month_of="local_datetime",
)

# Detail layer: surrogate keys, derived timestamps, SCD2 weather history and dimensions.

DETAIL_FLIGHTS = TableSpec(
    "dds/flights",
    (
        Field("year", "int"),
        Field("quarter", "int"),
        Field("month", "int"),
        Field("flight_scheduled_date", "date"),
        Field("flight_actual_date", "date"),
        Field("flight_dep_scheduled_ts", "timestamp_ntz"),
        Field("flight_dep_actual_ts", "timestamp_ntz"),
        text("report_airline", 10, required=True),
        text("tail_number", 10, required=True),
        text("flight_number_reporting_airline", 15),
        Field("airport_origin_dk", "bigint"),
        text("origin_code", 5),
        Field("airport_dest_dk", "bigint"),
        text("dest_code", 5),
        Field("dep_delay_minutes", "double"),
        Field("cancelled", "int", required=True),
        text("cancellation_code", 1),
        Field("weather_delay", "double"),
        Field("air_time", "double"),
        Field("distance", "double"),
        _LOADED_TS_FIELD,
    ),
    key=(
        "flight_dep_scheduled_ts",
        "flight_number_reporting_airline",
        "origin_code",
        "dest_code",
    ),
    month_of="flight_dep_scheduled_ts",
    updates=(
        "tail_number",
        "flight_dep_actual_ts",
        "dep_delay_minutes",
        "cancelled",
        "cancellation_code",
        "air_time",
        "distance",
        "weather_delay",
        LOADED_TS,
    ),
)

WEATHER_HISTORY = TableSpec(
    "dds/weather",
    (
        Field("airport_dk", "bigint"),
        text("weather_type_dk", 6, required=True),
        *(Field(flag, "smallint", default=0) for flag in WEATHER_FLAGS),
        Field("t", "int"),
        Field("max_gws", "int"),
        Field("w_speed", "int"),
        Field(START, "timestamp_ntz"),
        Field(END, "timestamp_ntz", required=True, default=OPEN_END.isoformat()),
        Field(LOADED_TS, "timestamp_ntz"),
    ),
    key=("airport_dk", START),
    month_of=START,
)

AIRPORTS = TableSpec(
    "dds/airports",
    (
        Field("dwh_dk", "bigint"),
        Field("src_iata_id", "string", required=True),
        Field("icao_code", "string"),
    ),
    key=("dwh_dk",),
)

CANCELLATION_CODES = TableSpec(
    "dds/cancellation_codes",
    (text("cancellation_code", 1), text("reason", 25, required=True)),
    key=("cancellation_code",),
)

WEATHER_TYPES = TableSpec(
    "dds/weather_types",
    (
        text("weather_type_dk", 6),
        *(Field(flag, "smallint", required=True) for flag in WEATHER_FLAGS),
    ),
    key=("weather_type_dk",),
)

# Mart layer: the fact table, shared by multiple authors.

FACT_DEPARTURE = TableSpec(
    "mart/fact_departure",
    (
        Field("airport_origin_dk", "bigint"),
        Field("airport_destination_dk", "bigint"),
        text("weather_type_dk", 6),
        Field("flight_scheduled_ts", "timestamp_ntz"),
        Field("flight_actual_time", "timestamp_ntz"),
        text("flight_number", 15),
        Field("distance", "double"),
        text("tail_number", 20, required=True),
        text("airline", 100, required=True),
        Field("dep_delay_min", "int"),
        Field("cancelled", "smallint", required=True),
        text("cancellation_code", 1),
        Field("t", "double"),
        Field("max_gws", "int"),
        Field("w_speed", "int"),
        Field("air_time", "int"),
        text("author", 40),
        _LOADED_TS_FIELD,
    ),
    key=(
        "flight_scheduled_ts",
        "flight_number",
        "airport_origin_dk",
        "airport_destination_dk",
    ),
    month_of="flight_scheduled_ts",
    updates=("weather_type_dk", "flight_actual_time", "author", LOADED_TS),
)

LAYER_TABLES = (
    RAW_FLIGHTS,
    RAW_WEATHER,
    STAGING_FLIGHTS,
    STAGING_WEATHER,
    DETAIL_FLIGHTS,
    WEATHER_HISTORY,
    FACT_DEPARTURE,
)


def make_unconstrained_spec(
    name: str, base_spec: TableSpec, *extra_fields: Field
) -> TableSpec:
    """Build a spec with the columns of `base_spec` but no constraints, plus any extra fields."""
    return TableSpec(
        name,
        (*(Field(field.name, field.type) for field in base_spec.fields), *extra_fields),
    )


# Quarantine: rows rejected by a load, kept so that every input row is accounted for. The feeds load
# concurrently, so each has its own tables.

REJECTED_FLIGHT_LINES = TableSpec(
    "quarantine/flight_lines",
    (
        Field("feed", "string"),
        Field("file_name", "string"),
        Field("line_no", "bigint"),
        Field("problem", "string"),
        Field("column_name", "string"),
        Field("line_text", "string"),
    ),
)
REJECTED_WEATHER_LINES = make_unconstrained_spec(
    "quarantine/weather_lines", REJECTED_FLIGHT_LINES
)
MALFORMED_FLIGHTS = make_unconstrained_spec(
    "quarantine/malformed_flights", RAW_FLIGHTS, FAULTS
)
MALFORMED_WEATHER = make_unconstrained_spec(
    "quarantine/malformed_weather", RAW_WEATHER, FAULTS
)
CONFLICTING_FLIGHTS = make_unconstrained_spec(
    "quarantine/conflicting_flights", STAGING_FLIGHTS
)
UNKNOWN_STATIONS = make_unconstrained_spec(
    "quarantine/unknown_stations", STAGING_WEATHER
)
UNKEYED_FLIGHTS = make_unconstrained_spec("quarantine/unkeyed_flights", DETAIL_FLIGHTS)
CONFLICTING_VERSIONS = make_unconstrained_spec(
    "quarantine/clashing_versions", WEATHER_HISTORY
)

QUARANTINE_TABLES = (
    REJECTED_FLIGHT_LINES,
    REJECTED_WEATHER_LINES,
    MALFORMED_FLIGHTS,
    MALFORMED_WEATHER,
    CONFLICTING_FLIGHTS,
    UNKNOWN_STATIONS,
    UNKEYED_FLIGHTS,
    CONFLICTING_VERSIONS,
)

ALL_TABLES = (*LAYER_TABLES, AIRPORTS, *QUARANTINE_TABLES)

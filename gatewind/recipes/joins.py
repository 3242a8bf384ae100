"""Lookups and point-in-time joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gatewind.operators.history import END, START
from gatewind.operators.intervals import interval_join, interval_join_any_key
from gatewind.operators.lookups import left_join_using, role_playing_join
from gatewind.plans.dataset import Dataset
from gatewind.plans.detail import with_airport_keys
from gatewind.plans.dimensions import cancellation_codes, weather_types
from gatewind.plans.feeds import FLIGHTS, WEATHER
from gatewind.plans.hub import build_hub_observations
from gatewind.plans.schemas import FACT_DEPARTURE
from gatewind.plans.views import AIRPORT_CODE_ROLES, filter_author_airport

_VERSION_COLUMNS = ("airport_dk", START, END, "weather_type_dk")


def raw_flight_airport_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw flight's origin and destination surrogate keys; null for unknown codes."""
    dataset = Dataset(spark, data_dir)
    return with_airport_keys(
        dataset.raw(FLIGHTS).select(*FLIGHTS.staging.key), dataset.airports
    )


def hub_station_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hub station's staged observations with the hub's airport key."""
    dataset = Dataset(spark, data_dir)
    return build_hub_observations(dataset.raw(WEATHER), dataset.airports)


def hub_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows in the view: our flights from the hub and any author's flights to it."""
    dataset = Dataset(spark, data_dir)
    return filter_author_airport(dataset.mart, dataset.airports)


def departure_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each fact row's origin and destination codes in a role-playing dimension."""
    dataset = Dataset(spark, data_dir)
    flights = dataset.mart.select(*FACT_DEPARTURE.key)
    return role_playing_join(
        flights, dataset.airports, "dwh_dk", "src_iata_id", AIRPORT_CODE_ROLES
    )


def departure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the cancellation reason, if any, for each fact row."""
    flights = Dataset(spark, data_dir).mart.select(
        *FACT_DEPARTURE.key, "cancellation_code"
    )
    return left_join_using(flights, cancellation_codes(spark), "cancellation_code")


def departure_weather_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each fact row's weather flags in the generated weather type dimension."""
    flights = Dataset(spark, data_dir).mart.select(
        *FACT_DEPARTURE.key, "weather_type_dk"
    )
    return left_join_using(flights, weather_types(spark), "weather_type_dk")


def cancellation_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows for each seeded cancellation code."""
    mart = Dataset(spark, data_dir).mart
    usage = mart.groupBy("cancellation_code").agg(count("*").alias("flights"))
    codes = cancellation_codes(spark).rows
    return codes.join(usage, "cancellation_code", "left").fillna({"flights": 0})


def archive_weather_at_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact row to every archived version valid at its origin; versions may overlap."""
    dataset = Dataset(spark, data_dir)
    flights = dataset.mart.select(
        *FACT_DEPARTURE.key, col("airport_origin_dk").alias("airport_dk")
    )
    versions = dataset.archive.select(*_VERSION_COLUMNS)
    matched = interval_join(
        flights, versions, "airport_dk", "flight_scheduled_ts", stored=True
    )
    return matched.drop(END)


def observed_weather_for_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each row of the shared fact table to the matching version in our weather history."""
    dataset = Dataset(spark, data_dir)
    return interval_join_any_key(
        dataset.mart.select(*FACT_DEPARTURE.key),
        dataset.stored_history.select(*_VERSION_COLUMNS),
        list(AIRPORT_CODE_ROLES.values()),
        "airport_dk",
        "flight_scheduled_ts",
        prefer_first=True,
    ).drop(END)

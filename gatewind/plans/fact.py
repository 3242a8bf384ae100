"""The departure fact table: each flight with the weather in effect at its scheduled departure.

The origin's weather is used if available, falling back to the destination's at the same wall-clock
time; timestamps are never converted between time zones. The airport is chosen first, from a small
per-airport coverage table, so flights need one interval join instead of two.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, greatest, struct

from gatewind.functions.clock import timestamp_ntz_lit, year_month
from gatewind.operators.columns import conform_to_schema, project_rename
from gatewind.operators.history import END, START
from gatewind.operators.intervals import (
    compute_key_coverage,
    first_covering_key,
    interval_join,
)
from gatewind.operators.lookups import Dimension
from gatewind.operators.sieves import bloom_filtered_join
from gatewind.plans.detail import SCHEDULED_TS
from gatewind.plans.flows import (
    Flow,
    Increment,
    read_processed_rows,
    write_with_quarantine,
)
from gatewind.plans.schemas import (
    DETAIL_FLIGHTS,
    FACT_DEPARTURE,
    UNKEYED_FLIGHTS,
    WEATHER_HISTORY,
)
from gatewind.plans.settings import DEFAULT_SETTINGS, Settings
from gatewind.plans.warehouse import Warehouse
from gatewind.sources.files import ScratchDir
from gatewind.sources.tables import Load
from gatewind.spec import LOADED_TS

AIRPORT_FK_COLUMNS = ("airport_origin_dk", "airport_dest_dk")
WEATHER_COLUMNS = ("weather_type_dk", "t", "max_gws", "w_speed")

# The detail columns that identify a flight in both the detail layer and the fact table.
FLIGHT_IDENTITY_COLUMNS = [*DETAIL_FLIGHTS.key, *AIRPORT_FK_COLUMNS]

_DETAIL_COLUMN_MAPPING = {
    "airport_destination_dk": "airport_dest_dk",
    "flight_scheduled_ts": SCHEDULED_TS,
    "flight_actual_time": "flight_dep_actual_ts",
    "flight_number": "flight_number_reporting_airline",
    "airline": "report_airline",
    "dep_delay_min": "dep_delay_minutes",
}


def has_both_airport_keys() -> Column:
    return col("airport_origin_dk").isNotNull() & col("airport_dest_dk").isNotNull()


def build_weather_coverage(history: DataFrame, airports: Dimension) -> Dimension:
    """Compute the time range covered by each airport's history, with at most one row per airport."""
    return compute_key_coverage(history, "airport_dk", airports.size.rows)


def with_weather_airport(flights: DataFrame, coverage: Dimension) -> DataFrame:
    """Add `airport_dk`: the origin if it has weather coverage, else the destination, else null."""
    return first_covering_key(
        flights, coverage, AIRPORT_FK_COLUMNS, "airport_dk", SCHEDULED_TS
    )


def departures(
    flights: DataFrame,
    versions: DataFrame,
    coverage: Dimension,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build fact rows for the detail flights that have both airport keys, including cancelled ones.

    `versions` is read more than once, so pass a materialized DataFrame.
    """
    how = "left" if settings.keep_flights_without_weather else "inner"
    flights_with_airport = with_weather_airport(
        flights.filter(has_both_airport_keys()), coverage
    )
    return _to_fact_rows(
        _join_weather(flights_with_airport, versions, how), settings.author
    )


def find_unkeyed_flights(flights: DataFrame, coverage: Dimension) -> DataFrame:
    """Return flights that have weather but are excluded from the fact by a missing airport key."""
    flights_with_airport = with_weather_airport(
        flights.filter(~has_both_airport_keys()), coverage
    )
    return flights_with_airport.filter(col("airport_dk").isNotNull()).select(
        flights.columns
    )


def get_covered_months(versions: DataFrame, months: Collection[str]) -> set[str]:
    """Return the subset of `months` that overlap the validity interval of at least one version."""
    if not months:
        return set()
    month_range = struct(year_month(col(START)), year_month(col(END)))
    month_ranges = versions.agg(collect_set(month_range)).first()[0]
    return {
        month
        for month in months
        if any(first <= month <= last for first, last in month_ranges)
    }


def backfill_month(warehouse: Warehouse, month: str) -> Load:
    """Rebuild the configured author's fact rows for one month, e.g. '2024-02', from the detail layer.

    This clears stale values left by partial updates. Other months, other authors' flights and the
    watermarks are unchanged, and a month without flights is a no-op.
    """
    fact = warehouse.table(FACT_DEPARTURE)
    flights = warehouse.table(DETAIL_FLIGHTS).read([month])
    if flights.isEmpty():
        return fact.unchanged()
    history = _filter_versions_by_months(
        warehouse.table(WEATHER_HISTORY).read(), [month]
    )
    existing = fact.read([month])
    key_columns = list(FACT_DEPARTURE.key)
    with ScratchDir(warehouse.spark) as scratch:
        rebuilt = scratch.materialize(_rebuild_departures(warehouse, flights, history))
        overwritten = bloom_filtered_join(
            existing.filter(~_is_own_row(warehouse)), rebuilt, key_columns, "semi"
        )
        return fact.restate(
            existing.filter(_is_own_row(warehouse)).unionByName(overwritten), rebuilt
        )


def read_own_departures(warehouse: Warehouse, flights: DataFrame) -> DataFrame:
    """Read the configured author's fact rows for flights identified by `FLIGHT_IDENTITY_COLUMNS`."""
    return _read_stored_departures(warehouse, flights).filter(_is_own_row(warehouse))


def restate_departures(warehouse: Warehouse, flights: DataFrame) -> Load:
    """Fully rebuild the configured author's fact rows for these flights, deleting obsolete rows.

    `flights` must be materialized and have the `FLIGHT_IDENTITY_COLUMNS`. Other authors' rows are
    unchanged.
    """
    detail, history = (
        warehouse.table(spec).read() for spec in (DETAIL_FLIGHTS, WEATHER_HISTORY)
    )
    rebuilt = _rebuild_departures(
        warehouse,
        bloom_filtered_join(detail, flights, DETAIL_FLIGHTS.key, "semi"),
        history,
    )
    with ScratchDir(warehouse.spark) as scratch:
        existing = scratch.materialize(_read_stored_departures(warehouse, flights))
        other_author_rows = existing.filter(~_is_own_row(warehouse)).hint("merge")
        replacements = rebuilt.join(other_author_rows, list(FACT_DEPARTURE.key), "anti")
        return warehouse.table(FACT_DEPARTURE).restate(
            existing.filter(_is_own_row(warehouse)), replacements
        )


def _is_own_row(warehouse: Warehouse) -> Column:
    return col("author").eqNullSafe(warehouse.settings.author)


def _read_stored_departures(warehouse: Warehouse, flights: DataFrame) -> DataFrame:
    key_mapping = {
        name: _DETAIL_COLUMN_MAPPING.get(name, name) for name in FACT_DEPARTURE.key
    }
    fact = warehouse.table(FACT_DEPARTURE).read()
    return bloom_filtered_join(
        fact, project_rename(flights, key_mapping), list(key_mapping), "semi"
    )


def _rebuild_departures(
    warehouse: Warehouse, flights: DataFrame, history: DataFrame
) -> DataFrame:
    coverage = build_weather_coverage(history, warehouse.airports)
    return departures(flights, history, coverage, warehouse.settings)


def _join_weather(
    flights: DataFrame, versions: DataFrame, how: str, *, sparse: bool = False
) -> DataFrame:
    weather = versions.select(
        "airport_dk",
        START,
        END,
        *WEATHER_COLUMNS,
        col(LOADED_TS).alias("weather_loaded_ts"),
    )
    return interval_join(
        flights, weather, "airport_dk", SCHEDULED_TS, how, stored=True, sparse=sparse
    )


def _to_fact_rows(joined: DataFrame, author: str) -> DataFrame:
    column_mapping = {
        name: _DETAIL_COLUMN_MAPPING.get(name, name) for name in FACT_DEPARTURE.columns
    }
    column_mapping[LOADED_TS] = greatest(LOADED_TS, "weather_loaded_ts")
    del column_mapping["author"]
    return conform_to_schema(
        project_rename(joined, column_mapping, {"author": author}), FACT_DEPARTURE
    )


def _match_new_weather_versions(
    flights: DataFrame, new_versions: DataFrame, coverage: Dimension
) -> DataFrame:
    """Inner join flights to the new weather versions in effect at their scheduled departure.

    Lookups filter out flights at other airports and times before any shuffle.
    """
    flights_with_airport = with_weather_airport(flights, coverage).dropna(
        subset="airport_dk"
    )
    return _join_weather(flights_with_airport, new_versions, "inner", sparse=True)


def _filter_versions_by_months(
    history: DataFrame, months: Collection[str]
) -> DataFrame:
    if not months:
        return history.filter("false")
    first_month, last_month = (
        timestamp_ntz_lit(datetime.fromisoformat(f"{agg(months)}-01"))
        for agg in (min, max)
    )
    return history.filter(
        (col(END) > first_month) & (col(START) < last_month + expr("INTERVAL 1 MONTH"))
    )


def _write_fact_increment(warehouse: Warehouse, increment: Increment) -> Load:
    """Upsert changed flights joined to all weather in their months, and the rest to new weather."""
    changed_flights, new_versions = increment.changes
    detail = warehouse.table(DETAIL_FLIGHTS)
    settings = warehouse.settings
    reprocess_months = (
        set()
        if increment.is_first
        else get_covered_months(new_versions.rows, detail.months())
    )
    history = warehouse.table(WEATHER_HISTORY).read()
    relevant_versions = _filter_versions_by_months(
        history, {*changed_flights.months, *reprocess_months}
    )
    with ScratchDir(warehouse.spark) as scratch:
        coverage = build_weather_coverage(relevant_versions, warehouse.airports)
        coverage = replace(coverage, rows=scratch.materialize(coverage.rows))
        batch = departures(
            changed_flights.rows,
            _filter_versions_by_months(history, changed_flights.months),
            coverage,
            settings,
        )
        unkeyed = find_unkeyed_flights(changed_flights.rows, coverage)
        if reprocess_months:
            unchanged_flights = read_processed_rows(
                detail, increment.marker, reprocess_months
            )
            keyed_matches, unkeyed_matches = (
                _match_new_weather_versions(
                    unchanged_flights.filter(condition), new_versions.rows, coverage
                )
                for condition in (has_both_airport_keys(), ~has_both_airport_keys())
            )
            batch = batch.union(_to_fact_rows(keyed_matches, settings.author))
            unkeyed = unkeyed.union(unkeyed_matches.select(unkeyed.columns))
        return write_with_quarantine(
            lambda: warehouse.table(FACT_DEPARTURE).upsert(
                batch, settings.updates(FACT_DEPARTURE)
            ),
            warehouse.table(UNKEYED_FLIGHTS),
            unkeyed,
            increment.label,
        )


FACT_FLOW = Flow(
    name="fact_departure",
    target=FACT_DEPARTURE,
    sources=lambda warehouse: [
        warehouse.table(DETAIL_FLIGHTS),
        warehouse.table(WEATHER_HISTORY),
    ],
    write=_write_fact_increment,
)

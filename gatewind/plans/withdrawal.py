"""Roll back a bad load from every layer while preserving the data from all other loads.

Only the keys affected by the load are rebuilt from the remaining raw rows, and only changed rows
are written. Raw rows are deleted last, so an interrupted run can be retried.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, coalesce, col, explode, lit

from gatewind.functions.clock import timestamp_ntz_lit
from gatewind.operators.history import END, OPEN_END, START
from gatewind.operators.intervals import interval_join
from gatewind.operators.lookups import left_join_using
from gatewind.operators.sieves import bloom_filtered_join
from gatewind.plans import detail, fact
from gatewind.plans.feeds import FEEDS, FLIGHTS, WEATHER, Feed
from gatewind.plans.refresh import refresh_layers
from gatewind.plans.schemas import DETAIL_FLIGHTS, WEATHER_HISTORY
from gatewind.plans.staging import deduplicate_with_ranks
from gatewind.plans.warehouse import Warehouse
from gatewind.session import run_concurrently
from gatewind.sources.files import ScratchDir
from gatewind.sources.tables import Load
from gatewind.spec import LOADED_TS


def roll_back_loads(
    warehouse: Warehouse,
    flights_ts: datetime | None = None,
    weather_ts: datetime | None = None,
) -> Load:
    """Delete the raw rows with the given load timestamps and return the resulting fact table load.

    Corrections from those loads are reverted, resends previously discarded in their favor are
    restored, and gaps left in the history are closed. Pending loads are processed first. Fact rows
    from other authors are preserved, as is the quarantine, which serves as an audit trail of
    rejected rows. Unknown timestamps have no effect.
    """
    refresh_layers(warehouse)
    load_timestamps = {FLIGHTS.name: flights_ts, WEATHER.name: weather_ts}
    is_bad_load = {
        name: col(LOADED_TS) == timestamp_ntz_lit(ts) if ts else lit(False)
        for name, ts in load_timestamps.items()
    }
    with ScratchDir(warehouse.spark) as scratch:
        flight_keys, observation_keys = run_concurrently(
            warehouse.spark,
            lambda: _restate_flights(warehouse, is_bad_load[FLIGHTS.name], scratch),
            lambda: _restate_weather(warehouse, is_bad_load[WEATHER.name], scratch),
        )
        affected = flight_keys.unionByName(
            _find_affected_flights(warehouse, observation_keys, scratch)
        ).distinct()
        load = fact.restate_departures(warehouse, scratch.materialize(affected))
    predicates = {warehouse.table(feed.raw): is_bad_load[feed.name] for feed in FEEDS}
    delete_tasks = (
        partial(table.delete, table.read().filter(predicates[table]))
        for table in predicates
    )
    downstream_flows = (detail.DDS_FLIGHTS, detail.DDS_WEATHER, fact.FACT_FLOW)
    skip_tasks = (partial(flow.skip_pending, warehouse) for flow in downstream_flows)
    run_concurrently(warehouse.spark, *delete_tasks, *skip_tasks)
    return load


def _restate_staging(
    warehouse: Warehouse, feed: Feed, is_bad_load: Column, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Restate staging and return the bad load's typed rows and the rebuilt rows for their keys."""
    raw = warehouse.table(feed.raw).read()
    table = warehouse.table(feed.staging)
    key = list(feed.staging.key)
    removed = scratch.materialize(feed.typed(raw.filter(is_bad_load)))
    remaining = bloom_filtered_join(
        feed.typed(raw.filter(~is_bad_load)), removed, key, "semi"
    )
    rebuilt = scratch.materialize(deduplicate_with_ranks(feed, remaining))
    table.restate(
        bloom_filtered_join(table.read(with_notes=True), removed, key, "semi"), rebuilt
    )
    return removed, rebuilt


def _restate_flights(
    warehouse: Warehouse, is_bad_load: Column, scratch: ScratchDir
) -> DataFrame:
    """Restate the affected flights and return their `FLIGHT_IDENTITY_COLUMNS`."""
    removed, rebuilt = (
        detail.build_detail_flights(df, warehouse.airports, warehouse.settings)
        for df in _restate_staging(warehouse, FLIGHTS, is_bad_load, scratch)
    )
    table = warehouse.table(DETAIL_FLIGHTS)
    flight_keys = removed.select(fact.FLIGHT_IDENTITY_COLUMNS)
    table.restate(
        bloom_filtered_join(table.read(), flight_keys, DETAIL_FLIGHTS.key, "semi"),
        rebuilt,
    )
    return flight_keys


def _restate_weather(
    warehouse: Warehouse, is_bad_load: Column, scratch: ScratchDir
) -> DataFrame:
    """Restate the affected observations and return their airport keys and times (as `since`)."""
    removed, rebuilt = (
        detail.classify_observations(
            detail.with_station_airport(df, warehouse.airports), warehouse.settings
        )
        for df in _restate_staging(warehouse, WEATHER, is_bad_load, scratch)
    )
    detail.restate_history(warehouse.table(WEATHER_HISTORY), rebuilt, dropped=removed)
    return removed.select(
        *detail.AIRPORT_KEY_COLUMNS, col(START).alias("since")
    ).distinct()


def _find_affected_flights(
    warehouse: Warehouse, observation_keys: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Find flights scheduled between an affected observation and the next remaining one.

    Observations at both the origin and the destination are considered.
    """
    history = warehouse.table(WEATHER_HISTORY).read().select(*WEATHER_HISTORY.key, END)
    matched = interval_join(observation_keys, history, "airport_dk", "since", "left")
    coverage = fact.build_weather_coverage(history, warehouse.airports)
    interval_end = coalesce(END, col("span")[START], timestamp_ntz_lit(OPEN_END))
    intervals = scratch.materialize(
        left_join_using(matched, coverage, "airport_dk")
        .groupBy("airport_dk", interval_end.alias(END))
        .agg(F.min("since").alias(START))
    )
    flights = (
        warehouse.table(DETAIL_FLIGHTS).read().select(fact.FLIGHT_IDENTITY_COLUMNS)
    )
    flight_airports = flights.withColumn(
        "airport_dk", explode(array_distinct(array(*fact.AIRPORT_FK_COLUMNS)))
    )
    affected = interval_join(
        flight_airports,
        intervals,
        "airport_dk",
        detail.SCHEDULED_TS,
        stored=True,
        sparse=True,
    )
    return affected.select(fact.FLIGHT_IDENTITY_COLUMNS)

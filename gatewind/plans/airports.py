"""Sync with the external airport dimension as airports are added, rekeyed or assigned stations.

The stored dimension is the version that the warehouse layers are consistent with, and it is
replaced last, so a run that fails partway can simply be rerun. The fact pipeline then picks up the
changed flights and new weather like any other changes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from gatewind.operators.lookups import (
    Dimension,
    assign_surrogate_keys,
    lookup_surrogate_key,
)
from gatewind.operators.sizing import broadcast_if_small
from gatewind.operators.tallies import union_all
from gatewind.plans.detail import (
    AIRPORT_KEY_COLUMNS,
    classify_observations,
    restate_history,
)
from gatewind.plans.dimensions import build_airport_dimension, build_station_dimension
from gatewind.plans.fact import AIRPORT_FK_COLUMNS, read_own_departures
from gatewind.plans.schemas import (
    AIRPORTS,
    DETAIL_FLIGHTS,
    FACT_DEPARTURE,
    STAGING_WEATHER,
    WEATHER_HISTORY,
)
from gatewind.plans.warehouse import Warehouse
from gatewind.session import run_concurrently
from gatewind.sources.files import ScratchDir

log = logging.getLogger(__name__)

_MAX_CONFLICTS_SHOWN = 20


def sync_airports(warehouse: Warehouse, source_df: DataFrame) -> Warehouse:
    """Sync the detail layer with the source airports and return a warehouse that uses them.

    Airports are matched by code. The source is rejected if it has duplicate keys or codes.
    """
    table = warehouse.table(AIRPORTS)
    source_df = source_df.select(AIRPORTS.columns)
    if not table.exists():
        table.overwrite(
            source_df, audit=lambda load: build_airport_dimension(load.rows()).check()
        )
    elif not source_df.exceptAll(stored := table.read()).isEmpty():
        build_airport_dimension(source_df).check()
        with ScratchDir(warehouse.spark) as scratch_dir:
            updated_dim = build_airport_dimension(
                scratch_dir.materialize(reconcile_airports(stored, source_df))
            )
            old_stations, new_stations = (
                build_station_dimension(dim).rows
                for dim in (build_airport_dimension(stored), updated_dim)
            )
            removed_stations, added_stations = (
                broadcast_if_small(
                    scratch_dir.materialize(left.exceptAll(right).dropna())
                )
                for left, right in (
                    (old_stations, new_stations),
                    (new_stations, old_stations),
                )
            )
            run_concurrently(
                warehouse.spark,
                lambda: _reassign_station_weather(
                    warehouse, removed_stations, added_stations
                ),
                lambda: _rekey_flights(
                    warehouse, updated_dim, removed_stations, scratch_dir
                ),
            )
            table.restate(stored, updated_dim.rows)
    return warehouse.using(build_airport_dimension(table.read()))


def reconcile_airports(stored: DataFrame, source_df: DataFrame) -> DataFrame:
    """Combine the source airports with stored ones missing from it, such as inferred members.

    The source takes precedence on conflicts: a stored airport gets a new surrogate key if the
    source uses its key, and a null station if the source uses its station.
    """
    stored_only_df = stored.join(source_df, "src_iata_id", "anti")
    source_stations = source_df.select(
        "icao_code", lit(True).alias("claimed")
    ).distinct()
    station_code = when(isnull("claimed"), col("icao_code"))
    stored_only_df = stored_only_df.join(
        source_stations, "icao_code", "left"
    ).withColumn("icao_code", station_code)
    conflicting_df = stored_only_df.join(source_df, "dwh_dk", "semi")
    if conflicts := conflicting_df.select("src_iata_id", "dwh_dk").take(
        _MAX_CONFLICTS_SHOWN
    ):
        log.warning(
            "listed airports have taken these keys, which are replaced: %s",
            dict(conflicts),
        )
    rekeyed_df = assign_surrogate_keys(
        conflicting_df, stored.union(source_df), "src_iata_id", "dwh_dk"
    )
    airport_dfs = [
        source_df,
        stored_only_df.join(source_df, "dwh_dk", "anti"),
        rekeyed_df,
    ]
    return union_all(airport_dfs).select(AIRPORTS.columns)


def _reassign_station_weather(
    warehouse: Warehouse, removed_stations: DataFrame, added_stations: DataFrame
) -> None:
    """Restate weather history so a station's staged observations move from its old airport to the new."""
    staged_df = warehouse.table(STAGING_WEATHER).read()
    old_observations, new_observations = (
        classify_observations(staged_df.join(stations, "icao_code"), warehouse.settings)
        for stations in (removed_stations, added_stations)
    )
    restate_history(
        warehouse.table(WEATHER_HISTORY), new_observations, dropped=old_observations
    )


def _rekey_flights(
    warehouse: Warehouse,
    airports: Dimension,
    removed_stations: DataFrame,
    scratch_dir: ScratchDir,
) -> None:
    """Upsert flights whose airport keys changed or whose origin lost its weather station.

    This pipeline's fact rows under the old keys are deleted first, while the detail rows can still
    identify them.
    """
    table = warehouse.table(DETAIL_FLIGHTS)
    roles = {"new_origin": "origin_code", "new_destination": "dest_code"}
    affected_origins = removed_stations.select(
        col(*AIRPORT_KEY_COLUMNS).alias(AIRPORT_FK_COLUMNS[0]),
        lit(True).alias("bereft"),
    )
    flights_df = scratch_dir.materialize(
        lookup_surrogate_key(table.read(), airports, "src_iata_id", "dwh_dk", roles)
        .withColumn("rekeyed", struct(*AIRPORT_FK_COLUMNS) != struct(*roles))
        .join(affected_origins, AIRPORT_FK_COLUMNS[0], "left")
        .filter("rekeyed OR bereft")
    )
    warehouse.table(FACT_DEPARTURE).delete(
        read_own_departures(warehouse, flights_df.filter("rekeyed"))
    )
    table.upsert(
        flights_df.withColumns(dict(zip(AIRPORT_FK_COLUMNS, map(col, roles)))),
        AIRPORT_FK_COLUMNS,
    )

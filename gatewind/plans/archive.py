"""Maintenance of weather history that was written by another loader and may be inconsistent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gatewind.operators.history import scd2_close_open, scd2_repair_chain
from gatewind.operators.sizing import broadcast_if_small
from gatewind.operators.tallies import count_rows_by_key
from gatewind.plans.detail import AIRPORT_KEY_COLUMNS, has_whole_chains
from gatewind.plans.flows import write_with_quarantine
from gatewind.plans.schemas import CONFLICTING_VERSIONS, WEATHER_HISTORY
from gatewind.plans.warehouse import Warehouse
from gatewind.sources.files import materialize
from gatewind.sources.tables import Load, Table


def close_open_versions(history: Table, batch: DataFrame) -> Load:
    """Close each open SCD2 version where the batch supersedes it. Only closed versions are written."""
    return history.apply(scd2_close_open(history.read(), batch, AIRPORT_KEY_COLUMNS))


def repair_history(history: Table) -> Load:
    """Repair gaps, overlaps and incorrectly open versions by updating only end timestamps."""
    return history.apply(
        scd2_repair_chain(history.read(), AIRPORT_KEY_COLUMNS), audit=has_whole_chains
    )


def append_non_conflicting_versions(
    warehouse: Warehouse, incoming: DataFrame
) -> DataFrame:
    """Append each airport's versions unchanged, skipping the airport if any start time already exists.

    Conflicting versions are quarantined. Returns row counts and a `status` per airport.
    `incoming` is read several times, so pass a materialized DataFrame.
    """
    history = warehouse.table(WEATHER_HISTORY)
    existing = history.read()
    conflicts = materialize(incoming.join(existing, list(WEATHER_HISTORY.key), "semi"))
    rejected_airports = broadcast_if_small(
        conflicts.select(AIRPORT_KEY_COLUMNS).distinct()
    )
    load = write_with_quarantine(
        lambda: history.append(
            incoming.join(rejected_airports, AIRPORT_KEY_COLUMNS, "anti")
        ),
        warehouse.table(CONFLICTING_VERSIONS),
        conflicts,
        label=None,
    )
    count_inputs = {
        "rows_before": existing,
        "offered_rows": incoming,
        "clashing_rows": conflicts,
    }
    status = (
        when(col("offered_rows") == 0, "idle")
        .when(col("clashing_rows") > 0, "refused")
        .otherwise("appended")
    )
    counts = count_rows_by_key(
        AIRPORT_KEY_COLUMNS, {**count_inputs, "rows_after": load.rows()}
    )
    return counts.select(
        *AIRPORT_KEY_COLUMNS, *count_inputs, status.alias("status"), "rows_after"
    )

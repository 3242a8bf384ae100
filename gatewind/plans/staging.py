"""Load raw data into staging: cast types, quarantine malformed rows and deduplicate by key."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from gatewind.operators.columns import deduplicate_rows
from gatewind.operators.merge import (
    claim_if_earlier,
    fold_into,
    fold_ranked_versions,
    keep_first_version,
)
from gatewind.operators.sizing import repartition_if_underutilized
from gatewind.plans.feeds import FLIGHTS, WEATHER, Feed
from gatewind.plans.flows import (
    Flow,
    Increment,
    read_pending_changes,
    write_with_quarantine,
)
from gatewind.plans.schemas import STAGING_FLIGHTS
from gatewind.plans.warehouse import Warehouse
from gatewind.sources.markers import Marker
from gatewind.sources.tables import Load, snapshot_table
from gatewind.spec import LOADED_TS, TableSpec

# Typed flight records without a load timestamp. Each version of a flight is a separate record.
FLIGHT_RECORDS = TableSpec(
    "staging/flight_records",
    tuple(field for field in STAGING_FLIGHTS.fields if field.name != LOADED_TS),
    month_of="flight_date",
)
FLIGHT_SNAPSHOT = replace(FLIGHT_RECORDS, name="etl/flight_snapshot")


def deduplicate_with_ranks(feed: Feed, typed_df: DataFrame) -> DataFrame:
    """Deduplicate typed rows by key, including any rank columns staging uses to order versions."""
    deduplicate = fold_ranked_versions if feed.takes_corrections else keep_first_version
    return deduplicate(typed_df, feed.staging)


def write_staging(warehouse: Warehouse, feed: Feed, typed_df: DataFrame) -> Load:
    """Merge typed rows into staging, applying flight corrections and keeping first observations.

    Versions are ordered by `loaded_ts` rather than processing time, so the result is the same
    regardless of how loads are batched, ordered or replayed.
    """
    merge_rule = partial(
        fold_into if feed.takes_corrections else claim_if_earlier, spec=feed.staging
    )
    return warehouse.table(feed.staging).merge(
        deduplicate_with_ranks(feed, typed_df), merge_rule
    )


def stage_rows(warehouse: Warehouse, feed: Feed, raw: DataFrame, label: str) -> Load:
    """Write the valid rows of a stored raw batch to staging and quarantine the malformed ones."""
    return write_with_quarantine(
        lambda: write_staging(warehouse, feed, feed.typed(raw)),
        warehouse.table(feed.quarantine),
        feed.malformed(raw),
        label,
    )


def _build_staging_flow(feed: Feed) -> Flow:
    def write(warehouse: Warehouse, increment: Increment) -> Load:
        return stage_rows(
            warehouse,
            feed,
            repartition_if_underutilized(increment.rows),
            increment.label,
        )

    return Flow(
        name=f"stage_{feed.name}",
        target=feed.staging,
        sources=lambda warehouse: [warehouse.raw_source(feed)],
        write=write,
    )


STAGE_FLIGHTS = _build_staging_flow(FLIGHTS)
STAGE_WEATHER = _build_staging_flow(WEATHER)


def snapshot_flight_increment(
    warehouse: Warehouse, watermark: datetime | None, *, keep_existing: bool = False
) -> DataFrame:
    """Snapshot distinct typed flight records loaded after `watermark`, for inspection or export.

    Overwrites the previous snapshot unless `keep_existing` is set, e.g. for an initial load.
    """
    raw_df = read_pending_changes(warehouse.raw_source(FLIGHTS), Marker(watermark)).rows
    records_df = deduplicate_rows(FLIGHTS.typed(raw_df))
    return snapshot_table(
        warehouse.table(FLIGHT_SNAPSHOT), records_df, keep_existing=keep_existing
    )

"""Incremental flows. A run reads the loads after its watermark, writes, then advances the watermark.

Writes are idempotent, so a run that fails at any point can safely be retried. The first run has no
watermark and performs a full initial load.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gatewind.functions.clock import timestamp_ntz_lit
from gatewind.operators.increments import filter_increment
from gatewind.operators.tallies import union_all
from gatewind.plans.warehouse import Warehouse
from gatewind.session import run_concurrently
from gatewind.sources.markers import Marker
from gatewind.sources.tables import Changes, Load, Table
from gatewind.spec import LOADED_TS, TableSpec

log = logging.getLogger(__name__)

Source = Table | DataFrame
Result = TypeVar("Result")


@dataclass(frozen=True)
class Increment:
    """The input of one run: each source's `changes`, whose latest load timestamp is `through`.

    `label` is an idempotency key shared by all attempts from the same watermark, so retries don't
    append duplicates.
    """

    changes: Sequence[Changes]
    through: datetime
    cursors: dict[str, int]
    label: str
    marker: Marker

    @property
    def is_first(self) -> bool:
        return self.marker == Marker()

    @property
    def rows(self) -> DataFrame:
        """The rows of the first source, which for most flows is the only one."""
        return self.changes[0].rows


@dataclass(frozen=True)
class Flow:
    """An incremental load in which `write` applies an increment of the `sources` to the `target`."""

    name: str
    target: TableSpec
    sources: Callable[[Warehouse], Sequence[Source]]
    write: Callable[[Warehouse, Increment], Load]

    def pending(self, warehouse: Warehouse) -> Increment | None:
        """Return the next increment, if any. Rows that arrive afterwards are left for a later run."""
        marker = warehouse.markers.marker(self.name)
        sources = self.sources(warehouse)
        changes = [read_pending_changes(source, marker) for source in sources]
        load_timestamps = [
            source_changes.rows.select(LOADED_TS) for source_changes in changes
        ]
        max_loaded_ts = (
            union_all(load_timestamps).agg(F.max(LOADED_TS)).first()[0]
            if load_timestamps
            else None
        )
        if max_loaded_ts is None:
            return None
        cursors = {}
        for index, (source, source_changes) in enumerate(zip(sources, changes)):
            if isinstance(source, Table):
                cursors[source.spec.name] = source_changes.last_load
            else:
                changes[index] = replace(
                    source_changes,
                    rows=filter_increment(source_changes.rows, through=max_loaded_ts),
                )
        label = (
            f"{self.name} after {marker.newest_load} {sorted(marker.cursors.items())}"
        )
        return Increment(changes, max_loaded_ts, cursors, label, marker)

    def run(self, warehouse: Warehouse) -> Load:
        """Load the pending increment. Without new rows, the table and watermark are unchanged."""
        increment = self.pending(warehouse)
        if increment is None:
            log.info("%s: nothing new", self.name)
            return warehouse.table(self.target).unchanged()
        load = self.write(warehouse, increment)
        warehouse.markers.advance(self.name, increment.through, increment.cursors)
        log.info(
            "%s: loaded through %s into %s",
            self.name,
            increment.through,
            sorted(load.months),
        )
        return load

    def skip_pending(self, warehouse: Warehouse) -> None:
        """Advance the watermark without writing, for when the target already has the pending rows."""
        if increment := self.pending(warehouse):
            warehouse.markers.advance(self.name, increment.through, increment.cursors)


def read_pending_changes(source: Source, marker: Marker) -> Changes:
    """Read a source's rows after a watermark, by cursor if available, otherwise by load timestamp."""
    if isinstance(source, Table) and marker.cursors:
        return source.changes(marker.cursors.get(source.spec.name, 0))
    all_changes = (
        source.changes() if isinstance(source, Table) else Changes(source, (), 0)
    )
    return replace(
        all_changes, rows=filter_increment(all_changes.rows, marker.newest_load)
    )


def read_processed_rows(
    table: Table, marker: Marker, months: Collection[str]
) -> DataFrame:
    """Read a keyed table's rows in the given months, excluding those from `read_pending_changes`."""
    if marker.cursors:
        return table.unchanged_since(marker.cursors.get(table.spec.name, 0), months)
    is_new = (
        col(LOADED_TS) > timestamp_ntz_lit(marker.newest_load)
        if marker.newest_load
        else lit(True)
    )
    return table.read(months).filter(~is_new.eqNullSafe(True))


def write_with_quarantine(
    write: Callable[[], Result],
    quarantine: Table,
    rejected_rows: DataFrame,
    label: str | None,
) -> Result:
    """Run `write` while concurrently appending the rejected rows to their quarantine table."""
    result, _ = run_concurrently(
        quarantine.spark, write, lambda: quarantine.append(rejected_rows, label)
    )
    return result

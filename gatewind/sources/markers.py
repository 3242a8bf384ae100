"""Persisted load markers (high-water marks) that track each flow's incremental progress."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gatewind.operators.columns import create_literal_df
from gatewind.operators.increments import FLOW_NAME
from gatewind.sources.files import Location
from gatewind.spec import LOADED_TS, Field, TableSpec

LOAD_MARKERS = TableSpec(
    "etl/load_markers", (Field(FLOW_NAME, "string"), Field(LOADED_TS, "timestamp_ntz"))
)


@dataclass(frozen=True)
class Marker:
    """The latest load timestamp a flow has processed, and its last load number per source table.

    Source tables are tracked by load number (`cursors`), so their rows may have any `loaded_ts`.
    `newest_load` applies only to rows that don't come from a table, and to markers without cursors.
    """

    newest_load: datetime | None = None
    cursors: Mapping[str, int] = field(default_factory=dict)


class MarkerStore:
    """Stores markers as numbered JSON files, one directory per flow. The latest file is current."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Location(spark, f"{root}/{LOAD_MARKERS.name}")

    def all(self) -> dict[str, datetime]:
        flows = {path.partition("/")[0] for path in self._folder.glob("*/*.json")}
        return {flow: self.read(flow) for flow in sorted(flows)}

    def rows(self) -> DataFrame:
        """Return each flow's marker timestamp as a DataFrame, for use in queries."""
        records = [
            (flow, timestamp.isoformat()) for flow, timestamp in self.all().items()
        ]
        return create_literal_df(self._folder.spark, LOAD_MARKERS, records)

    def read(self, flow: str) -> datetime | None:
        """Return the flow's marker timestamp, or None if it has never completed a run."""
        return self.marker(flow).newest_load

    def marker(self, flow: str) -> Marker:
        return self._last_run(flow)[1]

    def advance(
        self,
        flow: str,
        latest_load_ts: datetime | None,
        cursors: Mapping[str, int] | None = None,
    ) -> None:
        """Advance the flow's marker atomically. Call this only after the flow's write succeeds.

        The timestamp never decreases. A `latest_load_ts` of None (an empty batch) is a no-op.
        """
        if latest_load_ts is None:
            return
        last_run, old_marker = self._last_run(flow)
        max_ts = max(latest_load_ts, old_marker.newest_load or latest_load_ts)
        new_marker = Marker(max_ts, {**old_marker.cursors, **(cursors or {})})
        if new_marker != old_marker:
            content = json.dumps(
                {"newest_load": max_ts.isoformat(), "cursors": new_marker.cursors}
            )
            self._file(flow, last_run + 1).publish_text(content)

    def _last_run(self, flow: str) -> tuple[int, Marker]:
        """Find the last run by exponential search, since listing would get slower with each run."""
        last_run, step = 0, 1
        while step:
            if self._file(flow, last_run + step).exists():
                last_run, step = last_run + step, 2 * step
            else:
                step //= 2
        if not last_run:
            return 0, Marker()
        payload = json.loads(self._file(flow, last_run).read_text())
        return last_run, Marker(
            datetime.fromisoformat(payload["newest_load"]), payload["cursors"]
        )

    def _file(self, flow: str, run_number: int) -> Location:
        return self._folder / f"{flow}/{run_number:08d}.json"

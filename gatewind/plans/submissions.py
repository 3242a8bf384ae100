"""Load concurrent submissions from multiple teams into the shared fact table.

Each team writes to its own outbox table, so teams never block or overwrite each other. One flow
merges all pending submissions into the fact table as a single load.
"""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from gatewind.operators.merge import apply_corrections
from gatewind.operators.sieves import split_duplicate_candidates
from gatewind.operators.tallies import union_all
from gatewind.plans.flows import Flow, Increment
from gatewind.plans.schemas import FACT_DEPARTURE
from gatewind.plans.warehouse import Warehouse
from gatewind.sources.files import Location
from gatewind.sources.tables import Load, Table

_SUBMISSIONS_FOLDER = "mart/submitted"


def submit_departures(
    warehouse: Warehouse, team: str, df: DataFrame, load_ts: datetime | None = None
) -> Load:
    """Validate a team's fact rows and atomically queue them for the next refresh."""
    if not re.fullmatch(r"[0-9A-Za-z]\w*", team):
        raise ValueError(f"{team!r} isn't a name of letters, digits and underscores")
    return _get_outbox_table(warehouse, team).upsert(df, load_ts=load_ts)


def _get_outbox_table(warehouse: Warehouse, team: str) -> Table:
    return warehouse.table(
        replace(FACT_DEPARTURE, name=f"{_SUBMISSIONS_FOLDER}/{team}")
    )


def _list_outbox_tables(warehouse: Warehouse) -> list[Table]:
    teams = Location(warehouse.spark, f"{warehouse.root}/{_SUBMISSIONS_FOLDER}").glob(
        "*"
    )
    return [_get_outbox_table(warehouse, team) for team in teams]


def _write_submissions(warehouse: Warehouse, increment: Increment) -> Load:
    """Upsert submissions, applying different teams' rows for the same flight in load time order."""
    submitted_df = union_all(change_set.rows for change_set in increment.changes)
    duplicate_candidates_df, unique_df = split_duplicate_candidates(
        submitted_df, FACT_DEPARTURE.key
    )
    deduplicated_df = apply_corrections(
        duplicate_candidates_df, FACT_DEPARTURE
    ).unionByName(unique_df)
    return warehouse.table(FACT_DEPARTURE).upsert(deduplicated_df)


SUBMISSIONS_FLOW = Flow(
    name="submissions",
    target=FACT_DEPARTURE,
    sources=_list_outbox_tables,
    write=_write_submissions,
)

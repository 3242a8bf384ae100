"""Table storage layout: plain partitioned Parquet, with one directory per load.

    <table>/generation=1/load=00000004-<tag>/load_action=updated/part_month=202401/*.parquet

A load contains only the rows it inserted, updated or deleted. A row is current unless it is
deleted or superseded by a later load. Each generation starts with a full load of the table, and
only the latest generation is active.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, year

from gatewind.operators.columns import create_empty_df
from gatewind.operators.merge import ACTION_COLUMN, DELETED, INSERTED, KEPT
from gatewind.operators.sieves import bloom_filtered_join
from gatewind.operators.sizing import SizeEstimate, measure_size
from gatewind.operators.tallies import union_all
from gatewind.sources.files import Location
from gatewind.spec import Field, TableSpec

LOAD, MONTH = "load", "part_month"

# Sentinel month values, for unpartitioned tables and for rows that violate a constraint.
NO_MONTH, UNFIT = 0, -1

# Load actions that never supersede an earlier row.
_INITIAL_LOAD_ACTIONS = (INSERTED, KEPT)


@dataclass(frozen=True, order=True)
class LoadFolder:
    """The directory of one load under `base`. Load numbers keep increasing across generations."""

    number: int
    generation: int
    tag: str
    base: str

    @classmethod
    def all_under(cls, base: Location) -> list[LoadFolder]:
        split_paths = (
            re.split("[=/-]", path) for path in base.glob(f"generation=*/{LOAD}=*-*")
        )
        return sorted(
            cls(int(tokens[3]), int(tokens[1]), tokens[4], base.path)
            for tokens in split_paths
        )

    @property
    def generation_path(self) -> str:
        return f"{self.base}/generation={self.generation}"

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.tag}"

    @property
    def path(self) -> str:
        return f"{self.generation_path}/{LOAD}={self.name}"

    def list_parts(self, spark: SparkSession) -> list[LoadPartition]:
        paths = Location(spark, self.path).glob(f"{ACTION_COLUMN}=*/{MONTH}=*")
        split_paths = (re.split("[=/]", path) for path in paths)
        return [
            LoadPartition(self, action, int(month))
            for _, action, _, month in split_paths
        ]


@dataclass(frozen=True)
class LoadPartition:
    """One partition of a load, identified by load action and month."""

    load: LoadFolder
    action: str
    month_number: int

    @property
    def path(self) -> str:
        return f"{self.load.path}/{ACTION_COLUMN}={self.action}/{MONTH}={self.month_number}"

    @property
    def month(self) -> str:
        """The month as a string, e.g. '2024-01'."""
        return f"{self.month_number // 100:04d}-{self.month_number % 100:02d}"

    @property
    def revises(self) -> bool:
        return self.action not in _INITIAL_LOAD_ACTIONS


LoadPartitions = Sequence[LoadPartition]


def month_number(spec: TableSpec) -> Column:
    """Return a row's month as an integer, e.g. 202402, which sorts much faster than a string."""
    if not spec.month_of:
        return lit(NO_MONTH)
    return year(spec.month_of) * 100 + F.month(spec.month_of)


def get_partition_months(partitions: LoadPartitions) -> set[str]:
    return {p.month for p in partitions}


def filter_partitions_by_month(
    partitions: LoadPartitions, months: Collection[str] | None
) -> list[LoadPartition]:
    """Return the partitions in the given months, or all of them if `months` is None."""
    return [p for p in partitions if months is None or p.month in months]


def scan_partitions(
    spark: SparkSession, spec: TableSpec, partitions: LoadPartitions
) -> DataFrame:
    """Read all rows of the partitions, including `spec.notes`, `load` and `load_action`."""
    storage_spec = spec.extended(
        *spec.notes, Field(LOAD, "string"), Field(ACTION_COLUMN, "string")
    )
    scans = [
        spark.read.schema(storage_spec.ddl)
        .option("basePath", base)
        .parquet(*(p.path for p in group))
        for base, group in groupby(partitions, lambda p: p.load.base)
    ]
    return (
        union_all(scans).select(storage_spec.columns)
        if scans
        else create_empty_df(spark, storage_spec)
    )


def read_latest_rows(
    spark: SparkSession,
    spec: TableSpec,
    partitions: LoadPartitions,
    size_cache: dict[frozenset[LoadPartition], SizeEstimate],
) -> DataFrame:
    """Like `scan_partitions`, but exclude rows superseded by a later load in `partitions`.

    Partitions with no later update or delete in their month are scanned without a join. The size of
    the revised keys is measured before the anti join and kept in `size_cache` for later reads.
    """
    revisions = sorted((p for p in partitions if p.revises), key=lambda p: p.load)
    last_revision_by_month = {p.month: p.load.number for p in revisions}
    maybe_stale, up_to_date = [], []
    for p in partitions:
        (
            maybe_stale
            if p.load.number < last_revision_by_month.get(p.month, 0)
            else up_to_date
        ).append(p)
    if not maybe_stale:
        return scan_partitions(spark, spec, partitions)
    revisions = filter_partitions_by_month(revisions, get_partition_months(maybe_stale))
    revised_keys_df = scan_partitions(spark, spec, revisions).select(
        *spec.identity, LOAD
    )
    revised_keys_df = (
        revised_keys_df if spec.key else revised_keys_df.distinct()
    ).alias("later")
    if (cache_key := frozenset(revisions)) not in size_cache:
        size_cache[cache_key] = measure_size(revised_keys_df)
    stored_df = scan_partitions(spark, spec, maybe_stale).alias("stored")
    supersedes = expr(_supersedes_condition_sql(spec))
    latest_df = bloom_filtered_join(
        stored_df,
        revised_keys_df,
        spec.identity,
        "anti",
        on=supersedes,
        size=size_cache[cache_key],
    )
    return latest_df.union(scan_partitions(spark, spec, up_to_date))


def current_rows_sql(spec: TableSpec, generation_path: str) -> str:
    """Build a standalone SQL query for the current rows that re-lists the directory on each run."""
    return f"""
        WITH written AS (SELECT * FROM {parquet_sql(generation_path)})
        SELECT {", ".join(f"`{name}`" for name in spec.columns)} FROM written AS stored
        WHERE {ACTION_COLUMN} != '{DELETED}' AND NOT EXISTS (
            SELECT 1 FROM written AS later
            WHERE later.{ACTION_COLUMN} NOT IN {_INITIAL_LOAD_ACTIONS} AND {_supersedes_condition_sql(spec)})"""


def parquet_sql(path: str) -> str:
    """Return the SQL table reference for a Parquet directory."""
    return f"parquet.`{path.replace('`', '``')}`"


def _supersedes_condition_sql(spec: TableSpec) -> str:
    equality_op = "=" if spec.key else "<=>"
    conditions = (
        f"later.`{name}` {equality_op} stored.`{name}`" for name in spec.identity
    )
    return " AND ".join([*conditions, f"later.{LOAD} > stored.{LOAD}"])

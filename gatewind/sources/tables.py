"""Append-only Parquet tables with atomic loads.

A load follows write-audit-publish: Spark writes the changed rows to a hidden staging directory,
they are validated there, and a single rename commits them to the table. As a result, a load writes
no more than its batch, a failed load leaves nothing behind, readers never see a partial load, and a
task retried after executor loss still finds its input. A table supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from gatewind.functions.flags import concat_matching_names
from gatewind.operators.columns import (
    apply_defaults,
    conform_to_schema,
    create_empty_df,
)
from gatewind.operators.constraints import (
    build_violation_conditions,
    enforce_unique_key,
    is_unfit,
    raise_on_violations,
)
from gatewind.operators.merge import (
    ACTION_COLUMN,
    DELETED,
    INSERTED,
    KEPT,
    UPDATED,
    find_new_rows,
    prefilter_target,
    restate,
    upsert,
    with_load_action,
)
from gatewind.operators.sieves import bloom_filtered_join, split_by_bloom_filter
from gatewind.operators.sizing import SizeEstimate, is_large_row_count
from gatewind.operators.tallies import union_all
from gatewind.sources import layout
from gatewind.sources.files import Location, ScratchDir, write_partitioned
from gatewind.sources.layout import (
    LoadFolder,
    LoadPartition,
    LoadPartitions,
    filter_partitions_by_month,
    get_partition_months,
)
from gatewind.spec import LOADED_TS, TableSpec

log = logging.getLogger(__name__)

# Receives a staged load before it is published, and raises to reject it.
Audit = Callable[["Load"], object]

# Receives the candidate target rows and the source batch. Returns rows with a `load_action`.
MergeRule = Callable[[DataFrame, DataFrame], DataFrame]

# Tags for an unlabeled load and for a schema-only load.
_PLAIN, _SCHEMA = "rows", "schema"

# Enough shuffle partitions that months rarely collide. AQE then coalesces and splits them by size.
_MONTH_SALT_BUCKETS = 128


def scan_table(spark: SparkSession, spec: TableSpec, *paths: str) -> DataFrame:
    """Read Parquet files with a table's declared schema, without schema inference."""
    return (
        spark.read.schema(spec.ddl).parquet(*paths)
        if paths
        else create_empty_df(spark, spec)
    )


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a non-materialized view in the catalog, and return it as a DataFrame."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def snapshot_table(
    table: Table, df: DataFrame, *, keep_existing: bool = False
) -> DataFrame:
    """Overwrite the table with a query result and read it back.

    With `keep_existing`, e.g. for an initial load, an existing table is left untouched.
    """
    if keep_existing and table.exists():
        return table.read()
    return table.overwrite(df).rows()


@dataclass(frozen=True)
class Changes:
    """A table's inserted and updated `rows` up to `last_load`, and the `months` they fall in."""

    rows: DataFrame
    months: Collection[str]
    last_load: int


class Table:
    """A table defined by `spec` and stored under `root`.

    Rows written without a `loaded_ts` are assigned `load_ts`, which defaults to the write time.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._folder = Location(spark, Location(spark, f"{root}/{spec.name}").qualified)
        self._listed: dict[LoadFolder, LoadPartitions] = {}
        self.revision_sizes: dict[frozenset[LoadPartition], SizeEstimate] = {}

    def loads(self) -> list[LoadFolder]:
        return LoadFolder.all_under(self._folder)

    def exists(self) -> bool:
        return bool(self.loads())

    def parts(self) -> list[LoadPartition]:
        """Return the partitions of the current generation."""
        return self._current_parts(self.loads())

    def months(self) -> set[str]:
        return get_partition_months(self.parts())

    def read(
        self, months: Collection[str] | None = None, *, with_notes: bool = False
    ) -> DataFrame:
        """Read the current rows, optionally filtered by month. Later writes don't affect them."""
        return self.rows_of(
            filter_partitions_by_month(self.parts(), months), with_notes=with_notes
        )

    def rows_of(
        self, partitions: LoadPartitions, *, with_notes: bool = False
    ) -> DataFrame:
        """Read the current rows as if the table consisted of only these partitions."""
        df = layout.read_latest_rows(
            self.spark, self.spec, partitions, self.revision_sizes
        )
        df = df.filter(col(ACTION_COLUMN) != DELETED)
        return (
            df.drop(layout.LOAD, ACTION_COLUMN)
            if with_notes
            else df.select(self.spec.columns)
        )

    def changes(self, after_load: int = 0) -> Changes:
        """Incrementally read the latest version of rows inserted or updated after `after_load`."""
        loads = self.loads()
        last_load = loads[-1].number if loads else 0
        if not after_load:
            partitions = self._current_parts(loads)
            return Changes(
                self.rows_of(partitions), get_partition_months(partitions), last_load
            )
        later_partitions = self._parts_of(
            [load for load in loads if load.number > after_load]
        )
        upserted_partitions = [
            p for p in later_partitions if p.action in (INSERTED, UPDATED)
        ]
        partitions_to_read = [
            p
            for p in filter_partitions_by_month(
                later_partitions, get_partition_months(upserted_partitions)
            )
            if _is_current_generation(p, loads)
        ]
        df = self.rows_of(partitions_to_read)
        if [
            p for p in partitions_to_read if p.action != DELETED
        ] != upserted_partitions:
            join_key = struct(*self.spec.identity)
            changed_keys_df = layout.scan_partitions(
                self.spark, self.spec, upserted_partitions
            ).select(join_key.alias("_new"))
            df = df.join(
                changed_keys_df.distinct().hint("merge"),
                join_key == col("_new"),
                "semi",
            )
        return Changes(df, get_partition_months(upserted_partitions), last_load)

    def unchanged_since(self, load_number: int, months: Collection[str]) -> DataFrame:
        """Read a keyed table's current rows in `months`, excluding `changes` after `load_number`.

        Filtering on the load partition is enough, unless a later load also wrote rows that don't
        count as changes (e.g. a compaction). That case needs an anti join.
        """
        partitions = filter_partitions_by_month(self.parts(), months)
        later_actions = {p.action for p in partitions if p.load.number > load_number}
        if later_actions <= {INSERTED, UPDATED, DELETED}:
            earlier_loads = sorted(
                {p.load.name for p in partitions if p.load.number <= load_number}
            )
            df = layout.read_latest_rows(
                self.spark, self.spec, partitions, self.revision_sizes
            )
            df = df.filter(
                col(layout.LOAD).isin(earlier_loads) & (col(ACTION_COLUMN) != DELETED)
            )
        else:
            df = bloom_filtered_join(
                self.rows_of(partitions),
                self.changes(load_number).rows,
                self.spec.key,
                "anti",
            )
        return df.select(self.spec.columns)

    def definition(self) -> str:
        """Return a SQL query for the table that reflects later loads within the same generation."""
        if not self.parts() and [load.tag for load in self.loads()[-1:]] != [_SCHEMA]:
            # Spark can't infer a schema from a directory with no files, so write an empty one.
            with self._draft(_SCHEMA) as pending:
                create_empty_df(self.spark, self.spec).write.parquet(
                    LoadPartition(pending.load, KEPT, 0).path
                )
                pending.publish(even_if_empty=True)
        return layout.current_rows_sql(self.spec, self.loads()[-1].generation_path)

    def unchanged(self) -> Load:
        """Return a no-op `Load`, for a run that had nothing to write."""
        return Load(self, self.parts(), ())

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            with self._draft() as pending:
                Location(self.spark, pending.load.path).create_empty()
                pending.publish()

    def overwrite(
        self,
        df: DataFrame,
        *,
        audit: Audit | None = None,
        load_ts: datetime | None = None,
    ) -> Load:
        """Replace the whole table, starting a new generation."""
        with self._draft(new_generation=True) as pending:
            pending.write(self._inserted(df, load_ts)).check_key()
            return pending.publish(audit)

    def restore(self, df: DataFrame) -> Load:
        """Overwrite without validation, for data copied from a table with the same constraints."""
        with self._draft(new_generation=True) as pending:
            return pending.write(self._inserted(df), checked=False).publish()

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        *,
        load_ts: datetime | None = None,
    ) -> Load:
        """Append rows with no conflict handling: a duplicate key fails the whole append.

        Rows already written by an append with the same label are skipped, so retries are idempotent.
        """
        tag = hashlib.sha256(label.encode()).hexdigest()[:16] if label else _PLAIN
        df = self._inserted(df, load_ts)
        key_cols = list(self.spec.key)
        if label and (
            prior_partitions := self._parts_of(
                [load for load in self.loads() if load.tag == tag]
            )
        ):
            df = df.exceptAll(self._inserted(self.rows_of(prior_partitions)))
        with self._draft(tag) as pending:
            pending.write(df).check_key()
            if key_cols and (
                target_partitions := filter_partitions_by_month(
                    pending.stored, get_partition_months(pending.parts)
                )
            ):
                duplicate_keys_df = (
                    pending.rows()
                    .select(key_cols)
                    .join(self.rows_of(target_partitions), key_cols, "semi")
                )
                raise_on_violations(
                    duplicate_keys_df, f"{self.spec.name} already has these keys"
                )
            return pending.publish()

    def insert_absent(
        self,
        df: DataFrame,
        *,
        audit: Audit | None = None,
        load_ts: datetime | None = None,
    ) -> Load:
        """Insert rows whose key isn't in the table yet; without a key, all columns are compared."""
        key_cols = self.spec.key or self.spec.columns
        return self.merge(
            df,
            lambda target_df, source_df: with_load_action(
                find_new_rows(target_df, source_df, key_cols), INSERTED
            ),
            audit=audit,
            load_ts=load_ts,
        )

    def upsert(
        self,
        df: DataFrame,
        updates: Sequence[str] | None = None,
        *,
        previous: Sequence[str] = (),
        load_ts: datetime | None = None,
    ) -> Load:
        """Insert new keys; for existing ones, set the `updates` columns (by default the spec's)."""
        update_cols = self.spec.updates if updates is None else updates
        return self.merge(
            df,
            lambda target_df, source_df: upsert(
                target_df, source_df, self.spec.key, update_cols, previous
            ),
            load_ts=load_ts,
        )

    def merge(
        self,
        df: DataFrame,
        merge_rule: MergeRule,
        *,
        audit: Audit | None = None,
        load_ts: datetime | None = None,
    ) -> Load:
        """Merge a batch into the table using `merge_rule`. It is computed and validated only once.

        Existing months that overlap the batch are scanned for its keys; new months are inserted
        directly. For a large batch, rows that a Bloom filter rules out as matches are also inserted
        directly, which avoids shuffling them.
        """
        with self._draft() as staged_batch:
            known_count = staged_batch.write(self._inserted(df, load_ts)).check_key()
            if not (
                target_partitions := filter_partitions_by_month(
                    staged_batch.stored, get_partition_months(staged_batch.parts)
                )
            ):
                return staged_batch.publish(audit)
            source_df, target_df = staged_batch.rows(
                get_partition_months(target_partitions)
            ), self.rows_of(target_partitions, with_notes=True)
            key_cols = self.spec.key or self.spec.columns
            row_count = known_count or source_df.count()
            candidates_df, insert_dfs = (
                prefilter_target(
                    target_df, source_df, key_cols, row_count, staged_batch.materialize
                ),
                [],
            )
            if is_large_row_count(row_count):
                candidates_df = staged_batch.materialize(candidates_df)
                source_df, unmatched_df = split_by_bloom_filter(
                    source_df, candidates_df, key_cols, candidates_df.count()
                )
                insert_dfs.append(with_load_action(unmatched_df, INSERTED))
            changes_df = union_all(
                [
                    merge_rule(candidates_df, source_df).filter(
                        col(ACTION_COLUMN) != KEPT
                    ),
                    *insert_dfs,
                ]
            )
            new_partitions = filter_partitions_by_month(
                staged_batch.parts,
                get_partition_months(staged_batch.parts)
                - get_partition_months(target_partitions),
            )
            with self._draft() as pending:
                return pending.write(changes_df).adopt(new_partitions).publish(audit)

    def apply(self, changes_df: DataFrame, *, audit: Audit | None = None) -> Load:
        """Apply a change set of full rows with a `load_action`, derived from the current rows.

        'inserted' adds a new key, 'deleted' removes a key, 'kept' is ignored, and any other action
        replaces the existing row.
        """
        conformed_df = conform_to_schema(
            changes_df.filter(col(ACTION_COLUMN) != KEPT), self.spec, [ACTION_COLUMN]
        )
        with self._draft() as pending:
            pending.write(conformed_df).check_key()
            return pending.publish(audit)

    def restate(
        self, stored: DataFrame, desired_df: DataFrame, *, audit: Audit | None = None
    ) -> Load:
        """Replace the `stored` rows with `desired_df`, writing only the differences.

        `stored` must include every current row whose key appears in `desired_df`.
        """
        desired_df = conform_to_schema(desired_df, self.spec)
        return self.apply(restate(stored, desired_df, self.spec.key), audit=audit)

    def delete(self, stored: DataFrame) -> Load:
        """Delete the given current rows, and any others with the same `identity` values."""
        return self.apply(with_load_action(stored, DELETED))

    def compact(self) -> Load:
        """Compact multiple loads into a new generation of evenly sized files; otherwise a no-op."""
        partitions = self.parts()
        if len({p.load for p in partitions}) <= 1:
            return self.unchanged()
        with self._draft(new_generation=True) as pending:
            df = with_load_action(self.rows_of(partitions, with_notes=True), KEPT)
            return pending.write(df, checked=False, evenly=True).publish()

    def retired_folders(self) -> list[str]:
        """List earlier generations' paths. They aren't deleted, as readers may still use them."""
        return list(dict.fromkeys(load.generation_path for load in self.loads()))[:-1]

    def _current_parts(self, loads: Sequence[LoadFolder]) -> list[LoadPartition]:
        return self._parts_of(
            [load for load in loads if load.generation == loads[-1].generation]
        )

    def _parts_of(self, loads: Sequence[LoadFolder]) -> list[LoadPartition]:
        """List the loads' partitions. Published loads are immutable, so listings are cached."""
        for load in set(loads) - set(self._listed):
            self._listed[load] = (
                () if load.tag == _SCHEMA else load.list_parts(self.spark)
            )
        return [p for load in loads for p in self._listed[load]]

    def _inserted(self, df: DataFrame, load_ts: datetime | None = None) -> DataFrame:
        if not load_ts and LOADED_TS in set(self.spec.columns) - set(df.columns):
            (load_ts,) = self.spark.sql("SELECT localtimestamp()").first()
        df = conform_to_schema(apply_defaults(df, self.spec, load_ts), self.spec)
        return with_load_action(df, INSERTED)

    @contextmanager
    def _draft(
        self, tag: str = _PLAIN, *, new_generation: bool = False
    ) -> Iterator[PendingLoad]:
        self._folder.require_atomic_rename()
        loads = self.loads()
        last_load, generation = (
            (loads[-1].number, loads[-1].generation) if loads else (0, 0)
        )
        starts_generation = new_generation or not loads
        target = LoadFolder(
            last_load + 1, generation + starts_generation, tag, self._folder.path
        )
        with ScratchDir(self.spark, f"{target.base}/_drafts") as staging_dir:
            yield PendingLoad(
                self,
                staging_dir,
                target,
                None if starts_generation else self._current_parts(loads),
            )


@dataclass(frozen=True)
class Load:
    """The result of one write: the existing partitions (`found`) and the new ones (`written`)."""

    table: Table
    found: LoadPartitions
    written: LoadPartitions

    @property
    def months(self) -> set[str]:
        """The months this load wrote files to."""
        return get_partition_months(self.written)

    def rows(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the table as of this load, optionally filtered by month."""
        return self.table.rows_of(
            filter_partitions_by_month([*self.found, *self.written], months)
        )

    def rows_before(self) -> DataFrame:
        """Read the existing rows that this load was applied to."""
        return self.table.rows_of(self.found)

    def rows_written(self) -> DataFrame:
        """Read all rows written by this load, with their `load_action`."""
        df = layout.scan_partitions(self.table.spark, self.table.spec, self.written)
        return df.select(*self.table.spec.columns, ACTION_COLUMN)

    def rows_with_actions(self, previous: Sequence[str] = ()) -> DataFrame:
        """Read `rows` plus this load's deletes, with `load_action` and `previous` upsert values."""
        spec = self.table.spec
        previous_fields = tuple(
            replace(spec.field(name), name=f"previous_{name}") for name in previous
        )
        partitions = [*self.found, *self.written]
        size_cache = self.table.revision_sizes
        df = layout.read_latest_rows(
            self.table.spark,
            replace(spec, notes=previous_fields),
            partitions,
            size_cache,
        )
        is_this_load = col(layout.LOAD).isin([p.load.name for p in self.written[:1]])
        defaults = {
            ACTION_COLUMN: lit(KEPT),
            **{f"previous_{name}": col(name) for name in previous},
        }
        change_cols = (
            when(is_this_load, col(name)).otherwise(defaults[name]).alias(name)
            for name in defaults
        )
        return df.filter(is_this_load | (col(ACTION_COLUMN) != DELETED)).select(
            *spec.columns, *change_cols
        )


class PendingLoad:
    """A staged, unpublished load. It builds on the `stored` partitions or starts a generation."""

    def __init__(
        self,
        table: Table,
        staging_dir: ScratchDir,
        target: LoadFolder,
        stored: LoadPartitions | None,
    ):
        self.table = table
        self.stored = stored or ()
        self.load = replace(target, base=staging_dir.path)
        self.parts: LoadPartitions = ()
        self.materialize = staging_dir.materialize
        self._target = target
        self._starts_generation = stored is None

    def write(
        self, changes_df: DataFrame, *, checked: bool = True, evenly: bool = False
    ) -> PendingLoad:
        """Stage rows with a `load_action`. If `checked`, any constraint violation fails the load."""
        spark, spec = self.table.spark, self.table.spec
        month = layout.month_number(spec)
        if checked:
            month = when(is_unfit(spec), layout.UNFIT).otherwise(month)
        df = changes_df.withColumn(layout.MONTH, month)
        if evenly:
            df = df.hint(
                "rebalance",
                *((_MONTH_SALT_BUCKETS, layout.MONTH) if spec.month_of else ()),
            )
        write_partitioned(spark, df, self.load.path, ACTION_COLUMN, layout.MONTH)
        self.parts = self.load.list_parts(spark)
        if invalid_partitions := [
            p for p in self.parts if p.month_number == layout.UNFIT
        ]:
            violations_col = concat_matching_names(
                build_violation_conditions(spec)
            ).alias("unfit")
            invalid_df = layout.scan_partitions(spark, spec, invalid_partitions).select(
                violations_col, *spec.key
            )
            raise_on_violations(invalid_df, f"values don't fit {spec.name}")
        return self

    def adopt(self, partitions: LoadPartitions) -> PendingLoad:
        """Move validated partitions here from another pending load. Months must not overlap."""
        spark = self.table.spark
        for partition in partitions:
            destination = replace(partition, load=self.load)
            Location(spark, partition.path).move_to(Location(spark, destination.path))
            self.parts = [*self.parts, destination]
        return self

    def rows(self, months: Collection[str] | None = None) -> DataFrame:
        df = layout.scan_partitions(
            self.table.spark,
            self.table.spec,
            filter_partitions_by_month(self.parts, months),
        )
        return df.drop(layout.LOAD, ACTION_COLUMN)

    def check_key(self) -> int | None:
        """Raise on duplicate keys. Return the row count, or None if there is no key or no data."""
        if self.parts and self.table.spec.key:
            return enforce_unique_key(self.rows(), self.table.spec)
        return None

    def publish(
        self, audit: Audit | None = None, *, even_if_empty: bool = False
    ) -> Load:
        """Commit the load to the table, unless it is a no-op or the audit rejects it."""
        table, target = self.table, self._target
        if not (self.parts or self._starts_generation or even_if_empty):
            return Load(table, self.stored, ())
        if audit:
            audit(Load(table, self.stored, self.parts))
        if any(load.number >= target.number for load in table.loads()):
            raise RuntimeError(f"another writer has loaded {table.spec.name} meanwhile")
        Location(table.spark, self.load.path).move_to(
            Location(table.spark, target.path)
        )
        log.info("%s: published load %d", table.spec.name, target.number)
        return Load(table, self.stored, [replace(p, load=target) for p in self.parts])


def _is_current_generation(
    partition: LoadPartition, loads: Sequence[LoadFolder]
) -> bool:
    return partition.load.generation == loads[-1].generation

"""Merge operations as DataFrame transforms: deduplication, upsert and insert-if-absent.

Deduplication uses `min` and `max` over structs instead of a ranking window, so each task partially
aggregates a key's duplicates to one row before the shuffle. Structs compare field by field, with
nulls first and strings by code point, so results don't depend on the order of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from gatewind.operators.sieves import (
    BLOOM_FILTER_CAPACITY,
    BloomFilter,
    split_by_bloom_filter,
)
from gatewind.spec import LOADED_TS, Field, TableSpec

ACTION_COLUMN = "load_action"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
IGNORED = "ignored"
KEPT = "kept"

FIRST_RANK, LAST_RANK = "first_rank", "last_rank"


def with_load_action(rows: DataFrame, action: str) -> DataFrame:
    return rows.withColumn(ACTION_COLUMN, lit(action))


def group_by_key(rows: DataFrame, spec: TableSpec, *extra_cols: str) -> GroupedData:
    """Group by the table's key and any `extra_cols`, for aggregates over structs.

    Spark uses sort-based aggregation for these. Putting the date or time last in the key keeps the
    rows of a time series adjacent, so the shuffle compresses well.
    """
    return rows.groupBy(
        *sorted(spec.key, key=lambda name: name == spec.month_of), *extra_cols
    )


def keep_first_version(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep the earliest loaded row per key, breaking ties by the other columns in order."""
    first_version = F.min(struct(LOADED_TS, *spec.values)).alias("first")
    aggregated_df = group_by_key(rows, spec).agg(
        first_version, F.min(LOADED_TS).alias(LOADED_TS)
    )
    prefixes = dict.fromkeys(spec.values, "first.")
    return aggregated_df.selectExpr(
        *(prefixes.get(name, "") + name for name in spec.columns)
    )


def apply_corrections(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate to one row per key, as if its versions had been upserted in load order.

    Columns in `spec.updates` come from the last version and the rest from the first. Within a
    load, versions are ordered by the immutable columns and then by the updatable ones.
    """
    rank_cols = _rank_columns(spec)
    update_cols = [name for name in spec.values if name in spec.updates]
    first_last_df = group_by_key(rows, spec).agg(
        F.min(struct(*rank_cols)).alias("first"),
        F.max(struct(*rank_cols, *update_cols)).alias("last"),
        F.max(LOADED_TS).alias(LOADED_TS),
    )
    prefixes = {
        name: "last." if name in update_cols else "first." for name in spec.values
    }
    return first_last_df.selectExpr(
        *(prefixes.get(name, "") + name for name in spec.columns)
    )


def rank_fields(spec: TableSpec) -> tuple[Field, Field]:
    """Return the two schema fields that a table needs to store version ranks."""
    struct_fields = ",".join(
        f"{name}:{spec.field(name).type}" for name in _rank_columns(spec)
    )
    return Field(FIRST_RANK, f"struct<{struct_fields}>"), Field(
        LAST_RANK, f"struct<{struct_fields}>"
    )


def rank_versions(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add `first_rank` and `last_rank`, the sort keys of each row's first and last version.

    A row without a rank is treated as having a single version.
    """
    default_rank = struct(*_rank_columns(spec))
    input_cols = set(rows.columns)
    return rows.withColumns(
        {
            name: coalesce(name, default_rank) if name in input_cols else default_rank
            for name in (FIRST_RANK, LAST_RANK)
        }
    )


def fold_ranked_versions(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate like `apply_corrections`, keeping ranks that can't be derived from the row.

    The result can be merged again with more rows. The operation is associative, commutative and
    idempotent, so a load may arrive late, in parts or twice.
    """
    first = F.min(FIRST_RANK).alias("first")
    last = F.max(_last_version_struct(spec)).alias("last")
    return _rows_from_first_and_last(
        group_by_key(rank_versions(rows, spec), spec).agg(first, last), spec
    )


def fold_into(target: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge each row of a deduplicated batch with the target row of the same key, by version rank.

    `load_action` is 'inserted', 'updated', or 'kept' if the target row is unchanged.
    """

    def select_first_last(rows: DataFrame, alias: str) -> DataFrame:
        first_last = struct(
            col(FIRST_RANK).alias("first"), _last_version_struct(spec).alias("last")
        )
        return rank_versions(rows, spec).select(*spec.key, first_last.alias(alias))

    first = least("_offered.first", "_stored.first").alias("first")
    last = greatest("_offered.last", "_stored.last").alias("last")
    action = _existing_row_action(struct(first, last) != col("_stored"))
    existing_df = select_first_last(target, "_stored").hint("merge")
    joined_df = select_first_last(batch, "_offered").join(
        existing_df, list(spec.key), "left"
    )
    return _rows_from_first_and_last(
        joined_df.select(*spec.key, first, last, action), spec, ACTION_COLUMN
    )


def claim_if_earlier(target: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Compare a batch of first versions with the target, using the `keep_first_version` ordering.

    Returns the batch rows with a `load_action` of 'inserted', 'updated' if the row sorts before
    the target row, or 'kept' otherwise.
    """
    sort_key = struct(LOADED_TS, *spec.values)
    existing_df = target.select(*spec.key, sort_key.alias("_stored")).hint("merge")
    joined_df = batch.join(existing_df, list(spec.key), "left")
    return joined_df.select(
        *spec.columns, _existing_row_action(sort_key < col("_stored"))
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    updates: Sequence[str],
    previous: Sequence[str] = (),
) -> DataFrame:
    """Return the upserted target, with a `load_action` of 'inserted', 'updated' or 'kept'.

    Matched rows take only the `updates` columns from the batch, including nulls. Nothing is
    deleted. The old value of each column in `previous` is returned as `previous_<name>`. Keys must
    be unique on both sides, so the join can't be skewed.
    """

    def build_merge_expr(name: str) -> str:
        preferred, fallback = (
            ("_offered", "_stored") if name in updates else ("_stored", "_offered")
        )
        return f"if({preferred} IS NULL, {fallback}.`{name}`, {preferred}.`{name}`) AS `{name}`"

    return _full_outer_join_by_key(target, batch, key).selectExpr(
        *(
            f"`{name}`" if name in key else build_merge_expr(name)
            for name in target.columns
        ),
        f"CASE WHEN _stored IS NULL THEN '{INSERTED}' WHEN _offered IS NULL THEN '{KEPT}' "
        f"ELSE '{UPDATED}' END AS {ACTION_COLUMN}",
        *(f"_stored.`{name}` AS `previous_{name}`" for name in previous),
    )


def restate(target: DataFrame, snapshot: DataFrame, key: Sequence[str]) -> DataFrame:
    """Mark `snapshot` rows as 'inserted', 'updated' or 'kept', and target-only rows as 'deleted'."""
    row = coalesce("_offered", "_stored")
    action = _existing_row_action(col("_offered") != col("_stored"))
    return _full_outer_join_by_key(target, snapshot, key).select(
        *(name if name in key else row[name].alias(name) for name in target.columns),
        when(isnull("_offered"), DELETED).otherwise(action).alias(ACTION_COLUMN),
    )


def prefilter_target(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    batch_row_count: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the target rows whose key is in the batch, plus a few false positives.

    A Bloom filter of the batch keys is broadcast to avoid shuffling the target. If
    `batch_row_count` exceeds its capacity, only the key hashes are shuffled, and the filter is
    built from those on both sides, persisted with `materialize`. This scales to any batch size
    because most keys in a large batch are usually new.
    """
    if batch_row_count <= BLOOM_FILTER_CAPACITY:
        return split_by_bloom_filter(target, batch, key, batch_row_count)[0]
    key_hash = xxhash64(*key)
    batch_hashes, target_hashes = (
        df.select(key_hash.alias("_shared")) for df in (batch, target)
    )
    common_hashes = materialize(
        batch_hashes.join(target_hashes.hint("merge"), "_shared", "semi")
    )
    return BloomFilter.of(common_hashes, col("_shared"), common_hashes.count()).split(
        target, key_hash
    )[0]


def find_new_rows(
    target: DataFrame, batch: DataFrame, match_cols: Sequence[str]
) -> DataFrame:
    """Return the batch rows missing from the target, using a null-safe anti join on `match_cols`."""
    existing_df = target.select(struct(*match_cols).alias("_identity")).hint("merge")
    return batch.join(existing_df, struct(*match_cols) == col("_identity"), "anti")


def mark_resent_keys(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Change `load_action` from 'kept' to 'ignored' for keys that also appear in the batch."""
    batch_keys = (
        batch.select(*key).distinct().withColumn("_offered", lit(True)).hint("merge")
    )
    action = when(col("_offered") & (col(ACTION_COLUMN) == KEPT), IGNORED).otherwise(
        col(ACTION_COLUMN)
    )
    return (
        target.join(batch_keys, list(key), "left")
        .withColumn(ACTION_COLUMN, action)
        .select(target.columns)
    )


def insert_if_absent(target: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the target plus the batch rows with new keys, using first-write-wins semantics.

    `load_action` is 'inserted', 'ignored' for an existing key that was resent, or 'kept'.
    """
    new_df = find_new_rows(target, keep_first_version(batch, spec), spec.key)
    existing_df = mark_resent_keys(with_load_action(target, KEPT), batch, spec.key)
    return existing_df.unionByName(with_load_action(new_df, INSERTED))


def _rank_columns(spec: TableSpec) -> list[str]:
    return [LOADED_TS, *(name for name in spec.values if name not in spec.updates)]


def _last_version_struct(spec: TableSpec) -> Column:
    return struct(LAST_RANK, *(name for name in spec.values if name in spec.updates))


def _rows_from_first_and_last(
    first_last_df: DataFrame, spec: TableSpec, *extra_cols: str
) -> DataFrame:
    """Rebuild table rows and their ranks from each key's `first` rank and `last` version."""
    prefixes = {
        name: "last." if name in spec.updates else "first." for name in spec.values
    }
    prefixes[LOADED_TS] = f"last.{LAST_RANK}."
    rank_exprs = {FIRST_RANK: "first", LAST_RANK: f"last.{LAST_RANK}"}
    return first_last_df.selectExpr(
        *(prefixes.get(name, "") + name for name in spec.columns),
        *(
            f"if(first = last.{LAST_RANK}, NULL, {rank}) AS {name}"
            for name, rank in rank_exprs.items()
        ),
        *extra_cols,
    )


def _full_outer_join_by_key(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join on `key`, packing other columns into `_stored` (target) and `_offered` (batch)."""
    value_struct = struct(*(name for name in target.columns if name not in key))
    incoming_df = batch.select(*key, value_struct.alias("_offered"))
    return target.select(*key, value_struct.alias("_stored")).join(
        incoming_df, list(key), "full"
    )


def _existing_row_action(update_condition: Column) -> Column:
    action = (
        when(isnull("_stored"), INSERTED)
        .when(update_condition, UPDATED)
        .otherwise(KEPT)
    )
    return action.alias(ACTION_COLUMN)

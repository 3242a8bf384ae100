"""Tests for deduplication, upsert and insert-if-absent against a row-by-row reference."""

import random

import pytest

from gatewind.operators import merge
from gatewind.operators.tallies import union_all
from gatewind.sources.files import materialize
from gatewind.spec import Field, TableSpec
from tests.building import FIRST_LOAD, SECOND_LOAD, THIRD_LOAD, make_df
from tests.comparing import get_explain_plan, rows_of

ITEMS = TableSpec(
    "items",
    (
        Field("id", "int"),
        Field("fixed", "string"),
        Field("amount", "int"),
        Field("loaded_ts", "timestamp_ntz"),
    ),
    key=("id",),
    updates=("amount", "loaded_ts"),
)


@pytest.fixture
def versions():
    """Return row versions for 60 keys with many ties. One hot key has about a third of the rows."""
    choice = random.Random(1).choice
    keys = [*range(60), *[0] * 30]
    load_times = (FIRST_LOAD, SECOND_LOAD, THIRD_LOAD)
    return [
        (
            choice(keys),
            choice([None, "B", "a"]),
            choice([None, 1, 2]),
            choice(load_times),
        )
        for _ in range(300)
    ]


def reference_merge(versions, correct):
    stored = {}
    for key, fixed, amount, loaded_ts in sorted(
        versions, key=lambda v: (v[3], v[1] or "", v[2] or 0)
    ):
        if key not in stored:
            stored[key] = (key, fixed, amount, loaded_ts)
        elif correct:
            stored[key] = (key, stored[key][1], amount, loaded_ts)
    return sorted(stored.values())


def apply_upserts(stored, changes):
    upserts = changes.filter("load_action != 'kept'").drop("load_action")
    return materialize(union_all([upserts, stored.join(upserts, "id", "anti")]))


def test_apply_corrections_matches_sequential_upserts(versions):
    deduplicated = merge.apply_corrections(make_df(ITEMS, versions), ITEMS)
    assert rows_of(deduplicated) == reference_merge(versions, correct=True)


def test_keep_first_version_keeps_entire_earliest_row(versions):
    deduplicated = merge.keep_first_version(make_df(ITEMS, versions), ITEMS)
    assert rows_of(deduplicated) == reference_merge(versions, correct=False)


def test_duplicates_are_partially_aggregated_before_single_shuffle(versions):
    plan = get_explain_plan(merge.apply_corrections(make_df(ITEMS, versions), ITEMS))
    assert "partial_max" in plan
    assert plan.count("hashpartitioning") == 1


def test_fold_ranked_versions_handles_out_of_order_and_overlapping_batches(versions):
    merged = merge.rank_versions(make_df(ITEMS, []), ITEMS)
    for batch in (versions[200:], versions[:120], versions[100:250]):
        ranked = merge.rank_versions(make_df(ITEMS, batch), ITEMS)
        merged = merge.fold_ranked_versions(merged.union(ranked), ITEMS)
    assert rows_of(merged, *ITEMS.columns) == reference_merge(versions, correct=True)


def test_upsert_overwrites_only_update_columns_even_with_null():
    target = make_df(ITEMS, [(1, "old", 1, FIRST_LOAD), (2, None, None, None)])
    batch = make_df(ITEMS, [(1, "new", None, SECOND_LOAD), (3, "new", 3, SECOND_LOAD)])
    assert rows_of(
        merge.upsert(target, batch, ITEMS.key, ITEMS.updates, previous=["amount"])
    ) == [
        (1, "old", None, SECOND_LOAD, "updated", 1),
        (2, None, None, None, "kept", None),
        (3, "new", 3, SECOND_LOAD, "inserted", None),
    ]


def test_insert_if_absent_leaves_existing_rows_unchanged():
    target = make_df(ITEMS, [(1, "old", 1, FIRST_LOAD), (2, "old", 2, FIRST_LOAD)])
    incoming = [
        (1, "new", 9, SECOND_LOAD),
        (3, "late", 9, THIRD_LOAD),
        (3, "new", 3, SECOND_LOAD),
    ]
    assert rows_of(merge.insert_if_absent(target, make_df(ITEMS, incoming), ITEMS)) == [
        (1, "old", 1, FIRST_LOAD, "ignored"),
        (2, "old", 2, FIRST_LOAD, "kept"),
        (3, "new", 3, SECOND_LOAD, "inserted"),
    ]


def test_incremental_merge_is_independent_of_batch_order(versions):
    corrected = earliest = make_df(ITEMS, [])
    for rows in (versions[200:], versions[:120], versions[100:250]):
        batch = make_df(ITEMS, rows)
        corrections = merge.fold_into(
            corrected, merge.fold_ranked_versions(batch, ITEMS), ITEMS
        )
        earliest_changes = merge.claim_if_earlier(
            earliest, merge.keep_first_version(batch, ITEMS), ITEMS
        )
        corrected = apply_upserts(corrected, corrections)
        earliest = apply_upserts(earliest, earliest_changes)
    assert rows_of(corrected, *ITEMS.columns) == reference_merge(versions, correct=True)
    assert rows_of(earliest) == reference_merge(versions, correct=False)


def test_restate_labels_each_row_with_its_load_action():
    stored = make_df("id int, note string", [(1, None), (2, None), (3, "gone")])
    desired = make_df("id int, note string", [(1, None), (2, "set"), (4, "new")])
    assert rows_of(merge.restate(stored, desired, ["id"])) == [
        (1, None, "kept"),
        (2, "set", "updated"),
        (3, "gone", "deleted"),
        (4, "new", "inserted"),
    ]


@pytest.mark.usefixtures("each_join_strategy")
@pytest.mark.parametrize("batch_rows", [2, 10**9])
def test_prefilter_target_returns_same_rows_for_any_batch_size(batch_rows):
    target = make_df("id int", zip([1, 2, 3]))
    batch = make_df("id int", zip([3, 4]))
    assert rows_of(
        merge.prefilter_target(target, batch, ["id"], batch_rows, materialize)
    ) == [(3,)]

"""Test that table loads write only changed rows, enforce constraints and are safe to retry."""

import random
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark import TaskContext

from gatewind.operators.constraints import ConstraintViolation
from gatewind.operators.merge import upsert, with_load_action
from gatewind.sources.files import ScratchDir, materialize, get_checkpoint_dir
from gatewind.sources.markers import Marker, MarkerStore
from gatewind.sources.tables import Table, publish_view, snapshot_table
from gatewind.spec import Field, TableSpec, text
from tests.building import FIRST_LOAD, SECOND_LOAD, THIRD_LOAD, make_df
from tests.comparing import rows_of

NOTES = TableSpec(
    "layer/notes",
    (
        Field("day", "date"),
        text("note", 3, required=True),
        Field("loaded_ts", "timestamp_ntz", required=True),
    ),
    key=("day",),
    month_of="day",
    updates=("note", "loaded_ts"),
)
JAN_1 = date(2024, 1, 1)
JAN_2 = date(2024, 1, 2)
FEB_1 = date(2024, 2, 1)
MAR_1 = date(2024, 3, 1)


def notes(note, *days, load=FIRST_LOAD):
    return make_df(NOTES, [(day, note, load) for day in days])


@pytest.fixture
def table(spark, tmp_path):
    notes_table = Table(spark, tmp_path, NOTES)
    notes_table.overwrite(notes("old", JAN_1, JAN_2, FEB_1))
    return notes_table


@pytest.mark.usefixtures("each_join_strategy")
def test_upsert_writes_only_batch_rows(table):
    load = table.upsert(notes("new", JAN_1, MAR_1, load=SECOND_LOAD), previous=["note"])
    assert load.months == table.changes(after_load=1).months == {"2024-01", "2024-03"}
    assert rows_of(load.rows_written(), "day") == [(JAN_1,), (MAR_1,)]
    assert rows_of(load.rows_with_actions(["note"]).drop("loaded_ts")) == [
        (JAN_1, "new", "updated", "old"),
        (JAN_2, "old", "kept", "old"),
        (FEB_1, "old", "kept", "old"),
        (MAR_1, "new", "inserted", None),
    ]


@pytest.mark.parametrize(
    ("write", "note", "days", "complaint"),
    [
        (Table.upsert, "new", [MAR_1, MAR_1], "repeat a key"),
        (Table.upsert, None, [MAR_1], "'note'"),
        (Table.upsert, "long", [MAR_1], "length of note"),
        (Table.overwrite, "new", [MAR_1, None], "'day'"),
        (Table.append, "new", [MAR_1, JAN_2], "already has"),
    ],
)
def test_constraint_violation_leaves_no_new_files(
    table, tmp_path, write, note, days, complaint
):
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(ConstraintViolation, match=complaint):
        write(table, notes(note, *days))
    assert set(tmp_path.rglob("*")) == paths_before


def test_compaction_splits_large_partition_into_multiple_files(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    spec = replace(NOTES.extended(Field("id", "bigint")), key=("day", "id"))
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "id",
        "DATE '2024-01-01' AS day",
        "'new' AS note",
        "TIMESTAMP_NTZ '2024-02-01' AS loaded_ts",
    )
    table = Table(spark, tmp_path, spec)
    table.overwrite(df)
    table.upsert(df.filter("id % 100 = 0"))
    files = table.compact().rows().inputFiles()
    rows_per_file_df = spark.read.parquet(*files).groupBy("_metadata.file_path").count()
    assert max(rows_of(rows_per_file_df, "count")) < (10_000,)


def test_noop_load_creates_no_directory(table):
    table.upsert(notes("new"))
    table.insert_absent(notes("new", JAN_1))
    assert len(table.loads()) == 1


def test_merge_enforces_constraints_on_merged_rows(table):
    def nullify_notes(target_df, batch_df):
        return with_load_action(target_df.replace("old", None), "updated")

    with pytest.raises(ConstraintViolation, match="'note'"):
        table.merge(notes("new", JAN_1), nullify_notes)


def test_missing_load_timestamp_is_populated(table):
    table.upsert(notes("new", JAN_1, MAR_1).drop("loaded_ts"), load_ts=THIRD_LOAD)
    table.append(notes("now", date(2024, 4, 1)).drop("loaded_ts"))
    *timestamps, default_ts = (row[-1] for row in rows_of(table.read()))
    assert timestamps == [THIRD_LOAD, FIRST_LOAD, FIRST_LOAD, THIRD_LOAD]
    assert abs(default_ts - datetime.now()) < timedelta(days=1)


def test_reads_have_snapshot_isolation(table):
    snapshot_df = table.read()
    table.upsert(notes("new", JAN_1))
    table.overwrite(notes("new", MAR_1))
    assert rows_of(snapshot_df, "note") == [("old",)] * 3


def test_retried_append_adds_only_missing_rows(table):
    table.append(notes("one", MAR_1), label="batch 7")
    table.append(notes("one", MAR_1, date(2024, 3, 2)), label="batch 7")
    assert rows_of(table.read(["2024-03"]), "day") == [(MAR_1,), (date(2024, 3, 2),)]


def test_table_and_view_match_after_random_upserts_and_deletes(spark, tmp_path):
    table, rng, expected = Table(spark, tmp_path / "a b", NOTES), random.Random(4), {}
    assert publish_view(spark, "notes", table.definition()).count() == 0
    reader_session = spark.newSession()
    days = [date(2024, 1 + n % 3, 1 + n) for n in range(8)]
    for step in range(9):
        sampled_days = rng.sample(days, 3)
        if step % 3 == 2:
            table.delete(table.read().join(notes("x", *sampled_days), "day", "semi"))
            expected = {
                day: note for day, note in expected.items() if day not in sampled_days
            }
        else:
            table.upsert(notes(str(step), *sampled_days))
            expected |= dict.fromkeys(sampled_days, str(step))
        if step == 3:
            cursor = table.changes().last_load
        assert rows_of(table.read(), "day", "note") == sorted(expected.items())
        assert rows_of(reader_session.table("notes")) == rows_of(table.read())
    expected_changes = sorted(
        (day, note) for day, note in expected.items() if note > "3"
    )
    assert rows_of(table.changes(cursor).rows, "day", "note") == expected_changes
    table.compact()
    assert rows_of(table.changes(cursor).rows, "day", "note") == expected_changes


def test_delete_from_keyless_table_removes_entire_loads(spark, tmp_path):
    table = Table(spark, tmp_path, replace(NOTES, key=(), month_of="loaded_ts"))
    table.append(
        notes("one", JAN_1, JAN_1).union(notes("two", JAN_1, load=SECOND_LOAD))
    )
    table.delete(table.read().filter("note = 'one'"))
    table.append(notes("one", JAN_2))
    assert rows_of(table.read(), "day", "note") == [(JAN_1, "two"), (JAN_2, "one")]


def test_snapshot_overwrites_unless_keep_existing_is_set(table):
    assert snapshot_table(table, notes("new", MAR_1), keep_existing=True).count() == 3
    assert rows_of(snapshot_table(table, notes("new", MAR_1)), "day") == [(MAR_1,)]
    assert snapshot_table(table, notes("new")).count() == 0


def test_direct_parquet_read_returns_current_rows_after_compaction(spark, table):
    upsert_load = table.upsert(notes("new", JAN_1, date(2024, 1, 3)))
    table.compact()
    first_load, *_, last_load = table.loads()
    parquet_df = spark.read.parquet(last_load.generation_path)
    assert (
        rows_of(parquet_df, *NOTES.columns)
        == rows_of(table.read())
        == rows_of(upsert_load.rows())
    )
    assert table.retired_folders() == [first_load.generation_path]
    assert table.changes(after_load=2).rows.count() == 0
    assert not table.compact().written


def test_concurrent_write_is_rejected(spark, table, tmp_path):
    def write_concurrently(_):
        Table(spark, tmp_path, NOTES).upsert(notes("won", JAN_2))

    merge_fn = partial(upsert, key=NOTES.key, updates=NOTES.updates)
    with pytest.raises(RuntimeError, match="another writer"):
        table.merge(notes("new", JAN_1), merge_fn, audit=write_concurrently)
    assert rows_of(table.read(), "day", "note") == [
        (JAN_1, "old"),
        (JAN_2, "won"),
        (FEB_1, "old"),
    ]


def test_task_retries_do_not_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = notes("new", JAN_1, JAN_2, FEB_1)
    load = Table(spark, tmp_path, NOTES).upsert(
        df.mapInArrow(fail_first_attempt, NOTES.ddl)
    )
    assert rows_of(load.rows()) == rows_of(df)


def test_marker_reflects_latest_run(spark, tmp_path):
    for run in range(1, 12):
        MarkerStore(spark, tmp_path).advance("flow", FIRST_LOAD, {"source": run})
        assert MarkerStore(spark, tmp_path).marker("flow") == Marker(
            FIRST_LOAD, {"source": run}
        )


def test_marker_advances_monotonically(spark, tmp_path):
    for load_ts in (SECOND_LOAD, FIRST_LOAD, None):
        MarkerStore(spark, tmp_path).advance("flow", load_ts)
    assert MarkerStore(spark, tmp_path).all() == {"flow": SECOND_LOAD}


def test_scratch_dir_cleanup_preserves_other_files(spark, tmp_path):
    (tmp_path / "theirs").write_text("keep")
    with ScratchDir(spark, tmp_path) as scratch_dir:
        scratch_dir.materialize(notes("new", JAN_1))
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(notes("new", JAN_1)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in files
    )

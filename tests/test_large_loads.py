"""Tests for the broadcast, shuffle and write behaviour of large loads, using synthetic data."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    shiftleft,
    spark_partition_id,
    xxhash64,
)

from gatewind import refresh_layers
from gatewind.operators.intervals import interval_join
from gatewind.operators.sequences import Sequences
from gatewind.operators.sieves import bloom_filtered_join, split_by_bloom_filter
from gatewind.plans import fact
from gatewind.plans.schemas import AIRPORTS, DETAIL_FLIGHTS, FACT_DEPARTURE
from gatewind.plans.submissions import SUBMISSIONS_FLOW, submit_departures
from gatewind.recipes.loading import previewed_weather_insert
from gatewind.sources.tables import Table
from gatewind.spec import Field, TableSpec
from tests.building import (
    AIRPORT_ROWS,
    BOS,
    JFK,
    at,
    make_departure,
    make_warehouse,
    make_df,
    make_raw_flight,
    make_raw_observation,
)
from tests.comparing import (
    row_multiset,
    get_explain_plan,
    rows_of,
    shuffle_records_written,
    get_operator_row_counts,
)

ITEMS = TableSpec(
    "items",
    (Field("day", "date"), Field("id", "bigint"), Field("note", "string")),
    key=("day", "id"),
    month_of="day",
    updates=("note",),
)


def items(spark, note, *range_args, day="2024-01-05"):
    return spark.range(*range_args).selectExpr(
        f"DATE '{day}' AS day", "id", f"'{note}' AS note"
    )


@pytest.fixture
def little_memory(monkeypatch):
    """Lower the broadcast limit so a few hundred rows exceed it, while Spark still sees small files."""
    monkeypatch.setattr("gatewind.operators.sizing.BROADCAST_BYTES", 2**15)


@pytest.mark.usefixtures("little_memory")
def test_read_after_large_upsert_avoids_broadcasting_updates_or_shuffling_table(
    spark, tmp_path
):
    table = Table(spark, tmp_path, ITEMS)
    table.overwrite(items(spark, "old", 20_000))
    table.upsert(items(spark, "new", 0, 20_000, 10))
    assert rows_of(table.read().groupBy("note").count()) == [
        ("new", 2000),
        ("old", 18_000),
    ]
    assert max(get_operator_row_counts(table.read(), "BroadcastExchange")) < 200
    assert max(shuffle_records_written(table.read())) < 2200
    assert "Join" not in get_explain_plan(table.changes(after_load=1).rows)


@pytest.mark.parametrize("stated", [0, 1000, 10**12])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, stated):
    df = spark.range(5000).selectExpr("nullif(id, 0) AS id")
    keys = df.filter("id % 5 = 0 OR id IS NULL").select(col("id").cast("int"))
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys, ["id"], stated)
    assert set(rows_of(keys)) <= set(rows_of(candidates_df))
    assert rows_of(candidates_df.union(unmatched_df)) == rows_of(df)


@pytest.mark.usefixtures("each_join_strategy")
@pytest.mark.parametrize("how", ["semi", "anti"])
def test_bloom_filtered_join_matches_plain_join(spark, how):
    df = spark.range(900).selectExpr("id AS place", "nullif(id % 300, 0) AS id")
    keys = df.filter("place % 7 = 0")
    assert rows_of(bloom_filtered_join(df, keys, ["id"], how)) == rows_of(
        df.join(keys, "id", how)
    )


def departures(flight_numbers, **overrides):
    return make_df(
        FACT_DEPARTURE,
        [make_departure(flight_number=str(n), **overrides) for n in flight_numbers],
    )


@pytest.mark.usefixtures("little_memory")
def test_fact_lookup_does_not_shuffle_unrelated_rows(tmp_path):
    warehouse = make_warehouse(tmp_path)
    warehouse.table(FACT_DEPARTURE).restore(departures(range(2000)))
    flight_keys = [
        (at("10:15"), str(number), "JFK", "BOS", JFK, BOS) for number in range(100)
    ]
    flights = make_df(
        DETAIL_FLIGHTS,
        [dict(zip(fact.FLIGHT_IDENTITY_COLUMNS, row)) for row in flight_keys],
    )
    matched_df = fact.read_own_departures(warehouse, flights)
    assert max(shuffle_records_written(matched_df)) < 150
    assert matched_df.count() == 100


def test_sparse_interval_join_prunes_points_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr("gatewind.operators.sizing.BROADCAST_BYTES", 2**8)
    time_expr = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, int(id)) AS time"
    points = spark.range(3000).selectExpr("1 AS key", time_expr)
    intervals = points.filter("day(time) = 9 AND hour(time) = 5").selectExpr(
        "1L AS key", "time AS date_start", "time + INTERVAL 2 HOURS AS date_end"
    )
    joined = interval_join(points, intervals, "key", "time", stored=True, sparse=True)
    assert max(shuffle_records_written(joined)) < 100
    assert joined.count() == 8


@pytest.fixture
def watch_writes(monkeypatch):
    """Return a function that starts recording `probe(df)` for every subsequent Parquet write."""

    def start_recording(probe):
        results = []
        original_write = DataFrameWriter.parquet

        def record_and_write(writer, *args, **kwargs):
            results.append(probe(writer._df))
            original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
        return results

    return start_recording


@pytest.mark.usefixtures("little_memory")
def test_only_conflicting_submissions_are_sorted_and_joined(tmp_path, watch_writes):
    warehouse = make_warehouse(tmp_path)
    warehouse.table(FACT_DEPARTURE).restore(
        departures(range(-5, 10), author="old", t=9.0)
    )
    for team, flight_numbers in [("east", range(1010)), ("west", range(1000, 2000))]:
        submit_departures(warehouse, team, departures(flight_numbers, author=team))
    operators = ("SortAggregate", "SortMergeJoin")
    row_counts = watch_writes(
        lambda df: sum(sum(get_operator_row_counts(df, op)) for op in operators)
    )
    merged = SUBMISSIONS_FLOW.run(warehouse).rows_with_actions()
    assert 0 < max(row_counts) < 200
    assert rows_of(merged.groupBy("author", "t", "load_action").count()) == [
        ("east", 3, "inserted", 990),
        ("east", 9, "updated", 10),
        ("old", 9, "kept", 5),
        ("west", 3, "inserted", 1000),
    ]


def test_load_is_written_unsorted_using_session_config(spark, tmp_path, configure):
    configure("spark.sql.parquet.compression.codec", "gzip")
    original_conf = spark.conf.getAll
    df = items(spark, "new", 0, 600, 1, 2).withColumn(
        "day", expr("add_months(day, id % 30)")
    )
    load = Table(spark, tmp_path, ITEMS).restore(df)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert rows_of(load.rows()) == rows_of(df) and len(load.months) == 30
    assert all(path.endswith(".gz.parquet") for path in load.rows().inputFiles())
    assert spark.conf.getAll == original_conf


def test_insert_if_absent_uses_sort_merge_join_even_for_small_files(spark, odd_dir):
    plan = get_explain_plan(previewed_weather_insert(spark, odd_dir))
    assert "SortMergeJoin" in plan and "HashJoin" not in plan


def test_flights_backfilled_for_new_station_are_written_once(tmp_path, watch_writes):
    flights = [make_raw_flight(flight_number=str(number)) for number in range(300)]
    warehouse = make_warehouse(tmp_path, flights, [make_raw_observation()])
    refresh_layers(
        warehouse, make_df(AIRPORTS, [(JFK, "JFK", None), (BOS, "BOS", None)])
    )
    counts = watch_writes(lambda df: df.count())
    assert (
        refresh_layers(warehouse, make_df(AIRPORTS, AIRPORT_ROWS)).rows().count() == 300
    )
    assert counts.count(300) == 1


def test_unchanged_since_skips_join_after_inserts_and_survives_compaction(
    spark, tmp_path
):
    table = Table(spark, tmp_path, ITEMS)
    months = ["2024-01"]
    table.restore(items(spark, "old", 4))
    table.upsert(items(spark, "new", 4, 6))
    assert "Join" not in get_explain_plan(table.unchanged_since(1, months))
    table.upsert(items(spark, "new", 1))
    table.delete(items(spark, "old", 1, 2))
    expected = rows_of(items(spark, "old", 2, 4))
    assert rows_of(table.unchanged_since(1, months)) == expected
    table.compact()
    assert rows_of(table.unchanged_since(1, months)) == expected


def test_upsert_writes_new_month_partitions_once(spark, tmp_path, watch_writes):
    table = Table(spark, tmp_path, ITEMS)
    table.restore(items(spark, "old", 2))
    batch = items(spark, "new", 2).union(items(spark, "new", 50, day="2024-02-05"))
    counts = watch_writes(lambda df: df.count())
    load = table.upsert(batch)
    assert counts == [52, 2]
    assert rows_of(load.rows()) == rows_of(table.read()) == rows_of(batch)


def test_interval_join_uses_single_join_key_and_handles_hash_collisions(spark):
    by_hash = spark.range(300_000).groupBy(shiftleft(xxhash64("id"), 32))
    colliding_keys = (
        by_hash.agg(F.min("id").alias("a"), F.max("id").alias("b"))
        .filter("a < b")
        .first()[1:]
    )
    points = make_df(
        "key bigint, time timestamp_ntz", [(key, at("10:30")) for key in colliding_keys]
    )
    schema = "key bigint, date_start timestamp_ntz, date_end timestamp_ntz"
    intervals = make_df(schema, [(colliding_keys[0], at("10:00"), at("11:00"))])
    joined = interval_join(points, intervals, "key", "time")
    assert re.findall(r"Left keys \[(\d+)\]", get_explain_plan(joined)) == ["1"]
    assert rows_of(joined, "key") == [colliding_keys[:1]]


@pytest.mark.parametrize("count", [4000, 16_000])
def test_summarise_runs_uses_one_shuffle_with_bounded_partition_size(spark, count):
    df = spark.range(count).selectExpr("id DIV 4 AS key", "id")
    runs = Sequences.by_size(df, ["key"], ["id"], limit=100).summarise_runs(
        [], lambda prev, row: prev["id"] == row["id"] - 1, {"length": (F.sum, lit(1))}
    )
    assert shuffle_records_written(runs) == [count]
    partition_sizes = runs.groupBy(spark_partition_id()).agg(
        F.sum("length").alias("rows")
    )
    assert max(rows_of(partition_sizes, "rows")) < (800,)

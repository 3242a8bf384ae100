"""Tests for the physical plans that loads execute and the rows they write."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from gatewind import refresh_layers
from gatewind.plans import queries as loads
from gatewind.plans.dataset import Dataset
from gatewind.plans.detail import has_whole_chains, merge_into_history
from gatewind.plans.fact import FACT_FLOW
from gatewind.plans.refresh import FLOWS
from gatewind.plans.schemas import WEATHER_HISTORY
from gatewind.recipes.loading import previewed_weather_insert
from gatewind.sources.tables import Table
from tests.building import at, make_df, version
from tests.comparing import get_explain_plan, rows_of

UNSCALABLE_PLAN_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|SinglePartition"
)


@pytest.fixture
def written_plans(monkeypatch):
    """Record the query plan of every subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_explain_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def pushed_filters(plan: str, table: str) -> list[str]:
    scan_pattern = rf"Location: .*{table}.*\n(?:PartitionFilters: .*\n)?"
    return re.findall(scan_pattern + "(?:PushedFilters: (.*))?", plan)


def test_incremental_refresh_has_scalable_plans_and_writes_only_changes(
    spark, odd_dir, written_plans
):
    dataset = Dataset(spark, odd_dir)
    initial_warehouse = dataset.at_marker(FACT_FLOW.name).warehouse()
    refresh_layers(initial_warehouse)
    for flow in FLOWS:
        load = flow.run(dataset.warehouse(initial_warehouse.root))
        changed_count = load.rows().exceptAll(load.rows_before()).count()
        assert 0 < changed_count == load.rows_written().count() < load.rows().count()
    assert any("Join" in plan for plan in written_plans)
    assert [
        op for plan in written_plans for op in re.findall(UNSCALABLE_PLAN_PATTERN, plan)
    ] == []


@pytest.mark.parametrize(
    "query", [loads.stage_weather_incremental, previewed_weather_insert]
)
def test_watermark_filter_is_pushed_down_to_every_raw_scan(
    spark, odd_dir, written_plans, query
):
    plans = [get_explain_plan(query(spark, odd_dir)), *written_plans]
    filters = [
        pushed for plan in plans for pushed in pushed_filters(plan, "raw_weather")
    ]
    watermark_pattern = re.compile(r"(GreaterThan|LessThanOrEqual)\(loaded_ts")
    assert filters and all(map(watermark_pattern.search, filters))


@pytest.mark.parametrize(("airport", "months_read"), [(4, ["04"]), (9, ["03", "04"])])
def test_single_airport_batch_reads_only_recent_history_partitions(
    spark, tmp_path, written_plans, airport, months_read
):
    table = Table(spark, tmp_path, WEATHER_HISTORY)
    *days, latest_day = [at("10:00") + timedelta(days=n) for n in range(99)]
    history = [version(airport_key, day) for airport_key in range(9) for day in days]
    merge_into_history(
        table, make_df(WEATHER_HISTORY, [*history, version(9, at("2024-03-31 23:59"))])
    )
    # Corrupt the files in the other month partitions so that any attempt to read them fails.
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    for path in original_files:
        if path.parent.name[-2:] not in months_read:
            path.write_bytes(b"not Parquet")
    load = merge_into_history(
        table, make_df(WEATHER_HISTORY, [version(airport, latest_day)])
    )
    for path, content in original_files.items():
        path.write_bytes(content)
    assert rows_of(load.rows_written(), "load_action") == [("closed",), ("inserted",)]
    has_whole_chains(load)
    filters = [
        pushed
        for plan in written_plans
        for pushed in pushed_filters(plan, "dds/weather")
    ]
    predicates = (
        "GreaterThanOrEqual(date_end,2024-04-12",
        f"OrEqual(airport_dk,{airport})",
    )
    assert filters and all(
        predicate in pushed for pushed in filters for predicate in predicates
    )

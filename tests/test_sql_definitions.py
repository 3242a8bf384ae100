"""Tests that queries return the same rows as their reference SQL definitions."""

import inspect
from functools import partial
from pathlib import Path

import pytest

from gatewind.definitions import load_sql_definition
from gatewind.models import queries as models
from gatewind.operators.sequences import Sequences
from gatewind.plans import queries as loads
from gatewind.plans.dataset import Dataset
from gatewind.plans.feeds import WEATHER
from gatewind.quality import queries as audits
from gatewind.recipes import joins, loading, values
from gatewind.reports import queries as reports
from gatewind.streaming import boards
from tests.comparing import assert_matches_sql, get_explain_plan

QUERIES = {
    name: query
    for module in (loads, audits, reports, models, joins, loading, values)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
QUERIES_WITH_SQL = [
    name
    for name, query in QUERIES.items()
    if Path(inspect.getfile(query)).with_name("sql").joinpath(f"{name}.sql").exists()
]

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "name", ["fact_departure_incremental", "check_flight_keys", "storm_impact"]
)
def test_query_matches_sql_with_broadcasts_disabled(spark, odd_dir, name):
    result = QUERIES[name](spark, odd_dir)
    assert_matches_sql(result, odd_dir, load_sql_definition(name))
    assert "Broadcast" not in get_explain_plan(result)


@pytest.mark.parametrize(
    "name",
    ["aircraft_idle_time", "delay_propagation_chains", "weather_delay_attribution"],
)
def test_query_matches_sql_when_aircraft_partitions_are_split_into_blocks(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(Sequences, "by_size", partial(Sequences.by_size, limit=9))
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), odd_dir, load_sql_definition(name)
    )


def test_streaming_aggregations_match_sql(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    hourly_df = boards.hourly_departures(dataset.mart)
    weather_df = boards.current_weather(dataset.raw(WEATHER))
    assert_matches_sql(hourly_df, odd_dir, load_sql_definition("hourly_departures"))
    assert_matches_sql(weather_df, odd_dir, load_sql_definition("current_weather"))

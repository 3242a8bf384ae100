"""Tests for team submissions to the shared fact table and for load rollbacks."""

from functools import partial

import pytest

from gatewind import Warehouse, refresh_layers
from gatewind.operators.constraints import ConstraintViolation
from gatewind.plans.feeds import FLIGHTS, WEATHER
from gatewind.plans.schemas import FACT_DEPARTURE, LAYER_TABLES
from gatewind.plans.submissions import SUBMISSIONS_FLOW, submit_departures
from gatewind.plans.withdrawal import roll_back_loads
from gatewind.session import run_concurrently
from tests.building import (
    SECOND_LOAD,
    THIRD_LOAD,
    make_departure,
    make_warehouse,
    make_df,
    make_raw_flight,
    report_at,
)
from tests.comparing import row_multiset, rows_of

WRONG = {"loaded_ts": SECOND_LOAD}
LAST = {"loaded_ts": THIRD_LOAD}


def test_concurrent_submissions_are_merged_in_one_load(spark, tmp_path):
    warehouse = make_warehouse(tmp_path)

    def submit(team, *flight_numbers, **overrides):
        rows = [
            make_departure(flight_number=number, author=team, **overrides)
            for number in flight_numbers
        ]
        submit_departures(make_warehouse(tmp_path), team, make_df(FACT_DEPARTURE, rows))

    submit_east = partial(submit, "east", "1", "2")
    submit_west = partial(submit, "west", "2", "3", **LAST)
    run_concurrently(spark, submit_east, submit_west)
    with pytest.raises(ConstraintViolation):
        submit("south", "4", "5", "5")
    load = SUBMISSIONS_FLOW.run(warehouse)
    authors = rows_of(load.rows(), "flight_number", "author")
    assert authors == [("1", "east"), ("2", "west"), ("3", "west")]
    assert len(load.table.loads()) == 1 and not SUBMISSIONS_FLOW.run(warehouse).written
    submit("south", "3")
    assert rows_of(
        SUBMISSIONS_FLOW.run(warehouse).rows_written(), "author", "load_action"
    ) == [("south", "updated")]


def test_rollback_reverts_loads_in_every_layer_and_is_idempotent(spark, tmp_path):
    flights = [
        *(make_raw_flight(flight_number=number) for number in ("corrected", "steady")),
        make_raw_flight(flight_number="early", crs_dep_time="0830"),
        make_raw_flight(flight_number="late", crs_dep_time="1230"),
        make_raw_flight(flight_number="corrected", dep_delay_min="50", **WRONG),
        *(
            make_raw_flight(flight_number=number, **WRONG)
            for number in ("invented", "resent", "theirs")
        ),
        make_raw_flight(flight_number="resent", reporting_airline="ZZ", **LAST),
    ]
    observations = [
        report_at(time, air_temp="-9", **WRONG) for time in ("08:00", "11:00", "12:00")
    ]
    observations += [report_at("10:00"), report_at("11:00", **LAST)]
    all_inputs = (flights, observations)
    warehouses = []
    valid_inputs = (
        [row for row in rows if row["loaded_ts"] != SECOND_LOAD] for rows in all_inputs
    )
    for name, inputs in [("expected", valid_inputs), ("mended", all_inputs)]:
        warehouses.append(
            Warehouse(spark, tmp_path / name, make_warehouse(tmp_path).airports)
        )
        for feed, rows in zip((FLIGHTS, WEATHER), inputs):
            warehouses[-1].table(feed.raw).append(make_df(feed.raw, rows))
        refresh_layers(warehouses[-1])
        other_team_df = make_df(
            FACT_DEPARTURE, [make_departure(flight_number="theirs", author="31")]
        )
        warehouses[-1].table(FACT_DEPARTURE).upsert(other_team_df)
    expected, actual = warehouses

    load = roll_back_loads(actual, SECOND_LOAD, SECOND_LOAD)
    assert rows_of(load.rows_written(), "load_action", "flight_number") == [
        *(("deleted", number) for number in ("early", "invented")),
        *(("updated", number) for number in ("corrected", "late", "resent")),
    ]
    loads_before_rerun = [actual.table(spec).loads() for spec in LAYER_TABLES]
    roll_back_loads(actual, SECOND_LOAD, SECOND_LOAD)
    assert [actual.table(spec).loads() for spec in LAYER_TABLES] == loads_before_rerun
    for spec in LAYER_TABLES:
        assert row_multiset(actual.table(spec).read()) == row_multiset(
            expected.table(spec).read()
        )

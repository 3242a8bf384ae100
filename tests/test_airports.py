"""Tests that changes to the external airport dimension propagate to a loaded warehouse."""

import shutil

import pytest

from gatewind import refresh_layers
from gatewind.operators.constraints import ConstraintViolation
from gatewind.plans import schemas
from gatewind.plans.refresh import register_unknown_airports
from gatewind.sources.tables import Table
from tests.building import (
    AIRPORT_ROWS,
    BOS,
    JFK,
    ORD,
    make_warehouse,
    flight_at,
    make_df,
    report_at,
)
from tests.comparing import rows_of

CLEAR, RAIN, SNOW = "000000", "010000", "001000"
SFO = (9, "SFO", "KSFO")

FLIGHTS = [
    flight_at(
        "10:15",
        origin=origin,
        destination=destination,
        flight_number=origin + destination,
    )
    for origin, destination in [("JFK", "BOS"), ("ORD", "JFK"), ("SFO", "JFK")]
]
REPORTS = [
    report_at("10:00"),
    report_at("10:00", icao_code="KBOS", phenomena_observed="rain"),
    report_at("09:00", icao_code="KORD", phenomena_observed="snow", air_temp="1"),
    report_at("09:00", icao_code="KSFO", phenomena_observed="rain", air_temp="12"),
    report_at("11:00", icao_code="KSFO"),
]
INITIAL_FACTS = {"JFKBOS": (JFK, CLEAR, 3), "ORDJFK": (ORD, CLEAR, 3)}


def refresh_with_airports(warehouse, airports):
    return refresh_layers(warehouse, make_df(schemas.AIRPORTS, airports))


def departures(warehouse):
    fact_df = warehouse.table(schemas.FACT_DEPARTURE).read()
    rows = rows_of(
        fact_df, "flight_number", "airport_origin_dk", "weather_type_dk", "t"
    )
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row[1:] for row in rows}


@pytest.fixture(scope="module")
def loaded(tmp_path_factory):
    root = tmp_path_factory.mktemp("loaded")
    refresh_with_airports(make_warehouse(root, FLIGHTS, REPORTS), AIRPORT_ROWS)
    return root


@pytest.fixture
def warehouse(loaded, tmp_path):
    return make_warehouse(shutil.copytree(loaded, tmp_path / "copy"), FLIGHTS, REPORTS)


def test_new_airport_backfills_weather_history_and_fact(warehouse):
    assert departures(warehouse) == INITIAL_FACTS
    load = refresh_with_airports(warehouse, [*AIRPORT_ROWS, SFO])
    assert departures(warehouse) == INITIAL_FACTS | {"SFOJFK": (9, RAIN, 12)}
    assert rows_of(load.rows_written(), "load_action") == [("inserted",)]
    assert (
        warehouse.table(schemas.WEATHER_HISTORY).read().filter("airport_dk = 9").count()
        == 2
    )
    loads_before = [warehouse.table(spec).loads() for spec in schemas.ALL_TABLES]
    refresh_with_airports(warehouse, [*AIRPORT_ROWS, SFO])
    assert [
        warehouse.table(spec).loads() for spec in schemas.ALL_TABLES
    ] == loads_before


def test_adding_and_removing_stations_updates_flight_weather(warehouse):
    refresh_with_airports(
        warehouse, [(JFK, "JFK", None), (BOS, "BOS", "KBOS"), (ORD, "ORD", "KORD")]
    )
    assert departures(warehouse) == {"JFKBOS": (JFK, RAIN, 3), "ORDJFK": (ORD, SNOW, 3)}
    history_df = warehouse.table(schemas.WEATHER_HISTORY).read()
    assert rows_of(history_df, "airport_dk") == [(BOS,), (ORD,)]


def test_generated_key_is_reassigned_on_collision_then_replaced_by_external_key(
    warehouse, caplog
):
    register_unknown_airports(warehouse)
    generated_key, *_ = departures(warehouse)["SFOJFK"]
    refresh_with_airports(warehouse, [*AIRPORT_ROWS, (generated_key, "LAX", None)])
    assert (
        departures(warehouse)["SFOJFK"][0] > generated_key
        and f"'SFO': {generated_key}" in caplog.text
    )
    refresh_with_airports(warehouse, [*AIRPORT_ROWS, SFO])
    assert departures(warehouse) == INITIAL_FACTS | {"SFOJFK": (9, RAIN, 12)}
    airports_df = warehouse.table(schemas.AIRPORTS).read()
    assert rows_of(airports_df) == sorted(
        [*AIRPORT_ROWS, SFO, (generated_key, "LAX", None)]
    )


def test_change_is_reapplied_after_failed_dimension_write(warehouse, monkeypatch):
    original_restate = Table.restate

    def fail_on_airports(table, *args, **kwargs):
        if table.spec == schemas.AIRPORTS:
            raise OSError("made-up crash")
        return original_restate(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Table, "restate", fail_on_airports)
        refresh_with_airports(warehouse, [*AIRPORT_ROWS, SFO])
    refresh_with_airports(warehouse, [*AIRPORT_ROWS, SFO])
    assert departures(warehouse) == INITIAL_FACTS | {"SFOJFK": (9, RAIN, 12)}


def test_rejects_duplicate_iata_code(warehouse):
    with pytest.raises(ConstraintViolation, match="src_iata_id"):
        refresh_with_airports(warehouse, [*AIRPORT_ROWS, (9, "JFK", None)])

"""The incremental flows over two small loads. The faulty rows are made up for the tests."""

import shutil
from datetime import date

import pytest

from gatewind import refresh_layers
from gatewind.plans import schemas
from gatewind.plans.archive import append_non_conflicting_versions
from gatewind.plans.dimensions import extend_airports
from gatewind.plans.fact import backfill_month
from gatewind.plans.feeds import FLIGHTS
from gatewind.plans.gate import stage_all_or_nothing
from gatewind.plans.hub import run_hub_job
from gatewind.plans.refresh import FLOWS
from gatewind.plans.schemas import DETAIL_FLIGHTS, FACT_DEPARTURE
from tests.building import (
    FIRST_LOAD,
    SECOND_LOAD,
    THIRD_LOAD,
    at,
    make_departure,
    make_warehouse,
    make_df,
    make_raw_flight,
    make_raw_observation,
    version,
)
from tests.comparing import row_multiset, rows_of

FIRST_LOAD_FLIGHTS = [
    make_raw_flight(flight_number="corrected"),
    make_raw_flight(flight_number="scrubbed"),
    make_raw_flight(flight_number="steady"),
    make_raw_flight(flight_number="snowed", crs_dep_time="1045"),
    make_raw_flight(flight_number="early", crs_dep_time="0930"),
    make_raw_flight(flight_number="spring", flight_date="3/5/2024"),
    make_raw_flight(flight_number="unkeyed", destination="???"),
    make_raw_flight(flight_number="dry", origin="ORD", destination="ORD"),
    make_raw_flight(flight_number="malformed", distance="n/a"),
]
FIRST_LOAD_REPORTS = [
    make_raw_observation(max_gust_speed="20"),
    make_raw_observation(local_datetime="05.01.2024 11:00"),
    make_raw_observation(icao_code="NONE"),
]
SECOND_LOAD_OVERRIDES = {"loaded_ts": SECOND_LOAD}
ALL_FLIGHTS = [
    *FIRST_LOAD_FLIGHTS,
    make_raw_flight(
        flight_number="corrected", dep_delay_min="50", **SECOND_LOAD_OVERRIDES
    ),
    make_raw_flight(flight_number="scrubbed", cancelled=1.0, **SECOND_LOAD_OVERRIDES),
    make_raw_flight(
        flight_number="spring",
        flight_date="3/5/2024",
        dep_delay_min="-5",
        **SECOND_LOAD_OVERRIDES
    ),
    make_raw_flight(
        flight_number="unkeyed 2",
        origin="???",
        destination="JFK",
        **SECOND_LOAD_OVERRIDES
    ),
    make_raw_flight(
        flight_number="malformed", dep_time="1275", **SECOND_LOAD_OVERRIDES
    ),
]
ALL_REPORTS = [
    *FIRST_LOAD_REPORTS,
    make_raw_observation(local_datetime="05.01.2024 09:00", **SECOND_LOAD_OVERRIDES),
    make_raw_observation(
        local_datetime="5.1.2024 10:30",
        air_temp="-2",
        phenomena_observed="snow",
        **SECOND_LOAD_OVERRIDES
    ),
    make_raw_observation(air_temp="-9", **SECOND_LOAD_OVERRIDES),
    make_raw_observation(icao_code="GONE", **SECOND_LOAD_OVERRIDES),
    make_raw_observation(humidity="wet", **SECOND_LOAD_OVERRIDES),
]
STORED_TABLES = (*schemas.LAYER_TABLES, *schemas.QUARANTINE_TABLES)


def copy_with_second_load(warehouse, root):
    """Return a copy of the warehouse whose raw inputs include the second load."""
    return make_warehouse(
        shutil.copytree(warehouse.root, root / "copy"), ALL_FLIGHTS, ALL_REPORTS
    )


def get_facts_by_flight_number(warehouse, *columns):
    rows = rows_of(warehouse.table(FACT_DEPARTURE).read(), "flight_number", *columns)
    return {flight_number: tuple(values) for flight_number, *values in rows}


@pytest.fixture(scope="module")
def once(tmp_path_factory):
    warehouse = make_warehouse(
        tmp_path_factory.mktemp("once"), FIRST_LOAD_FLIGHTS, FIRST_LOAD_REPORTS
    )
    refresh_layers(warehouse)
    return warehouse


@pytest.fixture(scope="module")
def twice(once, tmp_path_factory):
    warehouse = copy_with_second_load(once, tmp_path_factory.mktemp("twice"))
    refresh_layers(warehouse)
    return warehouse


def test_fact_contains_only_flights_with_both_airport_keys_and_weather(once):
    assert get_facts_by_flight_number(once, "max_gws") == {
        "corrected": (20,),
        "scrubbed": (20,),
        "steady": (20,),
        "snowed": (20,),
        "spring": (None,),
    }


def test_correction_updates_actual_time_but_not_other_fact_columns(twice):
    facts = get_facts_by_flight_number(
        twice, "flight_actual_time", "dep_delay_min", "cancelled"
    )
    assert facts["corrected"] == (at("11:05"), 5, 0)
    assert facts["scrubbed"] == (None, 5, 0)


def test_late_arriving_weather_updates_earlier_flights_but_resent_weather_is_ignored(
    twice,
):
    facts = get_facts_by_flight_number(twice, "weather_type_dk", "t", "loaded_ts")
    assert facts["snowed"] == ("101000", 3.0, SECOND_LOAD)
    assert facts["early"] == ("000000", 3.0, SECOND_LOAD)
    assert facts["steady"] == ("000000", 3.0, FIRST_LOAD)


def test_rejected_rows_are_quarantined(twice):
    def read_column(spec, column):
        return [value for (value,) in rows_of(twice.table(spec).read(), column)]

    assert read_column(schemas.MALFORMED_FLIGHTS, "faults.raw_value") == [
        ["1275"],
        ["n/a"],
    ]
    assert read_column(schemas.MALFORMED_WEATHER, "humidity") == ["wet"]
    assert read_column(schemas.UNKNOWN_STATIONS, "icao_code") == ["GONE", "NONE"]
    assert read_column(schemas.UNKEYED_FLIGHTS, "dest_code") == ["???", "JFK"]


def test_refresh_without_new_rows_is_noop(twice):
    loads_before = [twice.table(spec).loads() for spec in STORED_TABLES]
    refresh_layers(twice)
    assert [twice.table(spec).loads() for spec in STORED_TABLES] == loads_before
    assert twice.markers.all() == {flow.name: SECOND_LOAD for flow in FLOWS}


def test_flows_recover_from_failure_between_write_and_watermark_update(
    once, twice, tmp_path
):
    root = copy_with_second_load(once, tmp_path).root
    for flow in FLOWS:
        interrupted = make_warehouse(root, ALL_FLIGHTS, ALL_REPORTS)
        flow.write(interrupted, flow.pending(interrupted))
        assert interrupted.markers.read(flow.name) == FIRST_LOAD
        restarted = make_warehouse(root, ALL_FLIGHTS, ALL_REPORTS)
        flow.run(restarted)
    for spec in STORED_TABLES:
        assert row_multiset(restarted.table(spec).read()) == row_multiset(
            twice.table(spec).read()
        )


def test_backfill_rebuilds_only_configured_author_rows_in_target_month(twice, tmp_path):
    warehouse = copy_with_second_load(twice, tmp_path)
    extra_rows = [
        make_departure(flight_number="theirs", author="31"),
        make_departure(flight_number="orphan"),
    ]
    warehouse.table(FACT_DEPARTURE).append(make_df(FACT_DEPARTURE, extra_rows))
    assert backfill_month(warehouse, "2024-02").months == set()
    assert backfill_month(warehouse, "2024-01").months == {"2024-01"}
    delays = get_facts_by_flight_number(warehouse, "dep_delay_min")
    assert (delays["corrected"], delays["spring"], delays["theirs"]) == (
        (50,),
        (5,),
        (5,),
    )
    assert "orphan" not in delays
    assert warehouse.markers.all() == twice.markers.all()


def test_refresh_applies_optional_settings(tmp_path):
    setting_names = (
        "update_all_columns",
        "keep_flights_without_weather",
        "actual_date_from_schedule",
    )
    for raw_inputs in (
        (FIRST_LOAD_FLIGHTS, FIRST_LOAD_REPORTS),
        (ALL_FLIGHTS, ALL_REPORTS),
    ):
        warehouse = make_warehouse(
            tmp_path, *raw_inputs, **dict.fromkeys(setting_names, True)
        )
        refresh_layers(warehouse)
    facts = get_facts_by_flight_number(warehouse, "dep_delay_min", "t")
    assert (facts["corrected"], facts["snowed"], facts["dry"]) == (
        (50, 3.0),
        (5, -2.0),
        (5, None),
    )
    early_departure_df = warehouse.table(DETAIL_FLIGHTS).read(["2024-03"])
    assert rows_of(early_departure_df, "flight_actual_date") == [(date(2024, 3, 5),)]


def test_hub_job_quarantines_rejected_rows(tmp_path):
    warehouse = make_warehouse(tmp_path)
    raw_dfs = make_df(schemas.RAW_FLIGHTS, ALL_FLIGHTS), make_df(
        schemas.RAW_WEATHER, ALL_REPORTS
    )
    assert run_hub_job(warehouse, *raw_dfs).count() == 6
    quarantine_specs = (
        schemas.MALFORMED_FLIGHTS,
        schemas.MALFORMED_WEATHER,
        schemas.UNKEYED_FLIGHTS,
    )
    assert [warehouse.table(spec).read().count() for spec in quarantine_specs] == [
        2,
        1,
        2,
    ]


def test_rejected_load_stages_nothing_and_quarantines_only_invalid_rows(tmp_path):
    warehouse = make_warehouse(tmp_path)
    rows = [
        make_raw_flight(reporting_airline="AA"),
        make_raw_flight(flight_number="2", distance="n/a"),
        *(
            make_raw_flight(dep_delay_min=delay, **SECOND_LOAD_OVERRIDES)
            for delay in ("1", "2")
        ),
        *(
            make_raw_flight(dep_delay_min=delay, loaded_ts=THIRD_LOAD)
            for delay in ("3", "3.0")
        ),
    ]
    report_df = stage_all_or_nothing(warehouse, FLIGHTS, make_df(FLIGHTS.raw, rows))
    assert rows_of(report_df.drop("feed")) == [
        (FIRST_LOAD, 2, 1, 0, "refused", 0),
        (SECOND_LOAD, 2, 0, 1, "refused", 0),
        (THIRD_LOAD, 2, 0, 0, "accepted", 1),
    ]
    staged_df = warehouse.table(FLIGHTS.staging).read()
    assert rows_of(staged_df, "reporting_airline", "dep_delay_min") == [("QQ", 3.0)]
    assert warehouse.table(schemas.MALFORMED_FLIGHTS).read().count() == 1
    assert warehouse.table(schemas.CONFLICTING_FLIGHTS).read().count() == 2


def test_key_conflict_rejects_all_new_versions_for_that_airport(tmp_path):
    warehouse = make_warehouse(tmp_path)
    spec = schemas.WEATHER_HISTORY
    warehouse.table(spec).overwrite(
        make_df(spec, [version(1, at("10:00")), version(3, at("10:00"))])
    )
    incoming_rows = [
        version(1, at("10:00")),
        version(1, at("11:00")),
        version(2, at("10:00")),
    ]
    report_df = append_non_conflicting_versions(warehouse, make_df(spec, incoming_rows))
    assert rows_of(report_df, "airport_dk", "status", "rows_after") == [
        (1, "refused", 1),
        (2, "appended", 1),
        (3, "idle", 1),
    ]
    conflicts_df = warehouse.table(schemas.CONFLICTING_VERSIONS).read()
    assert rows_of(conflicts_df, *spec.key) == [(1, at("10:00"))]


def test_assigns_surrogate_keys_to_unknown_codes_idempotently(tmp_path):
    warehouse = make_warehouse(tmp_path)
    table = warehouse.table(schemas.AIRPORTS)
    routes = [
        ("JFK", "jfk", "1/5/2024"),
        ("jfk", "jfk", "1/4/2024"),
        ("", "JFK", "1/6/2024"),
    ]
    rows = [
        make_raw_flight(origin=origin, destination=dest, flight_date=day)
        for origin, dest, day in routes
    ]
    staged_df = FLIGHTS.staged(make_df(FLIGHTS.raw, rows))
    extended_df = extend_airports(table, warehouse.airports.rows, staged_df)
    assert rows_of(extended_df.drop("dwh_dk")) == [
        ("", None, True, 1, date(2024, 1, 6)),
        ("BOS", "KBOS", False, 0, None),
        ("JFK", "KJFK", False, 2, date(2024, 1, 5)),
        ("ORD", None, False, 0, None),
        ("jfk", None, True, 2, date(2024, 1, 4)),
    ]
    is_new_by_key = dict(rows_of(extended_df, "dwh_dk", "is_new"))
    assert list(is_new_by_key.values()) == [False] * 3 + [True] * 2 and list(
        is_new_by_key
    )[:3] == [1, 2, 3]
    rerun_df = extend_airports(table, table.read(), staged_df)
    assert rows_of(rerun_df, "src_iata_id", "dwh_dk") == rows_of(
        extended_df, "src_iata_id", "dwh_dk"
    )
    assert len(table.loads()) == 1

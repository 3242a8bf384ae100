"""From CSV files to the raw layer. The broken lines are made up for the tests."""

import gzip
import os

import pytest

from gatewind import Warehouse, refresh_layers
from gatewind.plans import schemas
from gatewind.plans.dataset import StoredLayers
from gatewind.plans.dimensions import build_airport_dimension
from gatewind.plans.feeds import FLIGHTS, WEATHER
from gatewind.plans.ingest import ingest_files, ingest_new_files
from gatewind.plans.staging import STAGE_FLIGHTS
from gatewind.sources.csv import CsvLayout
from gatewind.sources.streams import await_stream
from gatewind.spec import text
from tests.building import (
    AIRPORT_ROWS,
    FIRST_LOAD,
    SECOND_LOAD,
    at,
    to_csv_line,
    write_csv,
    make_df,
    make_raw_flight,
    make_raw_observation,
)
from tests.comparing import rows_of


@pytest.fixture
def warehouse(spark, tmp_path):
    airports = build_airport_dimension(make_df(schemas.AIRPORTS, AIRPORT_ROWS))
    return Warehouse(spark, tmp_path / "root", airports)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing zone"


def get_rejected_lines(warehouse, *columns):
    return rows_of(StoredLayers(warehouse).rejected_lines, *columns)


def test_csv_lines_are_parsed_strictly():
    expected_values = {
        "a;b": ("a", "b"),
        " a ;": (" a ", None),
        '"";""': ("", ""),
        '"a;b";"""c"""': ("a;b", '"c"'),
        "\\;😀😀😀": ("\\", "😀😀😀"),
    }
    malformed_lines = [
        "",
        "a",
        "a;b;",
        'a"a;b',
        '"a;b',
        '"a" ;b',
        "a\r;b",
        '"' * 100_001 + ";b",
    ]
    expected_errors = dict.fromkeys(malformed_lines, ("shape", None))
    expected_errors |= {";long": ("missing", "one"), "a;long": ("too_long", "two")}
    layout = CsvLayout((text("one", 3, required=True), text("two", 3)), ";")
    parsed_rows = layout.parse(
        make_df("line_text string", zip(expected_values | expected_errors))
    ).collect()
    assert {
        row.line_text: (row.one, row.two) for row in parsed_rows if not row.problem
    } == expected_values
    actual_errors = {
        row.line_text: (row.problem, row.column_name)
        for row in parsed_rows
        if row.problem
    }
    assert actual_errors == expected_errors


def test_line_numbers_are_correct_across_input_splits(configure, warehouse, landing):
    lines = [
        make_raw_flight() if line_no % 7 else f"junk {line_no}"
        for line_no in range(2, 1500)
    ]
    write_csv(landing / "deep" / "a+b %20.csv", FLIGHTS, *lines)
    configure("spark.sql.files.maxPartitionBytes", "4096")
    load = ingest_files(warehouse, FLIGHTS, str(landing), FIRST_LOAD)
    expected_rejected = [
        ("deep/a+b %20.csv", line_no, f"junk {line_no}")
        for line_no in range(7, 1500, 7)
    ]
    assert (
        get_rejected_lines(warehouse, "file_name", "line_no", "line_text")
        == expected_rejected
    )
    assert rows_of(load.rows()) == [tuple(make_raw_flight().values())] * (
        len(lines) - len(expected_rejected)
    )


def test_ingests_gzip_file_with_crlf_and_byte_order_mark(warehouse, landing):
    header = FLIGHTS.layout.header
    line = to_csv_line(FLIGHTS, make_raw_flight())
    landing.mkdir()
    content = "\r\n".join([f"\N{BYTE ORDER MARK}{header}", line, "", header, line])
    (landing / "a.csv.gz").write_bytes(gzip.compress(content.encode()))
    assert (
        ingest_files(warehouse, FLIGHTS, str(landing / "a.csv.gz")).rows().count() == 2
    )
    assert get_rejected_lines(warehouse, "file_name", "line_no", "problem") == [
        ("a.csv.gz", 3, "shape"),
        ("a.csv.gz", 4, "too_long"),
    ]


def test_parses_load_timestamp_and_station_from_delivery_directory(warehouse, landing):
    for name in (
        "20240301T043000_KBOS",
        "20240310T023000.25",
        "20240301T043000_MUCHTOOLONG",
    ):
        write_csv(
            landing / f"delivery={name}" / "w.csv", WEATHER, make_raw_observation()
        )
    load = ingest_files(warehouse, WEATHER, str(landing))
    assert rows_of(load.rows(), "icao_code", "loaded_ts") == [
        ("KBOS", at("2024-03-01 04:30")),
        ("KJFK", at("2024-03-10 02:30:00.250000")),
    ]
    assert get_rejected_lines(warehouse, "problem", "column_name") == [
        ("too_long", "icao_code")
    ]


def test_file_chunks_preserve_source_file_name_and_line_numbers(warehouse, landing):
    write_csv(
        landing / "piece=2_big%3A1.csv" / "a.txt", FLIGHTS, "junk 2", make_raw_flight()
    )
    write_csv(
        landing / "piece=4_big%3A1.csv" / "b.txt", FLIGHTS, make_raw_flight(), "junk 5"
    )
    assert ingest_files(warehouse, FLIGHTS, str(landing)).rows().count() == 2
    assert get_rejected_lines(warehouse, "file_name", "line_no") == [
        ("big:1.csv", 2),
        ("big:1.csv", 5),
    ]


def test_files_are_ingested_exactly_once_and_late_file_keeps_load_timestamp(
    warehouse, landing
):
    write_csv(
        landing / "delivery=20240401T000000" / "a.csv",
        FLIGHTS,
        make_raw_flight(flight_number="1"),
    )
    await_stream(ingest_new_files(warehouse, FLIGHTS, str(landing)))
    STAGE_FLIGHTS.run(warehouse)
    late_file = landing / "delivery=20240201T000000" / "b.csv"
    write_csv(late_file, FLIGHTS, make_raw_flight(flight_number="2"))
    os.utime(late_file, (1e9, 1e9))
    await_stream(ingest_new_files(warehouse, FLIGHTS, str(landing)))
    for df in (
        warehouse.table(FLIGHTS.raw).read(),
        STAGE_FLIGHTS.run(warehouse).rows(),
    ):
        load_timestamps = rows_of(df, "flight_number", "loaded_ts")
        assert load_timestamps == [("1", SECOND_LOAD), ("2", FIRST_LOAD)]


@pytest.mark.parametrize(
    "refreshes", [[(2, 3)], [(3,), (2,)]], ids=["together", "newer first"]
)
def test_late_deliveries_are_applied_in_load_timestamp_order(
    warehouse, landing, refreshes
):
    write_csv(
        landing / "april.csv",
        WEATHER,
        make_raw_observation(local_datetime="05.01.2024 09:00"),
    )
    ingest_files(warehouse, WEATHER, str(landing / "april.csv"), SECOND_LOAD)
    refresh_layers(warehouse)
    values_by_month = {2: ("50", "snow"), 3: ("5", "rain")}
    for months in refreshes:
        for month in months:
            delay, phenomenon = values_by_month[month]
            rows = make_raw_flight(dep_delay_min=delay), make_raw_observation(
                phenomena_observed=phenomenon
            )
            for feed, row in zip((FLIGHTS, WEATHER), rows):
                write_csv(path := landing / f"{feed.name}{month}.csv", feed, row)
                ingest_files(warehouse, feed, str(path), at(f"2024-0{month}-01"))
        fact_df = refresh_layers(warehouse).rows()
    staged_df = warehouse.table(FLIGHTS.staging).read()
    assert rows_of(staged_df, "dep_delay_min", "loaded_ts") == [(5, at("2024-03-01"))]
    assert rows_of(fact_df, "flight_actual_time", "weather_type_dk") == [
        (at("10:20"), "001000")
    ]


def test_weather_ingested_after_newer_flights_is_joined_into_fact(warehouse, landing):
    write_csv(landing / "f.csv", FLIGHTS, make_raw_flight())
    write_csv(landing / "w.csv", WEATHER, make_raw_observation())
    ingest_files(warehouse, FLIGHTS, str(landing / "f.csv"), SECOND_LOAD)
    assert refresh_layers(warehouse).rows().count() == 0
    ingest_files(warehouse, WEATHER, str(landing / "w.csv"), FIRST_LOAD)
    assert refresh_layers(warehouse).rows().count() == 1

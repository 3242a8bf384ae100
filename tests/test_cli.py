"""A warehouse's life through the command line. The files' contents are made up for the tests."""

import shutil

import pytest

from gatewind import Settings, Warehouse
from gatewind.cli import available_reports, main
from gatewind.plans import schemas
from gatewind.plans.feeds import FLIGHTS, WEATHER
from tests.building import (
    AIRPORT_ROWS,
    write_csv,
    write_parquet,
    make_raw_flight,
    make_raw_observation,
)
from tests.comparing import rows_of


def run_refresh(site, *extra_args):
    input_args = [
        f"--{name}={site / name}" for name in ("flights", "weather", "airports")
    ]
    main(["refresh", str(site / "root"), *input_args, *extra_args])


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    """Create landing directories and a warehouse refreshed after each of two deliveries."""
    site = tmp_path_factory.mktemp("site")
    first_delivery = "delivery=20240201T000000"
    second_delivery = "delivery=20240401T000000"
    write_parquet(site / "airports" / "all.parquet", schemas.AIRPORTS, AIRPORT_ROWS)
    unmatched_flight = make_raw_flight(flight_number="200", destination="NEW")
    write_csv(
        site / "flights" / first_delivery / "a.csv",
        FLIGHTS,
        make_raw_flight(),
        unmatched_flight,
        "junk",
    )
    rain_observation = make_raw_observation(phenomena_observed="rain")
    write_csv(
        site / "weather" / first_delivery / "a.csv", WEATHER, rain_observation, "junk"
    )
    run_refresh(site, "--author", "team")
    write_csv(
        site / "flights" / second_delivery / "a.csv",
        FLIGHTS,
        make_raw_flight(dep_delay_min="50"),
    )
    run_refresh(site)
    return site


@pytest.fixture
def root(site, tmp_path):
    return str(shutil.copytree(site / "root", tmp_path / "root"))


def read_view_rows(spark, root, columns):
    output_path = f"{root}-answer"
    main(
        [
            "sql",
            root,
            f"SELECT {columns} FROM flights_full_data",
            "--output",
            output_path,
        ]
    )
    return rows_of(spark.read.parquet(output_path))


def test_ingested_rows_appear_in_view(spark, root):
    rows = read_view_rows(
        spark, root, "airport_destination_iata_id, rain, flight_month, dep_delay_min"
    )
    assert rows == [("BOS", 1, "01", 5)]


def test_concurrent_feeds_both_quarantine_malformed_lines(spark, site):
    rejected_df = available_reports()["check_csv_lines"](spark, str(site / "root"))
    assert rows_of(rejected_df, "feed", "line_no") == [("flights", 4), ("weather", 3)]


def test_refresh_without_new_files_leaves_tables_unchanged(site):
    def list_stored_paths() -> set:
        return {*site.rglob("load=*"), *site.rglob("*.parquet"), *site.rglob("*.json")}

    paths_before = list_stored_paths()
    run_refresh(site)
    assert list_stored_paths() == paths_before


def test_warehouse_settings_are_persisted_and_immutable(spark, site):
    assert Warehouse.open(spark, site / "root").settings == Settings(author="team")
    with pytest.raises(SystemExit, match="was created with"):
        run_refresh(site, "--hub", "BOS")


def test_backfill_fixes_drift_reported_by_audit(spark, root, capsys):
    main(["report", root, "fact_drift_audit"])
    assert "|dep_delay_min|5 " in capsys.readouterr().out
    main(["backfill", root, "2024-01"])
    assert read_view_rows(spark, root, "dep_delay_min") == [(50,)]


def test_admit_airports_loads_unmatched_flights_idempotently(spark, root):
    for _ in range(2):
        main(["admit-airports", root])
    assert read_view_rows(spark, root, "airport_destination_iata_id") == [
        ("BOS",),
        ("NEW",),
    ]
    assert available_reports()["flights_missing_from_fact"](spark, root).count() == 0


def test_withdraw_rolls_back_correction(spark, root):
    main(["withdraw", root, "--flights", "2024-04-01"])
    assert read_view_rows(spark, root, "string(flight_actual_time)") == [
        ("2024-01-05 10:20:00",)
    ]


def test_status_shows_watermarks_and_row_counts(root, capsys):
    main(["status", root])
    status = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert status["fact_departure"] == "is up to date; marker 2024-04-01 00:00:00"
    assert status["src/flights"].endswith(" 3 rows")


def test_invalid_arguments_exit_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["status", str(tmp_path)])
    with pytest.raises(SystemExit):
        main(["backfill", str(tmp_path), "2024-13"])
    assert "isn't a month" in capsys.readouterr().err


def test_missing_landing_directory_leaves_no_active_streams(spark, site, tmp_path):
    for name in ("flights", "airports"):
        shutil.copytree(site / name, tmp_path / name)
    with pytest.raises(SystemExit, match="PATH_NOT_FOUND"):
        run_refresh(tmp_path)
    assert spark.streams.active == []


@pytest.mark.parametrize("name", available_reports())
def test_report_runs_on_persisted_warehouse(spark, site, name):
    available_reports()[name](spark, str(site / "root")).collect()

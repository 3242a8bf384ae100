"""Test that streaming output matches batch output regardless of input splits, order or replay."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gatewind.definitions import load_sql_definition
from gatewind.operators.columns import deduplicate_rows
from gatewind.operators.history import OPEN_END
from gatewind.plans import schemas
from gatewind.plans.dataset import Dataset
from gatewind.plans.feeds import FEEDS, FLIGHTS, WEATHER
from gatewind.plans.staging import FLIGHT_RECORDS, STAGE_FLIGHTS
from gatewind.sources.streams import TriggerConfig, await_stream
from gatewind.sources.tables import PendingLoad
from gatewind.streaming import boards, layers
from tests.building import (
    INPUT_TABLES,
    SECOND_LOAD,
    at,
    write_csv,
    make_warehouse,
    write_parquet,
    make_raw_flight,
    make_raw_observation,
    read_input_rows,
)
from tests.comparing import assert_matches_sql, row_multiset, rows_of

FEBRUARY = "delivery=20240201T000000"
APRIL = "delivery=20240401T000000"


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Return a helper that fails a stream right after it publishes to a table, then restarts it."""

    def run(start_stream, spec):
        original_publish = PendingLoad.publish

        def publish_and_fail(pending_load, *checks):
            published = original_publish(pending_load, *checks)
            if pending_load.table.spec.name == spec.name:
                raise OSError("made-up crash")
            return published

        with monkeypatch.context() as patch:
            patch.setattr(PendingLoad, "publish", publish_and_fail)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                await_stream(start_stream())
        await_stream(start_stream())

    return run


def land_half(data, table_name, folder, offset):
    """Write every other row of a table to its landing directory, splitting each load in two."""
    rows = read_input_rows(data.folder, table_name)[offset::2]
    return str(
        Path(
            write_parquet(
                folder / table_name / f"{offset}.parquet",
                INPUT_TABLES[table_name],
                rows,
            )
        ).parent
    )


def test_flight_upsert_handles_out_of_order_files(tmp_path, crash_and_restart):
    warehouse = make_warehouse(tmp_path / "root")
    landing_dir = tmp_path / "landing"
    correction = make_raw_flight(reporting_airline="ZZ", dep_delay_min=None)
    write_csv(landing_dir / APRIL / "a.csv", FLIGHTS, correction, "made-up junk")
    write_csv(
        landing_dir / FEBRUARY / "b.csv",
        FLIGHTS,
        make_raw_flight(),
        make_raw_flight(distance="n/a"),
    )
    trigger = TriggerConfig(files_per_batch=1)
    crash_and_restart(
        lambda: layers.stream_upsert_flights(warehouse, str(landing_dir), trigger),
        FLIGHTS.staging,
    )
    staged_df = warehouse.table(FLIGHTS.staging).read()
    columns = ("reporting_airline", "dep_delay_min", "loaded_ts")
    assert rows_of(staged_df, *columns) == [("QQ", None, SECOND_LOAD)]
    assert warehouse.table(FLIGHTS.rejected_lines).read().count() == 1
    assert warehouse.table(FLIGHTS.quarantine).read().count() == 1


@pytest.mark.usefixtures("each_join_strategy")
@pytest.mark.parametrize("with_ranks", [True, False])
def test_stream_upserts_into_batch_loaded_table(tmp_path, with_ranks):
    flights = [make_raw_flight(flight_number=number) for number in "12"]
    warehouse = make_warehouse(tmp_path / "root", flights)
    table = warehouse.table(FLIGHTS.staging)
    if with_ranks:
        STAGE_FLIGHTS.run(warehouse)
    else:
        table.restore(FLIGHTS.staged(warehouse.raw_source(FLIGHTS)))
    unchanged_row, _ = rows_of(table.read())
    correction = make_raw_flight(
        flight_number="2", reporting_airline="ZZ", dep_delay_min="50"
    )
    write_csv(tmp_path / "landing" / APRIL / "a.csv", FLIGHTS, correction)
    await_stream(layers.stream_upsert_flights(warehouse, str(tmp_path / "landing")))
    assert rows_of(table.read())[0] == unchanged_row
    assert rows_of(table.read(), "reporting_airline", "dep_delay_min") == [
        ("QQ", 5),
        ("QQ", 50),
    ]


def test_scd2_history_recovers_from_failure_after_staging(tmp_path, crash_and_restart):
    warehouse = make_warehouse(tmp_path / "root")
    landing_dir = tmp_path / "landing"

    def make_report(time, air_temp):
        return make_raw_observation(
            local_datetime=f"05.01.2024 {time}", air_temp=air_temp
        )

    def start_stream():
        return layers.stream_scd2_weather(warehouse, str(landing_dir))

    write_csv(
        landing_dir / FEBRUARY / "a.csv",
        WEATHER,
        make_report("10:00", "5"),
        make_report("11:00", "5"),
    )
    await_stream(start_stream())
    write_csv(landing_dir / FEBRUARY / "b.csv", WEATHER, make_report("10:00", "4"))
    write_csv(
        landing_dir / APRIL / "c.csv",
        WEATHER,
        make_report("10:30", "1"),
        make_report("11:00", "1"),
    )
    crash_and_restart(start_stream, WEATHER.staging)
    history_df = warehouse.table(schemas.WEATHER_HISTORY).read()
    assert rows_of(history_df, "date_start", "date_end", "t") == [
        (at("10:00"), at("10:30"), 4),
        (at("10:30"), at("11:00"), 1),
        (at("11:00"), OPEN_END, 5),
    ]


def test_stream_deduplicates_records_across_batches(data, tmp_path, crash_and_restart):
    warehouse = data.warehouse(tmp_path / "root")
    folder = land_half(data, "raw_flights", tmp_path, 0)
    await_stream(layers.stream_distinct_flights(warehouse, folder))
    land_half(data, "raw_flights", tmp_path, 1)
    shutil.copy(f"{folder}/0.parquet", f"{folder}/resent.parquet")
    crash_and_restart(
        lambda: layers.stream_distinct_flights(warehouse, folder), FLIGHT_RECORDS
    )
    records_df = warehouse.table(FLIGHT_RECORDS).read()
    assert row_multiset(records_df) == row_multiset(
        deduplicate_rows(data.typed(FLIGHTS))
    )


@pytest.mark.parametrize(
    ("stream", "source", "spec"),
    [
        (boards.stream_hourly_departures, "mart_departures", boards.HOURLY_DEPARTURES),
        (boards.stream_current_weather, "raw_weather", boards.CURRENT_WEATHER),
    ],
    ids=["hourly_departures", "current_weather"],
)
def test_aggregates_count_rows_exactly_once(
    data, tmp_path, crash_and_restart, stream, source, spec
):
    warehouse = data.warehouse(tmp_path / "root")
    await_stream(stream(warehouse, land_half(data, source, tmp_path, 0)))
    folder = land_half(data, source, tmp_path, 1)
    crash_and_restart(lambda: stream(warehouse, folder), spec)
    reference_sql = load_sql_definition(spec.name.removeprefix("mart/"))
    assert_matches_sql(warehouse.table(spec).read(), data.folder, reference_sql)


def test_fact_table_is_complete_when_either_stream_lags(
    data, tmp_path, crash_and_restart
):
    warehouse = data.warehouse(tmp_path / "root")
    folders = [tmp_path / "raw_flights", tmp_path / "raw_weather"]
    for folder in folders:
        folder.mkdir()

    def start_stream():
        return layers.stream_fact_departure(warehouse, *map(str, folders))

    for table_name, offset in (
        ("raw_flights", 0),
        ("raw_weather", 0),
        ("raw_flights", 1),
    ):
        land_half(data, table_name, tmp_path, offset)
        await_stream(start_stream())
    land_half(data, "raw_weather", tmp_path, 1)
    crash_and_restart(start_stream, schemas.WEATHER_HISTORY)
    fact_df = warehouse.table(schemas.FACT_DEPARTURE).read()
    assert_matches_sql(fact_df, data.folder, load_sql_definition("fact_departure_full"))
    for feed in FEEDS:
        quarantined_df = warehouse.table(feed.quarantine).read()
        assert row_multiset(quarantined_df) == row_multiset(
            feed.malformed(data.raw(feed))
        )

"""Small rows, frames, files and datasets. All their content is made up for the tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatewind import Settings, Warehouse
from gatewind.operators.history import OPEN_END
from gatewind.plans import schemas
from gatewind.plans.dataset import DELIVERED_LINES
from gatewind.plans.dimensions import build_airport_dimension
from gatewind.plans.feeds import FLIGHTS, WEATHER, Feed
from gatewind.sources.markers import LOAD_MARKERS
from gatewind.spec import TableSpec

INPUT_TABLES = {
    "airports": schemas.AIRPORTS,
    "flight_csv": DELIVERED_LINES,
    "load_markers": LOAD_MARKERS,
    "mart_departures": schemas.FACT_DEPARTURE,
    "raw_flights": schemas.RAW_FLIGHTS,
    "raw_weather": schemas.RAW_WEATHER,
    "weather_archive": schemas.WEATHER_HISTORY,
    "weather_csv": DELIVERED_LINES,
}

FIRST_LOAD, SECOND_LOAD, THIRD_LOAD = (datetime(2024, month, 1) for month in (2, 4, 5))

JFK, BOS, ORD = 1, 2, 3
AIRPORT_ROWS = [(JFK, "JFK", "KJFK"), (BOS, "BOS", "KBOS"), (ORD, "ORD", None)]

_FLIGHT_NUMBERS = count()


def at(text: str) -> datetime:
    """Parse an ISO timestamp; a time-only value such as '10:30' defaults to 5 January 2024."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-05 {text}")


def make_raw_flight(**changes: object) -> dict:
    return {
        "flight_year": "2024",
        "flight_quarter": "1",
        "flight_month": "1",
        "flight_date": "1/5/2024",
        "reporting_airline": "QQ",
        "tail_number": "N100",
        "flight_number": "100",
        "origin": "JFK",
        "destination": "BOS",
        "crs_dep_time": "1015",
        "dep_time": "1020",
        "dep_delay_min": "5",
        "cancelled": 0.0,
        "cancellation_code": None,
        "air_time": "40",
        "distance": "187",
        "weather_delay": None,
        "loaded_ts": FIRST_LOAD,
    } | changes


def make_raw_observation(**changes: object) -> dict:
    return {
        "icao_code": "KJFK",
        "local_datetime": "05.01.2024 10:00",
        "air_temp": "3.0",
        "p0_station_lvl": "760.0",
        "p_sea_lvl": "761.0",
        "humidity": "70",
        "wind_direction": "north",
        "wind_speed": "4",
        "max_gust_speed": None,
        "phenomena_observed": None,
        "phenomena_significant": None,
        "total_cloud_cover": "overcast",
        "visibility": "10",
        "dewpoint_temp": "1",
        "loaded_ts": FIRST_LOAD,
    } | changes


def flight_at(time: str, delay: float | None = 5, **changes: object) -> dict:
    """Build a raw flight scheduled at the given time, with a unique flight number."""
    schedule_fields = {
        "flight_date": f"{at(time):%m/%d/%Y}",
        "crs_dep_time": f"{at(time):%H%M}",
    }
    delay_fields = {"dep_delay_min": None if delay is None else str(delay)}
    return (
        make_raw_flight(
            flight_number=f"#{next(_FLIGHT_NUMBERS)}", **schedule_fields, **delay_fields
        )
        | changes
    )


def report_at(time: str, **changes: object) -> dict:
    return make_raw_observation(local_datetime=f"{at(time):%d.%m.%Y %H:%M}", **changes)


def make_departure(**changes: object) -> dict:
    return {
        "airport_origin_dk": JFK,
        "airport_destination_dk": BOS,
        "weather_type_dk": "000000",
        "flight_scheduled_ts": at("10:15"),
        "flight_actual_time": at("10:20"),
        "flight_number": "100",
        "distance": 187.0,
        "tail_number": "N100",
        "airline": "QQ",
        "dep_delay_min": 5,
        "cancelled": 0,
        "cancellation_code": None,
        "t": 3.0,
        "max_gws": None,
        "w_speed": 4,
        "air_time": 40,
        "author": "30",
        "loaded_ts": FIRST_LOAD,
    } | changes


def version(
    airport_dk: int, start: datetime, end: datetime = OPEN_END, **changes: object
) -> dict:
    validity_interval = {"date_start": start, "date_end": end}
    return (
        {"airport_dk": airport_dk, "weather_type_dk": "000000"}
        | validity_interval
        | changes
    )


def make_arrow_table(
    schema: TableSpec | str, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table from dicts or tuples, using a table spec or DDL string as the schema."""
    arrow_schema = to_arrow_schema(_to_struct_type(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: TableSpec | str, rows: Iterable[Mapping | Sequence]) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, rows), _to_struct_type(schema)
    )


def evaluate(expression: Column, schema: str, rows: Iterable[Sequence]) -> list:
    """Evaluate the expression on each row and return the results in input order."""
    return [row[0] for row in make_df(schema, rows).select(expression).collect()]


def make_warehouse(
    root: Path,
    flights: Sequence[dict] = (),
    observations: Sequence[dict] = (),
    **settings: object,
) -> Warehouse:
    """Build a warehouse with three airports and the given rows as its raw layer."""
    airports_df = build_airport_dimension(make_df(schemas.AIRPORTS, AIRPORT_ROWS))
    raw_dfs = {
        FLIGHTS.name: make_df(FLIGHTS.raw, flights),
        WEATHER.name: make_df(WEATHER.raw, observations),
    }
    return Warehouse(
        SparkSession.active(), str(root), airports_df, Settings(**settings), raw_dfs
    )


def to_csv_line(feed: Feed, row: Mapping) -> str:
    values = (row[field.name] for field in feed.layout.fields)
    return feed.layout.separator.join(
        "" if value is None else str(value) for value in values
    )


def write_csv(path: Path, feed: Feed, *rows: Mapping | str) -> None:
    """Write a CSV file with a header. String rows are written verbatim."""
    lines = [row if isinstance(row, str) else to_csv_line(feed, row) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(f"{line}\n" for line in [feed.layout.header, *lines]).encode()
    )


def write_parquet(
    path: Path, schema: TableSpec, rows: Iterable[Mapping | Sequence]
) -> str:
    """Write the rows to a Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def read_input_rows(folder: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def write_dataset(
    folder: Path, rows_by_table: Mapping[str, Sequence], base_dir: Path | None = None
) -> str:
    """Write all input tables, appending the given rows to those in `base_dir`, if provided."""
    for name, spec in INPUT_TABLES.items():
        base_rows = read_input_rows(base_dir, name) if base_dir else []
        write_parquet(
            folder / f"{name}.parquet", spec, [*base_rows, *rows_by_table.get(name, ())]
        )
    return str(folder)


def _to_struct_type(schema: TableSpec | str) -> StructType:
    return StructType.fromDDL(schema if isinstance(schema, str) else schema.ddl)

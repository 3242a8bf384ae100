"""Ingest delivered CSV files into the raw layer.

Files may be nested at any depth under a feed's landing directory. A parent directory named
`delivery=<arrival>` or `delivery=<arrival>_<station>`, e.g. `delivery=20240301T043000_KBOS`, sets
the arrival time and weather station of its files. Otherwise, the arrival time defaults to the
file's modification time and the station to the hub station. The arrival time is stored as
`loaded_ts` regardless of when the row is ingested, and corrections are applied in that order.

A large file may be split into chunks that each start with a header. A directory named
`piece=<line>_<name>` marks its file as the chunk of `<name>` starting at that line. Rejected lines
are reported with the original file name and line number.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gatewind.functions.clock import timestamp_ntz_lit
from gatewind.plans.feeds import Feed
from gatewind.plans.flows import Result, write_with_quarantine
from gatewind.plans.schemas import RAW_WEATHER
from gatewind.plans.warehouse import Warehouse
from gatewind.sources.csv import HEADER_LINE, LINES_BEFORE, parse_files, read_lines
from gatewind.sources.files import Location, ScratchDir
from gatewind.sources.streams import DEFAULT_TRIGGER, TriggerConfig, start_stream
from gatewind.sources.tables import Load
from gatewind.spec import LOADED_TS

_DELIVERY_PATH_PATTERN = (
    r".*/delivery=(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d+)?)(_[^/]*)?/.*"
)
_STATION_GROUP = 7
_PIECE_PATH_PATTERN = r"/piece=(\d{1,18})_([^/]*)/[^/]*$"
_STATION_FIELD = RAW_WEATHER.field("icao_code")


def rejected_lines(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the parsed lines that failed validation, with their location and rejection reason."""
    rejected_df = parsed_df.filter(col("problem").isNotNull())
    return rejected_df.withColumn("feed", lit(feed.name)).select(
        feed.rejected_lines.columns
    )


def get_accepted_rows(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the parsed lines that passed validation, in the raw table's schema."""
    return parsed_df.filter(col("problem").isNull()).select(feed.raw.columns)


def file_metadata_columns(
    landing_dir: Location, station: str, load_ts: datetime | None = None
) -> dict[str, Column]:
    """Derive the relative file name, line offset, arrival time and station from the file path."""
    path = col("file_path")
    arrival_ts = regexp_replace(
        path, _DELIVERY_PATH_PATTERN, "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")
    suffix = regexp_extract(path, _DELIVERY_PATH_PATTERN, _STATION_GROUP)
    path_station = when(
        suffix != "", _url_decode(_url_decode(regexp_replace(suffix, "^_", "")))
    )
    prefix_pattern = rf"^[^:]*:(?://[^/]*)?(?:/[^/]+){{0,{landing_dir.depth}}}/"
    modified_ts = col("file_time").cast("timestamp_ntz")
    first_line = regexp_extract(path, _PIECE_PATH_PATTERN, 1).try_cast("bigint")
    original_name = when(
        first_line.isNotNull(),
        _url_decode(regexp_extract(path, _PIECE_PATH_PATTERN, 2)),
    )
    return {
        "file_name": _url_decode(
            coalesce(original_name, regexp_replace(path, prefix_pattern, ""))
        ),
        LINES_BEFORE: coalesce(first_line - 1, lit(HEADER_LINE)),
        LOADED_TS: (
            timestamp_ntz_lit(load_ts) if load_ts else coalesce(arrival_ts, modified_ts)
        ),
        _STATION_FIELD.name: coalesce(path_station, lit(station)),
    }


def process_delivery(
    warehouse: Warehouse,
    feed: Feed,
    lines_df: DataFrame,
    metadata_columns: dict[str, Column],
    write_fn: Callable[[DataFrame], Result],
    label: str | None = None,
) -> Result:
    """Parse CSV lines, pass the valid ones to `write_fn` as raw rows, and quarantine the rest."""
    with ScratchDir(warehouse.spark) as scratch_dir:
        parsed_df = parse_files(lines_df, feed.layout, scratch_dir, metadata_columns)
        if _STATION_FIELD.name in feed.raw.columns:
            parsed_df = _reject_long_station_codes(parsed_df)
        return write_with_quarantine(
            lambda: write_fn(get_accepted_rows(parsed_df, feed)),
            warehouse.table(feed.rejected_lines),
            rejected_lines(parsed_df, feed),
            label,
        )


def ingest_files(
    warehouse: Warehouse,
    feed: Feed,
    path: str,
    load_ts: datetime | None = None,
    station: str | None = None,
) -> Load:
    """Append a CSV file or a directory of files to the feed's raw table, keeping duplicates.

    `load_ts` overrides the arrival time. `station` is the default for files whose path has none.
    """
    spark = warehouse.spark
    station = station or warehouse.settings.hub_station
    metadata_columns = file_metadata_columns(Location(spark, path), station, load_ts)
    return _append_lines(
        warehouse, feed, read_lines(spark.read, path), metadata_columns
    )


def ingest_new_files(
    warehouse: Warehouse,
    feed: Feed,
    landing_dir: str,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start a checkpointed stream that appends each file in `landing_dir` to the raw table once."""
    spark = warehouse.spark
    metadata_columns = file_metadata_columns(
        Location(spark, landing_dir), warehouse.settings.hub_station
    )
    return start_stream(
        read_lines(trigger.reader(spark), landing_dir),
        lambda lines_df, label: _append_lines(
            warehouse, feed, lines_df, metadata_columns, label
        ),
        warehouse.checkpoint_path(f"ingest_{feed.name}"),
        trigger,
    )


def _append_lines(
    warehouse: Warehouse,
    feed: Feed,
    lines_df: DataFrame,
    metadata_columns: dict[str, Column],
    label: str | None = None,
) -> Load:
    append = partial(warehouse.table(feed.raw).append, label=label)
    return process_delivery(warehouse, feed, lines_df, metadata_columns, append, label)


def _reject_long_station_codes(parsed_df: DataFrame) -> DataFrame:
    should_reject = isnull("problem") & (
        length(_STATION_FIELD.name) > _STATION_FIELD.max_length
    )
    error_values = {"problem": "too_long", "column_name": _STATION_FIELD.name}
    return parsed_df.withColumns(
        {
            name: when(should_reject, value).otherwise(col(name))
            for name, value in error_values.items()
        }
    )


def _url_decode(value: Column) -> Column:
    """Decode %XX escapes. File URIs are encoded once, and directory names may add another layer."""
    return coalesce(try_url_decode(replace(value, lit("+"), lit("%2B"))), value)

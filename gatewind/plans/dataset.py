"""The layers that queries read: stored in a warehouse, or derived from a folder of input tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from gatewind.functions.clock import timestamp_ntz_lit
from gatewind.operators.history import END, OPEN_END, START
from gatewind.operators.increments import filter_increment, read_watermark
from gatewind.operators.lookups import Dimension
from gatewind.operators.sizing import repartition_if_underutilized
from gatewind.operators.tallies import union_all
from gatewind.plans import detail, fact, ingest, schemas
from gatewind.plans.dimensions import build_airport_dimension
from gatewind.plans.feeds import FEEDS, FLIGHTS, WEATHER, Feed
from gatewind.plans.settings import DEFAULT_SETTINGS, Settings
from gatewind.plans.warehouse import Warehouse
from gatewind.sources.csv import drop_headers
from gatewind.sources.files import materialize, create_scratch_path
from gatewind.sources.markers import LOAD_MARKERS
from gatewind.sources.tables import scan_table
from gatewind.spec import LOADED_TS, Field, TableSpec

# Source files stored as one row per line. Only weather files have a station code.
DELIVERED_LINES = TableSpec(
    "delivered_lines",
    (
        Field("file_name", "string"),
        Field("line_no", "bigint"),
        Field("line_text", "string"),
        Field("icao_code", "string"),
        Field(LOADED_TS, "timestamp_ntz"),
    ),
)
_LINE_TABLES = {FLIGHTS.name: "flight_csv", WEATHER.name: "weather_csv"}


def open_layers(spark: SparkSession, folder: str) -> Layers:
    """Open the layers in a folder, which is either a warehouse root or an `Dataset`."""
    if Warehouse.exists(spark, folder):
        return StoredLayers(Warehouse.open(spark, folder))
    return Dataset(spark, folder)


class Layers(ABC):
    """Read interface for the data layers, whether stored or computed on demand."""

    airports: Dimension
    settings: Settings

    @abstractmethod
    def raw(self, feed: Feed) -> DataFrame:
        """Return the feed's raw rows as delivered."""

    def typed(self, feed: Feed, after: datetime | None = None) -> DataFrame:
        """Return the feed's valid typed rows, duplicates included, optionally after a watermark."""
        return feed.typed(
            repartition_if_underutilized(filter_increment(self.raw(feed), after))
        )

    @abstractmethod
    def staged(self, feed: Feed) -> DataFrame:
        """Return the feed's staging rows, deduplicated by key."""

    @property
    @abstractmethod
    def flights(self) -> DataFrame:
        """Flights in the detail layer."""

    @property
    @abstractmethod
    def history(self) -> DataFrame:
        """SCD2 weather history."""

    @property
    def stored_history(self) -> DataFrame:
        """Materialized weather history that is cheap to read more than once."""
        return self.history

    @property
    def observations(self) -> DataFrame:
        """Weather history versions without their end timestamps."""
        return self.history.drop(END)

    @cached_property
    def spans(self) -> Dimension:
        """The time range covered by each airport's weather history."""
        return fact.build_weather_coverage(self.stored_history, self.airports)

    @cached_property
    def departures(self) -> DataFrame:
        """The configured author's fact rows, built from scratch."""
        coverage = fact.build_weather_coverage(self.stored_history, self.airports)
        return fact.departures(
            self.flights, self.stored_history, coverage, self.settings
        )

    @property
    @abstractmethod
    def mart(self) -> DataFrame:
        """The fact table, including rows from all authors."""

    @property
    @abstractmethod
    def loaded_departures(self) -> DataFrame:
        """The configured author's fact rows as of the last run of the fact flow."""

    @property
    @abstractmethod
    def archive(self) -> DataFrame:
        """Weather history as stored, which may be inconsistent."""

    @property
    @abstractmethod
    def rejected_lines(self) -> DataFrame:
        """Source file lines rejected by the raw layer."""


class StoredLayers(Layers):
    """Layers backed by warehouse tables."""

    def __init__(self, warehouse: Warehouse):
        self.airports = warehouse.airports
        self.settings = warehouse.settings
        self._warehouse = warehouse

    def raw(self, feed: Feed) -> DataFrame:
        return self._warehouse.table(feed.raw).read()

    def staged(self, feed: Feed) -> DataFrame:
        return self._warehouse.table(feed.staging).read()

    @cached_property
    def flights(self) -> DataFrame:
        return self._warehouse.table(schemas.DETAIL_FLIGHTS).read()

    @cached_property
    def history(self) -> DataFrame:
        return self._warehouse.table(schemas.WEATHER_HISTORY).read()

    @cached_property
    def mart(self) -> DataFrame:
        return self._warehouse.table(schemas.FACT_DEPARTURE).read()

    @property
    def loaded_departures(self) -> DataFrame:
        return self.mart.filter(col("author") == self.settings.author)

    @property
    def archive(self) -> DataFrame:
        return self.history

    @property
    def rejected_lines(self) -> DataFrame:
        return union_all(
            self._warehouse.table(feed.rejected_lines).read() for feed in FEEDS
        )


class Dataset(Layers):
    """Layers backed by `<folder>/<name>.parquet` inputs; staging and detail are computed on demand.

    If `through` is set, raw rows loaded after that time are excluded.
    """

    def __init__(
        self, spark: SparkSession, folder: str, through: datetime | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.through = through
        self.airports = build_airport_dimension(
            self._scan("airports", schemas.AIRPORTS)
        )
        self.settings = DEFAULT_SETTINGS

    def marker(self, flow_name: str) -> datetime:
        return read_watermark(self.markers, flow_name)

    def at_marker(self, flow_name: str) -> Dataset:
        """Return a snapshot of the dataset as of the flow's watermark."""
        snapshot = Dataset(self.spark, self.folder, self.marker(flow_name))
        snapshot.airports = self.airports
        return snapshot

    def warehouse(self, root: str | None = None) -> Warehouse:
        """Return a warehouse over these raw tables, by default in a new shared scratch directory."""
        raw_by_feed = {feed.name: self.raw(feed) for feed in FEEDS}
        root = root or create_scratch_path(self.spark)
        return Warehouse(self.spark, root, self.airports, self.settings, raw_by_feed)

    def lines(self, feed: Feed) -> DataFrame:
        """Return the feed's source files as one row per line."""
        return self._scan(_LINE_TABLES[feed.name], DELIVERED_LINES)

    def raw(self, feed: Feed) -> DataFrame:
        return filter_increment(
            self._scan(f"raw_{feed.name}", feed.raw), through=self.through
        )

    def staged(self, feed: Feed) -> DataFrame:
        return feed.staged(self.raw(feed))

    @cached_property
    def flights(self) -> DataFrame:
        return detail.build_detail_flights(
            self.staged(FLIGHTS), self.airports, self.settings
        )

    @cached_property
    def observations(self) -> DataFrame:
        keyed_weather = detail.with_station_airport(self.staged(WEATHER), self.airports)
        return detail.classify_observations(keyed_weather, self.settings)

    @cached_property
    def history(self) -> DataFrame:
        return detail.build_weather_versions(self.observations)

    @cached_property
    def stored_history(self) -> DataFrame:
        return materialize(self.history)

    @cached_property
    def spans(self) -> Dimension:
        """Weather coverage per airport. It needs only report timestamps, so no history is built."""
        reports = detail.with_station_airport(self.typed(WEATHER), self.airports)
        report_ts = col("local_datetime")
        intervals = reports.withColumns(
            {START: report_ts, END: greatest(report_ts, timestamp_ntz_lit(OPEN_END))}
        )
        return fact.build_weather_coverage(
            intervals.dropna(subset="airport_dk"), self.airports
        )

    @property
    def loaded_departures(self) -> DataFrame:
        return self.at_marker(fact.FACT_FLOW.name).departures

    @property
    def rejected_lines(self) -> DataFrame:
        parsed = {
            feed.name: feed.layout.parse(drop_headers(self.lines(feed)))
            for feed in FEEDS
        }
        return union_all(
            ingest.rejected_lines(parsed[feed.name], feed) for feed in FEEDS
        )

    @cached_property
    def mart(self) -> DataFrame:
        return self._scan("mart_departures", schemas.FACT_DEPARTURE)

    @cached_property
    def archive(self) -> DataFrame:
        """Weather history written by a legacy loader."""
        return self._scan("weather_archive", schemas.WEATHER_HISTORY)

    @cached_property
    def markers(self) -> DataFrame:
        """The watermark log for all flows."""
        return self._scan("load_markers", LOAD_MARKERS)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _scan(self, name: str, spec: TableSpec) -> DataFrame:
        return scan_table(self.spark, spec, self.path(name))

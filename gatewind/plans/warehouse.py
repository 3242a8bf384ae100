"""Access to the tables, dimensions and settings stored under a warehouse root directory."""

from __future__ import annotations

import json
from collections.abc import Mapping
from copy import copy
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gatewind.operators.lookups import Dimension
from gatewind.operators.sizing import measure_size
from gatewind.plans import dimensions, schemas
from gatewind.plans.feeds import Feed
from gatewind.plans.settings import DEFAULT_SETTINGS, Settings
from gatewind.session import run_concurrently
from gatewind.sources.files import Location
from gatewind.sources.markers import MarkerStore
from gatewind.sources.tables import Table, snapshot_table
from gatewind.spec import TableSpec


class Warehouse:
    """A warehouse with all state persisted under `root`, so a new instance can resume loading.

    The raw layer may be managed externally: `raw` maps a feed name to a DataFrame that the staging
    flow reads instead of the warehouse's own raw table. External rows have no load numbers, so new
    rows must have a later load timestamp than every row already staged from that feed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        airports: Dimension,
        settings: Settings = DEFAULT_SETTINGS,
        raw: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = str(root)
        self.airports = airports
        self.settings = settings
        self.markers = MarkerStore(spark, self.root)
        self._raw = dict(raw or {})
        self._tables: dict[TableSpec, Table] = {}

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        airports: DataFrame,
        settings: Settings | None = None,
    ) -> Warehouse:
        """Create any missing tables and dimensions under `root` and open the warehouse.

        The settings are persisted so that a later run cannot silently use different ones.
        `airports` seeds the airport dimension; use `sync_airports` to apply later changes.
        """
        if not cls.exists(spark, root):
            _settings_file(spark, root).publish_text(
                json.dumps(asdict(settings or DEFAULT_SETTINGS))
            )
        warehouse = cls.open(spark, root)
        if settings and settings != warehouse.settings:
            raise ValueError(
                f"the warehouse at {root} was created with {warehouse.settings}"
            )
        tasks = [warehouse.table(spec).create for spec in schemas.LAYER_TABLES]
        if not (airports_table := warehouse.table(schemas.AIRPORTS)).exists():
            tasks.append(lambda: dimensions.add_airports(airports_table, airports))
        run_concurrently(spark, *tasks, lambda: warehouse.code_dimensions)
        return warehouse.using(
            dimensions.build_airport_dimension(airports_table.read())
        )

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open the existing warehouse under `root` with its stored settings and airports."""
        if not cls.exists(spark, root):
            raise FileNotFoundError(f"there is no warehouse at {root}")
        settings = Settings(**json.loads(_settings_file(spark, root).read_text()))
        airports = dimensions.build_airport_dimension(
            Table(spark, root, schemas.AIRPORTS).read()
        )
        return cls(spark, root, airports, settings)

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        return _settings_file(spark, root).exists()

    def using(
        self, airports: Dimension | None = None, settings: Settings | None = None
    ) -> Warehouse:
        """Return a copy that shares the same tables but uses the given airports or settings."""
        clone = copy(self)
        clone.airports, clone.settings = (
            airports or self.airports,
            settings or self.settings,
        )
        return clone

    def table(self, spec: TableSpec) -> Table:
        if spec not in self._tables:
            self._tables[spec] = Table(self.spark, self.root, spec)
        return self._tables[spec]

    def raw_source(self, feed: Feed) -> Table | DataFrame:
        return self._raw[feed.name] if feed.name in self._raw else self.table(feed.raw)

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, stored with the tables as they must stay in sync."""
        return f"{self.root}/etl/checkpoints/{stream_name}"

    @cached_property
    def weather_types(self) -> Dimension:
        return self._seeded(schemas.WEATHER_TYPES, dimensions.weather_types(self.spark))

    @cached_property
    def cancellation_codes(self) -> Dimension:
        return self._seeded(
            schemas.CANCELLATION_CODES, dimensions.cancellation_codes(self.spark)
        )

    @property
    def code_dimensions(self) -> list[Dimension]:
        """The weather type and cancellation code dimensions, each seeded first if missing."""
        return run_concurrently(
            self.spark, lambda: self.weather_types, lambda: self.cancellation_codes
        )

    def _seeded(self, spec: TableSpec, seed: Dimension) -> Dimension:
        stored_df = snapshot_table(self.table(spec), seed.rows, keep_existing=True)
        return Dimension(stored_df, spec.key, measure_size(stored_df))


def _settings_file(spark: SparkSession, root: str) -> Location:
    return Location(spark, f"{root}/etl/settings.json")

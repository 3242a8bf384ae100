"""Reading, writing, merging and validating tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from gatewind.operators import constraints, history, merge
from gatewind.operators.casting import check_type_fit
from gatewind.operators.columns import apply_defaults
from gatewind.operators.history import START, format_end_date
from gatewind.operators.increments import filter_increment
from gatewind.operators.tallies import union_all
from gatewind.plans.dataset import Dataset
from gatewind.plans.detail import AIRPORT_KEY_COLUMNS
from gatewind.plans.feeds import FEEDS, FLIGHTS, WEATHER
from gatewind.plans.schemas import FACT_DEPARTURE, WEATHER_HISTORY
from gatewind.plans.staging import STAGE_FLIGHTS, STAGE_WEATHER
from gatewind.sources.files import Location, materialize
from gatewind.sources.layout import parquet_sql
from gatewind.sources.tables import publish_view, scan_table, snapshot_table
from gatewind.spec import LOADED_TS


def declared_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shared fact table with its declared schema."""
    return scan_table(spark, FACT_DEPARTURE, f"{data_dir}/mart_departures.parquet")


def cancelled_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cancelled flights as a catalog view and return its rows."""
    mart_sql = parquet_sql(
        Location(spark, f"{data_dir}/mart_departures.parquet").qualified
    )
    statement = f"SELECT {', '.join(FACT_DEPARTURE.columns)} FROM {mart_sql} WHERE cancelled <> 0"
    return publish_view(spark, "cancelled_departures", statement)


def open_archive_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a snapshot of the archived versions that are still open."""
    dataset = Dataset(spark, data_dir)
    table = dataset.warehouse().table(WEATHER_HISTORY)
    return format_end_date(
        snapshot_table(table, dataset.archive.filter(history.is_open()))
    )


def defaulted_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert observations to new history rows, defaulting the missing end date to open-ended."""
    return format_end_date(
        apply_defaults(Dataset(spark, data_dir).observations, WEATHER_HISTORY)
    )


def appended_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the fact table in two validated appends: rows up to our watermark, then the rest."""
    dataset = Dataset(spark, data_dir)
    table = dataset.warehouse().table(FACT_DEPARTURE)
    watermark = dataset.marker("fact_departure")
    table.append(filter_increment(dataset.mart, through=watermark))
    return table.append(filter_increment(dataset.mart, after=watermark)).rows()


def pending_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw flights that staging hasn't processed yet."""
    dataset = Dataset(spark, data_dir)
    return filter_increment(
        dataset.raw(FLIGHTS), after=dataset.marker(STAGE_FLIGHTS.name)
    )


def staged_weather_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows in each weather load up to the staging watermark."""
    processed = Dataset(spark, data_dir).at_marker(STAGE_WEATHER.name).raw(WEATHER)
    return processed.groupBy(LOADED_TS).agg(count("*").alias("raw_rows"))


def markers_at_newest_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance both staging watermarks past all raw rows, e.g. to adopt externally loaded tables."""
    warehouse = Dataset(spark, data_dir).warehouse()
    for flow in (STAGE_FLIGHTS, STAGE_WEATHER):
        flow.skip_pending(warehouse)
    return warehouse.markers.rows()


def previewed_flight_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the staging flights table after the next upsert, without writing anything."""
    dataset = Dataset(spark, data_dir)
    snapshot = dataset.at_marker(STAGE_FLIGHTS.name)
    spec = FLIGHTS.staging
    batch = FLIGHTS.staged(
        filter_increment(dataset.raw(FLIGHTS), after=snapshot.through)
    )
    return merge.upsert(snapshot.staged(FLIGHTS), batch, spec.key, spec.updates)


def previewed_weather_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the staging weather table after the next insert, without writing anything."""
    dataset = Dataset(spark, data_dir)
    snapshot = dataset.at_marker(STAGE_WEATHER.name)
    batch = dataset.typed(WEATHER, after=snapshot.through)
    return merge.insert_if_absent(snapshot.staged(WEATHER), batch, WEATHER.staging)


def continued_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous SCD2 history by repairing the archive and merging newer observations."""
    dataset = Dataset(spark, data_dir)
    repaired = materialize(
        history.scd2_repair_chain(dataset.archive, AIRPORT_KEY_COLUMNS).drop(
            merge.ACTION_COLUMN
        )
    )
    return format_end_date(
        history.scd2_apply(repaired, dataset.observations, AIRPORT_KEY_COLUMNS)
    )


def station_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity intervals for each station's staged observations, even at unknown airports."""
    staged = Dataset(spark, data_dir).staged(WEATHER)
    start_times = staged.select("icao_code", col("local_datetime").alias(START))
    return format_end_date(history.build_validity_intervals(start_times, ["icao_code"]))


def first_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time of each station's earliest well-formed observation."""
    typed = Dataset(spark, data_dir).typed(WEATHER)
    return history.get_min_value(typed, "local_datetime", ["icao_code"])


def missing_weather_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw observations with a null in a column that staging requires."""
    raw = Dataset(spark, data_dir).raw(WEATHER)
    return constraints.check_not_null(raw, WEATHER.staging.required)


def repeated_observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observation keys (station and time)."""
    typed = Dataset(spark, data_dir).typed(WEATHER)
    return constraints.check_unique_key(typed, WEATHER.staging.key)


def type_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that violate the staging schema, by feed, column and problem."""
    dataset = Dataset(spark, data_dir)
    violations = union_all(
        check_type_fit(dataset.raw(feed), feed.casting, []).withColumn(
            "feed", lit(feed.name)
        )
        for feed in FEEDS
    )
    return violations.groupBy("feed", "column_name", "problem").agg(
        count("*").alias("faulty_values")
    )

"""Parsing, converting and flagging values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gatewind.functions import clock, flags, forms
from gatewind.operators import columns
from gatewind.operators.casting import cast_columns
from gatewind.plans.dataset import Dataset
from gatewind.plans.detail import FREEZING_POINT, WEATHER_KEYWORDS
from gatewind.plans.feeds import FLIGHTS, WEATHER
from gatewind.plans.schemas import FACT_DEPARTURE, WEATHER_FLAGS, WEATHER_HISTORY
from gatewind.spec import Field, TableSpec

INTEGER_READINGS = TableSpec(
    "extracts/whole_readings",
    (
        *map(WEATHER.staging.field, WEATHER.staging.key),
        Field("air_temp", "int"),
        Field("visibility", "smallint"),
        Field("wind_speed", "double"),
    ),
)


def flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw flight date with its parsed value, or null if it can't be parsed."""
    raw = Dataset(spark, data_dir).raw(FLIGHTS)
    return raw.select(
        "flight_date", forms.parse_us_date(col("flight_date")).alias("parsed_date")
    )


def observation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw observation time with its parsed value, or null if it can't be parsed."""
    parsed = forms.parse_day_first_ts(col("local_datetime")).alias("parsed_time")
    return (
        Dataset(spark, data_dir)
        .raw(WEATHER)
        .select("icao_code", "local_datetime", parsed)
    )


def departure_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw HHMM departure time with its minute of the day, or null if unparseable."""
    raw = Dataset(spark, data_dir).raw(FLIGHTS)
    return raw.select(
        "dep_time", forms.parse_hhmm(col("dep_time")).alias("minute_of_day")
    )


def typed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all well-formed raw observations, including resends, to their staging types."""
    return cast_columns(Dataset(spark, data_dir).raw(WEATHER), WEATHER.casting)


def whole_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform typed observations to a schema that rounds temperature and visibility to integers."""
    return columns.conform_to_schema(
        Dataset(spark, data_dir).typed(WEATHER), INTEGER_READINGS
    )


def distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations by their typed values, ignoring differences in raw formatting."""
    return columns.deduplicate_rows(Dataset(spark, data_dir).typed(WEATHER))


def scheduled_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each typed flight row's date and scheduled departure time into a timestamp."""
    scheduled_ts = clock.combine_date_time(col("flight_date"), col("crs_dep_time"))
    typed = Dataset(spark, data_dir).typed(FLIGHTS)
    return typed.select(*FLIGHTS.staging.key, scheduled_ts.alias("scheduled_ts"))


def implied_departure_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's actual departure time alongside its scheduled time plus delay."""
    implied_ts = clock.add_minutes(col("flight_scheduled_ts"), col("dep_delay_min"))
    mart = Dataset(spark, data_dir).mart
    return mart.select(
        *FACT_DEPARTURE.key, "flight_actual_time", implied_ts.alias("implied_time")
    )


def landing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the landing date of each flight in the fact table."""
    landing_date = clock.shifted_date(col("flight_actual_time"), col("air_time"))
    return Dataset(spark, data_dir).mart.select(
        *FACT_DEPARTURE.key, landing_date.alias("landing_date")
    )


def flights_by_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per calendar month across all years."""
    month = clock.month_label(col("flight_scheduled_ts")).alias("flight_month")
    return Dataset(spark, data_dir).mart.groupBy(month).agg(count("*").alias("flights"))


def frost_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the typed observations that are below freezing."""
    cold_flag = flags.threshold_flag(col("air_temp"), FREEZING_POINT).alias("cold")
    return (
        Dataset(spark, data_dir)
        .typed(WEATHER)
        .select(*WEATHER.staging.key, "air_temp", cold_flag)
    )


def phenomenon_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the weather keywords found in each raw observation's two phenomena columns."""
    phrases = [col("phenomena_observed"), col("phenomena_significant")]
    raw = Dataset(spark, data_dir).raw(WEATHER).select(*WEATHER.staging.key, *phrases)
    return raw.withColumns(flags.build_keyword_flags(phrases, WEATHER_KEYWORDS))


def archive_type_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived version's weather type key alongside the key derived from its flags."""
    derived_key = flags.flags_to_key(map(col, WEATHER_FLAGS)).alias("key_from_flags")
    return Dataset(spark, data_dir).archive.select(
        *WEATHER_HISTORY.key, "weather_type_dk", derived_key
    )


def flights_with_blank_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null tail numbers in raw flights with '', as downstream layers require."""
    return columns.fill_null_text(
        Dataset(spark, data_dir).raw(FLIGHTS), ["tail_number"]
    )


def outcomes_of_flown_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out the times that some authors record for cancelled flights in the fact table."""
    outcome_columns = ["flight_actual_time", "dep_delay_min", "air_time"]
    return columns.null_unless(
        Dataset(spark, data_dir).mart, col("cancelled") == 0, outcome_columns
    )


def departure_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a subset of fact columns under their detail layer names and add the source layer."""
    column_mapping = {
        "flight_dep_scheduled_ts": "flight_scheduled_ts",
        "flight_number_reporting_airline": "flight_number",
        "report_airline": "airline",
        "dep_delay_minutes": "dep_delay_min",
    }
    return columns.project_rename(
        Dataset(spark, data_dir).mart, column_mapping, {"layer": "mart"}
    )

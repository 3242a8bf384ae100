"""Consistency checks for staged rows, and audits of potentially misleading detail layer rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    datediff,
    explode,
    least,
    pmod,
    quarter,
    when,
    year,
)

from gatewind.functions.clock import MINUTES_PER_DAY, year_month
from gatewind.functions.flags import (
    any_of,
    flags_to_key,
    build_keyword_flags,
    substring_match,
    word_match,
)
from gatewind.plans.detail import WEATHER_KEYWORDS, with_departure_times
from gatewind.plans.dimensions import CANCELLATION_REASONS
from gatewind.plans.schemas import STAGING_FLIGHTS

CLOCK_TOLERANCE_MINUTES = 2


def find_inconsistent_flights(staged: DataFrame) -> DataFrame:
    """Return one row per staged flight and violated consistency rule."""
    flight_date = col("flight_date")
    code = col("cancellation_code")
    departed = col("cancelled") == 0
    expected_dep_time = col("crs_dep_time") + col("dep_delay_min")
    offset = pmod(col("dep_time") - expected_dep_time, MINUTES_PER_DAY)
    rules = {
        "period": (col("flight_year") != year(flight_date))
        | (col("flight_quarter") != quarter(flight_date))
        | (col("flight_month") != F.month(flight_date)),
        "code_missing": ~departed & (code.isNull() | ~code.isin(*CANCELLATION_REASONS)),
        "code_unexpected": departed & code.isNotNull(),
        "clock": least(offset, MINUTES_PER_DAY - offset) > CLOCK_TOLERANCE_MINUTES,
        "same_airport": col("origin") == col("destination"),
    }
    violations = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    invalid = staged.filter(any_of(rules.values()))
    return invalid.select(*STAGING_FLIGHTS.key, explode(violations).alias("rule_name"))


def summarize_actual_date_offsets(staged: DataFrame) -> DataFrame:
    """Count flights per airline, month and day offset from the stored to the true departure date."""
    offset = datediff(col("flight_dep_actual_ts").cast("date"), "flight_actual_date")
    month = year_month(col("flight_date")).alias("year_month")
    counts = (
        with_departure_times(staged)
        .filter(col("flight_actual_date").isNotNull())
        .groupBy("reporting_airline", month, offset.alias("day_offset"))
        .agg(count("*").alias("flights"))
    )
    total = F.sum("flights").over(Window.partitionBy("reporting_airline", "year_month"))
    return counts.withColumn("share", col("flights") / total)


def classify_weather_phrases(staged: DataFrame) -> DataFrame:
    """Return each distinct weather phrase with its flags from substring and whole-word matching."""
    phrases = array_distinct(array("phenomena_observed", "phenomena_significant"))
    counts = (
        staged.select(explode(phrases).alias("phrase"))
        .dropna()
        .groupBy("phrase")
        .agg(count("*").alias("observations"))
    )
    flag_keys = {
        name: flags_to_key(
            build_keyword_flags([col("phrase")], WEATHER_KEYWORDS, matcher).values()
        )
        for name, matcher in (
            ("substring_flags", substring_match),
            ("word_flags", word_match),
        )
    }
    differs = col("substring_flags") != col("word_flags")
    return counts.withColumns(flag_keys).withColumn("differs", differs)

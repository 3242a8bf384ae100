"""Completeness, freshness and referential integrity checks for the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from gatewind.functions.clock import combine_date_time, year_month
from gatewind.functions.flags import any_of, differing_fields, is_flag_key
from gatewind.operators.columns import evaluate_once
from gatewind.operators.lookups import Dimension, role_playing_join
from gatewind.operators.sizing import repartition_if_underutilized
from gatewind.plans.detail import SCHEDULED_TS, with_airport_keys
from gatewind.plans.dimensions import CANCELLATION_REASONS, lookup_airport_key
from gatewind.plans.fact import (
    AIRPORT_FK_COLUMNS,
    has_both_airport_keys,
    with_weather_airport,
)
from gatewind.plans.feeds import FLIGHTS
from gatewind.plans.schemas import DETAIL_FLIGHTS, FACT_DEPARTURE, WEATHER_FLAGS
from gatewind.plans.settings import DEFAULT_SETTINGS, Settings
from gatewind.plans.views import shown_in_view
from gatewind.spec import LOADED_TS


def find_orphaned_keys(fact: DataFrame, airports: Dimension) -> DataFrame:
    """Return one row per fact row and foreign key with no dimension match.

    A null is not treated as a reference.
    """
    roles = {
        "known_origin": "airport_origin_dk",
        "known_destination": "airport_destination_dk",
    }
    is_orphaned = {
        **{fk_column: col(role).isNull() for role, fk_column in roles.items()},
        "weather_type_dk": ~is_flag_key(col("weather_type_dk"), len(WEATHER_FLAGS)),
        "cancellation_code": ~col("cancellation_code").isin(*CANCELLATION_REASONS),
    }

    def build_violation(name: str) -> Column:
        bad_value = col(name).cast("string").alias("bad_value")
        return when(
            is_orphaned[name], struct(lit(name).alias("column_name"), bad_value)
        )

    violations = inline(array_compact(array(*map(build_violation, is_orphaned))))
    joined = role_playing_join(fact, airports, "dwh_dk", "dwh_dk", roles)
    return joined.filter(any_of(is_orphaned.values())).select(
        *FACT_DEPARTURE.key, violations, "author"
    )


def find_missing_flights(flights: DataFrame, coverage: Dimension) -> DataFrame:
    """Find detail flights that are excluded from the fact table, with the cause.

    Weather coverage is enough to determine this, so no join to individual versions is needed.
    """
    cause = (
        when(~has_both_airport_keys(), "unknown_airport")
        .when(col("covered_from").isNull(), "no_history")
        .when(col("airport_dk").isNull(), "outside_history")
    )
    first_weather_ts = col("covered_from").alias("first_weather_ts")
    return (
        with_weather_airport(flights, coverage)
        .select(
            *DETAIL_FLIGHTS.key,
            *AIRPORT_FK_COLUMNS,
            cause.alias("cause"),
            first_weather_ts,
        )
        .filter(col("cause").isNotNull())
    )


def reconcile_layers(
    raw: DataFrame,
    airports: Dimension,
    coverage: Dimension,
    hub: str = DEFAULT_SETTINGS.hub,
) -> DataFrame:
    """Reconcile row counts across layers per flight month, grouping malformed rows separately."""
    casting = FLIGHTS.casting
    key = FLIGHTS.staging.key
    typed_key = struct(*(casting.typed[name] for name in key))
    keyed = evaluate_once(
        repartition_if_underutilized(raw), "flight", when(casting.fits, typed_key)
    )
    flights = keyed.select("flight.*").groupBy(*key).agg(count("*").alias("copies"))
    scheduled_ts = combine_date_time(col("flight_date"), col("crs_dep_time"))
    enriched = with_weather_airport(
        with_airport_keys(flights.withColumn(SCHEDULED_TS, scheduled_ts), airports),
        coverage,
    )
    is_staged = col("flight_date").isNotNull()
    has_weather = col("airport_dk").isNotNull()
    in_fact = has_both_airport_keys() & has_weather
    at_hub = (col("origin") == hub) | (col("destination") == hub)
    month = coalesce(year_month(col("flight_date")), lit("malformed"))
    return enriched.groupBy(month.alias("year_month")).agg(
        F.sum("copies").alias("raw_rows"),
        F.sum(when(is_staged, col("copies") - 1).otherwise(0)).alias("superseded_rows"),
        count_if(is_staged).alias("staged_rows"),
        count_if(is_staged & ~has_both_airport_keys()).alias("unknown_airport_rows"),
        count_if(has_both_airport_keys() & ~has_weather).alias("no_weather_rows"),
        count_if(in_fact).alias("fact_rows"),
        count_if(in_fact & at_hub).alias("hub_rows"),
    )


def find_stale_rows(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Find stored fact rows that differ from a rebuild in columns that upserts don't overwrite."""
    spec = FACT_DEPARTURE
    key = list(FACT_DEPARTURE.key)
    insert_only_columns = [name for name in spec.values if name not in spec.updates]
    joined = stored.select(*key, struct(*insert_only_columns).alias("stored")).join(
        rebuilt.select(*key, struct(*insert_only_columns).alias("rebuilt")), key
    )
    old, new = col("stored"), col("rebuilt")
    return joined.filter(old != new).select(
        *key,
        differing_fields(old, new, insert_only_columns).alias("stale_columns"),
        old["dep_delay_min"].alias("stored_delay"),
        new["dep_delay_min"].alias("rebuilt_delay"),
        old["cancelled"].alias("stored_cancelled"),
        new["cancelled"].alias("rebuilt_cancelled"),
    )


def summarize_author_contributions(
    fact: DataFrame, airports: Dimension, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count fact rows per author: in total, at the hub, and matching each view filter."""
    hub_key = col("hub_dk")
    at_hub = (col("airport_origin_dk") == hub_key) | (
        col("airport_destination_dk") == hub_key
    )
    return (
        fact.withColumn("hub_dk", lookup_airport_key(airports, settings.hub))
        .groupBy("author")
        .agg(
            count("*").alias("fact_rows"),
            count_if(at_hub).alias("hub_rows"),
            count_if(shown_in_view(hub_key, settings.author)).alias("view_rows"),
            count_if(shown_in_view(hub_key, settings.author, strict=True)).alias(
                "strict_rows"
            ),
            F.max(LOADED_TS).alias("last_loaded_ts"),
        )
    )

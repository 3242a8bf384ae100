"""Staging to detail layer: add keys and timestamps to flights, and build SCD2 weather history."""

from __future__ import annotations

from bisect import bisect

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gatewind.functions.clock import add_minutes, combine_date_time, shifted_date
from gatewind.functions.flags import (
    flags_to_key,
    build_keyword_flags,
    substring_match,
    threshold_flag,
    word_match,
)
from gatewind.operators.columns import null_unless
from gatewind.operators.history import (
    END,
    OPEN_END,
    START,
    AffectedHistory,
    enforce_scd2_chain,
    scd2_apply,
    build_validity_intervals,
)
from gatewind.operators.lookups import Dimension, left_join_using, lookup_surrogate_key
from gatewind.operators.merge import INSERTED, with_load_action
from gatewind.plans.dimensions import build_station_dimension
from gatewind.plans.flows import Flow, Increment, write_with_quarantine
from gatewind.plans.schemas import (
    DETAIL_FLIGHTS,
    STAGING_FLIGHTS,
    STAGING_WEATHER,
    UNKNOWN_STATIONS,
    WEATHER_FLAGS,
    WEATHER_HISTORY,
)
from gatewind.plans.settings import DEFAULT_SETTINGS, Settings
from gatewind.plans.warehouse import Warehouse
from gatewind.sources.files import ScratchDir
from gatewind.sources.tables import Audit, Load, Table

# The keywords in a weather report that set each flag.
WEATHER_KEYWORDS = {
    "rain": ("rain",),
    "snow": ("snow",),
    "thunderstorm": ("thunderstorm",),
    "drizzle": ("drizzle",),
    "fog_mist": ("fog", "mist"),
}
FREEZING_POINT = 0

AIRPORT_KEY_COLUMNS = ["airport_dk"]
SCHEDULED_TS = "flight_dep_scheduled_ts"

_DETAIL_COLUMN_RENAMES = {
    "flight_year": "year",
    "flight_quarter": "quarter",
    "flight_month": "month",
    "flight_date": "flight_scheduled_date",
    "reporting_airline": "report_airline",
    "flight_number": "flight_number_reporting_airline",
    "origin": "origin_code",
    "destination": "dest_code",
    "dep_delay_min": "dep_delay_minutes",
}


def with_departure_times(
    staged: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the scheduled departure time and, for non-cancelled flights, the actual time and date.

    By default the actual date is computed by adding the delay to midnight, not to the scheduled time.
    """
    delay = col("dep_delay_min")
    base_time = col(
        SCHEDULED_TS if settings.actual_date_from_schedule else "flight_date"
    )
    actual_columns = {
        "flight_dep_actual_ts": add_minutes(col(SCHEDULED_TS), delay),
        "flight_actual_date": shifted_date(base_time, delay),
    }
    scheduled_ts = combine_date_time(col("flight_date"), col("crs_dep_time"))
    flights = staged.withColumn(SCHEDULED_TS, scheduled_ts).withColumns(actual_columns)
    return null_unless(flights, col("cancelled") == 0, actual_columns)


def with_airport_keys(staged: DataFrame, airports: Dimension) -> DataFrame:
    """Add origin and destination surrogate keys. Flights with an unknown code keep a null key."""
    code_columns_by_fk = {
        "airport_origin_dk": "origin",
        "airport_dest_dk": "destination",
    }
    return lookup_surrogate_key(
        staged, airports, "src_iata_id", "dwh_dk", code_columns_by_fk
    )


def build_detail_flights(
    staged: DataFrame, airports: Dimension, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one detail row per staged flight."""
    keyed_flights = with_airport_keys(with_departure_times(staged, settings), airports)
    return keyed_flights.withColumnsRenamed(_DETAIL_COLUMN_RENAMES).select(
        DETAIL_FLIGHTS.columns
    )


def weather_condition_columns(
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, Column]:
    """Return the expressions that derive the history attributes from a staged observation.

    `cold` is evaluated before the temperature is rounded, so -0.4 is cold although `t` is 0.
    """
    text_columns = [col("phenomena_observed"), col("phenomena_significant")]
    matcher = word_match if settings.match_weather_words else substring_match
    flags = {
        "cold": threshold_flag(col("air_temp"), FREEZING_POINT),
        **build_keyword_flags(text_columns, WEATHER_KEYWORDS, matcher),
    }
    return {
        "weather_type_dk": flags_to_key(flags[name] for name in WEATHER_FLAGS),
        **flags,
        "t": F.round("air_temp").cast("int"),
        "max_gws": col("max_gust_speed"),
        "w_speed": col("wind_speed"),
    }


def with_station_airport(staged: DataFrame, airports: Dimension) -> DataFrame:
    """Add the `airport_dk` that each observation's station serves; null for an unknown station."""
    return left_join_using(staged, build_station_dimension(airports), "icao_code")


def classify_observations(
    keyed_weather: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert observations that have an `airport_dk` to history versions without an end timestamp."""
    return (
        keyed_weather.filter(col("airport_dk").isNotNull())
        .withColumns(
            {**weather_condition_columns(settings), START: col("local_datetime")}
        )
        .select([name for name in WEATHER_HISTORY.columns if name != END])
    )


def build_weather_versions(observations: DataFrame) -> DataFrame:
    """Build SCD2 history with one version per classified observation, even if values are unchanged."""
    return build_validity_intervals(observations, AIRPORT_KEY_COLUMNS).select(
        WEATHER_HISTORY.columns
    )


def merge_into_history(table: Table, observations: DataFrame) -> Load:
    """Merge classified observations into stored history, provided the resulting SCD2 chains are valid.

    An observation replaces a stored one with the same airport and timestamp. Only the affected
    airports are validated, from their earliest new version onward; earlier months aren't read.
    """
    if not table.parts():
        initial_versions = with_load_action(
            build_weather_versions(observations), INSERTED
        )
        return table.apply(initial_versions, audit=has_whole_chains)
    with ScratchDir(table.spark) as scratch:
        existing, audit = _find_affected_versions(table, observations, scratch)
        changes = scd2_apply(
            existing, observations, AIRPORT_KEY_COLUMNS, replace_stored=True
        )
        return table.apply(changes, audit=audit)


def restate_history(table: Table, observations: DataFrame, dropped: DataFrame) -> Load:
    """Delete `dropped` from stored history, upsert `observations`, and recompute end timestamps."""
    key_columns = list(WEATHER_HISTORY.key)
    affected_keys = observations.select(key_columns).union(dropped.select(key_columns))
    with ScratchDir(table.spark) as scratch:
        existing, audit = _find_affected_versions(table, affected_keys, scratch)
        existing = scratch.materialize(existing)
        remaining = existing.join(affected_keys.distinct(), key_columns, "anti").drop(
            END
        )
        rebuilt = build_weather_versions(remaining.unionByName(observations))
        return table.restate(existing, rebuilt, audit=audit)


def has_whole_chains(load: Load) -> None:
    """Validate the SCD2 chains of the entire history that results from a load."""
    enforce_scd2_chain(load.rows(), AIRPORT_KEY_COLUMNS)


def _find_affected_versions(
    table: Table, changed_keys: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, Audit]:
    """Return the stored versions that changes to these keys can affect, and an audit scoped to them.

    Versions are partitioned by start month, so the search goes back from the earliest changed month,
    doubling its step, for as long as some airport has no preceding version in the months read.
    """
    affected, months = AffectedHistory(
        changed_keys, AIRPORT_KEY_COLUMNS, scratch.materialize
    ), sorted(table.months())
    start_index = bisect(months, (affected.since or OPEN_END).isoformat()) - 1
    step = 1
    while start_index > 0 and not affected.begin_in(table.read(months[start_index:])):
        start_index, step = start_index - step, 2 * step
    months = months[max(start_index, 0) :]

    def audit(load: Load) -> None:
        enforce_scd2_chain(
            affected.of(load.rows({*months, *load.months})), AIRPORT_KEY_COLUMNS
        )

    return affected.of(table.read(months)), audit


def _write_flights(warehouse: Warehouse, increment: Increment) -> Load:
    batch = build_detail_flights(increment.rows, warehouse.airports, warehouse.settings)
    return warehouse.table(DETAIL_FLIGHTS).upsert(
        batch, warehouse.settings.updates(DETAIL_FLIGHTS)
    )


def _write_weather(warehouse: Warehouse, increment: Increment) -> Load:
    """Merge new observations into history and quarantine those from unknown stations.

    Quarantined observations stay in staging until their station is known.
    """
    keyed_weather = with_station_airport(increment.rows, warehouse.airports)
    observations = classify_observations(keyed_weather, warehouse.settings)
    return write_with_quarantine(
        lambda: merge_into_history(warehouse.table(WEATHER_HISTORY), observations),
        warehouse.table(UNKNOWN_STATIONS),
        keyed_weather.filter(col("airport_dk").isNull()),
        increment.label,
    )


DDS_FLIGHTS = Flow(
    name="dds_flights",
    target=DETAIL_FLIGHTS,
    sources=lambda warehouse: [warehouse.table(STAGING_FLIGHTS)],
    write=_write_flights,
)

DDS_WEATHER = Flow(
    name="dds_weather",
    target=WEATHER_HISTORY,
    sources=lambda warehouse: [warehouse.table(STAGING_WEATHER)],
    write=_write_weather,
)

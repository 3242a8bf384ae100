"""Source data checks: duplicates, corrections, late-arriving data and text column profiles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    first,
    hll_sketch_estimate,
    inline,
    lag,
    lead,
    least,
    length,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gatewind.functions.clock import timestamp_ntz_lit, year_month
from gatewind.functions.flags import differing_fields, concat_matching_names
from gatewind.functions.sketches import distinct_sketch
from gatewind.operators.constraints import check_unique_key
from gatewind.operators.history import END, START
from gatewind.operators.intervals import interval_join
from gatewind.operators.merge import group_by_key
from gatewind.operators.sizing import broadcast_if_small
from gatewind.plans.feeds import Feed
from gatewind.plans.schemas import STAGING_FLIGHTS, STAGING_WEATHER
from gatewind.sources.files import materialize
from gatewind.spec import LOADED_TS


def find_duplicate_flight_keys(typed: DataFrame) -> DataFrame:
    """Find flight keys with multiple typed rows, flagging conflicts within a single load.

    Most keys are unique, so a first pass over key hashes excludes them from the distinct counts.
    """
    spec = STAGING_FLIGHTS
    hashed = typed.withColumn("key_hash", xxhash64(*spec.key))
    duplicate_hashes = materialize(
        check_unique_key(hashed, ["key_hash"]).drop("copies")
    )
    load_count = count_distinct(LOADED_TS)
    return (
        hashed.join(broadcast_if_small(duplicate_hashes), "key_hash", "semi")
        .groupBy(*spec.key)
        .agg(
            count("*").alias("raw_rows"),
            count_distinct(struct(*spec.values)).alias("versions"),
            load_count.alias("loads"),
            count_distinct("reporting_airline").alias("airlines"),
            (count_distinct(struct(LOADED_TS, *spec.values)) > load_count).alias(
                "has_conflict"
            ),
        )
        .filter(col("raw_rows") > 1)
    )


def build_flight_change_log(typed: DataFrame) -> DataFrame:
    """List the changed columns per flight and load, with old and new delay and cancellation flag.

    Rows are deduplicated within each load first, so each window partition has one row per load.
    """
    spec = STAGING_FLIGHTS
    updatable_columns = [name for name in spec.values if name in spec.updates]
    last_in_load = F.max(struct(*spec.values)).alias("new")
    versions = group_by_key(typed, spec, LOADED_TS).agg(last_in_load)
    load_window = Window.partitionBy(*spec.key).orderBy(LOADED_TS)
    with_previous = versions.withColumns(
        {
            "old": lag("new").over(load_window),
            "previous_loaded_ts": lag(LOADED_TS).over(load_window),
        }
    )
    changes = with_previous.filter(col("old").isNotNull()).select(
        *spec.key,
        LOADED_TS,
        "previous_loaded_ts",
        differing_fields(col("old"), col("new"), updatable_columns).alias(
            "changed_columns"
        ),
        col("old.dep_delay_min").alias("old_delay"),
        col("new.dep_delay_min").alias("new_delay"),
        col("old.cancelled").alias("old_cancelled"),
        col("new.cancelled").alias("new_cancelled"),
    )
    return changes.filter(col("changed_columns") != "")


def compute_restated_metrics(typed: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute each airline's monthly metrics as of every load in `raw`.

    Loads are not replayed. Per-flight deltas are accumulated into running totals, and a
    point-in-time join then matches each load to the totals valid at its timestamp.
    """
    group_columns = ["reporting_airline", "year_month"]
    deltas = _compute_metric_deltas(typed)
    load_window = Window.partitionBy(*group_columns).orderBy(START)
    metric_columns = ("flights", "cancelled_flights", "timed_flights", "delay_sum")
    totals = deltas.withColumns(
        {
            END: coalesce(
                lead(START).over(load_window), timestamp_ntz_lit(datetime.max)
            ),
            **{name: F.sum(name).over(load_window) for name in metric_columns},
        }
    )
    loads = raw.select(col(LOADED_TS).alias("as_of_ts")).distinct()
    join_inputs = (df.withColumn("timeline", lit(0)) for df in (loads, totals))
    restated_count = when(
        col(START) == col("as_of_ts"), col("restated_flights")
    ).otherwise(0)
    return interval_join(*join_inputs, "timeline", "as_of_ts").select(
        "as_of_ts",
        *group_columns,
        "flights",
        "cancelled_flights",
        try_divide(col("delay_sum").cast("double"), "timed_flights").alias("avg_delay"),
        restated_count.alias("restated_flights"),
    )


def _compute_metric_deltas(typed: DataFrame) -> DataFrame:
    """Compute the change that each load makes to an airline's monthly metrics.

    Delays are summed as decimals so that subtracting a corrected value leaves no rounding error.
    """
    spec = STAGING_FLIGHTS
    insert_only_columns = [name for name in spec.values if name not in spec.updates]
    versions = group_by_key(typed, spec, LOADED_TS).agg(
        F.min(struct(*insert_only_columns)).alias("first"),
        F.max(struct(*spec.values)).alias("last"),
    )
    load_window = Window.partitionBy(*spec.key).orderBy(LOADED_TS)
    outcome = struct("last.cancelled", "last.dep_delay_min")
    with_previous = versions.select(
        first("first.reporting_airline").over(load_window).alias("reporting_airline"),
        year_month(col("flight_date")).alias("year_month"),
        col(LOADED_TS).alias(START),
        outcome.alias("new"),
        lag(outcome).over(load_window).alias("old"),
    )

    def build_metrics(state: Column) -> dict[str, Column]:
        delay = when(state["cancelled"] == 0, state["dep_delay_min"])
        return {
            "flights": state.isNotNull().cast("int"),
            "cancelled_flights": when(state["cancelled"] != 0, 1).otherwise(0),
            "timed_flights": delay.isNotNull().cast("int"),
            "delay_sum": coalesce(delay, lit(0)).cast("decimal(18,10)"),
        }

    new = build_metrics(col("new"))
    old = build_metrics(col("old"))
    return with_previous.groupBy("reporting_airline", "year_month", START).agg(
        *(F.sum(new[name] - old[name]).alias(name) for name in new),
        count_if(col("new") != col("old")).alias("restated_flights"),
    )


def find_discarded_resends(typed: DataFrame) -> DataFrame:
    """Find observations that were resent with different values, which staging discards."""
    spec = STAGING_WEATHER
    key = list(STAGING_WEATHER.key)
    reports = typed.select(*key, LOADED_TS, struct(*spec.values).alias("report"))
    duplicates = materialize(
        group_by_key(reports, spec)
        .agg(
            F.min(struct(LOADED_TS, "report")).alias("kept"), count("*").alias("copies")
        )
        .filter("copies > 1")
        .select(*key, "kept")
    )
    received = col("report")
    retained = col("kept.report")
    diff_flags = {
        name: bool_or(~received[name].eqNullSafe(retained[name]))
        for name in spec.values
    }
    return (
        reports.join(broadcast_if_small(duplicates), key)
        .filter(received != retained)
        .groupBy(key)
        .agg(
            F.min(f"kept.{LOADED_TS}").alias("kept_loaded_ts"),
            count("*").alias("discarded_rows"),
            F.max(LOADED_TS).alias("last_discarded_ts"),
            concat_matching_names(diff_flags).alias("differing_columns"),
        )
    )


def summarize_load_lateness(typed: DataFrame, feed: Feed) -> DataFrame:
    """Summarize rows, new and resent keys, and arrival lag in days per load and event month."""
    spec = feed.staging
    event_time = col(spec.month_of)
    key_counts = typed.groupBy(*spec.key, LOADED_TS).agg(count("*").alias("copies"))
    is_new = row_number().over(Window.partitionBy(*spec.key).orderBy(LOADED_TS)) == 1
    lag_days = datediff(col(LOADED_TS).cast("date"), event_time.cast("date"))
    return (
        key_counts.withColumn("is_new", is_new)
        .groupBy(
            lit(feed.name).alias("feed"),
            LOADED_TS,
            year_month(event_time).alias("year_month"),
        )
        .agg(
            F.sum("copies").alias("raw_rows"),
            count_if("is_new").alias("new_keys"),
            count_if(~col("is_new")).alias("resent_keys"),
            F.min(lag_days).alias("min_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def profile_text_columns(raw: DataFrame, feed: Feed) -> DataFrame:
    """Profile text columns per load: null and empty counts, max length and approximate cardinality.

    All columns are aggregated in a single pass, and only the aggregates are unpivoted into rows.
    """

    def profile_column(name: str) -> Column:
        value = col(name)
        empty_count = count_if(value == "")
        # The HLL sketch ignores empty strings, so count that value separately.
        distinct_count = hll_sketch_estimate(distinct_sketch(value)) + least(
            empty_count, lit(1)
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("raw_rows"),
            count_if(value.isNull()).alias("null_rows"),
            empty_count.alias("empty_rows"),
            F.max(length(value)).alias("max_length"),
            distinct_count.alias("distinct_estimate"),
        )

    text_columns = [field.name for field in feed.raw.fields if field.type == "string"]
    profiles = raw.groupBy(LOADED_TS).agg(
        array(*map(profile_column, text_columns)).alias("summaries")
    )
    return profiles.select(lit(feed.name).alias("feed"), LOADED_TS, inline("summaries"))

"""Delays and cancellations in the fact table, by airline, airport, route and weather."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    floor,
    grouping_id,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from gatewind.operators.lookups import Dimension, role_playing_join
from gatewind.operators.sequences import add_centered_window_sum
from gatewind.plans.dimensions import CANCELLATION_REASONS
from gatewind.plans.schemas import WEATHER_FLAGS
from gatewind.plans.settings import DEFAULT_SETTINGS
from gatewind.reports.measures import (
    LATE_THRESHOLD_MINUTES,
    cancel_rate,
    delay_unless_cancelled,
    delay_totals,
    flight_counts,
    has_tail_number,
    is_cancelled,
    is_clear_weather,
    scheduled_month,
)

WEATHER_CANCELLATION_CODE = "B"
MAX_PLAUSIBLE_READING = 1000


def summarize_by_weather_type(fact_df: DataFrame) -> DataFrame:
    """Aggregate cancellations and delays by weather type.

    Includes the mean delay, its excess over clear weather, and exact percentiles. Percentiles come
    from a histogram of whole minutes, so the many clear-weather flights are never shuffled to a
    single partition.
    """
    histogram_df = fact_df.groupBy(
        "weather_type_dk", delay_unless_cancelled().alias("delay")
    ).agg(*flight_counts(), *delay_totals())
    type_window = Window.partitionBy("weather_type_dk")
    cumulative_df = histogram_df.withColumns(
        {
            "at_or_below": F.sum("timed_flights").over(type_window.orderBy("delay")),
            "all_timed": F.sum("timed_flights").over(type_window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("at_or_below") * 100 >= F.col("all_timed") * percent
        return F.min(when(reaches_percentile, F.col("delay"))).alias(
            f"p{percent}_delay"
        )

    summary_df = cumulative_df.groupBy("weather_type_dk").agg(
        F.sum("flights").alias("flights"),
        (F.sum("cancelled_flights") / F.sum("flights")).alias("cancel_rate"),
        F.sum("timed_flights").alias("timed_flights"),
        _mean_delay(),
        percentile(50),
        percentile(90),
    )
    clear_mean_delay = histogram_df.agg(_mean_delay(is_clear_weather())).scalar()
    return summary_df.withColumn("excess_delay", F.col("avg_delay") - clear_mean_delay)


def summarize_by_measurement_band(fact_df: DataFrame, band_width: int = 5) -> DataFrame:
    """Aggregate cancellations and delays by band of temperature, wind speed and gust speed."""

    def assign_band(col_name: str) -> Column:
        reading = F.col(col_name).cast("double")
        is_plausible = F.abs(reading) <= MAX_PLAUSIBLE_READING
        band_start = when(
            is_plausible, (floor(reading / band_width) * band_width).cast("int")
        )
        return struct(
            lit(col_name).alias("measure_name"), band_start.alias("band_start")
        )

    bands = inline(array(*map(assign_band, ("t", "w_speed", "max_gws"))))
    return (
        fact_df.select(bands, "cancelled", "dep_delay_min")
        .groupBy("measure_name", "band_start")
        .agg(
            count("*").alias("flights"),
            cancel_rate(),
            avg(delay_unless_cancelled()).alias("avg_delay"),
            stddev_samp(delay_unless_cancelled()).alias("stddev_delay"),
        )
    )


def summarize_by_hub_condition(
    view_df: DataFrame, hub: str = DEFAULT_SETTINGS.hub
) -> DataFrame:
    """Aggregate the hub view's flights by direction, month and each applicable weather condition."""
    conditions = [when(F.col(flag) == 1, flag) for flag in WEATHER_FLAGS]
    weather_condition = explode(array(*conditions, when(is_clear_weather(), "clear")))
    direction = when(F.col("airport_origin_iata_id") == hub, "outbound").otherwise(
        "inbound"
    )
    return (
        view_df.withColumn("weather_condition", weather_condition)
        .dropna(subset="weather_condition")
        .groupBy(direction.alias("direction"), "flight_month", "weather_condition")
        .agg(*flight_counts(), avg(delay_unless_cancelled()).alias("avg_delay"))
    )


def build_cancellation_crosstab(fact_df: DataFrame) -> DataFrame:
    """Count cancellations by airline and month, with one column per reason."""
    cancellation_code = when(is_cancelled(), coalesce("cancellation_code", lit("")))
    reason_counts = [
        count_if(cancellation_code == code).alias(reason.lower().replace(" ", "_"))
        for code, reason in CANCELLATION_REASONS.items()
    ]
    return fact_df.groupBy("airline", scheduled_month()).agg(
        *flight_counts(),
        *reason_counts,
        count_if(~cancellation_code.isin(*CANCELLATION_REASONS)).alias(
            "unknown_reason"
        ),
        count_if(
            (cancellation_code == WEATHER_CANCELLATION_CODE) & is_clear_weather()
        ).alias("weather_in_clear"),
    )


def build_punctuality_cube(fact_df: DataFrame) -> DataFrame:
    """Aggregate punctuality by airline, origin and month, with all subtotals.

    Flights are pre-aggregated to one row per aircraft and cube cell, so only those rows are
    expanded into the eight grouping sets.
    """
    preaggregated_df = fact_df.groupBy(
        "airline", "airport_origin_dk", scheduled_month(), "tail_number"
    ).agg(
        *flight_counts(),
        *delay_totals(),
        count_if(delay_unless_cancelled() < LATE_THRESHOLD_MINUTES).alias("on_time"),
    )
    cube_df = preaggregated_df.cube("airline", "airport_origin_dk", "year_month").agg(
        grouping_id().cast("int").alias("total_level"),
        F.sum("flights").alias("flights"),
        F.sum("cancelled_flights").alias("cancelled_flights"),
        try_divide(F.sum("on_time"), F.sum("timed_flights")).alias("on_time_rate"),
        _mean_delay(),
        count_distinct(when(has_tail_number(), F.col("tail_number"))).alias("aircraft"),
    )
    return cube_df.select(
        "total_level", *(name for name in cube_df.columns if name != "total_level")
    )


def rank_worst_routes(
    fact_df: DataFrame, airports: Dimension, top_n: int = 10
) -> DataFrame:
    """Return each month's `top_n` routes by total minutes of departure delay."""
    route_cols = ["airport_origin_dk", "airport_destination_dk"]
    routes_df = (
        fact_df.filter(~is_cancelled() & (F.col("dep_delay_min") > 0))
        .groupBy(scheduled_month(), *route_cols)
        .agg(
            count("*").alias("delayed_flights"),
            F.sum("dep_delay_min").alias("delay_minutes"),
        )
    )
    monthly_totals_df = routes_df.groupBy("year_month").agg(
        F.sum("delay_minutes").alias("month_minutes")
    )
    rank_window = Window.partitionBy("year_month").orderBy(
        desc("delay_minutes"), *route_cols
    )
    ranked_df = routes_df.withColumn("route_rank", row_number().over(rank_window))
    top_routes_df = ranked_df.filter(F.col("route_rank") <= top_n).join(
        monthly_totals_df, "year_month"
    )
    code_to_key_col = dict(zip(("origin_code", "dest_code"), route_cols))
    return role_playing_join(
        top_routes_df, airports, "dwh_dk", "src_iata_id", code_to_key_col
    ).select(
        "year_month",
        "route_rank",
        *route_cols,
        *code_to_key_col,
        "delayed_flights",
        "delay_minutes",
        (F.col("delay_minutes") / F.col("month_minutes")).alias("month_share"),
    )


def build_daily_series(fact_df: DataFrame) -> DataFrame:
    """Build a gap-filled daily series for each origin, with rolling seven-day metrics.

    The windows run over daily totals, so a busy airport causes no skew: each has one row per day.
    """
    scheduled_date = F.col("flight_scheduled_ts").cast("date").alias("flown")
    daily_df = fact_df.groupBy("airport_origin_dk", scheduled_date).agg(
        *flight_counts(), *delay_totals()
    )
    origin_window = Window.partitionBy("airport_origin_dk")
    fill_end_date = coalesce(
        date_sub(lead("flown").over(origin_window.orderBy("flown")), 1), "flown"
    )
    metric_cols = ("flights", "cancelled_flights", "timed_flights", "delay_sum")
    has_flights = F.col("flight_date") == F.col("flown")
    filled_df = (
        daily_df.withColumn("until", fill_end_date)
        .withColumn("flight_date", explode(sequence("flown", "until")))
        .withColumns(
            {name: when(has_flights, F.col(name)).otherwise(0) for name in metric_cols}
        )
    )
    rolling_window = origin_window.orderBy("flight_date").rowsBetween(
        -6, Window.currentRow
    )
    rolling_sums = {name: F.sum(name).over(rolling_window) for name in metric_cols}
    return filled_df.select(
        "airport_origin_dk",
        "flight_date",
        "flights",
        "cancelled_flights",
        try_divide("delay_sum", "timed_flights").alias("avg_delay"),
        rolling_sums["flights"].alias("flights_7d"),
        try_divide(rolling_sums["delay_sum"], rolling_sums["timed_flights"]).alias(
            "avg_delay_7d"
        ),
    )


def summarize_by_congestion(
    fact_df: DataFrame, half_window: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Aggregate each origin's delays by the number of other flights within +/- `half_window`.

    Nearby flights are counted with a window sum over totals per scheduled time, avoiding a self-join.
    """
    slots_df = fact_df.groupBy("airport_origin_dk", "flight_scheduled_ts").agg(
        count("*").alias("flights"),
        *delay_totals(),
        count(when(is_clear_weather(), delay_unless_cancelled())).alias(
            "clear_flights"
        ),
        F.sum(when(is_clear_weather(), delay_unless_cancelled())).alias("clear_sum"),
    )
    windowed_df = add_centered_window_sum(
        slots_df,
        ["airport_origin_dk"],
        "flight_scheduled_ts",
        half_window,
        "flights",
        "near",
    )
    return windowed_df.groupBy(
        "airport_origin_dk", (F.col("near") - 1).alias("nearby_flights")
    ).agg(
        F.sum("flights").alias("flights"),
        _mean_delay(),
        try_divide(F.sum("clear_sum"), F.sum("clear_flights")).alias("avg_delay_clear"),
    )


def _mean_delay(condition: Column | None = None) -> Column:
    """Compute the mean delay from `delay_totals` rows, optionally filtered by `condition`."""
    total_cols = [F.col("delay_sum"), F.col("timed_flights")]
    if condition is not None:
        total_cols = [when(condition, col) for col in total_cols]
    return try_divide(*map(F.sum, total_cols)).alias("avg_delay")

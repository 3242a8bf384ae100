"""Estimate weather-caused delay minutes independently of airline-reported causes.

1. A weather type's *share* at an airport is the fraction of its mean delay that exceeds the
   clear-weather mean: with 30 minutes in snow and 10 in clear weather, two thirds of a delay in
   snow are attributed to snow. Small-sample means are shrunk towards the type's global mean.
2. A late flight that connects from a late flight of the same aircraft *inherits* up to that
   flight's delay. The remainder is direct delay.
3. Direct minutes are weighted by the share of the weather at the flight's origin. Inherited minutes
   are weighted by the share of the first flight in the chain, regardless of its airport.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from gatewind.operators.columns import project_rename
from gatewind.operators.history import END, START
from gatewind.operators.intervals import interval_join
from gatewind.operators.sequences import Sequences
from gatewind.operators.sizing import broadcast_if_small
from gatewind.plans.detail import SCHEDULED_TS
from gatewind.reports.aircraft import inherits_delay
from gatewind.reports.measures import (
    has_tail_number,
    is_cancelled,
    is_clear_weather,
    scheduled_month,
)
from gatewind.sources.files import materialize

# Weight of the global mean, in flights, when smoothing an airport's mean delay.
PRIOR_FLIGHTS = 50

_GROUP_COLUMNS = ["airport_origin_dk", "weather_type_dk"]
_ORDER_COLUMNS = [
    "flight_scheduled_ts",
    "flight_number_reporting_airline",
    "origin_code",
    "dest_code",
]


def compute_weather_shares(legs_df: DataFrame) -> DataFrame:
    """Compute the `share` of each weather type at each airport; 0 for clear weather.

    Flights with an unknown delay are excluded because they cannot contribute to a mean.
    """
    totals_df = (
        legs_df.filter("timed")
        .dropna(subset=_GROUP_COLUMNS)
        .groupBy(_GROUP_COLUMNS)
        .agg(count("*").alias("flights"), F.sum("dep_delay_min").alias("minutes"))
    )
    airport_window, type_window = (Window.partitionBy(name) for name in _GROUP_COLUMNS)
    clear_sums = {
        name: F.sum(when(is_clear_weather(), col(name)).otherwise(0))
        for name in ("minutes", "flights")
    }

    def smoothed_mean(minutes: Column, flights: Column, prior_mean: Column) -> Column:
        return (minutes + prior_mean * PRIOR_FLIGHTS) / (flights + PRIOR_FLIGHTS)

    stats_df = totals_df.withColumns(
        {
            "type_mean": F.sum("minutes").over(type_window)
            / F.sum("flights").over(type_window),
            "clear_minutes": clear_sums["minutes"].over(airport_window),
            "clear_flights": clear_sums["flights"].over(airport_window),
        }
    )
    global_clear_mean = totals_df.agg(
        try_divide(clear_sums["minutes"], clear_sums["flights"])
    ).scalar()
    type_delay = smoothed_mean(col("minutes"), col("flights"), col("type_mean"))
    clear_delay = smoothed_mean(
        col("clear_minutes"), col("clear_flights"), global_clear_mean
    )
    share = when(
        ~is_clear_weather() & (type_delay > clear_delay),
        1 - try_divide(clear_delay, type_delay),
    )
    return stats_df.select(*_GROUP_COLUMNS, share.otherwise(0.0).alias("share"))


def attribute_delays(flights_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Aggregate total delay and estimated and reported weather delay by origin and month.

    Only flights that departed from a known airport are included. Early departures and unknown
    delays count as zero minutes.
    """
    legs_df = materialize(_join_origin_weather(flights_df, history_df))
    shares_df = broadcast_if_small(materialize(compute_weather_shares(legs_df)))
    enriched_df = legs_df.join(shares_df, _GROUP_COLUMNS, "left").fillna({"share": 0.0})

    leg = struct(
        "flight_scheduled_ts",
        "airport_origin_dk",
        "airport_destination_dk",
        "dep_delay_min",
    )
    continues_chain = coalesce(
        has_tail_number() & inherits_delay(col("before"), leg), lit(False)
    )
    # Flights without a tail number never inherit a delay, so they can be salted to avoid skew.
    salted_df = enriched_df.withColumn(
        "apart", when(has_tail_number(), 0).otherwise(F.hash(*_ORDER_COLUMNS))
    )
    chained_df = (
        Sequences.by_size(salted_df, ["tail_number", "apart"], _ORDER_COLUMNS)
        .with_previous("before", leg)
        .fill_forward("chain_share", when(~continues_chain, col("share")))
        .rows
    )
    inherited_delay = when(
        continues_chain, least("dep_delay_min", "before.dep_delay_min")
    ).otherwise(0.0)
    totals_df = (
        chained_df.filter(col("airport_origin_dk").isNotNull())
        .groupBy(col("airport_origin_dk").alias("airport_dk"), scheduled_month())
        .agg(
            count("*").alias("flights"),
            F.sum("dep_delay_min").alias("delay_minutes"),
            F.sum((col("dep_delay_min") - inherited_delay) * col("share")).alias(
                "direct_minutes"
            ),
            F.sum(inherited_delay * col("chain_share")).alias("knock_on_minutes"),
            F.sum("reported").alias("reported_minutes"),
        )
    )
    estimated_minutes = col("direct_minutes") + col("knock_on_minutes")
    return totals_df.withColumns(
        {
            "estimated_minutes": estimated_minutes,
            "unreported_minutes": estimated_minutes - col("reported_minutes"),
        }
    )


def _join_origin_weather(flights_df: DataFrame, history_df: DataFrame) -> DataFrame:
    legs_df = project_rename(
        flights_df.filter(~is_cancelled()),
        {
            **{
                name: name
                for name in ("tail_number", "airport_origin_dk", *_ORDER_COLUMNS)
            },
            "flight_scheduled_ts": SCHEDULED_TS,
            "airport_destination_dk": "airport_dest_dk",
            "dep_delay_min": greatest("dep_delay_minutes", lit(0.0)),
            "timed": isnotnull("dep_delay_minutes"),
            "reported": coalesce("weather_delay", lit(0.0)),
        },
    )
    versions_df = history_df.select(
        col("airport_dk").alias(_GROUP_COLUMNS[0]), _GROUP_COLUMNS[1], START, END
    )
    return interval_join(
        legs_df, versions_df, _GROUP_COLUMNS[0], "flight_scheduled_ts", "left"
    ).drop(START, END)

"""Approximate reports built on bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    from_json,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    trunc,
)

from gatewind.functions.clock import year_month
from gatewind.functions.sketches import distinct_sketch
from gatewind.reports.measures import has_tail_number, is_cancelled
from gatewind.spec import Field, TableSpec

AIRCRAFT_SKETCHES = TableSpec(
    "mart/aircraft_sketches",
    (
        Field("airport_origin_dk", "bigint"),
        Field("month_start", "date"),
        Field("flights", "bigint", required=True),
        Field("aircraft", "binary", required=True),
    ),
    key=("airport_origin_dk", "month_start"),
    month_of="month_start",
    updates=("flights", "aircraft"),
)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (50, 90, 99)

# With this many counters, the error in a route's count is below 0.03% of the total row count.
_MAX_ROUTES_TRACKED = 10_000
_MERGE_GROUPS = 512


def estimate_delay_quantiles(fact_df: DataFrame) -> DataFrame:
    """Estimate median and tail delays per origin and weather type."""
    fractions = [percent / 100 for percent in PERCENTILES]
    quantiles_df = (
        fact_df.filter(~is_cancelled() & col("dep_delay_min").isNotNull())
        .groupBy("airport_origin_dk", "weather_type_dk")
        .agg(
            count("*").alias("timed_flights"),
            percentile_approx("dep_delay_min", fractions, QUANTILE_ACCURACY).alias(
                "delays"
            ),
        )
    )
    percentile_cols = {
        f"p{percent}_delay": col("delays")[i] for i, percent in enumerate(PERCENTILES)
    }
    return quantiles_df.withColumns(percentile_cols).drop("delays")


def build_aircraft_sketches(fact_df: DataFrame) -> DataFrame:
    """Build `AIRCRAFT_SKETCHES` rows. To refresh a month, upsert the sketches of its fact rows."""
    month_start = trunc(col("flight_scheduled_ts").cast("date"), "month").alias(
        "month_start"
    )
    return (
        fact_df.filter(has_tail_number())
        .groupBy("airport_origin_dk", month_start)
        .agg(
            count("*").alias("flights"),
            distinct_sketch(col("tail_number")).alias("aircraft"),
        )
    )


def estimate_distinct_aircraft(sketches_df: DataFrame) -> DataFrame:
    """Estimate each origin's distinct aircraft per month and over 'all' months from HLL sketches."""
    periods = explode(array(year_month(col("month_start")), lit("all")))
    return (
        sketches_df.withColumn("year_month", periods)
        .groupBy("airport_origin_dk", "year_month")
        .agg(
            F.sum("flights").alias("flights"),
            hll_sketch_estimate(hll_union_agg("aircraft")).alias("aircraft_estimate"),
        )
    )


def estimate_busiest_routes(
    raw_flights_df: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the routes whose estimated share of the raw rows is at least `min_share`.

    Each task builds one frequent-items sketch, regardless of route cardinality in a dirty feed.
    The sketches are merged in two stages so that no single task has to merge all of them.
    """
    if min_share * _MAX_ROUTES_TRACKED < 10:
        raise ValueError(
            f"a share below {10 / _MAX_ROUTES_TRACKED} is within the sketch's error"
        )
    route_schema = "struct<origin:string,destination:string>"
    partial_df = (
        raw_flights_df.select(
            pmod(spark_partition_id(), _MERGE_GROUPS).alias("merge_group"),
            to_json(struct("origin", "destination")).alias("route"),
        )
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(route, {_MAX_ROUTES_TRACKED})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input, which has no sketch to merge, yields no rows.
    merged_df = partial_df.groupBy(lit("feed")).agg(
        F.sum("rows").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {_MAX_ROUTES_TRACKED})").alias("sketch"),
    )
    route_counts = inline_outer(
        expr(f"approx_top_k_estimate(sketch, {_MAX_ROUTES_TRACKED})")
    )
    return (
        merged_df.select(route_counts, "total_rows")
        .filter(col("count") >= col("total_rows") * min_share)
        .withColumn("route", from_json("item", route_schema))
        .select("route.*", col("count").alias("rows_estimate"), "total_rows")
    )

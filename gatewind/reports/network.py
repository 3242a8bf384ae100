"""Graph reports on flown routes. Flights are aggregated into edges before iterating."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from gatewind.functions.clock import add_minutes, interval_lit
from gatewind.operators.graphs import (
    DST,
    NODE,
    SRC,
    find_shortest_paths,
    connected_components,
    page_rank,
)
from gatewind.operators.tallies import union_all
from gatewind.reports.measures import is_cancelled, scheduled_month
from gatewind.sources.files import materialize


def find_shortest_routes(fact_df: DataFrame, hub_key: Column) -> DataFrame:
    """Find the minimum legs and minimum miles from the hub to each airport; null if unreachable."""
    miles = col("distance")
    routes_df = materialize(
        _get_flown_edges(fact_df)
        .filter((col(SRC) != col(DST)) & (miles > 0) & (miles < float("inf")))
        .groupBy(SRC, DST)
        .agg(F.min(miles).alias("miles"))
    )
    airports_df = routes_df.select(explode(array(SRC, DST)).alias(NODE)).distinct()
    source_df = airports_df.filter(col(NODE) == hub_key).withColumn("cost", lit(0.0))
    paths_df = find_shortest_paths(
        routes_df, source_df, lambda cost: cost + col("miles")
    )
    return airports_df.join(paths_df, NODE, "left").select(
        col(NODE).alias("airport_dk"),
        col("legs").alias("min_legs"),
        col("cost").alias("min_miles"),
    )


def find_earliest_arrivals(
    fact_df: DataFrame,
    hub_key: Column,
    min_connection_time: timedelta = timedelta(minutes=45),
) -> DataFrame:
    """Find the earliest arrival and minimum legs from the hub, per day and airport.

    All flights in an itinerary depart on the same day, each at least `min_connection_time` after
    the previous one landed.
    """
    departure_ts = col("flight_actual_time")
    legs_df = materialize(
        _get_flown_edges(fact_df)
        .filter(
            departure_ts.isNotNull() & (col("air_time") > 0) & (col(DST) != hub_key)
        )
        .groupBy(SRC, DST, departure_ts)
        .agg(add_minutes(departure_ts, F.min("air_time")).alias("lands"))
        .withColumn("travel_date", departure_ts.cast("date"))
    )
    direct_df = (
        legs_df.filter(col(SRC) == hub_key)
        .groupBy("travel_date", col(DST).alias(NODE))
        .agg(F.min("lands").alias("cost"))
    )

    def get_next_arrival(arrival_ts: Column) -> Column:
        return when(
            departure_ts >= arrival_ts + interval_lit(min_connection_time), col("lands")
        )

    return find_shortest_paths(
        legs_df, direct_df, get_next_arrival, ["travel_date"]
    ).select(
        "travel_date",
        col(NODE).alias("airport_dk"),
        col("cost").alias("earliest_arrival_ts"),
        (col("legs") + 1).alias("min_legs"),
    )


def compute_centrality(fact_df: DataFrame) -> DataFrame:
    """Compute each airport's departures, arrivals and PageRank weighted by flight count."""
    routes_df = materialize(
        _get_flown_edges(fact_df)
        .filter(col(SRC) != col(DST))
        .groupBy(SRC, DST)
        .agg(count("*").alias("weight"))
    )
    outbound_df = routes_df.select(
        col(SRC).alias(NODE), col("weight").alias("departures")
    )
    inbound_df = routes_df.select(col(DST).alias(NODE), col("weight").alias("arrivals"))
    return (
        union_all([outbound_df, inbound_df, page_rank(routes_df)])
        .groupBy(col(NODE).alias("airport_dk"))
        .agg(*(F.sum(name).alias(name) for name in ("departures", "arrivals", "score")))
        .fillna(0, ["departures", "arrivals"])
    )


def find_airline_components(fact_df: DataFrame) -> DataFrame:
    """Find the connected components of each airline's route network per month."""
    edges_df = _get_flown_edges(fact_df).select("airline", scheduled_month(), SRC, DST)
    rename_map = {
        NODE: "airport_dk",
        "component": "component_dk",
        "size": "component_size",
    }
    return connected_components(edges_df, ["airline", "year_month"]).withColumnsRenamed(
        rename_map
    )


def _get_flown_edges(fact_df: DataFrame) -> DataFrame:
    rename_map = {"airport_origin_dk": SRC, "airport_destination_dk": DST}
    return fact_df.filter(~is_cancelled()).withColumnsRenamed(rename_map)

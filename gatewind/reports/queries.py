"""Report entry points. Each takes a session and a warehouse root or directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewind.plans.dataset import open_layers
from gatewind.plans.dimensions import lookup_airport_key
from gatewind.plans.feeds import FLIGHTS, WEATHER
from gatewind.plans.hub import build_hub_flights, build_hub_history, build_hub_view
from gatewind.reports import (
    aircraft,
    attribution,
    estimates,
    network,
    punctuality,
    weather,
)
from gatewind.sources.files import create_scratch_path
from gatewind.sources.tables import Table


def delay_by_weather_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delays and cancellations per weather type, compared with clear weather."""
    return punctuality.summarize_by_weather_type(open_layers(spark, data_dir).mart)


def delay_by_wind_and_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delays and cancellations by band of temperature, wind speed and gust speed."""
    return punctuality.summarize_by_measurement_band(open_layers(spark, data_dir).mart)


def hub_weather_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hub's monthly delays and cancellations by weather condition, from the raw tables."""
    layers = open_layers(spark, data_dir)
    flights_df = build_hub_flights(
        layers.raw(FLIGHTS), layers.airports, layers.settings
    )
    history_df = build_hub_history(
        layers.raw(WEATHER), layers.airports, layers.settings
    )
    view_df = build_hub_view(flights_df, history_df, layers.airports, layers.settings)
    return punctuality.summarize_by_hub_condition(view_df, layers.settings.hub)


def cancellations_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's monthly cancellations by reason."""
    return punctuality.build_cancellation_crosstab(open_layers(spark, data_dir).mart)


def airline_punctuality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return punctuality for every combination of airline, origin and month."""
    return punctuality.build_punctuality_cube(open_layers(spark, data_dir).mart)


def worst_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten routes with the most delay minutes in each month."""
    layers = open_layers(spark, data_dir)
    return punctuality.rank_worst_routes(layers.mart, layers.airports)


def airport_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's gap-filled daily flights and delay, with rolling seven-day metrics."""
    return punctuality.build_daily_series(open_layers(spark, data_dir).mart)


def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delays by the number of other departures scheduled at the airport within 30 minutes."""
    return punctuality.summarize_by_congestion(open_layers(spark, data_dir).mart)


def weather_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather history compacted into episodes of a single weather type."""
    return weather.build_weather_episodes(open_layers(spark, data_dir).observations)


def daily_weather_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes of each weather condition per airport and day."""
    return weather.compute_daily_exposure(open_layers(spark, data_dir).history)


def weather_at_both_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather at each flight's origin and destination as of its scheduled departure."""
    layers = open_layers(spark, data_dir)
    return weather.join_origin_and_dest_weather(layers.flights, layers.history)


def weather_shift_during_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delays by the origin's weather type at the scheduled and actual departure times."""
    layers = open_layers(spark, data_dir)
    return weather.summarize_weather_change_during_delay(layers.flights, layers.history)


def weather_before_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the origin's weather over the six hours up to each scheduled departure."""
    layers = open_layers(spark, data_dir)
    return weather.summarize_pre_departure_weather(layers.flights, layers.observations)


def station_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station outages of over six hours, with counts of departures that had stale weather."""
    layers = open_layers(spark, data_dir)
    return weather.find_reporting_gaps(layers.flights, layers.history)


def storm_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellations and delays during each storm, and delays in the six hours after it."""
    layers = open_layers(spark, data_dir)
    return weather.summarize_storm_departures(layers.flights, layers.observations)


def weather_delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated and airline-reported weather delay per airport and month."""
    layers = open_layers(spark, data_dir)
    return attribution.attribute_delays(layers.flights, layers.history)


def aircraft_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aircraft ground time by airline and month, and register it as a temp view."""
    idle_time_df = aircraft.compute_idle_time(open_layers(spark, data_dir).mart)
    idle_time_df.createOrReplaceTempView(aircraft.IDLE_TIME_VIEW)
    return spark.table(aircraft.IDLE_TIME_VIEW)


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chains of delays propagated across an aircraft's flights, keyed by the first flight."""
    return aircraft.find_delay_chains(open_layers(spark, data_dir).mart)


def shortest_routes_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum legs and miles from the hub to every airport."""
    layers = open_layers(spark, data_dir)
    return network.find_shortest_routes(
        layers.mart, lookup_airport_key(layers.airports, layers.settings.hub)
    )


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest possible arrival from the hub per airport and day."""
    layers = open_layers(spark, data_dir)
    return network.find_earliest_arrivals(
        layers.mart, lookup_airport_key(layers.airports, layers.settings.hub)
    )


def airport_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's network centrality, indicating where bad weather is most disruptive."""
    return network.compute_centrality(open_layers(spark, data_dir).mart)


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of each airline's route network per month."""
    return network.find_airline_components(open_layers(spark, data_dir).mart)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail delays per origin and weather type."""
    return estimates.estimate_delay_quantiles(open_layers(spark, data_dir).mart)


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert an aircraft sketch per origin and month, then estimate distinct counts from them."""
    sketches_df = estimates.build_aircraft_sketches(open_layers(spark, data_dir).mart)
    table = Table(spark, create_scratch_path(spark), estimates.AIRCRAFT_SKETCHES)
    return estimates.estimate_distinct_aircraft(table.upsert(sketches_df).rows())


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent routes in the raw flight feed, with estimated row counts."""
    return estimates.estimate_busiest_routes(open_layers(spark, data_dir).raw(FLIGHTS))

"""Audit entry points. Each takes a session and a warehouse root or a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewind.operators import history
from gatewind.operators.casting import check_type_fit
from gatewind.operators.tallies import union_all
from gatewind.plans.dataset import open_layers
from gatewind.plans.detail import AIRPORT_KEY_COLUMNS
from gatewind.plans.feeds import FEEDS, FLIGHTS, WEATHER
from gatewind.quality import deliveries, mart, staged
from gatewind.session import run_concurrently
from gatewind.spec import LOADED_TS


def check_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines rejected by the raw layer, with file, line number and reason."""
    return open_layers(spark, data_dir).rejected_lines


def check_flight_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw flight values that can't be cast to their staging types."""
    raw = open_layers(spark, data_dir).raw(FLIGHTS)
    return check_type_fit(raw, FLIGHTS.casting, [*FLIGHTS.staging.key, LOADED_TS]).drop(
        "problem"
    )


def check_weather_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw weather values that are missing, malformed, too large or too long for staging."""
    raw = open_layers(spark, data_dir).raw(WEATHER)
    return check_type_fit(raw, WEATHER.casting, [*WEATHER.staging.key, LOADED_TS])


def check_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights delivered more than once, whether as duplicates, corrections or conflicts."""
    return deliveries.find_duplicate_flight_keys(
        open_layers(spark, data_dir).typed(FLIGHTS)
    )


def check_weather_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations whose differing resends are discarded by the first-write-wins rule."""
    return deliveries.find_discarded_resends(
        open_layers(spark, data_dir).typed(WEATHER)
    )


def flight_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that each load made to previously staged flights."""
    return deliveries.build_flight_change_log(
        open_layers(spark, data_dir).typed(FLIGHTS)
    )


def figures_as_of_each_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's monthly metrics as of every load, to show how much they're restated."""
    layers = open_layers(spark, data_dir)
    return deliveries.compute_restated_metrics(
        layers.typed(FLIGHTS), layers.raw(FLIGHTS)
    )


def load_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving data per load for both feeds."""
    layers = open_layers(spark, data_dir)
    return union_all(
        deliveries.summarize_load_lateness(layers.typed(feed), feed) for feed in FEEDS
    )


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column per load to help detect drift in the source data."""
    layers = open_layers(spark, data_dir)
    return union_all(
        deliveries.profile_text_columns(layers.raw(feed), feed) for feed in FEEDS
    )


def check_flight_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged flights with an inconsistent period, cancellation code, times or airports."""
    return staged.find_inconsistent_flights(
        open_layers(spark, data_dir).staged(FLIGHTS)
    )


def actual_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the stored actual date differs from the true departure date."""
    return staged.summarize_actual_date_offsets(
        open_layers(spark, data_dir).staged(FLIGHTS)
    )


def weather_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct weather phrases and flag those that substring matching misclassifies."""
    return staged.classify_weather_phrases(open_layers(spark, data_dir).staged(WEATHER))


def check_scd2_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored SCD2 versions with gaps, overlaps, inverted intervals or invalid open ends."""
    archive = open_layers(spark, data_dir).archive
    return history.format_end_date(
        history.check_scd2_chain(archive, AIRPORT_KEY_COLUMNS)
    )


def check_mart_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys and codes in the shared fact table that have no matching dimension row."""
    layers = open_layers(spark, data_dir)
    return mart.find_orphaned_keys(layers.mart, layers.airports)


def flights_missing_from_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find detail flights that have no fact row, with the cause."""
    layers = open_layers(spark, data_dir)
    return mart.find_missing_flights(layers.flights, layers.spans)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per month, the raw flight rows that reach each layer and those dropped at each step."""
    layers = open_layers(spark, data_dir)
    return mart.reconcile_layers(
        layers.raw(FLIGHTS), layers.airports, layers.spans, layers.settings.hub
    )


def fact_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the insert-only columns in which our loaded fact rows differ from a full rebuild.

    Upserts never overwrite these columns, so incremental runs won't correct the drift.
    """
    layers = open_layers(spark, data_dir)
    stored, rebuilt = run_concurrently(
        spark, lambda: layers.loaded_departures, lambda: layers.departures
    )
    return mart.find_stale_rows(stored, rebuilt)


def view_filter_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each author contributes to the shared fact table and to the view."""
    layers = open_layers(spark, data_dir)
    return mart.summarize_author_contributions(
        layers.mart, layers.airports, layers.settings
    )

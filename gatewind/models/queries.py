"""Model entry points. `data_dir` is either a warehouse root or a directory of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gatewind.models.clustering import cluster_days
from gatewind.models.regression import fit_delay_regression
from gatewind.models.risk import forecast_cancellations, forecast_lateness
from gatewind.plans.dataset import open_layers
from gatewind.plans.feeds import WEATHER

TRAINING_CUTOFF = datetime(2024, 3, 1)


def delay_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minutes of delay per weather flag and per m/s of wind speed."""
    return fit_delay_regression(open_layers(spark, data_dir).mart)


def predict_late_departure(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the probability of a 15+ minute delay and the actual label for flights from `cutoff` on."""
    return forecast_lateness(open_layers(spark, data_dir).mart, cutoff)


def predict_cancellation(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the cancellation probability and the actual label for flights from `cutoff` on."""
    return forecast_cancellations(open_layers(spark, data_dir).mart, cutoff)


def cluster_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station days into five clusters by their mean measurements."""
    return cluster_days(open_layers(spark, data_dir).staged(WEATHER))

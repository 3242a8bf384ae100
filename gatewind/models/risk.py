"""Predict the probability of a late departure or cancellation from schedule and weather features."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, hour, lit, when

from gatewind.functions.clock import timestamp_ntz_lit
from gatewind.functions.flags import key_to_flags
from gatewind.plans.schemas import FACT_DEPARTURE, WEATHER_FLAGS
from gatewind.reports.measures import LATE_THRESHOLD_MINUTES, is_cancelled
from gatewind.sources.files import ScratchDir

# L2 regularisation, expressed as the precision of a Gaussian prior on each coefficient. It doesn't
# grow with the data, so it shrinks rare categories and barely affects common ones.
PRIOR_PRECISION = 4.0

_NUM_HASHED_FEATURES = 2**14


def _build_feature_columns() -> dict[str, Column]:
    """Build categorical features known before departure. Null and unseen values have no effect.

    Temperature is represented only by the cold flag and the date is excluded, so that a model
    trained on one season doesn't extrapolate into the next.
    """

    def bucketize(value: Column, width: int, max_value: int) -> Column:
        return when(value.between(0, max_value), floor(value / width)).when(
            value > 0, -1
        )

    flags = key_to_flags(col("weather_type_dk"), WEATHER_FLAGS)
    features = {
        **{name: when(flag == 1, flag) for name, flag in flags.items()},
        "weather": col("weather_type_dk"),
        "airline": col("airline"),
        "hour": bucketize(hour("flight_scheduled_ts"), 3, 23),
        "wind": bucketize(col("w_speed"), 4, 15),
        "gust": bucketize(col("max_gws"), 6, 23),
    }
    return {f"input_{name}": value.cast("string") for name, value in features.items()}


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression that falls back to `base_rate` unless trained on both classes."""

    base_rate: float
    fitted: PipelineModel | None = None

    @classmethod
    def train(cls, flights_df: DataFrame, label_col: str) -> RiskModel:
        """Train a model on fact rows to predict the boolean column `label_col`.

        Flights with the same features and label are aggregated into one weighted row. The fit is
        unchanged, but it iterates over distinct combinations and the flights are scanned only once.
        """
        features = _build_feature_columns()
        labelled_df = flights_df.withColumns(
            {**features, "label": col(label_col).cast("double")}
        )
        with ScratchDir(flights_df.sparkSession) as scratch:
            weighted_df = scratch.materialize(
                labelled_df.groupBy(*features, "label").count()
            )
            total, positives = weighted_df.agg(
                F.sum("count"), F.sum(col("count") * col("label"))
            ).first()
            if not total:
                return cls(0.5)
            if positives in (0, total):
                return cls(positives / total)
            hasher = FeatureHasher(
                inputCols=list(features),
                outputCol="features",
                numFeatures=_NUM_HASHED_FEATURES,
            )
            regression = LogisticRegression(
                weightCol="count",
                regParam=PRIOR_PRECISION / total,
                standardization=False,
                tol=1e-4,
            )
            return cls(
                positives / total,
                Pipeline(stages=[hasher, regression]).fit(weighted_df),
            )

    def score(self, flights_df: DataFrame, output_col: str) -> DataFrame:
        """Add each flight's predicted probability as `output_col`."""
        if self.fitted is None:
            return flights_df.withColumn(output_col, lit(self.base_rate))
        scored_df = self.fitted.transform(
            flights_df.withColumns(_build_feature_columns())
        )
        return scored_df.select(
            *flights_df.columns,
            vector_to_array(col("probability"))[1].alias(output_col),
        )


def forecast_lateness(fact_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Train before `cutoff` and score from it on, using non-cancelled flights with a known delay."""
    departed_df = fact_df.filter(~is_cancelled() & col("dep_delay_min").isNotNull())
    labelled_df = departed_df.withColumn(
        "is_late", col("dep_delay_min") >= LATE_THRESHOLD_MINUTES
    )
    return _train_and_score(labelled_df, cutoff, "is_late", "late_probability")


def forecast_cancellations(fact_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on flights before `cutoff` and score those at or after it."""
    labelled_df = fact_df.withColumn("is_cancelled", is_cancelled())
    return _train_and_score(labelled_df, cutoff, "is_cancelled", "cancel_probability")


def _train_and_score(
    df: DataFrame, cutoff: datetime, label_col: str, output_col: str
) -> DataFrame:
    is_training = col("flight_scheduled_ts") < timestamp_ntz_lit(cutoff)
    model = RiskModel.train(df.filter(is_training), label_col)
    return model.score(df.filter(~is_training), output_col).select(
        *FACT_DEPARTURE.key, label_col, output_col
    )

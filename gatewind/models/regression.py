"""Ordinary least squares regression of departure delay on weather flags and wind speed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gatewind.functions.flags import is_flag_key
from gatewind.operators.columns import create_literal_df
from gatewind.plans.schemas import WEATHER_FLAGS
from gatewind.reports.measures import is_cancelled
from gatewind.spec import Field, TableSpec

TERMS = ("intercept", *WEATHER_FLAGS, "w_speed")

COEFFICIENTS = TableSpec(
    "mart/delay_coefficients",
    (
        Field("term", "string"),
        Field("coefficient", "double"),
        Field("training_rows", "bigint"),
    ),
    key=("term",),
)


def fit_delay_regression(fact_df: DataFrame) -> DataFrame:
    """Return one coefficient per term, or an empty DataFrame if there are no valid training rows.

    Wind speed is the only feature that varies within a weather type, so a single pass reduces the
    input to five exact sums for each of at most 64 types. These are sufficient statistics for the
    fit. A constant flag gets a coefficient of 0.
    """
    wind, delay = (col(name).cast("bigint") for name in ("w_speed", "dep_delay_min"))
    training_df = fact_df.dropna(subset=["w_speed", "dep_delay_min"]).filter(
        ~is_cancelled() & is_flag_key(col("weather_type_dk"), len(WEATHER_FLAGS))
    )
    sums = [
        F.sum(term.cast("decimal(28,0)"))
        for term in (wind, delay, wind * wind, wind * delay)
    ]
    type_stats = (
        training_df.groupBy("weather_type_dk").agg(F.count("*"), *sums).collect()
    )
    rows = []
    if type_stats:
        moments = sum(
            _compute_moments(flag_key, *map(int, totals))
            for flag_key, *totals in type_stats
        )
        rows = [
            (term, float(value), moments[0, 0])
            for term, value in zip(TERMS, _solve_least_squares(moments))
        ]
    return create_literal_df(fact_df.sparkSession, COEFFICIENTS, rows)


def _compute_moments(
    flag_key: str,
    count: int,
    sum_wind: int,
    sum_delay: int,
    sum_wind_sq: int,
    sum_wind_delay: int,
) -> np.ndarray:
    """Return the augmented matrix `[X'X | X'y]` for one weather type, as exact integers."""
    indicators = np.array([1, *map(int, flag_key)], dtype=object)
    wind_row = np.array(
        [*(indicators * sum_wind), sum_wind_sq, sum_wind_delay], dtype=object
    )
    totals = np.array([*(indicators * count), sum_wind, sum_delay], dtype=object)
    return np.vstack([np.outer(indicators, totals), wind_row])


def _solve_least_squares(moments: np.ndarray) -> list[float]:
    """Solve the normal equations, centring exactly and scaling to keep precision on large values."""
    count, totals = moments[0, 0], moments[0, 1:]
    centred = (moments[1:, 1:] * count - np.outer(totals[:-1], totals)).astype(float)
    scale = np.sqrt(np.diag(centred))
    scale[scale == 0] = 1
    correlations = centred[:, :-1] / np.outer(scale, scale)
    slopes = (
        np.linalg.lstsq(correlations, centred[:, -1] / scale, rcond=1e-13)[0] / scale
    )
    means = totals.astype(float) / count
    return [means[-1] - slopes @ means[:-1], *slopes]

"""Tests for the models against reference solutions and on held-out flights."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from gatewind.definitions import load_sql_definition
from gatewind.models import queries
from gatewind.models.clustering import DAILY_MEANS, cluster_days
from gatewind.models.queries import TRAINING_CUTOFF
from gatewind.models.regression import TERMS, fit_delay_regression
from gatewind.models.risk import forecast_cancellations, forecast_lateness
from gatewind.plans.feeds import WEATHER
from gatewind.plans.schemas import FACT_DEPARTURE
from tests.building import (
    make_departure,
    make_df,
    make_raw_observation,
    read_input_rows,
)
from tests.comparing import assert_matches_sql, rows_of


def area_under_curve(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def weather_type_baseline(flights, label_fn):
    """Return the holdout labels and, as baseline scores, each weather type's positive rate in training."""
    labels_by_type = defaultdict(list)
    for row in flights:
        if row["flight_scheduled_ts"] < TRAINING_CUTOFF:
            labels_by_type[row["weather_type_dk"]].append(label_fn(row))
    overall_rate = np.mean(np.concatenate(list(labels_by_type.values())))
    rates = {
        key: np.mean(labels)
        for key, labels in labels_by_type.items()
        if key is not None
    }
    holdout = [row for row in flights if row["flight_scheduled_ts"] >= TRAINING_CUTOFF]
    return list(map(label_fn, holdout)), [
        rates.get(row["weather_type_dk"], overall_rate) for row in holdout
    ]


def test_regression_matches_numpy_least_squares(spark, sample_dir):
    valid_keys = {f"{number:06b}" for number in range(64)}
    samples = [
        (1, *map(int, row["weather_type_dk"]), row["w_speed"], row["dep_delay_min"])
        for row in read_input_rows(sample_dir, "mart_departures")
        if row["cancelled"] == 0 and row["weather_type_dk"] in valid_keys
    ]
    matrix = np.array([row for row in samples if None not in row], dtype=float)
    solution = np.linalg.lstsq(matrix[:, :-1], matrix[:, -1], rcond=None)[0]
    assert rows_of(queries.delay_weather_regression(spark, sample_dir)) == [
        (term, pytest.approx(value), len(matrix))
        for term, value in sorted(zip(TERMS, solution))
    ]


def test_regression_handles_constant_and_collinear_features():
    valid_rows = [
        make_departure(
            weather_type_dk=key, w_speed=wind, dep_delay_min=3 + extra_delay + 2 * wind
        )
        for key, extra_delay in (("100000", 0), ("110100", 10))
        for wind in (0, 5, 1_000_000_000)
    ]
    invalid_rows = [
        make_departure(weather_type_dk="1"),
        make_departure(w_speed=None),
        make_departure(cancelled=1),
    ]
    fitted = fit_delay_regression(make_df(FACT_DEPARTURE, valid_rows + invalid_rows))
    coefs = dict(rows_of(fitted, "term", "coefficient"))
    collinear_sums = (
        coefs["intercept"] + coefs["cold"],
        coefs["rain"] + coefs["thunderstorm"],
    )
    assert (*collinear_sums, coefs["w_speed"]) == pytest.approx((3, 10, 2), abs=1e-5)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_lateness_forecast_is_comparable_to_baseline_on_holdout(
    spark, data_root, scale
):
    flights = read_input_rows(data_root / scale, "mart_departures")
    labelled_flights = [
        row
        for row in flights
        if row["cancelled"] == 0 and row["dep_delay_min"] is not None
    ]
    expected_labels, baseline = weather_type_baseline(
        labelled_flights, lambda row: row["dep_delay_min"] >= 15
    )
    predictions = queries.predict_late_departure(spark, str(data_root / scale))
    labels, probabilities = zip(*rows_of(predictions, "is_late", "late_probability"))
    assert list(labels) == sorted(expected_labels)
    assert (
        area_under_curve(labels, probabilities)
        >= area_under_curve(expected_labels, baseline) - 0.02
    )
    assert np.mean(probabilities) == pytest.approx(np.mean(baseline), abs=0.05)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cancellation_forecast_is_comparable_to_baseline_on_holdout(
    spark, data_root, scale
):
    flights = read_input_rows(data_root / scale, "mart_departures")
    expected_labels, baseline = weather_type_baseline(
        flights, lambda row: row["cancelled"] != 0
    )
    predictions = queries.predict_cancellation(spark, str(data_root / scale))
    labels, probabilities = zip(
        *rows_of(predictions, "is_cancelled", "cancel_probability")
    )
    assert list(labels) == sorted(expected_labels)
    assert (
        area_under_curve(labels, probabilities)
        >= area_under_curve(expected_labels, baseline) - 0.05
    )
    assert np.mean(probabilities) == pytest.approx(np.mean(baseline), rel=0.25)


def test_forecast_avoids_target_leakage_and_handles_unseen_values():
    training = [
        make_departure(weather_type_dk=key, dep_delay_min=delay)
        for key, delays in (("000000", [0] * 40 + [20]), ("001000", [0] + [20] * 40))
        for delay in delays
    ]
    cases = {
        "plain": {},
        "late": {
            "dep_delay_min": 300,
            "air_time": 9,
            "tail_number": "N2",
            "author": None,
        },
        "snow": {"weather_type_dk": "001000"},
        "unseen": {
            "weather_type_dk": None,
            "airline": "?",
            "w_speed": None,
            "t": float("nan"),
        },
    }
    holdout = [
        make_departure(
            flight_number=name, flight_scheduled_ts=TRAINING_CUTOFF, **overrides
        )
        for name, overrides in cases.items()
    ]
    forecast = forecast_lateness(
        make_df(FACT_DEPARTURE, training + holdout), TRAINING_CUTOFF
    )
    probabilities = dict(rows_of(forecast, "flight_number", "late_probability"))
    assert (
        0
        < probabilities["plain"]
        == probabilities["late"]
        < probabilities["unseen"]
        < probabilities["snow"]
        < 1
    )


@pytest.mark.parametrize(("training", "chance"), [([], 0.5), ([make_departure()], 0.0)])
def test_forecast_falls_back_to_base_rate_without_both_classes(training, chance):
    holdout_row = make_departure(
        flight_scheduled_ts=TRAINING_CUTOFF + timedelta(days=1)
    )
    forecast = forecast_cancellations(
        make_df(FACT_DEPARTURE, [*training, holdout_row]), TRAINING_CUTOFF
    )
    assert rows_of(forecast, "cancel_probability") == [(chance,)]


def test_station_days_form_five_compact_clusters(spark, sample_dir):
    clustered = queries.cluster_station_days(spark, sample_dir)
    assert_matches_sql(
        clustered.drop("cluster_id"), sample_dir, load_sql_definition("station_days")
    )
    matrix = np.array(rows_of(clustered, "cluster_id", *DAILY_MEANS))
    labels = matrix[:, 0].astype(int)
    features = matrix[:, 1:]
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([scaled[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.65 * (scaled**2).sum()
    )


def test_identical_days_form_one_cluster():
    observations = make_df(
        WEATHER.raw, [make_raw_observation(icao_code=station) for station in "AB"]
    )
    assert rows_of(cluster_days(WEATHER.staged(observations)), "cluster_id") == [
        (0,),
        (0,),
    ]

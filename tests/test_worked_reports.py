"""Test each report's edge cases on small synthetic inputs against hand-computed results."""

from datetime import date

import pytest

from gatewind.reports import queries as reports
from tests.building import (
    BOS,
    JFK,
    ORD,
    SECOND_LOAD,
    at,
    make_departure,
    flight_at,
    report_at,
)
from tests.comparing import rows_of

CLEAR, RAIN, SNOW = "000000", "010000", "001000"
IN_RAIN, IN_SNOW = (
    {"phenomena_observed": phenomenon} for phenomenon in ("rain", "snow")
)
INBOUND = {"origin": "BOS", "destination": "JFK"}
RETURNING = {"airport_origin_dk": BOS, "airport_destination_dk": JFK}


def make_departure_at(time: str, delay: int | None = 5, **overrides: object) -> dict:
    """Build a fact row with both the scheduled and actual departure set to the given time."""
    timestamps = {"flight_scheduled_ts": at(time), "flight_actual_time": at(time)}
    return make_departure(**timestamps, dep_delay_min=delay, **overrides)


def test_delay_percentiles_are_not_interpolated(run_on):
    rows = [
        make_departure_at("10:00", delay, weather_type_dk=RAIN)
        for delay in range(1, 11)
    ]
    rows += [
        make_departure_at("10:00", -2),
        make_departure_at("10:00", 99, cancelled=1),
    ]
    rows += [make_departure_at("10:00", None, weather_type_dk=None)]
    assert rows_of(run_on(reports.delay_by_weather_type, mart=rows)) == [
        (None, 1, 0, 0, None, None, None, None),
        (CLEAR, 2, 0.5, 1, -2, -2, -2, 0),
        (RAIN, 10, 0, 10, 5.5, 5, 9, 7.5),
    ]


def test_bands_round_down_and_are_null_above_1000(run_on):
    readings = [
        (-0.4, 1),
        (-5.0, 3),
        (0.0, 7),
        (1000.0, 7),
        (1000.5, None),
        (float("nan"), None),
    ]
    rows = [
        make_departure_at("10:00", delay, t=temperature)
        for temperature, delay in readings
    ]
    result_df = run_on(reports.delay_by_wind_and_temperature, mart=rows).filter(
        "measure_name = 't'"
    )
    assert rows_of(result_df, "band_start", "flights", "avg_delay", "stddev_delay") == [
        (None, 2, None, None),
        (-5, 2, 2, pytest.approx(2**0.5)),
        (0, 1, 7, None),
        (1000, 1, 7, None),
    ]


def test_hub_flight_is_counted_once_per_hub_weather_condition(run_on):
    weather = [report_at("10:00", air_temp="-1", **IN_SNOW), report_at("11:00")]
    weather += [report_at("10:00", icao_code="KBOS", **IN_RAIN)]
    flights = [flight_at("10:59", 8), flight_at("11:00", cancelled=1.0, **INBOUND)]
    assert rows_of(run_on(reports.hub_weather_by_month, flights, weather)) == [
        ("inbound", "01", "clear", 1, 1, None),
        ("outbound", "01", "cold", 1, 0, 8),
        ("outbound", "01", "snow", 1, 0, 8),
    ]


def test_cancellation_reason_requires_cancelled_flight_and_exact_code(run_on):
    rows = [
        make_departure(cancelled=2, cancellation_code=code) for code in (*"ABCDb", None)
    ]
    rows += [make_departure(cancellation_code="B")]
    rows += [make_departure(cancelled=1, cancellation_code="B", weather_type_dk=SNOW)]
    result_df = run_on(reports.cancellations_by_reason, mart=rows)
    assert rows_of(result_df) == [("QQ", "2024-01", 8, 7, 1, 2, 1, 1, 2, 1)]


def test_15_minute_delay_is_late_at_every_grouping_level(run_on):
    rows = [
        make_departure_at("10:00", 14),
        make_departure_at("10:00", 15, airline="ZZ", tail_number=""),
    ]
    result_df = run_on(reports.airline_punctuality_cube, mart=rows)
    assert rows_of(result_df, "total_level", "airline", "on_time_rate", "aircraft") == [
        *(
            (level, *airline_row)
            for level in range(4)
            for airline_row in [("QQ", 1, 1), ("ZZ", 0, 0)]
        ),
        *((level, None, 0.5, 1) for level in range(4, 8)),
    ]


def test_top_ten_routes_break_ties_by_key_and_share_includes_all_routes(run_on):
    rows = [
        make_departure_at("10:00", 5, airport_destination_dk=key)
        for key in range(2, 12)
    ]
    rows += [
        make_departure_at("10:00", 50, **RETURNING),
        make_departure_at("10:00", 0, **RETURNING),
    ]
    result_df = run_on(reports.worst_routes_by_month, mart=rows)
    assert rows_of(
        result_df, "route_rank", "airport_destination_dk", "dest_code", "month_share"
    ) == [
        (1, JFK, "JFK", 0.5),
        (2, BOS, "BOS", 0.05),
        (3, ORD, "ORD", 0.05),
        *((key, key, None, 0.05) for key in range(4, 11)),
    ]


def test_rolling_average_spans_seven_days_and_is_weighted_by_flight_count(run_on):
    rows = [
        make_departure_at(f"2024-01-0{day}", delay)
        for day, delay in [(1, 0), (1, 0), (7, 30), (8, 10)]
    ]
    result_df = run_on(reports.airport_rolling_delay, mart=rows)
    assert [
        row[1:] for row in rows_of(result_df, "flight_date", "flights", "avg_delay_7d")
    ] == [
        (2, 0),
        *[(0, 0)] * 5,
        (1, 10),
        (1, 20),
    ]


def test_congestion_window_includes_30_minute_boundary_across_midnight(run_on):
    rows = [
        make_departure_at("23:45", 2),
        make_departure_at("2024-01-06 00:15", 4, weather_type_dk=RAIN),
    ]
    rows += [
        make_departure_at("2024-01-06 00:45:01", 9),
        make_departure_at("23:45", **RETURNING),
    ]
    assert rows_of(run_on(reports.departure_congestion, mart=rows)) == [
        (JFK, 0, 1, 9, 9),
        (JFK, 1, 2, 3, 2),
        (BOS, 0, 1, 5, 5),
    ]


def test_weather_episode_spans_days_without_observations(run_on):
    weather = [
        report_at("10:00", max_gust_speed="9"),
        report_at("2024-01-09 10:00", air_temp="7"),
    ]
    weather += [report_at("2024-01-09 11:00", **IN_RAIN)]
    assert rows_of(run_on(reports.weather_episodes, weather=weather)) == [
        (JFK, at("10:00"), at("2024-01-09 11:00"), CLEAR, 2, 3, 7, 9),
        (JFK, at("2024-01-09 11:00"), None, RAIN, 1, 3, 3, None),
    ]


def test_dst_transition_day_has_1440_minutes(run_on):
    weather = [report_at("2024-03-09 23:30", air_temp="2", **IN_RAIN)]
    weather += [
        report_at("2024-03-10 06:00", air_temp="6"),
        report_at("2024-03-11 00:00"),
    ]
    result_df = run_on(reports.daily_weather_exposure, weather=weather)
    assert rows_of(
        result_df, "weather_date", "covered_minutes", "rain_minutes", "mean_t"
    ) == [
        (date(2024, 3, 9), 30, 30, 2),
        (date(2024, 3, 10), 1440, 360, 5),
    ]


def test_boundary_flight_joins_new_version_and_same_airport_flight_joins_once(run_on):
    weather = [report_at("09:00", max_gust_speed="9"), report_at("10:00")]
    weather += [report_at("10:00", icao_code="KBOS")]
    flights = [
        flight_at("08:59"),
        flight_at("09:59", destination="JFK"),
        flight_at("10:00"),
    ]
    result_df = run_on(reports.weather_at_both_ends, flights, weather)
    assert rows_of(
        result_df, "flight_dep_scheduled_ts", "airport_role", "date_start", "max_gws"
    ) == [
        (at("09:59"), "both", at("09:00"), 9),
        (at("10:00"), "destination", at("10:00"), None),
        (at("10:00"), "origin", at("10:00"), None),
    ]


def test_weather_shifts_when_delay_reaches_next_version(run_on):
    weather = [report_at("10:00"), report_at("10:30", **IN_RAIN)]
    flights = [flight_at("10:15", delay) for delay in (14.5, 15, -16)] + [
        flight_at("10:30", -1)
    ]
    assert rows_of(run_on(reports.weather_shift_during_delay, flights, weather)) == [
        (JFK, CLEAR, CLEAR, 1, 14.5, 14.5),
        (JFK, CLEAR, RAIN, 1, 15, 15),
        (JFK, RAIN, CLEAR, 1, -1, -1),
    ]


def test_lookback_window_excludes_six_hour_boundary(run_on):
    weather = [
        report_at("04:00", air_temp="-9"),
        report_at("04:01", air_temp="1", **IN_SNOW),
    ]
    weather += [
        report_at("10:00", max_gust_speed="9"),
        report_at("10:01", air_temp="-9"),
    ]
    flights = [flight_at("10:00"), flight_at("10:00", origin="???")]
    result_df = run_on(reports.weather_before_departure, flights, weather)
    metric_columns = ("observations", "wet_observations", "min_t", "max_gust")
    assert rows_of(result_df, "origin_code", *metric_columns) == [
        ("???", 0, 0, None, None),
        ("JFK", 2, 1, 1, 9),
    ]


def test_reporting_gap_must_exceed_360_minutes(run_on):
    weather = [
        *map(report_at, ("00:00", "06:00", "12:02")),
        report_at("09:00", humidity="wet"),
    ]
    flights = map(flight_at, ("12:00", "12:01", "12:02"))
    result_df = run_on(reports.station_reporting_gaps, flights, weather)
    assert rows_of(result_df) == [(JFK, at("06:00"), at("12:02"), 362, 1)]


def test_post_storm_window_excludes_six_hour_boundary(run_on):
    weather = [
        report_at("08:00", **IN_SNOW),
        report_at("09:00", phenomena_observed="thunderstorm"),
    ]
    weather += [report_at("10:00"), report_at("15:00", **IN_SNOW)]
    delays = {"07:59": 1, "08:00": 2, "10:00": 4, "15:59": 8, "16:00": 16}
    result_df = run_on(
        reports.storm_impact, map(flight_at, delays, delays.values()), weather
    )
    assert rows_of(result_df) == [
        (JFK, at("08:00"), at("10:00"), 1, 0, 2, 2, 6),
        (JFK, at("15:00"), None, 2, 0, 12, 0, None),
    ]


def test_idle_time_requires_non_negative_duration_and_same_airport(run_on):
    rows = [
        make_departure_at("08:00"),
        make_departure_at("08:40", **RETURNING),
        make_departure_at("09:19"),
        make_departure_at("11:00"),
    ]
    rows += [make_departure_at("12:00", **RETURNING)]
    result_df = run_on(reports.aircraft_idle_time, mart=rows)
    assert rows_of(result_df) == [("QQ", "2024-01", 2, 1, 20, 10, 20)]


def test_delay_propagation_includes_twelve_hour_boundary(run_on):
    rows = [make_departure_at("00:00", 15), make_departure_at("12:00", 20, **RETURNING)]
    rows += [
        make_departure_at("2024-01-06 00:01", 30),
        make_departure_at("2024-01-06 02:00", 14, **RETURNING),
    ]
    result_df = run_on(reports.delay_propagation_chains, mart=rows)
    columns = ("chain_flights", "first_delay", "knock_on_minutes", "last_scheduled_ts")
    assert rows_of(result_df, *columns) == [(2, 15, 20, at("12:00"))]


@pytest.mark.parametrize(
    ("in_clear", "in_snow", "caused"),
    [
        ([10, 10], [10, 10], 0),
        ([10, 10], [30, 30], 40),
        ([10, None], [10, 10], 0),
        ([10, None], [30, None], 20),
    ],
    ids=["no effect", "planted effect", "unknown delays", "both"],
)
def test_delay_above_clear_baseline_is_attributed_to_weather(
    run_on, in_clear, in_snow, caused
):
    flights = [flight_at("09:00", delay, tail_number=None) for delay in in_clear]
    flights += [flight_at("11:00", delay, tail_number=None) for delay in in_snow]
    weather = [report_at("08:00"), report_at("10:00", **IN_SNOW)]
    result_df = run_on(reports.weather_delay_attribution, flights, weather)
    assert rows_of(result_df, "flights", "estimated_minutes") == [
        (4, pytest.approx(caused))
    ]


def test_propagated_delay_is_attributed_to_originating_weather(run_on):
    baseline_flight = flight_at("09:00", 10, tail_number="N200")
    flights = [baseline_flight, flight_at("11:00", 40, weather_delay="25")]
    flights += [flight_at("13:00", 60, origin="BOS", destination="ORD")]
    flights += [flight_at("16:00", 20, origin="ORD")]
    weather = [report_at("08:00"), report_at("10:00", **IN_SNOW)]
    result_df = run_on(reports.weather_delay_attribution, flights, weather)
    delay_columns = ("direct_minutes", "knock_on_minutes", "unreported_minutes")
    assert rows_of(result_df, "airport_dk", *delay_columns) == [
        (JFK, 30, 0, 5),
        (BOS, 0, 30, 30),
        (ORD, 0, 15, 15),
    ]

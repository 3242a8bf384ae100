"""Test each audit's edge cases on small synthetic inputs against hand-computed results."""

from gatewind.quality import queries as audits
from tests.building import (
    BOS,
    FIRST_LOAD,
    JFK,
    ORD,
    SECOND_LOAD,
    THIRD_LOAD,
    at,
    make_departure,
    flight_at,
    make_raw_flight,
    make_raw_observation,
    report_at,
)
from tests.comparing import rows_of

LATER = {"loaded_ts": SECOND_LOAD}
LAST = {"loaded_ts": THIRD_LOAD}


def test_consistency_check_allows_two_minute_tolerance_across_midnight(run_on):
    flights = [
        flight_at("23:50", 20, dep_time="0012"),
        flight_at("23:51", 1460, dep_time="0008"),
        flight_at("00:01", -3, dep_time="2358", flight_quarter="2", destination="JFK"),
        flight_at("00:02", None, cancelled=1.0, cancellation_code="b"),
        flight_at("00:03", None, cancellation_code="B"),
    ]
    result_df = run_on(audits.check_flight_consistency, flights)
    assert rows_of(result_df, "crs_dep_time", "rule_name") == [
        (1, "period"),
        (1, "same_airport"),
        (2, "code_missing"),
        (3, "code_unexpected"),
        (23 * 60 + 51, "clock"),
    ]


def test_stored_date_is_offset_past_midnight_and_for_early_departures(run_on):
    cases = [
        ("23:50", 10),
        ("23:50", 9.5),
        ("12:00", -5),
        ("12:00", 1439),
        ("12:00", None),
    ]
    result_df = run_on(audits.actual_date_audit, [flight_at(*case) for case in cases])
    assert rows_of(result_df, "day_offset", "flights", "share") == [
        (0, 1, 0.25),
        (1, 3, 0.75),
    ]


def test_substring_and_word_matching_differ_on_snow_grains_and_letter_case(run_on):
    weather = [
        report_at("10:00", phenomena_observed="Mist", phenomena_significant="Mist")
    ]
    phenomena = {"phenomena_observed": "snow grains", "phenomena_significant": "-rainy"}
    weather += [report_at("11:00", **phenomena)]
    assert rows_of(run_on(audits.weather_keyword_audit, weather=weather)) == [
        ("-rainy", 1, "10000", "10000", False),
        ("Mist", 1, "00000", "00001", True),
        ("snow grains", 1, "11000", "01000", True),
    ]


def test_key_conflict_requires_distinct_versions_in_same_load(run_on):
    flights = [make_raw_flight(), make_raw_flight(dep_delay_min="5.00")]
    flights += [
        make_raw_flight(reporting_airline="ZZ", **LATER),
        make_raw_flight(flight_number="3"),
    ]
    flights += [
        make_raw_flight(flight_number="2", air_time=minutes)
        for minutes in ("40", None, "n/a")
    ]
    result_df = run_on(audits.check_flight_keys, flights)
    count_columns = ("raw_rows", "versions", "loads", "airlines")
    assert rows_of(result_df, "flight_number", *count_columns, "has_conflict") == [
        ("100", 3, 2, 2, 2, False),
        ("2", 2, 2, 1, 1, True),
    ]


def test_resend_equal_after_rounding_is_not_counted_as_discarded(run_on):
    weather = [make_raw_observation(), make_raw_observation(air_temp="3.04", **LAST)]
    weather += [
        make_raw_observation(wind_speed=None, **LATER),
        *[make_raw_observation(air_temp="3.05", **LATER)] * 2,
    ]
    assert rows_of(run_on(audits.check_weather_resends, weather=weather)) == [
        ("KJFK", at("10:00"), FIRST_LOAD, 3, SECOND_LOAD, "air_temp,wind_speed")
    ]


def test_change_log_compares_against_previous_load(run_on):
    flights = [make_raw_flight(), make_raw_flight(reporting_airline="ZZ", **LATER)]
    flights += [
        make_raw_flight(dep_delay_min=delay, air_time=None, **LAST)
        for delay in ("9", "10")
    ]
    (change,) = rows_of(run_on(audits.flight_change_log, flights))
    assert change[5:] == (
        THIRD_LOAD,
        SECOND_LOAD,
        "dep_delay_min,air_time",
        5,
        10,
        0,
        0,
    )


def test_metrics_carry_forward_when_load_has_no_valid_rows(run_on):
    flights = [
        make_raw_flight(),
        make_raw_flight(flight_number="2", dep_delay_min=None),
    ]
    flights += [make_raw_flight(reporting_airline="ZZ", cancelled=1.0, **LATER)]
    flights += [make_raw_flight(flight_number="2", dep_delay_min="0.1", **LATER)]
    flights += [make_raw_flight(flight_number="3", dep_delay_min=None, **LATER)]
    flights += [make_raw_flight(distance="n/a", **LAST)]
    assert rows_of(run_on(audits.figures_as_of_each_load, flights)) == [
        (FIRST_LOAD, "QQ", "2024-01", 2, 0, 5, 0),
        (SECOND_LOAD, "QQ", "2024-01", 3, 1, 0.1, 2),
        (THIRD_LOAD, "QQ", "2024-01", 3, 1, 0.1, 0),
    ]


def test_future_flight_has_negative_lag_and_later_load_counts_as_resend(run_on):
    in_march = {"flight_date": "3/1/2024"}
    flights = [*[make_raw_flight(**in_march)] * 2, make_raw_flight(**in_march, **LATER)]
    flights += [make_raw_flight(flight_date="3/31/2024", **LATER)]
    assert rows_of(
        run_on(audits.load_lateness_profile, flights, [report_at("23:59")])
    ) == [
        ("flights", FIRST_LOAD, "2024-03", 2, 1, 0, -29, -29),
        ("flights", SECOND_LOAD, "2024-03", 2, 1, 1, 1, 31),
        ("weather", FIRST_LOAD, "2024-01", 1, 1, 0, 27, 27),
    ]


def test_foreign_key_check_flags_empty_string_but_not_null(run_on):
    invalid_row = make_departure(weather_type_dk="00000", cancellation_code="")
    rows = [make_departure(weather_type_dk=None), invalid_row]
    rows += [make_departure(airport_destination_dk=-7, cancellation_code="a")]
    assert rows_of(
        run_on(audits.check_mart_references, mart=rows), "column_name", "bad_value"
    ) == [
        ("airport_destination_dk", "-7"),
        ("cancellation_code", ""),
        ("cancellation_code", "a"),
        ("weather_type_dk", "00000"),
    ]


def test_reconciliation_accounts_for_every_raw_row(run_on):
    flights = [
        make_raw_flight(),
        make_raw_flight(**LATER),
        make_raw_flight(flight_date="2/30/2024"),
    ]
    flights += [
        make_raw_flight(destination="???"),
        flight_at("09:59"),
        make_raw_flight(origin="ORD"),
    ]
    result_df = run_on(
        audits.layer_reconciliation, flights, [make_raw_observation(icao_code="KBOS")]
    )
    assert rows_of(result_df) == [
        ("2024-01", 5, 1, 4, 1, 1, 2, 1),
        ("malformed", 1, 0, 0, 0, 0, 0, 0),
    ]


def test_view_includes_inbound_hub_flights_regardless_of_author(run_on):
    rows = [
        make_departure(
            author=author, airport_origin_dk=origin, airport_destination_dk=destination
        )
        for author in (None, "30", "30 ")
        for origin, destination in [(JFK, BOS), (BOS, JFK), (JFK, JFK), (BOS, ORD)]
    ]
    assert rows_of(
        run_on(audits.view_filter_by_author, mart=rows).drop("last_loaded_ts")
    ) == [
        (None, 4, 3, 2, 0),
        ("30", 4, 3, 3, 3),
        ("30 ", 4, 3, 2, 0),
    ]

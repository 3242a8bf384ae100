"""Synthetic edge-case rows for every input table. Many are intentionally malformed."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import inf, nan

from gatewind.plans.feeds import FLIGHTS, WEATHER, Feed
from tests.building import (
    FIRST_LOAD,
    SECOND_LOAD,
    THIRD_LOAD,
    at,
    to_csv_line,
    make_departure,
    make_raw_flight,
    make_raw_observation,
    version,
)

NORTH = 9_000_001
SOUTH = -7
TWIN = 9_000_003
FUTURE = 2**40
MAX_INT = 2**31 - 1

# DST transitions in New York: the first time does not exist, and the second is ambiguous.
SKIPPED_HOUR = at("2024-03-10 02:30")
REPEATED_HOUR = at("2023-11-05 01:30")

_AIRPORTS = [
    (NORTH, "Ø1", "TSTN"),
    (SOUTH, "Ø2", "TSTS"),
    (TWIN, "Ø3", "TSTN"),
    (FUTURE, "Ø4", "TSTF"),
]

_FLIGHT_OVERRIDES = [
    *(
        {"flight_date": text}
        for text in ("2/29/2024", "2/29/2023", " 1/5/2024 x\ny", "1/5/2024\n")
    ),
    *(
        {"flight_date": text}
        for text in ("1/5/0000", "1/5/24", "4/31/2024", "1/5/2024\tx", "")
    ),
    *(
        {"crs_dep_time": text}
        for text in ("2400", "2401", " 0000 ", "915", "１０１５", "+915")
    ),
    *(
        {"dep_delay_min": text}
        for text in ("-0.00", "2.5", "3.5", "1e3", "5.", ".5", "NaN", None)
    ),
    *(
        {"dep_delay_min": text}
        for text in ("999999.9", "-999999", "0.0000001", "1234567", "5\n")
    ),
    *({"cancelled": value} for value in (nan, inf, 0.5, 1.5, -1.0, 32767.0, 32767.5)),
    *({"cancelled": 1.0, "cancellation_code": code} for code in ("B", "b", "", None)),
    *({"flight_year": text} for text in ("+2024", "-1", "20 24")),
    *({"origin": code} for code in ("jfk", "JFK ", "", "Ø1", "Ø3", "Ø4")),
    {"origin": "Ø1", "destination": "Ø1"},
    {"origin": "Ø2", "destination": "Ø1"},
    {"origin": "Ø1", "destination": "???", "loaded_ts": THIRD_LOAD},
    {"origin": "Ø1", "flight_date": "3/10/2024", "crs_dep_time": "0230"},
    {
        "origin": "Ø1",
        "flight_date": "3/10/2024",
        "crs_dep_time": "0150",
        "dep_delay_min": "30",
    },
    {"flight_date": "11/5/2023", "crs_dep_time": "0130"},
    {"flight_date": "12/31/1969", "loaded_ts": datetime(1969, 12, 31)},
    {"flight_date": "1/1/3000", "crs_dep_time": "0000"},
]

# The first tail number sorts before the second by code point, but after it by UTF-16 code unit.
_CONFLICTING_VERSIONS = [
    make_raw_flight(
        origin="Ø1",
        tail_number=tail_number,
        reporting_airline=airline,
        loaded_ts=loaded_ts,
    )
    for tail_number in ("～", "\U0001f6eb", None, "")
    for airline, loaded_ts in (
        ("ZZ", FIRST_LOAD),
        ("YY", FIRST_LOAD),
        ("XX", THIRD_LOAD),
    )
]

_SKEWED_KEY_FLIGHTS = [
    make_raw_flight(flight_number="hot", dep_delay_min=str(i % 97), loaded_ts=loaded_ts)
    for i in range(750)
    for loaded_ts in (FIRST_LOAD, SECOND_LOAD)
]

_REPORT_OVERRIDES = [
    *(
        {"air_temp": text}
        for text in ("-0.04", "-0.4", "-2.5", "2.45", "99.94", "99.95", "x", "")
    ),
    *({"p_sea_lvl": text} for text in ("999.95", "000760.1", " 760 ")),
    *({"total_cloud_cover": "☁" * length} for length in (200, 201)),
    *(
        {"phenomena_observed": text}
        for text in ("snow grains", "Mist", "", "éRain", "ſnow")
    ),
    {"phenomena_observed": "thunderstorm", "phenomena_significant": "thunderstorm"},
    {"max_gust_speed": "999999999"},
    {"max_gust_speed": "9999999999"},
    {"wind_speed": None, "dewpoint_temp": None},
    {"icao_code": None, "humidity": "7.5"},
    {"icao_code": ""},
]

_REPORT_TIMES = (
    "10.03.2024 02:30",
    "5-11-2023 1 30",
    " 29/02/2024 0:0 ",
    "29.02.2023 10:00",
    "05.01.2024 24:00",
    "05.01.2024  10:00",
    "05.01.2024 10:00:00",
)

_REPORTS = [
    *(
        make_raw_observation(
            **{"icao_code": "TSTN", "local_datetime": f"5.1.2024 10:{minute}"}
            | overrides
        )
        for minute, overrides in enumerate(_REPORT_OVERRIDES)
    ),
    *(
        make_raw_observation(icao_code="TSTN", local_datetime=text)
        for text in _REPORT_TIMES
    ),
    make_raw_observation(
        icao_code="TSTN", local_datetime="24.12.2023 00:00", loaded_ts=THIRD_LOAD
    ),
    make_raw_observation(
        icao_code="TSTS", phenomena_observed="snow", loaded_ts=THIRD_LOAD
    ),
    make_raw_observation(icao_code="TSTF", local_datetime="01.01.3001 00:00"),
    *(
        make_raw_observation(humidity=str(i % 50), loaded_ts=SECOND_LOAD)
        for i in range(400)
    ),
]

_DEPARTURE_OVERRIDES = [
    *({"t": value} for value in (nan, inf, -0.4, -0.0, 1000.0, -1000.5, None)),
    *({"distance": value} for value in (nan, inf, 0.0, -1.0, None)),
    *({"dep_delay_min": value} for value in (MAX_INT, MAX_INT, -MAX_INT - 1, None)),
    *({"weather_type_dk": key} for key in ("", "00000\n", "000002", "1", None)),
    *({"author": tag} for tag in ("30 ", "030", None)),
    *({"air_time": minutes} for minutes in (-5, 0, None, MAX_INT)),
    *({"flight_scheduled_ts": time} for time in (SKIPPED_HOUR, REPEATED_HOUR)),
    *(
        {"flight_scheduled_ts": at(time_of_day)}
        for time_of_day in ("10:45", "10:45:00.000001", "23:50")
    ),
    {"flight_scheduled_ts": at("2024-01-06 00:20")},
    {"w_speed": -MAX_INT - 1, "max_gws": MAX_INT, "cancelled": -1},
    {"cancelled": 2, "cancellation_code": "b"},
    {"tail_number": "", "airline": ""},
    {"airport_origin_dk": 123_456_789, "airport_destination_dk": 123_456_789},
]

_DEPARTURES = [
    *(
        make_departure(
            airport_origin_dk=NORTH, airport_destination_dk=SOUTH, flight_number=f"o{n}"
        )
        | overrides
        for n, overrides in enumerate(_DEPARTURE_OVERRIDES)
    ),
    *(
        make_departure(
            airport_origin_dk=(NORTH, SOUTH)[leg % 2],
            airport_destination_dk=(SOUTH, NORTH)[leg % 2],
            flight_scheduled_ts=at("00:00") + timedelta(hours=3 * leg),
            flight_actual_time=at("00:20") + timedelta(hours=3 * leg),
            tail_number="NHOT",
            dep_delay_min=20 if leg % 250 else 14,
        )
        for leg in range(650)
    ),
]

_ARCHIVE = [
    version(NORTH, at("2023-08-01 00:00"), at("2023-08-01 00:00")),
    version(NORTH, at("2023-08-02 00:00:00.500000")),
    version(NORTH, at("2023-09-01 00:00"), at("2024-02-01 00:00:00.250000")),
    version(NORTH, REPEATED_HOUR),
    version(SOUTH, at("2023-08-01 00:00"), at("2023-07-01 00:00")),
    version(SOUTH, at("2023-08-02 00:00"), at("2023-08-03 00:00")),
    version(TWIN, SKIPPED_HOUR),
]


def _build_feed_lines(
    feed: Feed, valid_row: dict, text_column: str, station: str | None
) -> list[dict]:
    edge_case_values = (
        '""',
        '"a""b"',
        f'"a{feed.layout.separator}b"',
        'a"b',
        '"a',
        '"a" ',
        " a ",
        "a\rb",
    )
    required_column = next(field.name for field in feed.layout.fields if field.required)
    lines = [
        "\ufeff" + feed.layout.header,
        *(
            to_csv_line(feed, valid_row | {text_column: value})
            for value in edge_case_values
        ),
        *(
            to_csv_line(feed, valid_row | {text_column: value})
            for value in ("a\nb", "\\", "x" * 50_000)
        ),
        *(
            to_csv_line(feed, valid_row | {required_column: value})
            for value in (None, '""')
        ),
        *(
            to_csv_line(feed, valid_row | {"cancelled": value})
            for value in ("no", '" 1.0"', '""')
        ),
        to_csv_line(feed, valid_row) + feed.layout.separator,
        to_csv_line(feed, valid_row) + "\r",
        feed.layout.header,
        "",
    ]
    file_metadata = {
        "file_name": "odd %2B name/ü.csv",
        "icao_code": station,
        "loaded_ts": SKIPPED_HOUR,
    }
    return [
        file_metadata | {"line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]


EDGE_CASE_ROWS = {
    "airports": _AIRPORTS,
    "raw_flights": [
        *(
            make_raw_flight(flight_number=f"o{n}", **overrides)
            for n, overrides in enumerate(_FLIGHT_OVERRIDES)
        ),
        *_CONFLICTING_VERSIONS,
        *_SKEWED_KEY_FLIGHTS,
    ],
    "raw_weather": _REPORTS,
    "mart_departures": _DEPARTURES,
    "weather_archive": _ARCHIVE,
    "flight_csv": _build_feed_lines(FLIGHTS, make_raw_flight(), "tail_number", None),
    "weather_csv": _build_feed_lines(
        WEATHER, make_raw_observation(), "wind_direction", "a/b %41+"
    ),
}

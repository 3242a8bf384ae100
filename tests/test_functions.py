"""Parsing, wall-clock arithmetic and flags. The malformed texts are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import array, col, lit, struct

from gatewind.functions import clock, flags, forms
from gatewind.plans.detail import weather_condition_columns
from gatewind.plans.settings import Settings
from tests.building import at, evaluate

YEARS = (0, 1, 4, 100, 400, 1900, 2000, 2023, 2024, 2096, 2100, 9999)


def parse_texts(parse, texts):
    return dict(zip(texts, evaluate(parse(col("text")), "text string", zip(texts))))


def construct_or_none(constructor, *args):
    try:
        return constructor(*args)
    except ValueError:
        return None


def test_us_date_parser_accepts_only_valid_dates():
    expected = {
        f"{month:0{width}}/{day:0{width}}/{year:04}": construct_or_none(
            date, year, month, day
        )
        for year, month, day, width in product(YEARS, range(14), range(33), (1, 2))
    }
    expected |= {
        f"2/29/{year:04}": construct_or_none(date, year, 2, 29)
        for year in range(10_000)
    }
    assert parse_texts(forms.parse_us_date, expected) == expected
    expected_validity = {text: day is not None for text, day in expected.items()}
    assert parse_texts(forms.US_DATE.accepts, expected) == expected_validity


def test_day_first_parser_accepts_only_valid_timestamps():
    timestamp_parts = [
        *product(YEARS, range(14), range(33), [23], [51]),
        *product([2024], [3], [10], range(26), range(62)),
    ]
    expected = {
        template.format(*parts): construct_or_none(datetime, *parts)
        for parts in timestamp_parts
        for template in (
            "{2:02}.{1:02}.{0:04} {3:02}:{4:02}",
            " {2}/{1}-{0:04}:{3} {4} ",
        )
    }
    assert parse_texts(forms.parse_day_first_ts, expected) == expected
    expected_validity = {text: ts is not None for text, ts in expected.items()}
    assert parse_texts(forms.DAY_FIRST_TIMESTAMP.accepts, expected) == expected_validity


@pytest.mark.parametrize(
    ("form", "meanings", "refused"),
    [
        (
            forms.INTEGER,
            {" +7 ": 7, "-007": -7},
            ["", "1.0", "1234567890", "٣", "7\n", "\t7"],
        ),
        (
            forms.NUMBER,
            {"5.00": 5.0, "-2.5": -2.5},
            ["5.", ".5", "1e3", "NaN", "1234567", "5d"],
        ),
        (
            forms.HHMM,
            {"0005": 5, "2359": 1439, "2400": 1439},
            ["1275", "2401", "915", None],
        ),
        (
            forms.US_DATE,
            {"5/1/2021 12:00:00 AM": date(2021, 5, 1)},
            ["5/1/21", "5/1/2021x"],
        ),
        (
            forms.decimal_format("decimal(3,1)"),
            {
                "12.35": Decimal("12.4"),
                "-12.35": Decimal("-12.4"),
                "99.94": Decimal("99.9"),
            },
            ["99.95", "100.0"],
        ),
    ],
    ids=["integer", "number", "clock", "date", "decimal"],
)
def test_formats_parse_valid_strings_and_return_null_otherwise(form, meanings, refused):
    expected = meanings | dict.fromkeys(refused)
    assert parse_texts(form.parse, expected) == expected


def test_decimal_overflow_check_uses_rounded_value():
    text_format = forms.decimal_format("decimal(3,1)")
    integer_parts = ("0", "9", "89", "99", "0099", "100", "999")
    fractional_parts = ("", ".9", ".949", ".95", ".05")
    texts = [
        "".join(parts)
        for parts in product(("", "+", " -"), integer_parts, fractional_parts)
    ]
    in_range = {text: abs(Decimal(text)) < Decimal("99.95") for text in texts}
    assert parse_texts(text_format.accepts, texts) == in_range
    assert parse_texts(lambda text: ~text_format.overflows(text), texts) == in_range
    assert (
        parse_texts(lambda text: text_format.convert(text).isNotNull(), texts)
        == in_range
    )


def test_add_minutes_handles_negative_fractional_and_null_offsets():
    shifted_ts = clock.add_minutes(clock.timestamp_ntz_lit(at("23:50")), col("minutes"))
    actual = evaluate(shifted_ts, "minutes double", zip([20, -5, 2.5, None]))
    assert actual == [at("2024-01-06 00:10"), at("23:45"), at("23:52:30"), None]


def test_shifted_date_offsets_from_midnight():
    shifted_date = clock.shifted_date(lit(date(2021, 5, 1)), col("minutes"))
    actual = evaluate(shifted_date, "minutes double", zip([20, -5, 1440]))
    assert actual == [date(2021, 5, 1), date(2021, 4, 30), date(2021, 5, 2)]


def test_timestamp_functions_are_unaffected_by_dst_gap():
    ts = clock.combine_date_time(col("day"), 150)
    result_struct = struct(
        ts,
        clock.hour_start(ts),
        clock.format_timestamp(ts),
        clock.minutes_between(clock.combine_date_time(col("day"), 0), ts),
        clock.year_month(ts),
        clock.month_label(ts),
    )
    (actual,) = evaluate(result_struct, "day date", [(date(2024, 3, 10),)])
    assert actual[:2] == (at("2024-03-10 02:30"), at("2024-03-10 02:00"))
    assert actual[2:] == ("2024-03-10 02:30:00", 150, "2024-03", "03")


@pytest.mark.parametrize(
    ("temperature", "present", "recent", "by_substring", "by_word"),
    [
        ("-0.4", "light snow", "mist", "101001", "101001"),
        ("0.0", None, None, "000000", "000000"),
        ("21.0", None, "thunderstorm, heavy rain", "010100", "010100"),
        ("5.0", "Rain", "Mist", "000000", "010001"),
        ("1.0", "snow grains", None, "011000", "001000"),
    ],
)
def test_weather_type_keys(temperature, present, recent, by_substring, by_word):
    schema = (
        "air_temp decimal(3,1), phenomena_observed string, phenomena_significant string"
    )
    settings_variants = (Settings(), Settings(match_weather_words=True))
    keys = array(
        *(
            weather_condition_columns(settings)["weather_type_dk"]
            for settings in settings_variants
        )
    )
    actual = evaluate(keys, schema, [(Decimal(temperature), present, recent)])
    assert actual == [[by_substring, by_word]]


def test_flag_key_requires_exact_number_of_binary_digits():
    expected = {"010": True, "01": False, "012": False, "010\n": False, None: None}
    assert parse_texts(lambda key: flags.is_flag_key(key, 3), expected) == expected

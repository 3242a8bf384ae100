"""The written forms that source systems use for numbers, dates and times.

A form keeps its test apart from its conversion, so a load filters with the one and projects with
the other, and neither is evaluated twice. Spaces around a value are ignored. Digits are ASCII.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    ltrim,
    regexp_replace,
    replace,
    rint,
    substring_index,
    when,
)

from gatewind.functions.clock import MINUTES_PER_DAY

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"

# The days of the Gregorian calendar, as patterns for day, month and year.
_VALID_DATE_PARTS = (
    ("1[0-9]|2[0-8]|0?[1-9]", "1[0-2]|0?[1-9]", _YEAR_PATTERN),
    ("29|30", "1[0-2]|0?[13-9]", _YEAR_PATTERN),
    ("31", "1[02]|0?[13578]", _YEAR_PATTERN),
    ("29", "0?2", f"[0-9][0-9]{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"),
)
_SEPARATOR = "[.:/ -]"
_MONTH_FIRST_PATTERN = "|".join(
    f"(?:{month})/(?:{day})/(?:{year})" for day, month, year in _VALID_DATE_PARTS
)
_DAY_FIRST_PATTERN = "|".join(
    _SEPARATOR.join(f"(?:{part})" for part in date) for date in _VALID_DATE_PARTS
)
_TIME_OF_DAY_PATTERN = f"{_SEPARATOR}(?:2[0-3]|[01]?[0-9]){_SEPARATOR}[0-5]?[0-9]"
_NUMBER_PATTERN = r"[+-]?+[0-9]{1,6}+(?:\.[0-9]++)?+"
_MAX_SMALLINT = 32767


@dataclass(frozen=True)
class ValueFormat:
    """`accepts` tests a non-null value. `convert` types an accepted value and never raises.

    `example` is an accepted value. `overflows` tells the refused values that are only too large.
    """

    accepts: Callable[[Column], Column]
    convert: Callable[[Column], Column]
    example: str | float
    overflows: Callable[[Column], Column] | None = None

    def parse(self, value: Column) -> Column:
        """The typed value, or null if it isn't written in this form."""
        return when(self.accepts(value), self.convert(value))


def _make_regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(rf"\A *+(?:{pattern}) *+\z")


def _parse_month_first_date(value: Column) -> Column:
    written = substring_index(ltrim(value), " ", 1)
    month_day = replace(substring_index(written, "/", 2), lit("/"), lit("-"))
    return concat(substring_index(written, "/", -1), lit("-"), month_day).try_cast(
        "date"
    )


def _parse_day_first_timestamp(value: Column) -> Column:
    numbers = _SEPARATOR.join(["([0-9]++)"] * 5)
    return regexp_replace(value, numbers, "$3-$2-$1 $4:$5:00").try_cast("timestamp_ntz")


def _parse_minute_of_day(value: Column) -> Column:
    clock = value.try_cast("int")
    minutes = (clock / 100).cast("int") * 60 + clock % 100
    return when(clock == 2400, MINUTES_PER_DAY - 1).otherwise(minutes)


INTEGER = ValueFormat(
    _make_regex_validator("[+-]?+[0-9]{1,9}+"),
    lambda value: value.try_cast("int"),
    "-7",
)

# Adding zero turns '-0.00' into the same double as '0'.
NUMBER = ValueFormat(
    _make_regex_validator(_NUMBER_PATTERN),
    lambda value: value.try_cast("double") + 0.0,
    "-4.25",
)

US_DATE = ValueFormat(
    _make_regex_validator(f"(?:{_MONTH_FIRST_PATTERN})(?s: .*+)?+"),
    _parse_month_first_date,
    "8/31/2021",
)

DAY_FIRST_TIMESTAMP = ValueFormat(
    _make_regex_validator(f"(?:{_DAY_FIRST_PATTERN}){_TIME_OF_DAY_PATTERN}"),
    _parse_day_first_timestamp,
    "31.08.2021 23:51",
)

HHMM = ValueFormat(
    _make_regex_validator("(?:[01][0-9]|2[0-3])[0-5][0-9]|2400"),
    _parse_minute_of_day,
    "0915",
)

# A small whole number that arrives as a double. NaN is above every number, so it fails the test.
SMALL_COUNT = ValueFormat(
    accepts=lambda value: F.abs(value) <= _MAX_SMALLINT,
    convert=lambda value: rint(value).try_cast("int"),
    example=1.0,
)


def decimal_format(decimal_type: str) -> ValueFormat:
    """A number that fits `decimal_type` once it is rounded half away from zero."""
    precision, scale = map(int, re.findall("[0-9]+", decimal_type))
    whole = precision - scale
    # Too many digits before the point, or only nines that the next digit carries over, like 99.95.
    too_large = rf"[+-]?+0*+(?:[0-9]{{{whole + 1}}}|9{{{whole}}}\.9{{{scale}}}[5-9])"
    return ValueFormat(
        accepts=_make_regex_validator(f"(?!{too_large}){_NUMBER_PATTERN}"),
        convert=lambda value: value.try_cast(decimal_type),
        example="0.0",
        overflows=_make_regex_validator(f"(?={too_large}){_NUMBER_PATTERN}"),
    )


def parse_us_date(value: Column) -> Column:
    """'5/1/2021' or '05/01/2021' as a date. Text after a space, such as a time, is ignored."""
    return US_DATE.parse(value)


def parse_day_first_ts(value: Column) -> Column:
    """'31.08.2021 23:51' as a timestamp; any of point, colon, slash, hyphen and space separate."""
    return DAY_FIRST_TIMESTAMP.parse(value)


def parse_hhmm(value: Column) -> Column:
    """'HHMM' as minutes since midnight. '2400' is the last minute of the same day."""
    return HHMM.parse(value)

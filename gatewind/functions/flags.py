"""Binary (0/1) flag columns and the bit-string keys built from them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, when

Matcher = Callable[[Column, str], Column]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0).cast("smallint")


def threshold_flag(value: Column, limit: int | float) -> Column:
    """Return 1 if the value is below the limit, otherwise 0."""
    return as_flag(value < limit)


def substring_match(phrase: Column, keyword: str) -> Column:
    """Match a case-sensitive substring: 'rain' matches 'snow grains' but not 'Rain'."""
    return phrase.contains(keyword)


def word_match(phrase: Column, keyword: str) -> Column:
    """Match the keyword at the start of a word, ignoring ASCII case."""
    return phrase.rlike(rf"(?i)(?<![a-z])\Q{keyword}\E")


def build_keyword_flags(
    phrases: Sequence[Column],
    rules: Mapping[str, Sequence[str]],
    match: Matcher = substring_match,
) -> dict[str, Column]:
    """Build one flag per rule, set if any phrase matches any of the rule's keywords."""
    return {
        name: as_flag(
            any_of(match(phrase, keyword) for phrase in phrases for keyword in keywords)
        )
        for name, keywords in rules.items()
    }


def flags_to_key(flags: Iterable[Column]) -> Column:
    """Concatenate flags into a bit-string key, e.g. '010100'."""
    return concat(*(flag.cast("string") for flag in flags))


def key_to_flags(key: Column, names: Sequence[str]) -> dict[str, Column]:
    """Split a key into named flags; the inverse of `flags_to_key`."""
    return {
        name: as_flag(key.substr(position, 1) == "1")
        for position, name in enumerate(names, 1)
    }


def is_flag_key(key: Column, length: int) -> Column:
    return key.rlike(rf"\A[01]{{{length}}}\z")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or '' if there are none."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return concat_ws(",", *names) if names else lit("")


def differing_fields(left: Column, right: Column, names: Sequence[str]) -> Column:
    """Return the names of the fields that differ between two structs, using null-safe equality."""
    return concat_matching_names(
        {name: ~left[name].eqNullSafe(right[name]) for name in names}
    )

"""Replace PII in text with keyed, format-preserving pseudonyms.

A regex finds candidates, a check such as the Luhn checksum or date parsing validates them, and a
Feistel permutation maps each to another valid value of the same kind. The pseudonym depends only on
the secret and the value, not on its separators or case, so equal values stay linked across
documents and runs, and distinct values never collide. No lookup table or shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gatewind.llm.columns import TEXT, let, temp_column_name, with_struct_fields
from gatewind.llm.feistel import ALPHANUMERIC, Cipher, extract_chars, replace_chars

PII_KINDS = ("email", "iban", "card", "ssn", "phone", "ipv4", "date")

_DIGIT = "[0-9]"

# Dates from 1900 to 2099 are permuted. The range has 73,049 days, which factors as 17 * 4,297.
_FIRST_DAY = "DATE '1900-01-01'"
_DAY_RADICES = (17, 4297)
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"


@dataclass(frozen=True)
class _PiiFormat:
    """One text format for a `kind` of PII.

    `replace` returns SQL for the pseudonym of the string `value`, or null if the value is invalid.
    """

    kind: str
    pattern: str
    replace: Callable[[Cipher], str]


def pseudonymize(
    docs: DataFrame,
    secret: str,
    kinds: Collection[str] = PII_KINDS,
    *,
    text_column: str = TEXT,
) -> DataFrame:
    """Replace all valid PII values of the given kinds with pseudonyms.

    - `email`: letters and digits change within their alphabet; the top-level domain is preserved.
    - `iban`: must pass the mod 97 check, as does its pseudonym; the country code is preserved.
    - `card`: 13 to 19 digits that pass the Luhn check, as does their pseudonym.
    - `ssn`: a US social security number with a valid area, group and serial.
    - `phone`: North American with separators, or international with a plus and 8 to 15 digits.
    - `ipv4`: each octet keeps its number of digits.
    - `date`: valid dates from 1900 to 2099, as 2024-01-31, 31.01.2024, 01/31/2024, 31 January 2024
      or January 31, 2024. Numeric dates are zero-padded in the output.

    Adds `n_replaced` and a count such as `n_email` for each kind, overwriting existing columns with
    those names. Other columns and all other text are unchanged. Null and empty texts pass through
    with counts of zero, and each row is processed independently. Keys derived from the secret
    appear in query plans, so protect event logs as carefully as the secret itself.
    """
    return _rewrite_pii(docs, secret, kinds, text_column, inverse=False)


def restore(
    docs: DataFrame,
    secret: str,
    kinds: Collection[str] = PII_KINDS,
    *,
    text_column: str = TEXT,
) -> DataFrame:
    """Reverse `pseudonymize`, given the same secret and kinds."""
    return _rewrite_pii(docs, secret, kinds, text_column, inverse=True)


def _rewrite_pii(
    docs: DataFrame,
    secret: str,
    kinds: Collection[str],
    text_column: str,
    *,
    inverse: bool,
) -> DataFrame:
    if not secret or not kinds or not set(kinds) <= set(PII_KINDS):
        raise ValueError(f"give a secret, and some of the kinds {', '.join(PII_KINDS)}")
    formats = [fmt for fmt in _PII_FORMATS if fmt.kind in kinds]
    any_format = "|".join(fmt.pattern for fmt in formats)
    # Don't match inside a longer word or number, but allow a date to be followed by a time.
    pattern = (
        rf"r'(?<![0-9A-Za-z]|\d[.-])(?:{any_format})(?:(?=T\d)|(?![0-9A-Za-z]|[.-]\d))'"
    )
    cases = " ".join(
        f"""WHEN value RLIKE r'^(?:{fmt.pattern})$' THEN struct('{fmt.kind}' AS kind,
            {fmt.replace(Cipher(secret, fmt.kind, inverse))} AS pseudonym)"""
        for fmt in formats
    )
    # Cheap prefilter: every format contains a digit or an at sign, and most texts have neither.
    text = temp_column_name()
    candidates = (
        f"if({text} RLIKE '[0-9@]', regexp_extract_all({text}, {pattern}, 0), array())"
    )
    rewritten = f"""concat_ws('', transform(split({text}, {pattern}), (gap, i) ->
        concat(gap, coalesce(get(judged, i).pseudonym, get(candidates, i), ''))))"""
    counts = (
        f"bigint(size(filter(valid, one -> one.kind = '{kind}'))) AS n_{kind}"
        for kind in PII_KINDS
        if kind in kinds
    )
    result = let(
        f"""struct(if(size(valid) = 0, {text}, {rewritten}) AS `{text_column}`,
            bigint(size(valid)) AS n_replaced, {", ".join(counts)})""",
        candidates=candidates,
        judged=f"transform(candidates, value -> CASE {cases} END)",
        valid="filter(judged, one -> one.pseudonym IS NOT NULL)",
    )
    return with_struct_fields(
        docs.withColumn(text, col(text_column)), expr(result)
    ).drop(text)


def _pseudonymize_email(cipher: Cipher) -> str:
    return let(
        f"concat({replace_chars('name', ALPHANUMERIC, cipher.characters('letters'))}, top_level)",
        top_level="substring_index(value, '.', -1)",
        name="left(value, length(value) - length(top_level))",
        letters=extract_chars("name", ALPHANUMERIC),
    )


def _pseudonymize_iban(cipher: Cipher) -> str:
    def build_iban(account: str) -> str:
        remainder = f"""aggregate(split(concat({account}, left(value, 2), '00'), ''), 0, (rest, one)
            -> (if(one < 'A', 10, 100) * rest + int(conv(one, 36, 10))) % 97)"""
        return (
            f"concat(left(value, 2), lpad(string(98 - {remainder}), 2, '0'), {account})"
        )

    pseudonym = let(build_iban("other"), other=cipher.characters("account"))
    return let(
        f"""if(length(plain) BETWEEN 15 AND 34 AND plain = {build_iban("account")},
            {replace_chars("value", "[0-9A-Z]", pseudonym)}, NULL)""",
        plain="replace(value, ' ')",
        account="substr(plain, 5)",
    )


def _pseudonymize_card(cipher: Cipher) -> str:
    def append_luhn_digit(body: str) -> str:
        doubled = "if(i % 2 = 0, translate(digit, '0123456789', '0246813579'), digit)"
        addends = f"transform(split(reverse({body}), ''), (digit, i) -> int({doubled}))"
        return f"concat({body}, pmod(aggregate({addends}, 0, (rest, one) -> rest - one), 10))"

    pseudonym = let(append_luhn_digit("other"), other=cipher.characters("body"))
    return let(
        f"if(digits = {append_luhn_digit('body')}, {replace_chars('value', _DIGIT, pseudonym)}, NULL)",
        digits=extract_chars("value", _DIGIT),
        body="left(digits, length(digits) - 1)",
    )


def _pseudonymize_ssn(cipher: Cipher) -> str:
    """Build SQL for an SSN pseudonym. Areas are 1-899 except 666; groups and serials start at 1."""
    symbols = "array(parts[0] - if(parts[0] > 666, 2, 1), parts[1] - 1, parts[2] - 1)"
    pseudonym = let(
        """format_string('%03d-%02d-%04d',
            other[0] + if(other[0] >= 665, 2, 1), other[1] + 1, other[2] + 1)""",
        other=cipher.symbols(symbols, "array(898, 99, 9999)"),
    )
    return let(
        f"if(array_min(parts) > 0 AND parts[0] < 900 AND parts[0] != 666, {pseudonym}, NULL)",
        parts="CAST(split(value, '-') AS array<int>)",
    )


def _pseudonymize_phone(cipher: Cipher, kept: str) -> str:
    """Build SQL for a phone pseudonym, preserving the first `kept` digits (country or region)."""
    number = cipher.characters(f"substr(digits, {kept} + 1)")
    pseudonym = replace_chars(
        "value", _DIGIT, f"concat(left(digits, {kept}), {number})"
    )
    is_valid = "length(digits) BETWEEN 8 AND 15"
    return let(
        f"if({is_valid}, {pseudonym}, NULL)", digits=extract_chars("value", _DIGIT)
    )


def _pseudonymize_ipv4(cipher: Cipher) -> str:
    permuted = cipher.symbols(
        "zip_with(octets, floors, (octet, low) -> octet - low)",
        "transform(floors, low -> CASE low WHEN 0 THEN 10 WHEN 10 THEN 90 ELSE 156 END)",
    )
    return let(
        f"""if(array_max(octets) < 256 AND array_join(octets, '.') = value,
            array_join(zip_with({permuted}, floors, (other, low) -> other + low), '.'), NULL)""",
        octets="CAST(split(value, '[.]') AS array<int>)",
        floors="transform(octets, octet -> if(octet < 10, 0, if(octet < 100, 10, 100)))",
    )


def _pseudonymize_date(cipher: Cipher, read: str, written: str) -> str:
    high_radix, low_radix = _DAY_RADICES
    pseudonym = let(
        f"date_format(date_add({_FIRST_DAY}, int(other[0] * {low_radix} + other[1])), '{written}')",
        other=cipher.symbols(
            f"array(day DIV {low_radix}, day % {low_radix})", f"array{_DAY_RADICES}"
        ),
    )
    return let(
        f"if(day BETWEEN 0 AND {high_radix * low_radix - 1}, {pseudonym}, NULL)",
        day=f"datediff(try_to_date(value, '{read}'), {_FIRST_DAY})",
    )


def _date_format(pattern: str, read: str, written: str | None = None) -> _PiiFormat:
    return _PiiFormat(
        "date", pattern, partial(_pseudonymize_date, read=read, written=written or read)
    )


# The first matching format is used. All quantifiers are bounded, so matching takes linear time.
_PII_FORMATS = (
    _PiiFormat(
        "email",
        r"[\p{L}\d._%+-]{1,64}+@(?:[0-9A-Za-z][\p{L}\d-]{0,62}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    _PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d[0-9A-Z]{0,2})?)",
        _pseudonymize_iban,
    ),
    _PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    _PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    _PiiFormat(
        "phone",
        r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
        partial(_pseudonymize_phone, kept="length(digits) - 10"),
    ),
    _PiiFormat(
        "phone",
        r"\+[2-9](?:\d{7,14}|\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]\d{1,10}){1,5})",
        partial(_pseudonymize_phone, kept="2"),
    ),
    _PiiFormat("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4),
    _date_format(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    _date_format(r"\d\d?\.\d\d?\.\d{4}", "d.M.yyyy", "dd.MM.yyyy"),
    _date_format(r"\d\d?/\d\d?/\d{4}", "M/d/yyyy", "MM/dd/yyyy"),
    _date_format(rf"\d\d? (?:{_MONTHS}) \d{{4}}", "d MMMM yyyy"),
    _date_format(rf"(?:{_MONTHS}) \d\d?, \d{{4}}", "MMMM d, yyyy"),
)

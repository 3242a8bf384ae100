"""Format-preserving pseudonyms. All personal data and secrets here are made up for the test."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest

from gatewind.llm.pseudonyms import PII_KINDS, pseudonymize, restore
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    to_multiset,
    create_documents_df,
    physical_plan,
)

SECRET = "it's \\ only a test"

VALID_PII = {
    "email": ["Jo.Doe+x9@mail7.example.com", "éñü.42@example.org", "a@b.io"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "card": ["4111111111111111", "5500-0000-0000-0004", "3782 822463 10005"],
    "ssn": ["001-01-0001", "665-12-3456", "667-12-3456", "899-99-9999"],
    "phone": ["+1 (017) 555-0113", "202-555-0143", "+44 20 7946 0958", "+493012345678"],
    "ipv4": ["192.0.2.1", "255.255.10.99"],
    "date": ["2024-02-29", "31.12.2099", "01/01/1900", "3 May 1987", "March 14, 2015"],
}

INVALID_PII = [
    "4111111111111112",
    "41111111111111110000",
    "x4111111111111111",
    "GB83 WEST 1234 5698 7654 32",
    "666-12-3456 900-12-3456 123-00-4567",
    "256.1.1.1 01.2.3.4 1.2.3.4.5",
    "2023-02-29 31.04.2020 13/13/2020 1899-12-31 2100-01-01 0000-00-00 31 June 2020",
    "+44 123, version 2.0, 1234567, @name, user@localhost",
]


def run_pseudonymization(spark, texts, secret=SECRET, **options):
    result_df = pseudonymize(
        create_documents_df(spark, enumerate(texts)), secret, **options
    )
    return sorted(result_df.collect())


def shape(value: str) -> str:
    char_classes = {"9": str.isdigit, "a": str.islower, "A": str.isupper}
    return "".join(
        next(
            (symbol for symbol, predicate in char_classes.items() if predicate(char)),
            char,
        )
        for char in value
    )


def passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in re.findall(r"\d", value)[::-1]]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(value: str) -> bool:
    return (
        int(
            "".join(str(int(char, 36)) for char in value[4:] + value[:4] if char != " ")
        )
        % 97
        == 1
    )


def test_replaces_valid_pii_and_preserves_format(spark):
    cases = [(kind, value) for kind in PII_KINDS for value in VALID_PII[kind]]
    validators = {"card": passes_luhn, "iban": passes_mod_97, "ipv4": IPv4Address}
    for (kind, value), row in zip(
        cases, run_pseudonymization(spark, [f"«{value}»." for _, value in cases])
    ):
        pseudonym = re.fullmatch("«(.*)»[.]", row.text)[1]
        assert pseudonym != value and row[f"n_{kind}"] == row.n_replaced == 1
        assert validators.get(kind, bool)(pseudonym)
        assert shape(pseudonym) == shape(value) or kind == "date" and " " in value


def test_invalid_pii_and_edge_case_rows_are_unchanged(spark):
    docs = [
        *enumerate(INVALID_PII),
        *EDGE_CASE_DOCS,
        (50, "1" * 100_000),
        (51, "a" * 100_000 + "@"),
    ]
    docs_df = create_documents_df(
        spark, docs, "value", "candidates", "n_replaced", "one", "round"
    )
    result_df = pseudonymize(docs_df, SECRET)
    assert to_multiset(result_df.select(docs_df.columns)) == to_multiset(
        (*doc, "extra", "extra", 0, "extra", "extra") for doc in docs
    )
    assert not re.search(
        "Python|Arrow|Exchange", physical_plan(result_df).partition("Scan")[0]
    )


def test_equal_values_get_same_pseudonym_regardless_of_formatting(spark):
    variants = [
        "4111111111111111;4111 1111 1111 1111",
        "(202) 555-0143;202.555.0143",
        "Jo.Doe@Example.com;jo.doe@example.com",
        "DE89370400440532013000;DE89 3704 0044 0532 0130 00",
    ]
    *rows, dates_row = run_pseudonymization(
        spark, [*variants, *variants, "1987-05-03;3.5.1987;May 3, 1987"]
    )
    assert [row.text for row in rows[:4]] == [row.text for row in rows[4:]]
    for row in rows:
        left, right = re.sub(r"[^\w;]", "", row.text).lower().split(";")
        assert left == right
    formats = ["%Y-%m-%d", "%d.%m.%Y", "%B %d, %Y"]
    assert len(set(map(datetime.strptime, dates_row.text.split(";"), formats))) == 1
    other_secret_rows = run_pseudonymization(spark, variants, "another secret")
    assert not {row.text for row in other_secret_rows} & {row.text for row in rows}


def test_pseudonymization_permutes_all_values_of_a_format(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    texts = [", ".join(addresses[start::4]) for start in range(4)]
    pseudonyms = [
        address
        for row in run_pseudonymization(spark, texts)
        for address in row.text.split(", ")
    ]
    assert sorted(pseudonyms) == addresses
    assert sum(map(str.__eq__, pseudonyms, ", ".join(texts).split(", "))) < 10


def test_restore_recovers_original_text(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(days=offset)) for offset in range(0, 73049, 97)
    ]
    texts = [
        " and ".join([*values, *INVALID_PII]) for values in (*VALID_PII.values(), dates)
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (20, "At 2020-01-02T03:04:05."), *EDGE_CASE_DOCS]
    )
    pseudonymized_df = pseudonymize(docs_df, SECRET)
    assert pseudonymized_df.filter("n_replaced > 0").count() == len(texts) + 1
    assert to_multiset(
        restore(pseudonymized_df, SECRET).select("doc_id", "text")
    ) == to_multiset(docs_df)


def test_replaces_only_selected_pii_kinds(spark):
    (row,) = run_pseudonymization(spark, ["2024-02-29 from 192.0.2.1"], kinds=["ipv4"])
    assert row.text.startswith("2024-02-29 from ") and row[2:] == (1, 1)
    with pytest.raises(ValueError, match="give a secret"):
        run_pseudonymization(spark, [], secret="")

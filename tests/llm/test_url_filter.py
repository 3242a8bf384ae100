"""Tests for digest array lookups and for URL rule matching against a brute-force reference."""

from __future__ import annotations

import random
import re

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from gatewind.llm.digest_array import DigestArray
from gatewind.llm.stores import resolve
from gatewind.llm.url_filter import UrlRules, compile_rules, apply_url_rules
from tests.llm.samples import to_multiset, create_df, physical_plan

RULES_SCHEMA = "host string, path string, verdict string"


def reference_url_verdict(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


@pytest.mark.parametrize(
    ("digest_bits", "file_bytes"), [(64, 2**20), (64, 2000), (5, 2000)]
)
def test_lookup_returns_exactly_the_stored_keys(
    spark, tmp_path, monkeypatch, digest_bits, file_bytes
):
    monkeypatch.setattr("gatewind.llm.digest_array.FILE_BYTES", file_bytes)
    entries = {f"key {n}".encode(): n for n in range(0, 1000, 2)}
    entries_df = create_df(spark, entries.items(), "key binary, number int")
    array = DigestArray.build(entries_df, str(tmp_path), digest_bits)
    matches = array.find([f"key {n}".encode() for n in range(1000)])
    assert {key: row["number"] for key, row in matches.items()} == entries
    assert (len(array.files) > 1) == (file_bytes == 2000) and array.find([]) == {}


def test_remote_files_are_cached_before_memory_mapping(spark, tmp_path, monkeypatch):
    array = DigestArray.build(
        create_df(spark, [(b"key",)], "key binary"), str(tmp_path / "store")
    )
    remote_fs = SubTreeFileSystem("/", LocalFileSystem())
    monkeypatch.setattr(
        "gatewind.llm.digest_array.resolve", lambda uri: (remote_fs, resolve(uri)[1])
    )
    monkeypatch.setattr(
        "pyspark.SparkFiles.get", lambda name: str(tmp_path / "cache" / name)
    )
    assert list(array.find([b"key", b"other"])) == [b"key"]
    assert len(list((tmp_path / "cache").iterdir())) == 1


def test_verdicts_match_brute_force(spark, tmp_path):
    rng = random.Random(1)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "".join(rng.choices(["/", "/x", "/é", "/X"], k=rng.randrange(3)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    suffixes = ["", "?q=/x", "#/x", "/more\n"]
    urls = [
        f"http://{generate_host()}{generate_path()}{rng.choice(suffixes)}"
        for _ in range(2500)
    ]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "x://A.É/x?u=y://b",
        "http://a:80/",
        "http://.a/",
        "h://a?/x",
    ]
    urls += [f"http://{'x' * n}{rule[0]}{rule[1]}" for rule in rules for n in (1, 30)]
    urls += [f"http://{'b.' * 100_000}a{'/x' * 100_000}"]
    compile_rules(create_df(spark, rules, RULES_SCHEMA), str(tmp_path))
    pages_df = create_df(spark, zip(urls), "url string").selectExpr(
        "url", "1 AS host", "2 AS path"
    )
    verdicts_df = apply_url_rules(pages_df, UrlRules.open(spark, str(tmp_path)))
    assert to_multiset(verdicts_df) == to_multiset(
        reference_url_verdict(url, rules) for url in urls
    )
    assert "Exchange" not in physical_plan(verdicts_df)


def test_applies_defaults_and_rejects_invalid_rules(spark):
    pages_df = create_df(spark, [("http://example.org",)], "url string")
    for rules, expected in [([], "block"), ([("Example.ORG", None, "allow")], "allow")]:
        compiled_rules = compile_rules(create_df(spark, rules, RULES_SCHEMA))
        assert (
            apply_url_rules(pages_df, compiled_rules, default="block").first().verdict
            == expected
        )
    for rule in [
        (None, "/", "allow"),
        ("a/b", "", "allow"),
        ("a", "x", "allow"),
        ("a", "/", None),
    ]:
        with pytest.raises(ValueError, match="no URL rule"):
            compile_rules(create_df(spark, [rule], RULES_SCHEMA))

"""URL filtering with host and path allow/block rules, stored in a memory-mapped digest array."""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    struct,
    translate,
    when,
)

from gatewind.llm.columns import with_struct_fields
from gatewind.llm.digest_array import DigestArray
from gatewind.llm.tasks import ship_library
from gatewind.sources.files import Location, ScratchDir, create_scratch_path

ALLOW, BLOCK = "allow", "block"

# Maximum byte length of a rule's host or path. Bounds the number of lookup keys per URL.
MAX_PART_LENGTH = 8192

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_LENGTHS_FILE = "shapes.json"
_URLS_PER_CHUNK = 1024


@dataclass(frozen=True)
class UrlRules:
    """Compiled rules, keyed by host and path.

    Lookups are limited to path prefixes with a length in `path_lengths` (those used by some rule)
    and to host suffixes of up to `longest_host`. Both are measured in bytes.
    """

    array: DigestArray
    longest_host: int
    path_lengths: tuple[int, ...]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> UrlRules:
        """Load the rules that `compile_rules` wrote to `folder`."""
        longest_host, path_lengths = json.loads(
            Location(spark, f"{folder}/{_RULE_LENGTHS_FILE}").read_text()
        )
        return cls(DigestArray.open(spark, folder), longest_host, tuple(path_lengths))

    def judge(self, hosts: list[bytes], paths: list[bytes]) -> Iterator[dict]:
        """Yield the row of the longest matching rule for each URL, or `{}` if none matches."""
        keys_per_url = [
            list(self._keys(host, path)) for host, path in zip(hosts, paths)
        ]
        rules_by_key = self.array.find(list(set().union(*keys_per_url)))
        for keys in keys_per_url:
            matches = (rules_by_key[key] for key in keys if key in rules_by_key)
            yield max(matches, key=lambda row: len(row["rule"]), default={})

    def _keys(self, host: bytes, path: bytes) -> Iterator[bytes]:
        """Yield the lookup key of every rule that could match, longest host first."""
        prefixes = [
            path[:length] for length in self.path_lengths if length <= len(path)
        ]
        host, dot = host[-self.longest_host - 1 :], b"."
        while dot:
            yield from (host + prefix for prefix in prefixes)
            _, dot, host = host.partition(b".")


def compile_rules(rules: DataFrame, folder: str | None = None) -> UrlRules:
    """Compile (`host`, `path`, `verdict`) rows into a digest array that later jobs can reuse.

    `folder` must be a new or empty directory on shared storage; the default is a scratch directory
    that lasts until the application exits. Hosts are ASCII-lowercased. A null path is treated as
    empty and matches every URL on the host. If a host and path have both verdicts, block takes
    precedence. Raises `ValueError` if a rule has a missing host, a slash in its host, a non-empty
    path without a leading slash, an unknown verdict, or a host or path over `MAX_PART_LENGTH`.
    """
    spark = rules.sparkSession
    folder = folder or create_scratch_path(spark)
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        host.rlike(r"\A[^/]+\z")
        & ((path == "") | path.startswith("/"))
        & col("verdict").isin(ALLOW, BLOCK)
        & (greatest(octet_length(host), octet_length(path)) <= MAX_PART_LENGTH)
    )
    invalid_rule, max_host_length, path_lengths = rules.agg(
        F.min(when(~is_valid.eqNullSafe(True), struct("host", "path", "verdict"))),
        F.max(octet_length(host)),
        collect_set(when(is_valid, octet_length(path))),
    ).first()
    if invalid_rule:
        raise ValueError(f"this is no URL rule: {invalid_rule}")
    distinct_rules = rules.groupBy(concat(host, path).alias("rule")).agg(
        bool_or(col("verdict") == BLOCK).alias("blocks")
    )
    with ScratchDir(spark) as scratch_dir:
        entries = scratch_dir.materialize(distinct_rules).withColumn(
            "key", col("rule").cast("binary")
        )
        DigestArray.build(entries, folder)
    rule_lengths = [max_host_length or 0, sorted(path_lengths)]
    Location(spark, f"{folder}/{_RULE_LENGTHS_FILE}").write_text(
        json.dumps(rule_lengths)
    )
    return UrlRules.open(spark, folder)


def apply_url_rules(
    pages: DataFrame, rules: UrlRules, default: str = ALLOW, *, url_column: str = "url"
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` columns for each URL, replacing any existing ones.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path
    continues up to `?` or `#`. Both are empty if the URL is null or has no `://`. A rule matches
    its host and all subdomains when its path is a prefix of the URL's path. The longest match wins,
    with ties broken by the longer host. If no rule matches, `rule` is null and the verdict is
    `default`. Rows are evaluated independently and none are dropped.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    ship_library(pages.sparkSession)

    @arrow_udf("rule string, blocks boolean")
    def find_longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = []
        for start in range(0, len(hosts), _URLS_PER_CHUNK):
            chunk = (
                column.slice(start, _URLS_PER_CHUNK).to_pylist()
                for column in (hosts, paths)
            )
            matches.extend(rules.judge(*chunk))
        return pa.array(matches, pa.struct({"rule": pa.string(), "blocks": pa.bool_()}))

    url = coalesce(url_column, lit(""))
    host = _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    match = find_longest_match(host.cast("binary"), path.cast("binary"))
    is_blocked = coalesce(match["blocks"], lit(default == BLOCK))
    result_struct = struct(
        host.alias("host"),
        path.alias("path"),
        match["rule"].alias("rule"),
        when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"),
    )
    return with_struct_fields(pages, result_struct)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)

"""Synthetic test documents and helpers for building and inspecting DataFrames."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.building import write_parquet

Doc = tuple[int | None, str | None]

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "é", "sch", "ño", "vi", "da")


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words from a vocabulary large enough that texts rarely share a phrase."""
    rng = random.Random(seed)
    words = (rng.choices(_SYLLABLES, k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


# Null and empty texts, null and duplicate ids, duplicate rows, special characters, very long text.
EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c "),
    (None, generate_text(9004, 30)),
    (None, None),
    (9005, generate_text(9005, 30)),
    (9005, generate_text(9005, 30)),
    (9005, generate_text(9006, 30)),
    (9007, "ÀB\x00c İ \u00a0\u2003 日本語 😀\x1f\x85x\n\nLast LINE.\r\n"),
    (-9008, "one"),
    (2**62, generate_text(9009, 40_000)),
]


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def create_documents_df(
    spark: SparkSession, docs: Iterable[Doc], *extra_columns: str
) -> DataFrame:
    """Create a documents DataFrame, with each of `extra_columns` set to the literal `extra`."""
    df = create_df(spark, docs, "doc_id long, text string")
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def write_corpus(folder: Path, **rows: Iterable) -> str:
    """Write all corpus tables. Omitted tables are empty, and missing values are null."""
    for name, schema in CORPUS_TABLES.items():
        write_parquet(folder / f"{name}.parquet", schema, rows.get(name, ()))
    return str(folder)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def _to_hashable(value: object) -> object:
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )

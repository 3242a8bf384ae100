"""Corpus fixtures shared by the query and pipeline tests."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.building import read_input_rows
from tests.llm.samples import CORPUS_TABLES, EDGE_CASE_DOCS, generate_text, write_corpus

EDGE_CASE_PAGES = [
    (9001, None, None),
    (9002, "no scheme", ""),
    (None, "HTTP://WWW.Example.COM/en/?x", "é"),
    *[(9003, "x://net/es/#://com/", generate_text(1, 50_000))] * 2,
]


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample corpus with edge-case rows appended."""
    rows_by_table = {
        name: read_input_rows(data_root / "sf0.001", name) for name in CORPUS_TABLES
    }
    rows_by_table["documents"] += EDGE_CASE_DOCS
    rows_by_table["pages"] += EDGE_CASE_PAGES
    rows_by_table["benchmark"] += [
        (9001, None),
        (None, "last line"),
        *[(9002, generate_text(9005, 12))] * 2,
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), **rows_by_table)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no_corpus"))

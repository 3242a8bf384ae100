"""The corpus pipeline. All its documents and personal data are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from corpus_pipeline import STAGES, main, run, read_stage_output
from gatewind.llm.corpus import SECRET_CONFIG_KEY
from tests.llm import brute_force
from tests.llm.samples import (
    CORPUS_TABLES,
    EDGE_CASE_DOCS,
    to_multiset,
    create_df,
    generate_text,
    write_corpus,
)

QUESTION = generate_text(99, 20)
CONTACT = "jo.doe@example.com"
CLEAN_DOCS = {n: generate_text(n, 600) for n in range(1, 21)}

# Documents that each stage should drop or modify.
REJECTED_DOCS_BY_STAGE = {
    "language_id": {
        30: None,
        31: "12 + 34",
        32: "xqz wwk qqj zzx " * 9,
        33: "совсем другой язык",
    },
    "simhash_near_dedup": {
        40: CLEAN_DOCS[1],
        41: CLEAN_DOCS[2].replace("ka", "KA"),
        42: f"{CLEAN_DOCS[3]} da",
    },
    "decontamination": {
        50: f"{generate_text(50, 99)} {QUESTION.replace(' ', ', ')}! {generate_text(51, 99)}"
    },
    "pii": {
        60: f"{generate_text(60, 99)} {CONTACT} 3 May 1987",
        61: f"{CONTACT} {generate_text(61, 99)}",
    },
}

# Column names that the stages and their operators use internally.
CONFLICTING_COLUMNS = "doc data key row copy label score lang_pred fingerprint n_hit spans n_replaced ids a.b"


@pytest.fixture
def planted_dir(tmp_path) -> str:
    docs = [
        (doc_id, text, "xx", "web", len(text)) for doc_id, text in CLEAN_DOCS.items()
    ]
    docs += [
        doc
        for stage_docs in REJECTED_DOCS_BY_STAGE.values()
        for doc in stage_docs.items()
    ]
    return write_corpus(tmp_path / "corpus", documents=docs, benchmark=[(1, QUESTION)])


def test_each_stage_affects_only_its_target_documents(
    spark, planted_dir, tmp_path, configure, capsys
):
    output_dir = str(tmp_path / "output")
    with pytest.raises(SystemExit):
        main([planted_dir, output_dir])
    configure(SECRET_CONFIG_KEY, "only a test")
    main([planted_dir, output_dir])
    assert "pii 22 rows" in " ".join(capsys.readouterr().out.split())

    expected = CLEAN_DOCS | {
        doc_id: text
        for stage_docs in REJECTED_DOCS_BY_STAGE.values()
        for doc_id, text in stage_docs.items()
    }
    for name, _ in STAGES[:3]:
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in REJECTED_DOCS_BY_STAGE[name]
        }
        stage_df = read_stage_output(spark, output_dir, name).select("doc_id", "text")
        assert to_multiset(stage_df) == to_multiset(expected.items())

    *clean_docs, first_pii_doc, second_pii_doc = pseudonymized_docs = sorted(
        read_stage_output(spark, output_dir, "pii").collect()
    )
    assert to_multiset(clean_docs) == to_multiset(
        (doc_id, text, "xx", "web", len(text)) for doc_id, text in CLEAN_DOCS.items()
    )
    assert first_pii_doc.text.split()[99] == second_pii_doc.text.split()[
        0
    ] != CONTACT and first_pii_doc.n_chars == len(first_pii_doc.text)

    packed_ids = {doc.doc_id: [] for doc in pseudonymized_docs}
    for piece in (
        read_stage_output(spark, output_dir, "packing").orderBy("start").collect()
    ):
        packed_ids[piece.doc_id].extend(np.frombuffer(piece.ids, "<u4"))
    encoded_docs = brute_force.encode_texts([doc.text for doc in pseudonymized_docs])
    assert list(packed_ids.values()) == [[*ids, 0] for ids in encoded_docs]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [0, 1, 2, 4, 8, 9]),
        ("simhash_near_dedup", [1, 2, 4, 6]),
        ("decontamination", [5, 6, 8]),
        ("pii", []),
    ],
)
def test_stage_handles_edge_cases_and_preserves_conflicting_columns(
    spark, corpus_dir, name, dropped
):
    labels = ["xx" if len(text or "") > 99 else None for _, text in EDGE_CASE_DOCS]
    extra_columns = CONFLICTING_COLUMNS.split()
    rows = [
        (*doc, label, None, None, *extra_columns)
        for doc, label in zip(EDGE_CASE_DOCS, labels)
    ]
    schema = ", ".join(
        [
            CORPUS_TABLES["documents"],
            *(f"`{column}` string" for column in extra_columns),
        ]
    )
    docs_df = create_df(spark, rows, schema)
    result_df = dict(STAGES)[name](spark, docs_df, corpus_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert to_multiset(result_df) == to_multiset(
        row for index, row in enumerate(rows) if index not in dropped
    )


def test_empty_corpus_produces_no_pieces(spark, empty_corpus_dir):
    assert run(spark, empty_corpus_dir).select("doc_id", "ids").collect() == []


def test_failed_run_resumes_from_incomplete_stage(
    spark, planted_dir, tmp_path, monkeypatch
):
    def run_with_filters(*conditions: str):
        stages = [
            lambda _, df, __, condition=condition: df.filter(condition)
            for condition in conditions
        ]
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(("first", "second"), stages))
        )
        return run(spark, planted_dir, str(tmp_path / "output"))

    with pytest.raises(PySparkException, match="on purpose"):
        run_with_filters("doc_id < 4", "isnull(assert_true(doc_id < 3, 'on purpose'))")
    assert to_multiset(
        run_with_filters("false", "doc_id > 1").select("doc_id")
    ) == to_multiset([(2,), (3,)])

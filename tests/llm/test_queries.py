"""Tests for each corpus query on a sample corpus with edge cases and on an empty corpus."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.types import StructType

from gatewind.definitions import load_sql_definition
from gatewind.llm import queries
from gatewind.llm.corpus import SECRET_CONFIG_KEY
from gatewind.llm.pseudonyms import restore
from tests.building import read_input_rows
from tests.comparing import assert_matches_sql
from tests.llm import brute_force
from tests.llm.samples import Doc, to_multiset

# Expected leading columns of each query's output schema.
QUERY_SCHEMAS = {
    queries.repeated_bytes: """doc_id long, n_bytes long, n_removed long, n_spans long,
        kept_sha256 string""",
    queries.quality_verdicts: """doc_id long, n_words long, word_chars long, n_symbols long,
        n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean""",
    queries.benchmark_overlap: """doc_id long, n_words long, n_hit long, n_items long,
        items_sha256 string, contaminated boolean""",
    queries.shard_places: """doc_id long, size long, text_crc32 long, law string, shard int,
        slot long, grown_shard int""",
    queries.simhash_groups: "doc_id long, fingerprint string, component_id long",
    queries.packed_pieces: """doc_id long, start long, length long, ids_crc32 long,
        doc_tokens long, sequence_id long, offset long""",
    queries.pseudonymous_texts: "doc_id long, text string, n_replaced long",
    queries.archived_pages: """page_id long, payload_bytes long, payload_digest string,
        record_type string, refers_to long""",
    queries.predicted_languages: "doc_id long, held_out boolean, lang_pred string, score double",
    queries.url_verdicts: "page_id long, host string, path string, rule string, verdict string",
}


@pytest.fixture(scope="module")
def docs(corpus_dir) -> list[Doc]:
    return [
        (row["doc_id"], row["text"]) for row in read_input_rows(corpus_dir, "documents")
    ]


@pytest.mark.parametrize("query", QUERY_SCHEMAS)
def test_empty_corpus_returns_expected_schema_and_no_rows(
    spark, empty_corpus_dir, query
):
    result_df = query(spark, empty_corpus_dir)
    expected_schema = StructType.fromDDL(QUERY_SCHEMAS[query])
    assert (
        result_df.schema[: len(expected_schema)].simpleString()
        == expected_schema.simpleString()
    )
    assert result_df.collect() == []


@pytest.mark.parametrize("query", [queries.archived_pages, queries.url_verdicts])
def test_page_queries_match_sql_definitions(spark, corpus_dir, query):
    assert_matches_sql(
        query(spark, corpus_dir), corpus_dir, load_sql_definition(query.__name__)
    )


def test_repeated_bytes(spark, corpus_dir, docs):
    assert to_multiset(queries.repeated_bytes(spark, corpus_dir)) == to_multiset(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force.repeats(docs, 400)
    )


def test_quality_verdicts(spark, corpus_dir, docs):
    rows = queries.quality_verdicts(spark, corpus_dir).collect()
    metrics = [
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in docs
    ]
    expected = [(*row, row[1] < 10 or 5 * row[5] > row[1]) for row in metrics]
    assert to_multiset(row[:7] for row in rows) == to_multiset(expected)
    assert not any(row.kept and row.base_failed for row in rows)


def test_standard_policy_agrees_with_quality_labels(spark, sample_dir):
    verdict_by_doc = dict(
        queries.quality_verdicts(spark, sample_dir).select("doc_id", "kept").collect()
    )
    labels = read_input_rows(sample_dir, "labels")
    confusion_matrix = Counter(
        (row["quality"], verdict_by_doc[row["doc_id"]]) for row in labels
    )
    assert (
        confusion_matrix[1, True] > 9 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 3 * confusion_matrix[0, True]
    )


def test_benchmark_overlap(spark, corpus_dir, docs):
    items = [tuple(row.values()) for row in read_input_rows(corpus_dir, "benchmark")]
    assert to_multiset(queries.benchmark_overlap(spark, corpus_dir)) == to_multiset(
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids, _ in brute_force.compute_contamination(
            docs, items, 10
        )
    )


def test_shard_places(spark, corpus_dir, docs):
    rows = queries.shard_places(spark, corpus_dir).collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [
        (doc_id, len(data) + 1, crc32(data), "rows") for doc_id, data in contents
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert to_multiset(row[4:] for row in rows) == to_multiset(
        (n % 8, n // 8, None) for n in range(len(docs))
    )


def test_simhash_groups(spark, corpus_dir, docs):
    assert to_multiset(queries.simhash_groups(spark, corpus_dir)) == to_multiset(
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force.find_near_duplicates(docs)
    )


def test_packed_pieces(spark, corpus_dir, docs):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    encoded_docs = [
        [*ids, 0] for ids in brute_force.encode_texts([text or "" for _, text in docs])
    ]
    assert sum(piece.length for piece in pieces) == sum(map(len, encoded_docs))
    ids_by_doc = {
        (doc[0], len(ids)): np.array(ids, "<u4") for doc, ids in zip(docs, encoded_docs)
    }
    for piece in pieces:
        ids = ids_by_doc[piece.doc_id, piece.doc_tokens][piece.start :][: piece.length]
        assert piece.ids_crc32 == crc32(ids) and piece.offset + piece.length <= 1024


def test_pseudonymous_texts_can_be_restored_with_session_secret(
    spark, corpus_dir, docs, configure
):
    configure(SECRET_CONFIG_KEY, secret := "made up for the test")
    pseudonymized_df = queries.pseudonymous_texts(spark, corpus_dir).select(
        "doc_id", "text"
    )
    assert (
        0 < (to_multiset(docs) - to_multiset(pseudonymized_df)).total() < len(docs) / 5
    )
    assert to_multiset(
        restore(pseudonymized_df, secret).select("doc_id", "text")
    ) == to_multiset(docs)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    true_languages = {
        row["doc_id"]: row["lang"] for row in read_input_rows(sample_dir, "documents")
    }
    rows = queries.predicted_languages(spark, sample_dir).collect()
    expected_split = [
        (doc_id, crc32(str(doc_id).encode()) % 5 == 0) for doc_id in true_languages
    ]
    assert to_multiset(row[:2] for row in rows) == to_multiset(expected_split)
    assert (
        np.mean(
            [
                row.lang_pred == true_languages[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.97
    )

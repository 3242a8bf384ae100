"""Queries that run each corpus operator on a full corpus table and report per-row results."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lit, lower, lpad, sha2

from gatewind.llm import quality
from gatewind.llm.archives import (
    list_records,
    read_records,
    resolve_revisits,
    write_packages,
)
from gatewind.llm.columns import ID, TEXT, utf8_bytes
from gatewind.llm.corpus import is_held_out, get_pseudonym_secret, read_table
from gatewind.llm.decontamination import find_contamination
from gatewind.llm.language import identify_languages, train_language_filters
from gatewind.llm.packing import pack_documents
from gatewind.llm.pseudonyms import pseudonymize
from gatewind.llm.repeats import remove_repeats
from gatewind.llm.sharding import shuffle_into_shards
from gatewind.llm.simhash import find_near_duplicate_groups
from gatewind.llm.url_filter import ALLOW, BLOCK, compile_rules, apply_url_rules
from gatewind.operators.sizing import repartition_if_underutilized
from gatewind.sources.files import ScratchDir, materialize

# URL filter rules for crawled pages, as (host, path, verdict).
CRAWL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings, and hash the remainder."""
    return remove_repeats(_texts(spark, data_dir), min_bytes=400).select(
        ID,
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and its minimal and standard policy verdicts."""
    ledger = quality.build_ledger(_texts(spark, data_dir))
    return quality.apply_policy(ledger, quality.STANDARD).select(
        ID,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.MINIMAL.keeps(col(quality.FAILURE_BITS))).alias("base_failed"),
        "kept",
        quality.FAILURE_BITS,
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        _texts(spark, data_dir), benchmark, phrase_words=10
    ).select(
        ID,
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into eight shards of equal row count.

    This shuffle doesn't define an assignment for a ninth shard, so `grown_shard` is null.
    """
    sharded = shuffle_into_shards(
        read_table(spark, data_dir, "documents"), n_shards=8, stored=True
    )
    return sharded.select(
        ID,
        (length(utf8_bytes(TEXT)).cast("long") + 1).alias("size"),
        crc32(utf8_bytes(TEXT)).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its group, linking at Hamming distance 4 or less."""
    groups = find_near_duplicate_groups(
        _texts(spark, data_dir), max_distance=4, shingle_words=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 1024-token sequences and its token checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), sequence_tokens=1024
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        ID, "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def pseudonymous_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the replacement count for each PII kind."""
    return pseudonymize(_texts(spark, data_dir), get_pseudonym_secret(spark))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the packages back, and return each page's record metadata."""
    with ScratchDir(spark) as scratch:
        write_packages(
            read_table(spark, data_dir, "pages"), scratch.path, datetime.now(UTC)
        )
        records = read_records(list_records(spark, scratch.path))
        size = length("payload").cast("long").alias("payload_bytes")
        link_cols = ("record_type", "record_id", "refers_to")
        metadata = materialize(
            records.select(*link_cols, "page_id", size, "payload_digest")
        )
    return resolve_revisits(metadata, ["payload_bytes", "payload_digest"]).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_page_id").alias("refers_to"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with filters trained on the non-held-out documents."""
    filters = train_language_filters(
        read_table(spark, data_dir, "documents").filter(~is_held_out())
    )
    predictions = identify_languages(_texts(spark, data_dir), filters)
    return predictions.select(ID, is_held_out().alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and deciding rule in `CRAWL_RULES`, allowing unmatched pages."""
    values_sql = ", ".join(map(str, CRAWL_RULES))
    rules = compile_rules(
        spark.sql(f"VALUES {values_sql} AS rules (host, path, verdict)")
    )
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), rules, default=ALLOW
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_underutilized(
        read_table(spark, data_dir, "documents").select(ID, TEXT)
    )

"""Convert raw documents into packed training sequences in five stages.

Each stage reads the previous stage's output. All but the last preserve the input schema, whatever
the column names. Empty input produces empty output. Each stage is checkpointed to Parquet, so
losing an executor recomputes at most part of one stage, and a run with an explicit output
directory can be resumed.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from gatewind.llm.columns import TEXT
from gatewind.llm.corpus import (
    SECRET_CONFIG_KEY,
    is_held_out,
    get_pseudonym_secret,
    read_table,
)
from gatewind.llm.decontamination import find_contamination
from gatewind.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_filters,
)
from gatewind.llm.packing import pack_documents
from gatewind.llm.pseudonyms import pseudonymize
from gatewind.llm.simhash import drop_near_duplicates
from gatewind.operators.sizing import repartition_if_underutilized
from gatewind.session import build_session
from gatewind.sources.files import Location, ScratchDir, create_scratch_path

# Minimum fraction of a text's n-grams that must match its predicted language.
MIN_LANGUAGE_SCORE = 0.3

# Marker file in a stage's directory that holds the name of the successful attempt.
_COMPLETION_MARKER = "_finished"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the labelled documents and drop texts that match none of them.

    Null texts and texts without letters are dropped. Rows with a null label are excluded from
    training but still classified. If no rows are labelled, the result is empty.
    """
    filters = train_language_filters(docs.filter(~is_held_out()))
    is_known_language = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return (
        identify_languages(_nest_as_doc(docs), filters)
        .filter(is_known_language)
        .select("doc.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping the smallest id.

    Null and empty texts count as duplicates of each other. Null ids sort last.
    """
    return drop_near_duplicates(
        repartition_if_underutilized(docs), max_distance=4, shingle_words=4
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark phrase, since the surrounding text may leak the answer.

    Each row is checked independently on its full text, so null and empty texts are kept.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    contamination_df = find_contamination(
        _nest_as_doc(docs), benchmark, phrase_words=10
    )
    return contamination_df.filter("n_hit = 0").select("doc.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in the texts with pseudonyms and update `n_chars` to match.

    No rows are dropped. Rows without PII, including null texts, are unchanged.
    """
    pseudonymized_df = pseudonymize(_nest_as_doc(docs), get_pseudonym_secret(spark))
    doc = col("doc").withField(TEXT, col(TEXT))
    if "n_chars" in docs.columns:
        length = when(col("n_replaced") > 0, F.length(TEXT)).otherwise(
            col("doc.n_chars")
        )
        doc = doc.withField("n_chars", length)
    return pseudonymized_df.select(doc.alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, returning each segment's token ids and checksum.

    Every row is packed; a null or empty text contributes only its end-of-document token.
    """
    return pack_documents(docs, sequence_tokens=1024).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on the `documents` table in `sf_dir` and return the final stage's output.

    Outputs are written under `output_dir`, which defaults to a scratch directory that lasts for the
    lifetime of the application. Stages already completed there are skipped. Each attempt writes to
    a new directory, so failures need no cleanup.
    """
    output = Location(spark, output_dir or create_scratch_path(spark))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (marker := output / name / _COMPLETION_MARKER).exists():
            attempt_dir = ScratchDir(spark, (output / name).path)
            stage(spark, docs, sf_dir).write.parquet(attempt_dir.path, mode="append")
            marker.publish_text(attempt_dir.name)
        docs = read_stage_output(spark, output.path, name)
    return docs


def read_stage_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the output of a completed stage from `output_dir`."""
    stage_dir = Location(spark, output_dir) / name
    return spark.read.parquet(
        (stage_dir / (stage_dir / _COMPLETION_MARKER).read_text()).path
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="shared folder for the stages' results")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if not spark.conf.get(SECRET_CONFIG_KEY, None):
        parser.error(
            f"set {SECRET_CONFIG_KEY} to the secret from which pseudonyms are made"
        )
    run(spark, args.corpus, args.output)
    for name, _ in STAGES:
        print(f"{name:20} {read_stage_output(spark, args.output, name).count()} rows")


def _nest_as_doc(docs: DataFrame) -> DataFrame:
    """Select the text and nest the full row in a `doc` struct, so operators can't overwrite it."""
    return repartition_if_underutilized(docs).select(TEXT, struct("*").alias("doc"))


if __name__ == "__main__":
    main()

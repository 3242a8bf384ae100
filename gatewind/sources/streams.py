"""Structured Streaming helpers for loading file sources into tables in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from gatewind.spec import TableSpec

# By default Spark silently skips new files modified more than a week before the newest one.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Stream trigger settings. By default, process all available files in one batch and stop.

    Set `every` to a processing-time interval, e.g. '5 minutes', to keep the stream running. Set
    `files_per_batch` to split a backlog into several micro-batches.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader


DEFAULT_TRIGGER = TriggerConfig()


def read_row_stream(
    spark: SparkSession, spec: TableSpec, folder: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Return a streaming DataFrame of the Parquet files that arrive under `folder`."""
    return (
        trigger_config.reader(spark)
        .schema(spec.ddl)
        .parquet(folder, recursiveFileLookup=True)
    )


def start_stream(
    stream_df: DataFrame,
    load_batch: Callable[[DataFrame, str], object],
    checkpoint_path: str,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `load_batch(batch_df, label)` for each micro-batch.

    After a failure the last batch is replayed with the same label, so `load_batch` must be
    idempotent. Labels are unique across checkpoints.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load_batch(batch_df, f"{query_id or checkpoint_path}:{batch_id}")

    trigger_kwargs = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger_kwargs)
        .start()
    )


def await_stream(query: StreamingQuery) -> None:
    """Wait for a streaming query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()

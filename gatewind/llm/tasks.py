"""Helpers for shipping code to Python workers and processing rows in bounded-size chunks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from gatewind.llm.arrays import bounded_slices, run_start_mask
from gatewind.sources.files import ScratchDir

Batches = Iterable[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parents[1]

# Overhead in bytes added to each text's size, so that chunks of empty texts are also bounded.
_TEXT_OVERHEAD = 256

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors where it isn't installed.

    Does nothing if the library was loaded from an archive, since `--py-files` already shipped it.
    """
    context = spark.sparkContext
    if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
    scratch_dir = ScratchDir(spark).discard_at_exit()
    zip_file = scratch_dir / f"{_PACKAGE_DIR.name}-{scratch_dir.name}.zip"
    zip_file.write_bytes(buffer.getvalue())
    context.addPyFile(zip_file.path)
    _shipped_contexts.add(context)


def iter_text_chunks(
    texts: pa.Array, max_bytes: int
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield consecutive (row slice, texts) chunks of about `max_bytes`, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _TEXT_OVERHEAD
    for row_slice in bounded_slices(sizes, max_bytes):
        yield row_slice, texts[row_slice].to_pylist()


def map_groups(
    df: DataFrame,
    group_column: str,
    func: Callable[[pa.RecordBatch], Batches],
    schema: str,
    chunk_rows: int,
) -> DataFrame:
    """Repartition by an integer column and apply `func` to batches of complete, contiguous groups.

    Intended for millions of tiny groups, where the overhead of one call per group would dominate.
    The caller is responsible for bounding group size.
    """

    def process_partition(batches: Batches) -> Batches:
        pending = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            group_starts = np.flatnonzero(
                run_start_mask(batch[group_column].to_numpy())
            )
            for group_slice in bounded_slices(np.diff(group_starts), chunk_rows):
                yield from func(
                    batch[
                        group_starts[group_slice.start] : group_starts[group_slice.stop]
                    ]
                )
            pending = [batch[start:] for start in group_starts[-1:]]
        for last_group in pending:
            yield from func(last_group)

    return (
        df.repartition(group_column)
        .sortWithinPartitions(group_column)
        .mapInArrow(process_partition, schema)
    )

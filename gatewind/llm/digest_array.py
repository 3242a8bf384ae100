"""A string set stored as a sorted array of 64-bit digests, with memory-mapped lookups.

The array is partitioned into Arrow files by digest prefix. Each file holds the sorted digests, the
full strings and any associated values. A lookup reads only the pages visited by a binary search,
and workers on the same machine share those pages, so a set far larger than a task's memory needs
neither a shuffle nor a broadcast.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import LocalFileSystem
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftrightunsigned, xxhash64
from xxhash import xxh64_intdigest

from gatewind.llm.arrays import concat_ranges, run_slices
from gatewind.llm.stores import publishing, resolve
from gatewind.llm.tasks import ship_library
from gatewind.operators.sizing import measure_size
from gatewind.sources.files import Location

# Target file size. Files end up at roughly 50-100% of this.
FILE_BYTES = 64 * 2**20

_MANIFEST_FILE = "manifest.json"
_ROW_BYTES = 24

# Must match the seed of Spark's `xxhash64`, which computes the stored digests.
_SEED = 42


@dataclass(frozen=True)
class DigestArray:
    """A persisted digest array. `files` holds the `file_bits`-bit prefixes of non-empty partitions.

    Setting `digest_bits` below 64 causes hash collisions, which slow lookups but never change results.
    """

    folder: str
    build_id: str
    digest_bits: int
    file_bits: int
    files: frozenset[int]

    @classmethod
    def build(
        cls, entries_df: DataFrame, folder: str, digest_bits: int = 64
    ) -> DigestArray:
        """Write rows with a unique binary `key` to a new or empty folder on shared storage."""
        spark = entries_df.sparkSession
        ship_library(spark)
        target = Location(spark, folder)
        target.create_empty()
        size = measure_size(entries_df)
        file_bits = (
            (size.text_bytes + _ROW_BYTES * size.rows) // FILE_BYTES
        ).bit_length()
        digest = xxhash64("key").bitwiseAND(-1 << 64 - digest_bits)
        file_id = shiftrightunsigned("digest", 64 - file_bits).bitwiseAND(
            2**file_bits - 1
        )
        grouped_by_file = entries_df.withColumn("digest", digest).groupBy(
            file_id.alias("file")
        )
        folder = target.qualified

        def write_partition(
            group_key: tuple[pa.Scalar, ...], table: pa.Table
        ) -> pa.Table:
            _write_file(_digest_file_path(folder, group_key[0].as_py()), table)
            return pa.table({"file": pa.array(group_key)})

        written_files_df = grouped_by_file.applyInArrow(write_partition, "file long")
        manifest = {
            "build_id": uuid4().hex,
            "digest_bits": digest_bits,
            "file_bits": file_bits,
            "files": sorted(row.file for row in written_files_df.collect()),
        }
        (target / _MANIFEST_FILE).write_text(json.dumps(manifest))
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> DigestArray:
        source = Location(spark, folder)
        manifest = json.loads((source / _MANIFEST_FILE).read_text())
        return cls(
            source.qualified, **{**manifest, "files": frozenset(manifest["files"])}
        )

    def find(self, keys: list[bytes]) -> dict[bytes, dict]:
        """Return the stored row for each key that exists. Call this from within a Spark task."""
        digests = np.fromiter(
            (xxh64_intdigest(key, _SEED) for key in keys), np.uint64, len(keys)
        )
        digests &= np.uint64(2**64 - 2 ** (64 - self.digest_bits))
        order = np.argsort(digests)
        digests = digests[order]
        lookup_keys = pa.array(keys, pa.large_binary()).take(order)
        file_ids = digests >> np.uint64(64 - self.file_bits)
        rows_by_key = {}
        for file_slice in run_slices(file_ids):
            if (file_id := int(file_ids[file_slice.start])) not in self.files:
                continue
            batch = _memory_map_file(
                _digest_file_path(self.folder, file_id), f"{self.build_id}-{file_id}"
            )
            stored_digests = batch["digest"].to_numpy()
            starts = np.searchsorted(stored_digests, digests[file_slice])
            counts = (
                np.searchsorted(stored_digests, digests[file_slice], "right") - starts
            )
            candidates = batch.take(concat_ranges(starts, counts))
            expected_keys = lookup_keys[file_slice].take(
                np.repeat(np.arange(len(counts)), counts)
            )
            matches = candidates.filter(pc.equal(candidates["key"], expected_keys))
            rows_by_key.update((row["key"], row) for row in matches.to_pylist())
        return rows_by_key


def _digest_file_path(folder: str, file_id: int) -> str:
    return f"{folder}/digests-{file_id:05d}.arrow"


def _write_file(location: str, entries: pa.Table) -> None:
    unsigned_digests = pa.array(entries["digest"].to_numpy().view(np.uint64))
    table = (
        entries.drop_columns("digest")
        .append_column("digest", unsigned_digests)
        .sort_by("digest")
    )
    with publishing(location) as stream, pa.ipc.new_file(
        stream, table.schema
    ) as writer:
        writer.write_table(table.combine_chunks())


@lru_cache(maxsize=512)
def _memory_map_file(location: str, unique_name: str) -> pa.RecordBatch:
    """Memory-map a file. Remote files are first cached in the executor's `SparkFiles` directory."""
    filesystem, path = resolve(location)
    if not isinstance(filesystem, LocalFileSystem):
        remote_path = path
        path = os.path.abspath(SparkFiles.get(f"{unique_name}.arrow"))
        if not os.path.exists(path):
            with filesystem.open_input_stream(remote_path) as source, publishing(
                path
            ) as sink:
                sink.upload(source)
    return pa.ipc.open_file(pa.memory_map(path)).get_batch(0)

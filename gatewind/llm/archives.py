"""Read and write web archives packaged as ZIP files (WACZ).

A package contains WARC files, stored without ZIP compression, under `archive/`, and CDXJ indexes of
their records under `indexes/`. `list_records` resolves the ZIP directories and indexes to a
DataFrame of byte ranges, which can be filtered so that `read_records` fetches only those needed.
Packages are read in place without extraction, and reads of any package can span many tasks.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from gatewind.llm.columns import utf8_bytes
from gatewind.llm.stores import open_random_access, publishing
from gatewind.llm.tasks import Batches, ship_library
from gatewind.llm.warc import GZIP_WBITS, REVISIT, Record, index_entry
from gatewind.llm.zip_directory import (
    STORED,
    ArchiveError,
    Member,
    decompress_chunks,
    iter_members,
)
from gatewind.operators.sizing import broadcast_if_small
from gatewind.sources.files import Location, materialize

# Records are partitioned by byte ranges of this size, and each range is fetched in a single read.
READ_RANGE_BYTES = 2**20

_BATCH_ROWS = 512
_WARC = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_PAGES = "pages/pages.jsonl"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")

_LOCATION_FIELDS = [("package", pa.string()), ("offset", pa.int64())]
_ENTRY_SCHEMA = pa.schema(
    [
        *_LOCATION_FIELDS,
        ("length", pa.int64()),
        ("url", pa.string()),
        ("mime", pa.string()),
    ]
)
_RECORD_SCHEMA = pa.schema(
    [
        *_LOCATION_FIELDS,
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("refers_to", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("captured", pa.string()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def list_records(spark: SparkSession, path: str) -> DataFrame:
    """List the `package`, byte `offset`, `length`, `url` and `mime` of each indexed record.

    Scans every `.wacz` file at or under `path` and returns no rows if there are none. A corrupt
    package, or one whose WARC files are ZIP-compressed, fails the job and is named in the error.
    """
    ship_library(spark)
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files_df.select("path").mapInArrow(
        _list_package_entries, from_arrow_schema(_ENTRY_SCHEMA)
    )


def read_records(entries_df: DataFrame) -> DataFrame:
    """Fetch one record per input row from `list_records`, using range reads.

    Returns `package`, `offset` and the fields of `warc.Record`. `payload_digest` is the unprefixed
    base32 SHA-1 of the bytes read; a mismatch with the declared digest fails the job. Revisit
    records have a null payload and keep their declared digest.
    """
    ship_library(entries_df.sparkSession)
    range_id = expr(f"offset DIV {READ_RANGE_BYTES}").alias("stretch")
    locations_df = entries_df.select("package", range_id, "offset", "length")
    sorted_df = locations_df.repartition(
        _get_parallelism(entries_df), "package", "stretch"
    ).sortWithinPartitions("package", "offset")
    return sorted_df.mapInArrow(_read_record_ranges, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(
    records_df: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill in each revisit's `columns` and `original_page_id` from the record it refers to.

    They are null if that record is missing from `records_df`. The input is scanned several times,
    so it should be materialized. Adaptive query execution can handle the join skew when many
    revisits refer to the same record.
    """
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    revisits_df = records_df.where(is_revisit).select(
        "refers_to", struct("*").alias("record")
    )
    original_fields = struct(col("page_id").alias("original_page_id"), *columns)
    originals_df = materialize(
        records_df.where(~is_revisit)
        .select(col("record_id").alias("refers_to"), original_fields.alias("found"))
        .join(revisits_df.select("refers_to").distinct(), "refers_to", "semi")
        .groupBy("refers_to")
        .agg(F.min("found").alias("found"))
    )
    record = col("record")
    for name in ("original_page_id", *columns):
        record = record.withField(name, col("found")[name])
    resolved_df = revisits_df.join(originals_df, "refers_to", "left").select(
        record.alias("record")
    )
    non_revisits_df = records_df.where(~is_revisit).withColumn(
        "original_page_id", lit(None).cast("long")
    )
    return non_revisits_df.unionByName(resolved_df.select("record.*"))


def write_packages(
    pages_df: DataFrame,
    folder: str,
    captured: datetime,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page and one package per task, and return each package's `n_records`.

    Payloads are deduplicated: the page with the largest id is written as a response and the others
    as revisits of it. Null ids sort first. Rows with the same id and payload are all written, as
    the same record. Null HTML is treated as empty, null URLs are omitted, and invalid URL
    characters are percent-encoded. Other columns are ignored. Empty input writes no packages.

    `folder` must be new or empty, and on storage shared by all executors.
    """
    spark = pages_df.sparkSession
    ship_library(spark)
    target = Location(spark, folder)
    target.create_empty()
    hashed_df = pages_df.select(
        col(id_column).cast("long").alias("page_id"),
        col(url_column).alias("url"),
        utf8_bytes(html_column).alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    payload_groups_df = hashed_df.groupBy("content").agg(
        F.max("page_id").alias("original"), count("*").alias("n")
    )
    duplicates_df = broadcast_if_small(materialize(payload_groups_df.where("n > 1")))
    records_df = hashed_df.join(duplicates_df, "content", "left").select(
        "page_id",
        "url",
        "payload",
        coalesce("original", "page_id").alias("original_id"),
    )
    timestamp = captured.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_package, folder=target.qualified, captured=timestamp
    )
    return materialize(
        records_df.mapInArrow(write_partition, "package string, n_records long")
    )


def _get_parallelism(df: DataFrame) -> int:
    """Return the shuffle partition count.

    Index entries are tiny compared with their records, so partitions must not be coalesced by size.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _archive_error_context(place: str) -> Iterator[None]:
    try:
        yield
    except (ValueError, KeyError, zlib.error) as error:
        raise ArchiveError(f"{place}: {error}") from error


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _list_package_entries(batches: Batches) -> Batches:
    entries = chain.from_iterable(
        _read_index_entries(row["path"]) for row in _iter_rows(batches)
    )
    while chunk := list(islice(entries, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)


def _read_index_entries(package: str) -> Iterator[dict]:
    with _archive_error_context(package), open_random_access(package) as file:
        warc_ranges, indexes = {}, []
        for member in iter_members(file):
            if member.name.startswith("archive/") and member.stored_size:
                if member.method != STORED:
                    raise ArchiveError(
                        f"{member.name} is ZIP-compressed, so it has no byte ranges"
                    )
                name = posixpath.basename(member.name)
                warc_ranges[name] = member.data_offset(file), member.stored_size
            elif member.name.startswith("indexes/") and member.name.endswith(
                _INDEX_SUFFIXES
            ):
                indexes.append(member)
        if warc_ranges and not indexes:
            raise ArchiveError("there is no index")
        lines = chain.from_iterable(_iter_index_lines(index, file) for index in indexes)
        for entry in filter(None, map(index_entry, lines)):
            start, size = warc_ranges[posixpath.basename(entry["filename"])]
            offset, length = int(entry["offset"]), int(entry["length"])
            if not 0 <= offset < offset + length <= size:
                raise ArchiveError(f"the index points outside {entry['filename']}")
            yield {
                **entry,
                "package": package,
                "offset": start + offset,
                "length": length,
            }


def _iter_index_lines(index: Member, file: pa.NativeFile) -> Iterator[bytes]:
    chunks, partial_line = index.chunks(file), b""
    for chunk in (
        decompress_chunks(chunks, GZIP_WBITS) if index.name.endswith(".gz") else chunks
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_record_ranges(batches: Batches) -> Batches:
    for package, entries in groupby(
        _iter_rows(batches), lambda entry: entry["package"]
    ):
        with open_random_access(package) as file:
            for _, range_entries in groupby(entries, lambda entry: entry["stretch"]):
                yield pa.RecordBatch.from_pylist(
                    list(_read_record_range(file, list(range_entries))), _RECORD_SCHEMA
                )


def _read_record_range(file: pa.NativeFile, entries: list[dict]) -> Iterator[dict]:
    start = entries[0]["offset"]
    data = file.read_at(
        max(entry["offset"] + entry["length"] for entry in entries) - start, start
    )
    for entry in entries:
        relative_offset = entry["offset"] - start
        with _archive_error_context(f"{entry['package']} at byte {entry['offset']}"):
            yield entry | vars(
                Record.parse(data[relative_offset : relative_offset + entry["length"]])
            )


def _write_package(batches: Batches, folder: str, captured: str) -> Batches:
    records = (
        Record.of_page(**page, captured=captured) for page in _iter_rows(batches)
    )
    if not (first_record := next(records, None)):
        return
    package = f"{folder}/pages-{TaskContext.get().partitionId():06d}.wacz"
    index_lines = []
    page_entries = [{"format": "json-pages-1.0", "id": "pages", "title": "All pages"}]

    def compress_and_index_records() -> Iterator[bytes]:
        offset = 0
        for record in chain([first_record], records):
            yield (compressed := record.gzipped())
            index_lines.append(
                record.index_line(posixpath.basename(_WARC), offset, len(compressed))
            )
            page_entries.append({"url": record.url, "ts": captured})
            offset += len(compressed)

    with publishing(package) as stream, zipfile.ZipFile(stream, "w") as zip_file:
        resources = [
            _add_member(zip_file, _WARC, compress_and_index_records()),
            _add_member(zip_file, _INDEX, map(str.encode, sorted(index_lines))),
            _add_member(
                zip_file,
                _PAGES,
                (f"{json.dumps(page)}\n".encode() for page in page_entries),
            ),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(zip_file, "datapackage.json", [json.dumps(manifest).encode()])
    yield pa.record_batch({"package": [package], "n_records": [len(index_lines)]})


def _add_member(zip_file: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    """Stream a ZIP member into the package and return its manifest entry."""
    member = zipfile.ZipInfo(name)
    digest = hashlib.sha256()
    member.compress_type = zipfile.ZIP_STORED if name == _WARC else zipfile.ZIP_DEFLATED
    with zip_file.open(member, "w", force_zip64=True) as stream:
        for chunk in chunks:
            stream.write(chunk)
            digest.update(chunk)
    return {
        "name": posixpath.basename(name),
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": member.file_size,
    }

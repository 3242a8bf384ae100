"""Reading ZIP-packaged web archives in place. All pages here are made up for the test."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from gatewind.llm.archives import (
    list_records,
    read_records,
    resolve_revisits,
    write_packages,
)
from gatewind.llm.warc import Record
from gatewind.llm.zip_directory import ArchiveError, iter_members
from tests.llm.samples import to_multiset, create_df, generate_text

CAPTURE_TIME = datetime(2024, 3, 1, tzinfo=UTC)
PAGES_SCHEMA = "page_id long, url string, html string"


def build_zip(contents: dict[str, bytes], deflated_names=(), comment=b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, content in contents.items():
            archive.writestr(
                name, content, zipfile.ZIP_DEFLATED if name in deflated_names else None
            )
    return buffer.getvalue()


def build_third_party_package() -> dict[str, bytes]:
    """Build third-party-style package members: a plain WARC, a gzipped WARC and a gzipped index."""
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length:\r\n 5\r\n\r\nhello\r\n\r\n"
    )
    warcs = {"a.warc": record, "b.warc.gz": gzip.compress(record)}
    index_lines = ["!meta 0 {}\n"]
    for name, data in warcs.items():
        entry = {"url": name, "offset": "3", "length": str(len(data)), "filename": name}
        index_lines.append(f"org,example)/ 2024 {json.dumps(entry)}\n")
    index = b"".join(gzip.compress(line.encode()) for line in index_lines)
    data = {f"archive/{name}": b"pad" + content for name, content in warcs.items()}
    return {"indexes/index.cdx.gz": index, **data}


@pytest.mark.parametrize("zip64", [False, True])
def test_central_directory_locates_all_members(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr("zipfile.ZIP64_LIMIT", 10)
    contents = {"plain": b"PK\x05\x06" * 9, "é/packed": bytes(3_000_000), "empty": b""}
    data = build_zip(
        contents, ["é/packed"], comment=b"PK\x05\x06 a signature within the comment"
    )
    assert (b"PK\x06\x06" in data) == zip64
    file = pa.BufferReader(data)
    assert {
        member.name: b"".join(member.chunks(file)) for member in iter_members(file)
    } == contents


def test_corrupt_data_raises_archive_error():
    valid_zip = build_zip({"name": b"content"})
    # These archives are intentionally corrupted.
    for corrupted in (
        b"",
        valid_zip[:-1],
        valid_zip[5:],
        valid_zip.replace(b"content", b"CONTENT"),
    ):
        file = pa.BufferReader(corrupted)
        with pytest.raises(ArchiveError):
            [list(member.chunks(file)) for member in iter_members(file)]
    record = gzip.decompress(Record.of_page(1, "u", b"payload", 1, "2024").gzipped())
    for corrupted in (record[:-6], record[1:], record.replace(b"payload", b"PAYLOAD")):
        with pytest.raises(ArchiveError):
            Record.parse(corrupted)


def test_pages_round_trip_with_revisits_resolved(spark, tmp_path, each_join_strategy):
    long_html = generate_text(1, 400_000)
    cases = [
        (1, "http://example.org/a", "same", 3),
        (3, "http://example.org/a", "same", None),
        (3, "http://example.org/a", "same", None),
        (None, None, "same", 3),
        (4, "", None, 5),
        (5, "http://example.org/empty", "", None),
        (0, "http://example.org/odd", "é\0\r\n\r\nWARC/1.1\r\n", None),
        (None, "http://example.org/long", long_html, None),
        *(
            (n, f"http://example.org/{n}", "hot", 199 if n < 199 else None)
            for n in range(100, 200)
        ),
    ]
    pages_df = create_df(
        spark,
        [(*case[:3], 1, 2) for case in cases],
        f"{PAGES_SCHEMA}, content int, n int",
    )
    output_dir = str(tmp_path / "a folder 100%")
    written_packages = write_packages(pages_df, output_dir, CAPTURE_TIME).collect()
    assert sum(row.n_records for row in written_packages) == len(cases)
    records_df = resolve_revisits(read_records(list_records(spark, output_dir)))
    result_df = records_df.select(
        "page_id", "url", "payload", "original_page_id", "record_type"
    )
    assert to_multiset(result_df) == to_multiset(
        (
            page_id,
            url,
            (html or "").encode(),
            original_id,
            "revisit" if original_id else "response",
        )
        for page_id, url, html, original_id in cases
    )
    with pytest.raises(FileExistsError):
        write_packages(pages_df, output_dir, CAPTURE_TIME)


def test_package_is_readable_by_standard_tools(spark, tmp_path):
    pages = [
        (1, "http://www.example.org/b c\r\nX: y", "one"),
        (2, "http://example.com/", "two"),
    ]
    write_packages(
        create_df(spark, pages, PAGES_SCHEMA).coalesce(1), str(tmp_path), CAPTURE_TIME
    )
    (package,) = tmp_path.iterdir()
    with zipfile.ZipFile(package) as archive:
        for resource in json.loads(archive.read("datapackage.json"))["resources"]:
            content = archive.read(resource["path"])
            assert resource["hash"] == f"sha256:{hashlib.sha256(content).hexdigest()}"
            assert resource["bytes"] == len(content)
        assert (
            gzip.decompress(archive.read("archive/data.warc.gz")).count(b"WARC/1.1\r\n")
            == 2
        )
        keys = [
            line.split()[0] for line in archive.read("indexes/index.cdxj").splitlines()
        ]
        assert keys == [b"com,example)/", b"org,example)/b%20c%0d%0ax:%20y"]


def test_reads_only_selected_records(spark, tmp_path):
    contents = build_third_party_package()
    (tmp_path / "sound.wacz").write_bytes(build_zip(contents))
    # One record in this package is intentionally corrupted.
    contents["archive/a.warc"] = contents["archive/a.warc"].replace(b"WARC", b"JUNK")
    (tmp_path / "damaged.wacz").write_bytes(build_zip(contents))
    entries_df = list_records(spark, str(tmp_path))
    selected_df = entries_df.filter("url = 'b.warc.gz' OR package LIKE '%sound.wacz'")
    assert to_multiset(read_records(selected_df).select("record_type", "payload")) == {
        ("resource", b"hello"): 3
    }
    with pytest.raises(PythonException, match=r"damaged.wacz at byte \d+"):
        read_records(entries_df).collect()


def test_rejects_zip_compressed_warc_member(spark, tmp_path):
    (tmp_path / "packed.wacz").write_bytes(
        build_zip(build_third_party_package(), ["archive/a.warc"])
    )
    with pytest.raises(
        PythonException, match="packed.wacz: archive/a.warc is ZIP-compressed"
    ):
        list_records(spark, str(tmp_path)).collect()

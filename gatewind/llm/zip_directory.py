"""Locate the members of a ZIP or ZIP64 file using range reads of its central directory.

Record layouts follow the ZIP specification (APPNOTE), version 6.3, section 4.3.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# (signature, layout) for each record type. Layouts skip the fields this module doesn't use.
_EOCD = b"PK\x05\x06", struct.Struct("<4xH4xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<16xI12xQQQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")

_ZIP64_FIELD, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 2**20


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or uses a format that can't be read in place."""


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    crc: int
    stored_size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data, which requires reading its local header."""
        header = file.read_at(_LOCAL_HEADER[1].size, self.header_offset)
        return (
            self.header_offset
            + len(header)
            + sum(_unpack_record(_LOCAL_HEADER, header))
        )

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield uncompressed data in bounded chunks. Raises at the end on a CRC mismatch."""
        if self.method not in (STORED, DEFLATED):
            raise ArchiveError(
                f"{self.name} has the unknown compression method {self.method}"
            )
        start = self.data_offset(file)
        stop, crc = start + self.stored_size, 0
        offsets = range(start, stop, _CHUNK_BYTES)
        chunks = (
            file.read_at(min(_CHUNK_BYTES, stop - offset), offset) for offset in offsets
        )
        for chunk in (
            chunks
            if self.method == STORED
            else decompress_chunks(chunks, -zlib.MAX_WBITS)
        ):
            crc = zlib.crc32(chunk, crc)
            yield chunk
        if crc != self.crc:
            raise ArchiveError(f"{self.name} doesn't match its checksum")


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members listed in the central directory without reading their data."""
    count, size, offset = _find_central_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(count):
        flags, method, crc, stored_size, file_size, *lengths, header_offset = (
            _unpack_record(_DIRECTORY_ENTRY, directory, pos)
        )
        name_start = pos + _DIRECTORY_ENTRY[1].size
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ArchiveError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + lengths[1]]
        _, stored_size, header_offset = _apply_zip64_extra(
            [file_size, stored_size, header_offset], extra
        )
        yield Member(name, method, crc, stored_size, header_offset)
        pos = name_start + sum(lengths)


def decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    eocd_size = _EOCD[1].size
    locator_size = _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also occur inside a comment. The real EOCD record's comment ends at EOF.
    pos = max(len(tail) - eocd_size + 1, 0)
    while (pos := tail.rfind(_EOCD[0], 0, pos + len(_EOCD[0]) - 1)) >= 0:
        disk, count, size, offset, comment_size = _unpack_record(_EOCD, tail, pos)
        if pos + eocd_size + comment_size == len(tail):
            break
    else:
        raise ArchiveError("the end of the ZIP directory is missing")
    if pos >= locator_size and tail.startswith(_ZIP64_LOCATOR[0], pos - locator_size):
        (zip64_eocd_offset,) = _unpack_record(_ZIP64_LOCATOR, tail, pos - locator_size)
        record = file.read_at(_ZIP64_EOCD[1].size, min(zip64_eocd_offset, file.size()))
        disk, count, size, offset = _unpack_record(_ZIP64_EOCD, record)
    if disk or offset + size > file.size():
        raise ArchiveError("the ZIP directory isn't within this file")
    return count, size, offset


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the entry's ZIP64 extra field."""
    num_overflowed, pos = values.count(_SEE_ZIP64), 0
    while num_overflowed and pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_FIELD and 8 * num_overflowed <= min(
            size, len(extra) - pos - 4
        ):
            zip64_values = iter(
                struct.unpack_from(f"<{num_overflowed}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        pos += 4 + size
    if num_overflowed:
        raise ArchiveError("an entry lacks its ZIP64 field")
    return values


def _unpack_record(
    record: tuple[bytes, struct.Struct], data: bytes, pos: int = 0
) -> tuple[int, ...]:
    signature, layout = record
    if not data.startswith(signature, pos) or len(data) < pos + layout.size:
        raise ArchiveError(f"the ZIP record {signature!r} is missing or cut off")
    return layout.unpack_from(data, pos)

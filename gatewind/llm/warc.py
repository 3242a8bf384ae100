"""Parse and serialize individual WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import string
import uuid
import zlib
from dataclasses import dataclass
from urllib.parse import quote

from gatewind.llm.zip_directory import ArchiveError

RESPONSE, REVISIT = "response", "revisit"

GZIP_WBITS = 16 + zlib.MAX_WBITS

_GZIP_MAGIC, _GZIP_LEVEL = b"\x1f\x8b", 3
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_REVISIT_MIME = "warc/revisit"


@dataclass(frozen=True)
class Record:
    """A WARC record. A revisit has no payload; its `refers_to` is the original's `record_id`."""

    record_type: str
    record_id: str
    refers_to: str | None
    page_id: int | None
    url: str | None
    captured: str
    payload_digest: str | None
    payload: bytes | None

    @classmethod
    def of_page(
        cls,
        page_id: int | None,
        url: str | None,
        payload: bytes,
        original_id: int | None,
        captured: str,
    ) -> Record:
        """Build a response record if the page is the original for its payload, else a revisit."""
        digest = payload_digest(payload)
        record_id = _make_record_id(page_id, digest)
        url = url and quote(url, string.punctuation)
        if page_id == original_id:
            return cls(
                RESPONSE, record_id, None, page_id, url, captured, digest, payload
            )
        original_record_id = _make_record_id(original_id, digest)
        return cls(
            REVISIT, record_id, original_record_id, page_id, url, captured, digest, None
        )

    @classmethod
    def parse(cls, stored: bytes) -> Record:
        """Parse a plain or gzipped record. The payload is the raw body after any HTTP headers."""
        data = (
            zlib.decompress(stored, GZIP_WBITS)
            if stored.startswith(_GZIP_MAGIC)
            else stored
        )
        header, _, body = data.partition(_BLANK_LINE)
        version, *lines = re.sub(
            r"\r\n[ \t]+", " ", header.decode(errors="replace")
        ).split("\r\n")
        pairs = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip() for name, _, value in pairs}
        length = fields.get("content-length", "")
        if (
            not version.startswith("WARC/")
            or not length.isdecimal()
            or int(length) > len(body)
        ):
            raise ArchiveError("no whole WARC record is there")
        payload = body[: int(length)]
        if fields.get("content-type", "").startswith("application/http"):
            payload = payload.partition(_BLANK_LINE)[2]
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if fields.get("warc-type") == REVISIT:
            payload = None
        else:
            expected_digest = digest
            digest = payload_digest(payload)
            if (
                re.fullmatch("[A-Z2-7]{32}", expected_digest or "")
                and expected_digest != digest
            ):
                raise ArchiveError("the payload doesn't match its digest")
        page_id = fields.get("page-id")
        return cls(
            fields.get("warc-type"),
            fields.get("warc-record-id"),
            fields.get("warc-refers-to"),
            int(page_id) if page_id else None,
            fields.get("warc-target-uri"),
            fields.get("warc-date"),
            digest,
            payload,
        )

    def gzipped(self) -> bytes:
        """Serialize the record as a standalone gzip member, so it can be read independently."""
        http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
        block = http_headers + _BLANK_LINE + (self.payload or b"")
        fields = {
            "WARC-Type": self.record_type,
            "WARC-Record-ID": self.record_id,
            "WARC-Date": self.captured,
            "WARC-Target-URI": self.url,
            "WARC-Payload-Digest": f"sha1:{self.payload_digest}",
            "WARC-Profile": self.refers_to and _REVISIT_PROFILE,
            "WARC-Refers-To": self.refers_to,
            "Page-ID": self.page_id,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        lines = [
            f"{name}: {value}" for name, value in fields.items() if value is not None
        ]
        record = _BLANK_LINE.join(
            ["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""]
        )
        return zlib.compress(record, _GZIP_LEVEL, GZIP_WBITS)

    def index_line(self, filename: str, offset: int, length: int) -> str:
        entry = {
            "url": self.url,
            "mime": _REVISIT_MIME if self.refers_to else "text/html",
            "status": "200",
            "digest": f"sha1:{self.payload_digest}",
            "offset": offset,
            "length": length,
            "filename": filename,
        }
        return f"{_surt_key(self.url)} {re.sub('[^0-9]', '', self.captured)} {json.dumps(entry)}\n"


def index_entry(line: bytes) -> dict | None:
    """Parse the JSON fields of a CDXJ line, or return None for blank and metadata lines."""
    if not line.strip() or line.startswith(b"!"):
        return None
    return json.loads(line.split(b" ", 2)[-1])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:sha1:{digest}#{page_id}').urn}>"


def _surt_key(url: str | None) -> str:
    """Return the URL's SURT key, which reverses host labels so a site's entries sort together."""
    host, _, path = (
        (url or "").lower().partition("#")[0].partition("://")[2].partition("/")
    )
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"

"""Encode and decode WARC 1.1 response and revisit records, with one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 15


@dataclass(frozen=True)
class Fetch:
    """Metadata for one page download. `date` is a UTC timestamp in WARC-Date format."""

    page_id: int | None
    url: str
    date: str

    @property
    def target_uri(self) -> str:
        """The URL, percent-encoded so that it cannot break a header line."""
        return quote(self.url, safe=string.punctuation) or "about:blank"

    def record_id(self, digest: str) -> str:
        return f"<urn:x-page:{'' if self.page_id is None else self.page_id}:{self.date}:{digest}>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(fetch: Fetch, payload: bytes, original: Fetch | None = None) -> bytes:
    """Encode a response, or a revisit with only HTTP headers if `original` had the same payload."""
    digest = payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": fetch.record_id(digest),
        "WARC-Date": fetch.date,
        "WARC-Target-URI": fetch.target_uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target_uri,
            "WARC-Refers-To-Date": original.date,
        }
    return gzip.compress(
        _encode_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE,
        compresslevel=1,
        mtime=0,
    )


def decode_record(record: bytes) -> dict:
    """Parse an uncompressed record. Raises ValueError on a length or digest mismatch."""
    warc_headers, body = _parse_message(record)
    if body[int(warc_headers["Content-Length"]) :] != _BLANK_LINE:
        raise ValueError(f"{warc_headers['WARC-Record-ID']} is not as long as it says")
    http_headers, payload = _parse_message(body.removesuffix(_BLANK_LINE))
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = warc_headers["WARC-Type"] == "response"
    if is_response and payload_digest(payload) != digest:
        raise ValueError(f"{warc_headers['WARC-Record-ID']} does not match its digest")
    return {
        "record_id": warc_headers["WARC-Record-ID"],
        "record_type": warc_headers["WARC-Type"],
        "page_id": _parse_page_id(warc_headers["WARC-Record-ID"]),
        "url": warc_headers["WARC-Target-URI"],
        "date": warc_headers["WARC-Date"],
        "payload_digest": digest,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "refers_to": (
            None if is_response else _parse_page_id(warc_headers["WARC-Refers-To"])
        ),
        "payload": payload if is_response else None,
    }


def iter_gzip_members(archive: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each member's offset, compressed length and content. Raises ValueError if truncated."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_READ_BYTES):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        parts = [decompressor.decompress(buffer)]
        length = len(buffer)
        while not decompressor.eof:
            if not (chunk := archive.read(_READ_BYTES)):
                raise ValueError(f"The archive ends within the record at byte {offset}")
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(parts)
        offset += length - len(buffer)


def _encode_headers(start_line: str, headers: dict) -> bytes:
    lines = [start_line, *[f"{name}: {value}" for name, value in headers.items()]]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _parse_page_id(record_id: str) -> int | None:
    page_id = record_id.split(":")[2]
    return int(page_id) if page_id else None

"""Serialize and parse individual WARC records (ISO 28500)."""

import base64
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# The standard profile for a revisit record whose payload is identical to an earlier one.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
DEFAULT_TARGET_URI = "about:blank"

_MAX_HEADER_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 20
_BLANK_LINES = b"\r\n", b"\n"
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


class MalformedRecordError(ValueError):
    """Raised when the next WARC record in a stream is invalid or truncated."""


class Record(NamedTuple):
    """A record's raw header, its fields keyed by lowercase name, and its content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialize the record, including the two terminating CRLFs."""
        return b"".join((self.header, self.block, b"\r\n\r\n"))

    def payload(self) -> bytes:
        """Return the block without its HTTP headers, if any. Content encodings are not decoded."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        header_end = _HTTP_HEAD_END.search(self.block)
        return self.block[header_end.end() :] if header_end else b""


def serialize_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    """Serialize a page as a response record, or as a revisit record if `original_id` is set.

    `original_id` identifies a page with the same payload.
    """
    is_revisit = original_id is not None
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (len(payload), b"" if is_revisit else payload)
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_URI_CHARS.sub(
            lambda match: quote(match[0]), url or DEFAULT_TARGET_URI
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return Record(f"WARC/1.1\r\n{lines}\r\n".encode(), {}, block).to_bytes()


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield each record. Framing uses only `Content-Length`, so blocks may contain any bytes."""
    while version := stream.readline(_MAX_HEADER_BYTES):
        if version in _BLANK_LINES:
            continue
        if not version.startswith(b"WARC/"):
            raise MalformedRecordError(
                f"expected a WARC version, found {version[:20]!r}"
            )
        header, line = bytearray(version), version
        while line not in _BLANK_LINES:
            line = stream.readline(_MAX_HEADER_BYTES - len(header))
            if not line:
                raise MalformedRecordError("a header does not end")
            header += line
        fields = _parse_fields(header)
        length = fields.get("content-length", "")
        if not re.fullmatch("[0-9]{1,18}", length):
            raise MalformedRecordError("a record has no valid Content-Length")
        yield Record(bytes(header), fields, _read_exactly(stream, int(length)))


def _record_id(page_id: int | None, digest: bytes) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest.hex()}')}>"


def _parse_fields(header: bytearray) -> dict[str, str]:
    unfolded = re.sub(
        r"\n[ \t]+", " ", header.decode(errors="replace").replace("\r\n", "\n")
    )
    field_parts = (line.partition(":") for line in unfolded.split("\n")[1:] if line)
    return {name.lower(): value.strip(" \t") for name, _, value in field_parts}


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _CHUNK_BYTES)))
        if not chunks[-1]:
            raise MalformedRecordError("a record is cut short")
        length -= len(chunks[-1])
    return b"".join(chunks)

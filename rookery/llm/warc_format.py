"""Serialize and parse individual records in the Web ARChive (WARC) 1.1 format (ISO 28500)."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

# Extension header field that links a record to its source row.
PAGE_ID_HEADER = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 20


class MalformedRecordError(ValueError):
    """Raised when the next record in the stream is invalid or truncated."""


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, as WARC tools expect."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_page_record(
    page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str
) -> bytes:
    """Build a response record, or a revisit record without the payload if ``refers_to`` names an identical page."""
    is_revisit = refers_to is not None
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if is_revisit else payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, safe=string.punctuation) if url else "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        **(
            {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": _record_id(refers_to)}
            if is_revisit
            else {}
        ),
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _RECORD_END


def split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's header fields, keyed by lowercase name, and an iterator over its byte chunks.

    The chunks are the header, the parts of the content block and the record terminator. They must be
    consumed before advancing to the next record.
    """
    while version := stream.readline(_MAX_HEADER_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise MalformedRecordError("a record does not start with its version")
        header, fields, name = bytearray(version), {}, ""
        while not (line := stream.readline(_MAX_HEADER_BYTES - len(header))).isspace():
            if not line:
                raise MalformedRecordError("a header does not end")
            header += line
            text = line.decode(errors="replace")
            if text[0] in " \t" and name:
                fields[name] = f"{fields[name]} {text.strip()}".strip()
            else:
                name, _, value = text.partition(":")
                fields[name := name.lower()] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise MalformedRecordError("a record has no length")
        yield fields, _iter_record_chunks(
            bytes(header + line), stream, int(fields["content-length"])
        )


def extract_payload(fields: dict[str, str], block: bytes) -> bytes:
    """Return the HTTP body, or the entire content block if it is not an HTTP message."""
    return (
        block.partition(b"\r\n\r\n")[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )


def _record_id(page_id: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def _iter_record_chunks(
    header: bytes, stream: BinaryIO, remaining: int
) -> Iterator[bytes]:
    yield header
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise MalformedRecordError("a block is cut off")
        remaining -= len(chunk)
        yield chunk
    yield _RECORD_END

"""Read and write WARC records (ISO 28500): header fields, a blank line, and a content block of declared length."""

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RECORD_COLUMNS = """
    archive string, record_no long, record_id string, record_type string, date string, target_uri string,
    concurrent_to array<string>, refers_to string, declared_digest string, other_fields map<string, string>,
    http_head string, payload binary, payload_bytes long, payload_sha1 string, truncated boolean
"""

# Standard WARC header fields that map to dedicated columns.
_FIELD_OF_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_EMPTY_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_BYTES = 1 << 20
_GZIP_LEVEL, _GZIP_FRAMING = 1, 31


def escape_field_value(value: str) -> str:
    """Percent-encode spaces and control characters to prevent header injection."""
    return _UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), value)


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as a separate gzip member so that other tools can seek to it."""
    field_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{field_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(
        b"".join((header, block, b"\r\n\r\n")), _GZIP_LEVEL, _GZIP_FRAMING
    )


def parse_records(stream: BinaryIO, archive: str, keep_content: bool) -> Iterator[dict]:
    """Yield each record of an uncompressed stream as a dict matching `RECORD_COLUMNS`.

    Data between records is skipped. Records that are incomplete or have no valid length are flagged `truncated`.
    """
    record_no = 0
    while line := stream.readline(_CHUNK_BYTES):
        if not _VERSION_LINE.fullmatch(line):
            continue
        fields = _read_fields(stream)
        record = {
            column: fields.pop(name, [None])[0]
            for column, name in _FIELD_OF_COLUMN.items()
        }
        is_http = (
            fields.pop("content-type", [""])[0].lower().startswith("application/http")
        )
        keep_payload = keep_content or record["record_type"] in (
            "warcinfo",
            "request",
            "metadata",
        )
        record |= _read_block(
            stream, fields.pop("content-length", [""])[0], is_http, keep_payload
        )
        record["concurrent_to"] = fields.pop("warc-concurrent-to", [])
        record["other_fields"] = {
            name: ", ".join(values) for name, values in fields.items()
        }
        yield record | {"archive": archive, "record_no": record_no}
        record_no += 1


def _read_fields(stream: BinaryIO) -> dict[str, list[str]]:
    fields, values = {}, [""]
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t":
            values[-1] = f"{values[-1]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip(" \t"))
    return fields


def _read_block(
    stream: BinaryIO, content_length: str, is_http: bool, keep_payload: bool
) -> dict:
    """Split off the HTTP headers and hash the payload in chunks, buffering it only if `keep_payload` is set."""
    remaining = int(content_length) if content_length.isdecimal() else 0
    chunk = stream.read(min(remaining, _CHUNK_BYTES))
    http_head = None
    remaining -= len(chunk)
    if is_http:
        http_head, chunk = (*_EMPTY_LINE.split(chunk, maxsplit=1), b"")[:2]
    digest = hashlib.sha1(chunk)
    payload_bytes = len(chunk)
    chunks = [chunk]
    while remaining and (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
        digest.update(chunk)
        remaining = remaining - len(chunk)
        payload_bytes = payload_bytes + len(chunk)
        if keep_payload:
            chunks.append(chunk)
    return {
        "http_head": None if http_head is None else http_head.decode(errors="replace"),
        "payload": b"".join(chunks) if keep_payload else None,
        "payload_bytes": payload_bytes,
        "payload_sha1": digest.hexdigest(),
        "truncated": remaining > 0 or not content_length.isdecimal(),
    }

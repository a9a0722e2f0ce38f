"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC.

A record is a header line followed by the number of bytes it declares. The first record describes
the file, and its version determines the fields in subsequent header lines.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from binledger.llm.archive_files import open_archive, read_up_to, to_record_batches

_HEADER_PREFIX = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?) "
)
_VERSION_2_FIELDS = (
    rb"(?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) \d+ (?P<file>\S+) "
)
_LENGTH_FIELD = rb"(?P<length>\d{1,15})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + _LENGTH_FIELD),
    2: re.compile(_HEADER_PREFIX + _VERSION_2_FIELDS + _LENGTH_FIELD),
}
_FILE_RECORD_PREFIX = b"filedesc://"
_END_OF_HTTP_HEADERS = re.compile(rb"\n\r?\n")
_MAX_LINE_BYTES = 1 << 20
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "warcinfo_id": pa.string(),
        "url": pa.string(),
        "ip": pa.string(),
        "date": pa.string(),
        "content_type": pa.string(),
        "problem": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)


def read_arc_records(
    archives_df: DataFrame, columns: Sequence[str] = tuple(RECORD_SCHEMA.names)
) -> DataFrame:
    """Parse each ``(path, content)`` ARC file into records with WARC-style fields.

    ``record_type`` is ``warcinfo`` for the file header record, ``response`` for an HTTP response,
    whose ``http_headers`` are split from its ``payload``, and ``resource`` for anything else.
    ``record_id`` is derived deterministically from the path and the ``offset`` in the decompressed
    file.

    Corruption is flagged in ``problem``, and all bytes that can be decompressed are preserved.
    Unparseable bytes become ``metadata`` records flagged ``unreadable``, and parsing resumes at the
    next header line. An incomplete record at the end of a file is ``truncated``; one with a
    ``bad_date`` defaults to the Unix epoch. A null or empty file yields no records, and a null path
    is treated as an empty string.
    """
    schema = pa.schema([RECORD_SCHEMA.field(name) for name in columns])
    files_df = archives_df.select("path", "content")
    return files_df.mapInArrow(partial(_read_files, schema), from_arrow_schema(schema))


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its headers (including the trailing blank line) and payload."""
    separator = block.startswith(b"HTTP/") and _END_OF_HTTP_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (b"", block)
    )


def _read_files(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield from to_record_batches(
                _parse_records(path.as_py() or "", content.as_py() or b""), schema
            )


def _parse_records(path: str, content: bytes) -> Iterator[dict]:
    warcinfo_id = None
    for offset, header, block in _iter_blocks(content):
        record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{offset}").urn
        record = (
            _parse_record(header, block) if header else _build_unparsed_record(block)
        )
        if record["record_type"] == "warcinfo":
            warcinfo_id = record_id
        else:
            record["warcinfo_id"] = warcinfo_id
        digest = base32_sha1(record["payload"])
        origin = {"archive": path, "offset": offset, "record_id": record_id}
        yield record | origin | {
            "payload_digest": digest,
            "payload_bytes": len(record["payload"]),
        }


def _iter_blocks(content: bytes) -> Iterator[tuple[int, re.Match | None, bytes]]:
    """Yield ``(offset, header, block)`` per record; ``header`` is None for unparseable bytes."""
    stream = open_archive(content)
    offset = 0
    version = 1
    unparsed = bytearray()
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.startswith(_FILE_RECORD_PREFIX):
            version = 2 if _HEADER_PATTERNS[2].fullmatch(line) else 1
        header = _HEADER_PATTERNS[version].fullmatch(line)
        if unparsed and (header or len(unparsed) >= _MAX_LINE_BYTES):
            yield offset - len(unparsed), None, bytes(unparsed)
            unparsed.clear()
        if header:
            block = read_up_to(stream, int(header["length"]))
            if line.startswith(_FILE_RECORD_PREFIX) and block[:2] in (b"1 ", b"2 "):
                version = int(block[:1])
            yield offset, header, block
            offset += len(block)
        elif unparsed or not line.isspace():
            unparsed += line
        offset += len(line)
    if unparsed:
        yield offset - len(unparsed), None, bytes(unparsed)


def _build_unparsed_record(block: bytes) -> dict:
    record = {"record_type": "metadata", "date": _UNKNOWN_DATE, "problem": "unreadable"}
    return record | {"http_headers": b"", "payload": block}


def _parse_record(header: re.Match, block: bytes) -> dict:
    url, ip, raw_date, content_type = (
        header[name].decode(errors="replace")
        for name in ("url", "ip", "date", "content_type")
    )
    http_headers, payload = split_http(block)
    record_type = "response" if http_headers else "resource"
    date = _parse_timestamp(raw_date)
    problem = None if date else "bad_date"
    return {
        "record_type": (
            "warcinfo" if header["url"].startswith(_FILE_RECORD_PREFIX) else record_type
        ),
        "url": url,
        "ip": None if ip in ("-", "0.0.0.0") else ip,
        "date": date or _UNKNOWN_DATE,
        "content_type": content_type if "/" in content_type else None,
        "problem": "truncated" if len(block) < int(header["length"]) else problem,
        "http_headers": http_headers,
        "payload": payload,
    }


def _parse_timestamp(raw_date: str) -> str | None:
    """Convert an ARC date (UTC) to ISO 8601, padding or truncating to seconds as writers vary."""
    try:
        return (
            datetime.fromisoformat(f"{raw_date[:8]}T{raw_date[8:14]:0<6}").isoformat()
            + "Z"
        )
    except ValueError:
        return None

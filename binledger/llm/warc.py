"""Convert ARC files to WARC 1.1 with payload deduplication, and read WARC files."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from binledger.llm import arc
from binledger.llm.arc import base32_sha1, read_arc_records, split_http
from binledger.llm.archive_files import (
    gzip_member,
    open_archive,
    read_up_to,
    to_record_batches,
    write_members,
)
from binledger.llm.batches import split_batches_by_bytes
from binledger.operators.skew import skew_join
from binledger.sources.scratch import stage

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")

RECORD = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "intact": pa.bool_(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)


def convert_arc_to_warc(
    archives: DataFrame,
    out_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    records_per_file: int = 10_000,
) -> None:
    """Write one WARC record per record of the ``(path, content)`` ARC files to a new directory.

    Non-truncated HTTP responses with payloads of at least ``min_revisit_bytes`` are deduplicated by
    payload digest. The one with the lowest ``precedence`` remains a ``response``; its duplicates
    become ``revisit`` records that keep their HTTP headers and refer to it. ``precedence`` is an
    expression over the non-payload columns of :func:`~binledger.llm.arc.read_arc_records` and
    defaults to the date. Nulls sort last, and ties are broken by path and offset. A file that is
    listed twice is converted twice.

    The files are read in two passes, the first for digests only, to avoid materialising payloads.
    """
    precedence = col("date") if precedence is None else precedence
    is_complete_response = (col("record_type") == "response") & ~col(
        "problem"
    ).eqNullSafe("truncated")
    can_revisit = is_complete_response & (col("payload_bytes") >= min_revisit_bytes)
    metadata = stage(
        read_arc_records(
            archives, [n for n in arc.RECORD_SCHEMA.names if n != "payload"]
        )
    )
    sort_keys = [
        isnull(precedence).alias("last"),
        precedence.alias("precedence"),
        "archive",
        "offset",
    ]
    first_record = F.min(struct(*sort_keys, "record_id", "url", "date")).alias(
        "original"
    )
    digest_groups = (
        metadata.where(can_revisit)
        .groupBy("payload_digest")
        .agg(first_record, count("*").alias("n"))
    )
    originals = stage(digest_groups.where("n > 1").drop("n"))

    records = read_arc_records(archives)
    joined = skew_join(records, originals, "payload_digest", "left", sampled=metadata)
    is_revisit = can_revisit & (col("record_id") != col("original.record_id"))
    original_columns = (
        when(is_revisit, col("original")[name]).alias(f"original_{name}")
        for name in ("record_id", "url", "date")
    )
    members = joined.select(*records.columns, *original_columns).mapInArrow(
        _to_gzip_members, "member binary"
    )
    write_members(members, out_dir, records_per_file)


def read_warc_records(
    archives: DataFrame, columns: Iterable[str] = tuple(RECORD.names)
) -> DataFrame:
    """Read the records of plain or gzipped ``(path, content)`` WARC files, skipping null content.

    ``fields`` holds all header fields, keyed by lowercase name. ``payload_digest`` omits the
    algorithm prefix, and ``payload_bytes`` is the size of the payload stored in the record itself.
    ``intact`` is true if the block matches its declared length and, where declared, its SHA-1.
    """
    schema = pa.schema([RECORD.field(name) for name in columns])

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from to_record_batches(
                    _parse_records(content.as_py() or b""), schema
                )

    return archives.select("content").mapInArrow(read_files, from_arrow_schema(schema))


def _to_gzip_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "payload"):
        members = [
            gzip_member(_serialise_record(record)) for record in batch.to_pylist()
        ]
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _serialise_record(record: dict) -> bytes:
    is_revisit = record["original_record_id"] is not None
    is_capture = record["record_type"] in ("response", "resource")
    block = record["http_headers"] + (b"" if is_revisit else record["payload"])
    payload_type = " ".join(
        (record["content_type"] or "application/octet-stream").split()
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else record["record_type"],
        "WARC-Record-ID": _wrap_in_angle_brackets(record["record_id"]),
        "WARC-Date": record["date"],
        "WARC-Warcinfo-ID": _wrap_in_angle_brackets(record["warcinfo_id"]),
        "WARC-Target-URI": is_capture and _escape_uri(record["url"]),
        "WARC-IP-Address": is_capture and record["ip"],
        "WARC-Payload-Digest": is_capture and f"sha1:{record['payload_digest']}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "WARC-Truncated": record["problem"] == "truncated" and "unspecified",
        "WARC-Profile": is_revisit and _REVISIT_PROFILE,
        "WARC-Refers-To": _wrap_in_angle_brackets(record["original_record_id"]),
        "WARC-Refers-To-Target-URI": _escape_uri(record["original_url"]),
        "WARC-Refers-To-Date": record["original_date"],
        "Content-Type": (
            _HTTP_RESPONSE_CONTENT_TYPE if record["http_headers"] else payload_type
        ),
        "Content-Length": str(len(block)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _wrap_in_angle_brackets(identifier: str | None) -> str | None:
    return identifier and f"<{identifier}>"


def _escape_uri(url: str | None) -> str | None:
    return url and _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)


def _parse_records(content: bytes) -> Iterator[dict]:
    stream = open_archive(content)
    for line in stream:
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip(" \t")
        content_length = fields.get("content-length", "")
        block = read_up_to(
            stream, int(content_length) if content_length.isdecimal() else 0
        )
        is_http = fields.get("content-type", "").startswith("application/http")
        http_headers, payload = split_http(block) if is_http else (b"", block)
        algorithm, _, digest = fields.get("warc-block-digest", "").partition(":")
        digest_ok = algorithm != "sha1" or digest == base32_sha1(block)
        yield {
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id", "").strip("<>") or None,
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "payload_digest": fields.get("warc-payload-digest", "").partition(":")[2]
            or None,
            "payload_bytes": len(payload),
            "intact": digest_ok and content_length == str(len(block)),
            "fields": list(fields.items()),
            "http_headers": http_headers,
            "payload": payload,
        }

"""Read and write web archive files in shared storage using Spark's built-in data sources."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_INFLATE_CHUNK_BYTES = 1 << 13
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 512


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory or glob as ``(path, content)`` rows. Each file must fit in memory."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def gzip_member(record: bytes) -> bytes:
    """Compress a record as a standalone gzip member. The result always ends in a zero byte.

    A member ends with its uncompressed length, whose last byte is zero below 16 MB. For a longer
    record, an empty member is appended.
    """
    member = zlib.compress(record, 1, _GZIP_WBITS)
    return member if member[-1] == 0 else member + gzip_member(b"")


def write_members(
    members_df: DataFrame, output_dir: str, records_per_file: int
) -> None:
    """Write a column of :func:`gzip_member` values to a new directory as multi-member gzip files.

    Spark's text writer preserves raw bytes, supports any file system and commits each task once
    even if executors are lost. It requires a line separator, which supplies each member's last
    byte. It also names the files ``part-*.txt``, but archive readers detect the format by content.
    """
    member = members_df[0]
    trimmed_member = substring(member, 1, F.length(member) - 1).cast("string")
    writer = members_df.select(trimmed_member).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, lineSep="\0")


def open_archive(content: bytes) -> io.BufferedIOBase:
    """Open a plain or gzipped archive as a byte stream, decompressing lazily."""
    if content.startswith(_GZIP_MAGIC):
        return io.BufferedReader(_InflatedStream(_inflate(content)), 1 << 16)
    return io.BytesIO(content)


def read_up_to(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot over-allocate memory."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield records projected to ``schema``, in Arrow batches of a few megabytes of ``payload``."""
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += _ROW_BYTES + len(record["payload"])
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _inflate(content: bytes) -> Iterator[bytes]:
    """Decompress all recoverable data, resuming at the next gzip member after a corrupt one."""
    start = 0
    while (start := content.find(_GZIP_MAGIC, start)) >= 0:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        pos = start
        try:
            while not decompressor.eof and (
                chunk := content[pos : pos + _INFLATE_CHUNK_BYTES]
            ):
                pos += len(chunk)
                yield decompressor.decompress(chunk)
            start = pos - len(decompressor.unused_data)
        except zlib.error:
            start += 1


class _InflatedStream(io.RawIOBase):
    def __init__(self, parts: Iterator[bytes]):
        self._parts = filter(None, parts)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._parts, b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size

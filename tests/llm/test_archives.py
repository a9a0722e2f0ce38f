"""ARC and WARC tests. All archives are synthetic, and some are intentionally corrupt."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter

from binledger.llm.arc import read_arc_records
from binledger.llm.archive_files import gzip_member, read_archives
from binledger.llm.warc import convert_arc_to_warc, read_warc_records

FILES_SCHEMA = "path string, content binary"
HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
FAKE_RECORD_HEADERS = (
    b"\nhttp://x.example/ 1.1.1.1 19990101000000 a/b 3\n\r\n\r\nWARC/1.1\r\n"
)
BINARY = bytes(range(256)) + FAKE_RECORD_HEADERS


def arc_record(version, url, date, block, content_type="text/html"):
    v2_fields = "200 - - 0 old.arc " if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {content_type} {v2_fields}{len(block)}\n".encode()
        + block
        + b"\n"
    )


def file_record(version):
    return arc_record(
        version, "filedesc://old.arc", 19960923142103, b"%d 0 test\nURL\n" % version
    )


VERSION_1 = [
    file_record(1),
    arc_record(
        1,
        "http://a.example/a page",
        19991231235959,
        HTTP_HEADERS + BINARY,
        "text/html; x=y",
    ),
    arc_record(
        1, "dns:a.example", 199912312358, b"a.example. 60 IN A 192.0.2.7", "text/dns"
    ),
    arc_record(1, "http://a.example/empty", 20000101000000, HTTP_HEADERS),
]
ARC_V2_RECORDS = [
    file_record(2),
    arc_record(2, "http://b.example/", 19980101120000, HTTP_HEADERS + BINARY),
    arc_record(2, "http://b.example/empty", 20000101000000, HTTP_HEADERS),
    arc_record(
        2, "http://b.example/long", 20010101000000, HTTP_HEADERS + b"long " * 4_000_000
    ),
]


def convert_and_read_archives(spark, archives, output_dir, **options):
    convert_arc_to_warc(archives, str(output_dir), **options)
    return read_warc_records(read_archives(spark, str(output_dir))).collect()


def test_converts_arc_v1_and_v2_to_warc_with_revisit_records(spark_at_scale, tmp_path):
    (tmp_path / "1.arc").write_bytes(b"".join(VERSION_1))
    (tmp_path / "2.arc.gz").write_bytes(b"".join(map(gzip.compress, ARC_V2_RECORDS)))
    archives = read_archives(spark_at_scale, f"{tmp_path}/*.arc*").selectExpr(
        "*", "1 AS payload"
    )
    records = convert_and_read_archives(
        spark_at_scale, archives, tmp_path / "out", records_per_file=2
    )
    type_counts = Counter(record.record_type for record in records)
    assert type_counts == {"warcinfo": 2, "response": 3, "revisit": 2, "resource": 1}
    assert (
        all(record.intact for record in records)
        and len({r.record_id for r in records}) == 8
    )

    by_url = {record.url: record for record in records}
    original = by_url["http://b.example/"]
    revisit = by_url["http://a.example/a%20page"]
    digest = base64.b32encode(hashlib.sha1(BINARY).digest()).decode()
    assert (original.payload, original.date) == (BINARY, "1998-01-01T12:00:00Z")
    assert (revisit.http_headers, revisit.payload, revisit.refers_to) == (
        HTTP_HEADERS,
        b"",
        original.record_id,
    )
    assert original.payload_digest == revisit.payload_digest == digest
    assert revisit.fields["warc-refers-to-date"] == original.date
    assert (
        by_url["http://b.example/empty"].refers_to
        == by_url["http://a.example/empty"].record_id
    )
    assert by_url["dns:a.example"].date == "1999-12-31T23:58:00Z"
    assert by_url["http://b.example/long"].payload_bytes == 20_000_000

    members = []
    for file in (tmp_path / "out").glob("part-*"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert [(m[:10], m[-4:]) for m in members if m] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 8


def test_small_payloads_can_skip_deduplication_and_record_ids_are_deterministic(
    spark, tmp_path
):
    archives = spark.createDataFrame(
        [("x", b"".join([*VERSION_1, *ARC_V2_RECORDS[:3]]))], FILES_SCHEMA
    )
    records = convert_and_read_archives(
        spark, archives, tmp_path / "out", min_revisit_bytes=1
    )
    assert [r.url for r in records if r.record_type == "revisit"] == [
        "http://a.example/a%20page"
    ]
    parsed = read_arc_records(archives).collect()
    assert {record.record_id for record in records} == {
        record.record_id for record in parsed
    }


def test_reader_flags_corrupt_records_and_continues(spark):
    bad_date = arc_record(1, "http://c.example/", 19991399000000, HTTP_HEADERS)
    corrupt_arc = b"".join([file_record(1), b"scrap\n\n", bad_date, VERSION_1[1][:-9]])
    members = [gzip_member(record) for record in VERSION_1]
    corrupt_gzip = b"".join([members[0], members[1][:10] + b"\xff" * 40, *members[2:]])
    files = [("a", corrupt_arc), ("b", corrupt_gzip), ("c", None), (None, b"")]
    archives = spark.createDataFrame(files, FILES_SCHEMA)
    records = read_arc_records(archives).sort("archive", "offset").collect()
    assert [(record.record_type, record.problem) for record in records] == [
        ("warcinfo", None),
        ("metadata", "unreadable"),
        ("response", "bad_date"),
        ("response", "truncated"),
        ("warcinfo", None),
        ("resource", None),
        ("response", None),
    ]
    assert (records[1].payload, records[3].payload) == (b"scrap\n\n", BINARY[:-8])


def test_handles_empty_input(spark, tmp_path):
    assert (
        convert_and_read_archives(
            spark, spark.createDataFrame([], FILES_SCHEMA), tmp_path / "out"
        )
        == []
    )

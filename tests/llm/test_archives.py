"""Tests for ARC and WARC handling. The captures are synthetic, and some files are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import uuid
import zlib

import pytest
from pyspark.sql import functions as F

from speedspan.llm.arc import IDENTICAL_PAYLOAD_PROFILE, convert_archives, parse_arc
from speedspan.llm.warc import parse_warc, read_warc, write_warc
from tests.builders import configured
from tests.comparison import assert_rows_equal
from tests.llm.corpora import NO_BROADCAST_CONFIG

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
PAGE_BODY = (
    b"<p>\nhttp://decoy.example/ 192.0.2.9 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n\xff\0"
    + b"x" * 40
)


def make_arc_record(fields: str, block: bytes) -> bytes:
    return b"%s %d\n%s\n" % (fields.encode(), len(block), block)


ARC_V1_RECORDS = [
    make_arc_record(
        "filedesc://old.arc 0.0.0.0 19960923142103 text/plain", b"1 0 Test\nURL ...\n"
    ),
    make_arc_record(
        "http://a.example/two words 192.0.2.1 19961104142103 text/html; charset=x",
        HTTP_HEADER + PAGE_BODY,
    ),
    make_arc_record(
        "dns:a.example 192.0.2.53 199611041421 text/dns", b"a.example. IN A 192.0.2.1"
    ),
    make_arc_record("ftp://a.example/empty 192.0.2.1 19961104142105 no-type", b""),
    make_arc_record(
        "http://a.example/small 192.0.2.1 19961104142106 text/html",
        b"HTTP/1.0 200 OK\n\n" + b"s" * 99,
    ),
]
ARC_V2_RECORDS = [
    make_arc_record(
        "filedesc://new.arc 0.0.0.0 19970101000000 text/plain 200 - - 0 new.arc",
        b"2 0 Test\nURL ...\n",
    ),
    make_arc_record(
        "http://b.example/ 192.0.2.2 19970102030405 text/html 200 fac0 - 209 new.arc",
        HTTP_HEADER + PAGE_BODY,
    ),
    make_arc_record(
        "http://b.example/ 192.0.2.2 19970102030405 text/html 200 fac0 - 209 new.arc",
        HTTP_HEADER + PAGE_BODY,
    ),
    make_arc_record(
        "http://b.example/small 192.0.2.2 19970102030406 text/html 302 - /moved - new.arc",
        HTTP_HEADER + b"s" * 99,
    ),
]


@pytest.fixture
def source(tmp_path) -> str:
    folder = tmp_path / "arc"
    folder.mkdir()
    (folder / "old.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (folder / "new.arc.gz").write_bytes(b"".join(map(gzip.compress, ARC_V2_RECORDS)))
    return str(folder)


def split_gzip_members(content: bytes) -> list[bytes]:
    members = []
    while content:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(content))
        assert decompressor.eof
        content = decompressor.unused_data
    return members


def test_parse_arc_handles_v1_and_v2_headers_in_one_file():
    records = list(parse_arc(io.BytesIO(b"".join(ARC_V2_RECORDS + ARC_V1_RECORDS))))
    assert [record["version"] for record in records] == [2] * 4 + [1] * 5
    assert {
        "status": "302",
        "location": "/moved",
        "arc_name": "new.arc",
    }.items() < records[3].items()
    assert {
        "url": "http://a.example/two words",
        "mime_type": "text/html; charset=x",
    }.items() < records[5].items()
    assert (records[5]["http_head"], records[5]["payload"]) == (HTTP_HEADER, PAGE_BODY)


def test_converts_captures_to_warc_records_with_type_date_and_id(
    spark, source, tmp_path
):
    assert convert_archives(spark, source, f"{tmp_path}/warc").count() == 0
    records = read_warc(spark, f"{tmp_path}/warc").toArrow()
    revisit = (
        "http://b.example/",
        "revisit",
        "1997-01-02T03:04:05Z",
        "192.0.2.2",
        b"",
        None,
    )
    assert_rows_equal(
        records.select(
            ["target_uri", "record_type", "date", "ip_address", "payload", "error"]
        ),
        [
            (
                "filedesc://old.arc",
                "metadata",
                "1996-09-23T14:21:03Z",
                None,
                b"1 0 Test\nURL ...\n",
                None,
            ),
            (
                "http://a.example/two%20words",
                "response",
                "1996-11-04T14:21:03Z",
                "192.0.2.1",
                PAGE_BODY,
                None,
            ),
            (
                "dns:a.example",
                "response",
                "1996-11-04T14:21:00Z",
                "192.0.2.53",
                b"a.example. IN A 192.0.2.1",
                None,
            ),
            (
                "ftp://a.example/empty",
                "resource",
                "1996-11-04T14:21:05Z",
                "192.0.2.1",
                b"",
                None,
            ),
            (
                "http://a.example/small",
                "response",
                "1996-11-04T14:21:06Z",
                "192.0.2.1",
                b"s" * 99,
                None,
            ),
            (
                "filedesc://new.arc",
                "metadata",
                "1997-01-01T00:00:00Z",
                None,
                b"2 0 Test\nURL ...\n",
                None,
            ),
            revisit,
            revisit,
            (
                "http://b.example/small",
                "response",
                "1997-01-02T03:04:06Z",
                "192.0.2.2",
                b"s" * 99,
                None,
            ),
        ],
    )
    assert len(records["record_id"].unique()) == 9
    expected = {
        "refers_to": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'file:{source}/old.arc#1').urn}>",
        "refers_to_target_uri": "http://a.example/two%20words",
        "refers_to_date": "1996-11-04T14:21:03Z",
        "profile": IDENTICAL_PAYLOAD_PROFILE,
        "payload_digest": f"sha256:{hashlib.sha256(PAGE_BODY).hexdigest()}",
        "http_head": HTTP_HEADER,
    }
    assert sum(expected.items() < record.items() for record in records.to_pylist()) == 2

    members = [
        member
        for path in (tmp_path / "warc").glob("*.warc.gz")
        for member in split_gzip_members(path.read_bytes())
    ]
    assert len(members) == 9
    for member in members:
        header, _, body = member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(body) - 4)
        )
        assert body.endswith(b"\r\n\r\n")


def test_precedence_selects_original_and_revisits_can_be_disabled(
    spark, source, tmp_path
):
    def get_ips_with_payload(output_name: str, **options) -> list[str]:
        convert_archives(spark, source, f"{tmp_path}/{output_name}", **options)
        return sorted(
            row.ip_address
            for row in read_warc(spark, f"{tmp_path}/{output_name}").collect()
            if row.payload == PAGE_BODY
        )

    with configured(spark, NO_BROADCAST_CONFIG):
        assert get_ips_with_payload("newest", precedence=-F.col("version")) == [
            "192.0.2.2"
        ]
    assert get_ips_with_payload("all", min_revisit_bytes=None) == [
        "192.0.2.1",
        "192.0.2.2",
        "192.0.2.2",
    ]


def test_reports_corrupt_records_and_converts_the_rest(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    invalid_date_record = make_arc_record(
        "http://a.example/never 192.0.2.1 19990230000000 text/html", b""
    )
    (tmp_path / "arc/torn.arc").write_bytes(
        b"junk\nmore junk\n"
        + invalid_date_record
        + ARC_V1_RECORDS[2]
        + ARC_V1_RECORDS[1][:-11]
    )
    (tmp_path / "arc/torn.arc.gz").write_bytes(
        gzip.compress(ARC_V1_RECORDS[3]) + gzip.compress(ARC_V1_RECORDS[4])[:20]
    )
    rejected_df = convert_archives(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")
    errors = sorted(row.error.partition(":")[0] for row in rejected_df.collect())
    assert errors == ["damaged gzip", "impossible date", "no header line of version 1"]
    assert_rows_equal(
        read_warc(spark, f"{tmp_path}/warc").select("target_uri", "truncated"),
        [
            ("dns:a.example", None),
            ("http://a.example/two%20words", "unspecified"),
            ("ftp://a.example/empty", None),
        ],
    )


def test_empty_folder_produces_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert convert_archives(spark, f"{tmp_path}/arc", f"{tmp_path}/warc").count() == 0
    assert read_warc(spark, f"{tmp_path}/warc").count() == 0


def test_write_warc_handles_large_payloads_nulls_and_conflicting_columns(
    spark, tmp_path
):
    records = spark.sql(
        """SELECT 'resource' AS record_type, binary(NULL) AS http_head, 1 AS block, *
           FROM VALUES ('a\\r\\nb', binary(repeat('x', 17000000))), (NULL, NULL) AS records(target_uri, payload)"""
    )
    write_warc(records.coalesce(1), f"{tmp_path}/warc")
    result = read_warc(spark, f"{tmp_path}/warc").select(
        "target_uri", F.length("payload"), "error"
    )
    assert_rows_equal(result, [("a  b", 17_000_000, None), (None, 0, None)])


def test_parse_warc_validates_lengths_and_digests_and_recovers_from_errors():
    digest = base64.b32encode(hashlib.sha1(b"good").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: re\r\n source\r\nWARC-Block-Digest: sha1:%s\r\n"
        % digest
    )
    record += b"Content-Length: 4\r\n\r\ngood\r\n\r\n"
    content = (
        record
        + record.replace(b"good", b"evil")
        + b"junk\njunk\n"
        + record.replace(b": 4", b": x")
        + record[:-6]
    )
    parsed_records = list(parse_warc(io.BytesIO(content)))
    assert parsed_records[0]["record_type"] == "re source"
    assert [parsed.get("error") for parsed in parsed_records] == [
        None,
        "block does not match its digest",
        "bytes that are no record",
        "no valid Content-Length",
        "block is cut off",
    ]

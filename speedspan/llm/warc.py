"""Read and write WARC 1.1 files (ISO 28500), with one gzip member per record.

The record schema consists of the string columns named in :data:`HEADERS`, a binary ``http_head`` that
is null unless the block is an HTTP response, and a binary ``payload``.
"""

import base64
import hashlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speedspan.llm.archive_files import (
    read_block,
    read_records,
    split_http,
    write_records,
)

# Maps record column names to WARC header fields.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_target_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "truncated": "WARC-Truncated",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
RECORDS_PER_FILE = 20_000

_BLOCK_DIGEST = "WARC-Block-Digest"
_LENGTH = "Content-Length"
_RECORD_SCHEMA = ", ".join(
    [*(f"{name} string" for name in HEADERS), "http_head binary", "payload binary"]
)
_DIGEST_ALGORITHMS = {
    "md5": hashlib.md5,
    "sha1": hashlib.sha1,
    "sha256": hashlib.sha256,
    "sha512": hashlib.sha512,
}


def compute_labelled_digest(content: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def write_warc(
    records: DataFrame,
    path: str,
    compression_level: int = 6,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write the records to ``.warc.gz`` files in a new folder, keeping their partitioning (no shuffle).

    Headers whose column is null or missing are omitted, and line breaks in values are replaced with spaces.
    A null payload is written as empty. Length and digest headers are added for each block.
    """
    empty = F.lit(b"")
    header_columns = [name for name in HEADERS if name in records.columns]
    block = F.concat(F.coalesce("http_head", empty), F.coalesce("payload", empty))
    blocks = records.select(*header_columns, block.alias("block"))
    header_values = {
        HEADERS[name]: F.regexp_replace(name, r"[\r\n]", " ") for name in header_columns
    }
    header_values |= {
        _BLOCK_DIGEST: compute_labelled_digest(F.col("block")),
        _LENGTH: F.octet_length("block").cast("string"),
    }
    header_lines = [
        F.concat(F.lit(f"{field}: "), value) for field, value in header_values.items()
    ]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines).cast("binary")
    record = F.concat(header, F.lit(b"\r\n\r\n"), "block", F.lit(b"\r\n\r\n"))
    write_records(blocks, record, path, ".warc.gz", compression_level, records_per_file)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC records at ``path``, adding the source ``file``, the record ``number`` and a nullable ``error``.

    ``error`` is set for truncated blocks and digest mismatches. Each run of unparseable bytes also
    produces an error row, after which parsing resumes at the next record.
    """
    return read_records(spark, path, parse_warc, _RECORD_SCHEMA)


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    resyncing = False
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            record = _parse_record(stream)
            resyncing = "payload" not in record
            yield record
        elif line.strip() and not resyncing:
            resyncing = True
            yield {"error": "bytes that are no record"}


def _parse_record(stream: BinaryIO) -> dict:
    fields = _parse_header_fields(stream)
    record: dict = {name: fields.get(field.lower()) for name, field in HEADERS.items()}
    length = fields.get(_LENGTH.lower(), "")
    if not (length.isdecimal() and len(length) < 19):
        return record | {"error": "no valid Content-Length"}
    block = read_block(stream, int(length))
    is_http = (record["content_type"] or "").startswith("application/http")
    record["http_head"], record["payload"] = (
        split_http(block) if is_http else (None, block)
    )
    if len(block) < int(length):
        record["error"] = "block is cut off"
    elif not _matches_digest(block, fields.get(_BLOCK_DIGEST.lower(), "")):
        record["error"] = "block does not match its digest"
    return record


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the blank line, keyed by lowercase name. Indented lines continue the previous value."""
    fields: dict[str, str] = {}
    name = ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def _matches_digest(block: bytes, labelled_digest: str) -> bool:
    """Check the block against a hex or Base32 digest. A missing digest or unknown algorithm counts as a match."""
    algorithm, _, expected = labelled_digest.partition(":")
    if algorithm.lower() not in _DIGEST_ALGORITHMS:
        return True
    digest = _DIGEST_ALGORITHMS[algorithm.lower()](block).digest()
    return expected.lower() == digest.hex() or expected.upper().rstrip(
        "="
    ) == base64.b32encode(digest).decode().rstrip("=")

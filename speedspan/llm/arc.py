"""Convert legacy ARC web archives (version 1 or 2) to WARC.

An ARC record is a header line of space-separated fields followed by a content block whose length
is given by the last field. The first record of a file declares the version, which determines the
header fields. Only this parsing runs in Python; IDs, dates, types and digests are column expressions.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speedspan.llm.archive_files import read_block, read_records, split_http
from speedspan.llm.warc import compute_labelled_digest, write_warc
from speedspan.scaling.joins import join_lookup
from speedspan.workspace import cut_lineage

MIN_REVISIT_BYTES = 100
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Header line patterns by ARC version. Old crawlers left spaces in URLs and content types, so the
# patterns anchor on the date field instead of splitting on spaces.
_COMMON_FIELDS_PATTERN = (
    rb"(?P<url>\S.*?) (?P<ip_address>\S+) (?P<archived>\d{8,17}) (?P<mime_type>.*?) "
)
_V2_FIELDS_PATTERN = rb"(?P<status>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) (?P<arc_name>\S+) "
_LENGTH_PATTERN = rb"(?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + _LENGTH_PATTERN),
    2: re.compile(_COMMON_FIELDS_PATTERN + _V2_FIELDS_PATTERN + _LENGTH_PATTERN),
}
_FILE_HEADER_PREFIX = "filedesc:"
_RECORD_SCHEMA = (
    "version int, url string, ip_address string, archived string, mime_type string, status string, checksum string, "
    "location string, arc_name string, length long, truncated boolean, http_head binary, payload binary"
)
# The RFC 4122 UUID namespace for URLs.
_URL_NAMESPACE = bytes.fromhex("6ba7b8119dad11d180b400c04fd430c8")


def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int | None = MIN_REVISIT_BYTES,
    precedence: Column | None = None,
    level: int = 6,
) -> DataFrame:
    """Convert the ARC files at ``source`` to WARC in the new directory ``target`` and return rejected records.

    HTTP responses and DNS answers become ``response`` records, other captures become ``resource``
    records, and ARC file headers become ``metadata`` records.

    Complete HTTP responses with a payload of at least ``min_revisit_bytes`` are deduplicated by
    payload digest: the original keeps its payload and the duplicates become ``revisit`` records that
    refer to it. Pass None to disable deduplication. The original is the earliest capture, or the one
    with the lowest ``precedence``, an expression over the columns of :func:`read_arc`. Ties are broken
    by the smallest record ID.

    Record IDs are derived from the file path and the record's position in the file, so duplicate
    captures get distinct IDs and reruns produce the same IDs. Incomplete blocks are kept and marked
    as truncated. The result has ``file``, ``number``, ``url`` and ``error`` for each unparseable
    section and each invalid date. The files are read twice, the first time only to compute digests.
    Payloads are shuffled only if there are too many duplicate digests to broadcast.
    """
    records = _described(read_arc(spark, source), min_revisit_bytes)
    rank = F.col("date") if precedence is None else precedence
    ranked_identity = F.struct(
        rank.isNull(), rank.alias("rank"), "record_id", "target_uri", "date"
    )
    record_index = cut_lineage(
        records.select(
            "file",
            "number",
            "url",
            "error",
            "revisit_key",
            ranked_identity.alias("identity"),
        )
    )
    originals = cut_lineage(
        record_index.filter(F.col("revisit_key").isNotNull())
        .groupBy("revisit_key")
        .agg(F.min("identity").alias("original"), F.count("*").alias("captures"))
        .filter(F.col("captures") > 1)
        .drop("captures")
    )
    valid_records = records.filter(F.col("error").isNull())
    write_warc(
        _mark_revisits(
            join_lookup(
                valid_records, originals, ["revisit_key"], "left", typical=record_index
            )
        ),
        target,
        level,
    )
    return record_index.filter(F.col("error").isNotNull()).select(
        "file", "number", "url", "error"
    )


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped ARC files into one row per record, with the raw header fields.

    Fields that the ARC version does not define, or that are written as a dash, are null. The content
    block is split into ``http_head`` and ``payload``. Each run of unparseable lines produces one row
    with an ``error``.
    """
    return read_records(spark, path, parse_arc, _RECORD_SCHEMA)


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of an ARC stream.

    The stream may concatenate files of different versions. Version 1 is assumed until a file header
    declares otherwise.
    """
    version, resyncing = 1, False
    while line := stream.readline():
        if not line.strip():
            continue
        is_file_header = line.startswith(_FILE_HEADER_PREFIX.encode())
        header = _HEADER_PATTERNS[1 if is_file_header else version].fullmatch(line)
        if header is None:
            if not resyncing:
                yield {
                    "version": version,
                    "error": f"no header line of version {version}",
                }
            resyncing = True
            continue
        resyncing, length = False, int(header["length"])
        block = read_block(stream, length)
        if is_file_header:
            version = 2 if block.startswith(b"2 ") else 1
            header = _HEADER_PATTERNS[version].fullmatch(line) or header
        fields = {
            name: value.decode(errors="replace")
            for name, value in header.groupdict().items()
            if value != b"-"
        }
        http_head, payload = split_http(block)
        length_fields = {"length": length, "truncated": len(block) < length}
        yield fields | length_fields | {
            "version": version,
            "http_head": http_head,
            "payload": payload,
        }


def _described(arc_records: DataFrame, min_revisit_bytes: int | None) -> DataFrame:
    """Add the WARC header columns, plus a ``revisit_key`` for records eligible for deduplication."""
    url = F.coalesce("url", F.lit(""))
    is_http = F.col("http_head").isNotNull()
    # Dates are in GMT. Some omit the time of day or the seconds, and some include milliseconds.
    date_digits = F.rpad("archived", 14, "0")
    date = F.regexp_replace(
        date_digits, r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    records = arc_records.withColumns(
        {
            "record_type": F.when(url.startswith(_FILE_HEADER_PREFIX), "metadata")
            .when(is_http | url.startswith("dns:"), "response")
            .otherwise("resource"),
            "record_id": _build_uuid5_record_id(F.concat_ws("#", "file", "number")),
            "date": date,
            "target_uri": F.replace("url", F.lit(" "), F.lit("%20")),
            "ip_address": F.nullif("ip_address", F.lit("0.0.0.0")),
            "truncated": F.when(F.col("truncated"), "unspecified"),
            "payload_digest": compute_labelled_digest(F.col("payload")),
            "content_type": F.when(is_http, "application/http; msgtype=response")
            .when(F.col("mime_type").contains("/"), F.col("mime_type"))
            .otherwise("application/octet-stream"),
            "error": F.coalesce(
                "error", F.when(date.try_cast("timestamp").isNull(), "impossible date")
            ),
        }
    )
    meets_min_size = (
        F.lit(False)
        if min_revisit_bytes is None
        else F.octet_length("payload") >= min_revisit_bytes
    )
    is_dedup_candidate = (
        is_http & meets_min_size & F.col("truncated").isNull() & F.col("error").isNull()
    )
    return records.withColumn(
        "revisit_key", F.when(is_dedup_candidate, F.col("payload_digest"))
    )


def _build_uuid5_record_id(name: Column) -> Column:
    """Return the version 5 UUID of ``name``, formatted as a WARC record ID."""
    hex_digest = F.sha1(F.concat(F.lit(_URL_NAMESPACE), name.cast("binary")))
    variant = F.translate(
        F.substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4
    )
    hyphenated = F.regexp_replace(
        hex_digest, r"(.{8})(.{4}).(.{3})(.{4})(.{12}).*", "$1-$2-5$3-$4-$5"
    )
    return F.concat(F.lit("<urn:uuid:"), F.overlay(hyphenated, variant, 20), F.lit(">"))


def _mark_revisits(records: DataFrame) -> DataFrame:
    is_revisit = F.col("original.record_id") != F.col("record_id")
    return records.withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise(
                F.col("record_type")
            ),
            "profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
            "refers_to": F.when(is_revisit, F.col("original.record_id")),
            "refers_to_target_uri": F.when(is_revisit, F.col("original.target_uri")),
            "refers_to_date": F.when(is_revisit, F.col("original.date")),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )

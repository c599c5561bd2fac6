"""Header-driven readers for delimited files with arbitrary column names, count and order."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speedspan.scaling.joins import join_lookup
from speedspan.sources.delimited import (
    RELATION_FILE,
    FileLayout,
    filter_non_empty_lines,
    read_records,
    split_fields,
)
from speedspan.sources.schemas import SchemaError
from speedspan.workspace import cut_lineage

# A valid relation file has each of these headers exactly once, ignoring ASCII case.
REQUIRED_HEADERS = ("Nama Segmen", "Nama Ruas")


def parse_fields_by_header(
    lines: DataFrame, file_keys: Sequence[str], separator: str = ";"
) -> DataFrame:
    """Explode a line table into one row per data line and header column, flagging valid relation files.

    Files with a missing or empty first line produce no rows. Fields beyond the header are ignored.
    """
    fields = split_fields(F.col("line_text"), separator)
    parsed_lines = filter_non_empty_lines(lines).select(
        *file_keys, "line_no", fields.alias("fields")
    )
    headers = parsed_lines.filter(F.col("line_no") == 1).select(
        *file_keys, F.col("fields").alias("headings")
    )
    headers = headers.withColumn("usable_as_relation", _has_required_headers())
    return (
        join_lookup(parsed_lines.filter(F.col("line_no") > 1), headers, file_keys)
        .select("*", F.posexplode("headings").alias("place", "heading"))
        .select(
            *file_keys,
            "line_no",
            (F.col("place") + 1).alias("column_no"),
            "heading",
            F.get("fields", "place").alias("field_text"),
            "usable_as_relation",
        )
    )


def read_relation(
    spark: SparkSession, path: str, full_quoting: bool = False
) -> DataFrame:
    """Read the relation files at ``path``, resolving each file's columns by header name. ``No`` is optional.

    Raises ``SchemaError`` if a required header is missing or duplicated in any file, or if no header is found.
    """
    headers = cut_lineage(_read_headers(spark, path, RELATION_FILE.separator))
    first_invalid = F.min(
        F.when(
            ~_has_required_headers(),
            F.struct("file_path", F.left("header", F.lit(200)).alias("header")),
        )
    )
    width, invalid_file = headers.agg(F.max(F.size("headings")), first_invalid).first()
    if invalid_file or not width:
        reason = (
            f"{invalid_file.file_path} has the header {invalid_file.header!r}"
            if invalid_file
            else f"{path} has no header"
        )
        raise SchemaError(
            f"a relation needs the headings {' and '.join(REQUIRED_HEADERS)} once each, but {reason}"
        )

    column_indices = {
        name: F.get(_header_indices(heading), 0)
        for name, heading in RELATION_FILE.heading_of.items()
    }
    records = read_records(spark, path, RELATION_FILE, width, full_quoting)
    indexed_records = join_lookup(
        records,
        headers.withColumns(column_indices).select("file_path", *column_indices),
        ["file_path"],
    )
    return indexed_records.select(
        "file_name", *(F.get("fields", name).alias(name) for name in column_indices)
    )


def read_with_file_header(
    spark: SparkSession, path: str, layout: FileLayout
) -> DataFrame:
    """Read the first file at ``path``, and all files with the same header, as string columns named by that header.

    Only the layout's separator affects the result. An empty file produces no rows and no columns.
    """
    headers = _read_headers(spark, path, layout.separator)
    first_file = headers.orderBy("file_path").first()
    if first_file is None:
        return spark.range(0).drop("id")
    matching_files = headers.filter(F.col("header") == first_file.header).select(
        "file_path"
    )
    records = join_lookup(
        read_records(spark, path, layout, len(first_file.headings)),
        matching_files,
        ["file_path"],
        "left_semi",
    )
    return records.select(
        *(
            F.get("fields", index).alias(name or "")
            for index, name in enumerate(first_file.headings)
        )
    )


def _read_headers(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Return each file's ``file_path``, its first line as ``header``, and that line parsed into ``headings``."""
    return (
        spark.read.text(path)
        .filter(F.col("_metadata.file_block_start") == 0)
        .select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("row_id"),
        )
        .groupBy("file_path")
        .agg(F.min_by("value", "row_id").alias("header"))
        .withColumn("headings", split_fields(F.col("header"), separator))
    )


def _header_indices(heading: str) -> Column:
    """Return the zero-based indices of ``heading`` in the ``headings`` array, ignoring ASCII case."""

    def index_if_match(candidate: Column, index: Column) -> Column:
        return F.when(
            F.translate(candidate, string.ascii_uppercase, string.ascii_lowercase)
            == heading.lower(),
            index,
        )

    return F.array_compact(F.transform("headings", index_if_match))


def _has_required_headers() -> Column:
    has_segment, has_section = (
        F.size(_header_indices(heading)) == 1 for heading in REQUIRED_HEADERS
    )
    return has_segment & has_section

"""Readers for delimited files with a header, from disk or from a line table (one row per line).

Fields are parsed as strings by position. Empty and missing fields become null, extra fields are
ignored, whitespace is preserved, and double-quoted fields may contain the separator.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speedspan.scaling.columns import with_pushdown_barrier
from speedspan.sources.schemas import to_ddl

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
# Options that make the CSV reader skip each file's header without splitting lines into fields.
_WHOLE_LINE_OPTIONS = {"sep": "\uffff\ufffe" * 8, "quote": ""}
# Multiline records require Spark's CSV parser, which needs an upper bound on the number of fields.
_MULTILINE_OPTIONS = {"multiLine": "true", "nullValue": "\0", "maxColumns": "4000000"}


@dataclass(frozen=True)
class FileLayout:
    """A delimited file format: separator, output column names and header names."""

    separator: str
    columns: tuple[str, ...]
    headings: tuple[str, ...]

    @property
    def header(self) -> str:
        return self.separator.join(self.headings)

    @property
    def options(self) -> dict[str, str]:
        return {
            "sep": self.separator,
            "escape": '"',
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }

    @property
    def heading_of(self) -> dict[str, str]:
        return dict(zip(self.columns, self.headings))


# The three file formats exchanged between offices.
RELATION_FILE = FileLayout(
    ";", ("nomor", "nama_segmen", "nama_ruas"), ("No", "Nama Segmen", "Nama Ruas")
)
VOLUME_FILE = FileLayout(
    ";",
    ("nama_segmen", "hour_start", "vehicle_class", "vehicles"),
    ("Segment", "Hour", "Class", "Vehicles"),
)
REPORT_FILE = FileLayout(
    ",",
    ("nama_segment", "waktu", "durasi_diatas_50"),
    ("Nama Segment", "waktu", "Durasi diatas 50%"),
)
# Published reports are named <prefix><run timestamp>.csv.
REPORT_PREFIX = "50_percent_speed_"
# Report rows are sorted by span duration ascending, nulls first.
REPORT_SORT_COLUMNS = ("durasi_diatas_50", "nama_segment")


def read_files(
    spark: SparkSession, path: str, layout: FileLayout, full_quoting: bool = False
) -> DataFrame:
    """Read the data lines of the files at ``path`` as ``file_name`` plus the layout's columns.

    With ``full_quoting``, quoted fields may also span lines or be empty strings, so any value
    round-trips through a file. The trade-off is that files are no longer splittable across tasks, and
    Spark's parser fails on records with more than four million fields.
    """
    return read_records(spark, path, layout, len(layout.columns), full_quoting).select(
        "file_name", *_named_field_columns(layout)
    )


def read_records(
    spark: SparkSession,
    path: str,
    layout: FileLayout,
    width: int,
    full_quoting: bool = False,
) -> DataFrame:
    """Read each data line as ``file_path``, ``file_name`` and an array of up to ``width`` leading ``fields``."""
    reader = spark.read.options(header=True, **layout.options)
    if full_quoting:
        column_names = [*layout.headings, *map(str, range(width))][:width]
        raw_df = reader.options(**_MULTILINE_OPTIONS).csv(
            path, _string_schema(*column_names)
        )
        fields = F.array(*column_names)
    else:
        raw_df = reader.options(**_WHOLE_LINE_OPTIONS).csv(
            path, _string_schema(layout.header)
        )
        fields = split_fields(raw_df[0], layout.separator, width)
    return raw_df.select(
        "_metadata.file_path",
        "_metadata.file_name",
        F.explode(F.array(fields)).alias("fields"),
    )


def parse_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse a line table's data lines into columns, flagging rows with the wrong field count as ``ragged``."""
    width = len(layout.columns)
    fields = split_fields(F.col("line_text"), layout.separator, width + 1)
    return with_pushdown_barrier(
        filter_non_empty_lines(lines).filter(F.col("line_no") > 1), fields=fields
    ).select(
        *lines.columns,
        *_named_field_columns(layout),
        (F.size("fields") != width).alias("ragged"),
    )


def filter_non_empty_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines from a line table and strip the trailing carriage return from the rest."""
    text = F.col("line_text")
    stripped_text = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return lines.filter(~text.isin("", "\r")).withColumn("line_text", stripped_text)


def split_fields(line: Column, separator: str, limit: int | None = None) -> Column:
    """Split a line into an array of fields, keeping only the first ``limit`` if given."""
    escaped_sep = re.escape(separator)
    field_pattern = f"({_QUOTED_FIELD_PATTERN}|[^{escaped_sep}]*+){escaped_sep}"
    line = F.concat(line, F.lit(separator))
    if limit:
        line = F.regexp_extract(line, f"(?:{field_pattern}){{1,{limit}}}+", 0)

    def parse_field(raw_field: Column) -> Column:
        unquoted = F.replace(
            F.substring(raw_field, 2, F.length(raw_field) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = raw_field.startswith('"') & raw_field.rlike(
            rf"\A{_QUOTED_FIELD_PATTERN}\z"
        )
        return (
            F.when(raw_field.isin("", '""'), None)
            .when(is_quoted, unquoted)
            .otherwise(raw_field)
        )

    return F.transform(F.regexp_extract_all(line, F.lit(field_pattern), 1), parse_field)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a line table: ``folder``, ``file_name``, ``issued_on``, ``line_no``, ``line_text``.

    ``issued_on`` is the file's modification date. Large files remain splittable across tasks:
    lines are numbered within each split, then offset by the line count of the preceding splits.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        *(f"_metadata.{name}" for name in split_keys),
        F.to_date("_metadata.file_modification_time").alias("issued_on"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line_text"),
    )
    decoded_path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    split_offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("row_id").alias("last_id"))
        .select(
            *split_keys,
            F.regexp_extract(decoded_path, "(.*)/", 1).alias("folder"),
            F.substring_index(decoded_path, "/", -1).alias("file_name"),
            (cumulative_lines - F.col("last_id")).alias("shift"),
        )
    )
    return lines.join(split_offsets, split_keys).select(
        "folder",
        "file_name",
        "issued_on",
        (F.col("row_id") + F.col("shift")).alias("line_no"),
        "line_text",
    )


def _named_field_columns(layout: FileLayout) -> list[Column]:
    return [
        F.get("fields", index).alias(name) for index, name in enumerate(layout.columns)
    ]


def _string_schema(*names: str) -> str:
    return to_ddl(dict.fromkeys(names, "string"))

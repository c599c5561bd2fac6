"""Operators for the archive of published reports, stored as one row per line of each office's files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedspan.functions import clock
from speedspan.functions.clock import YEAR_PATTERN
from speedspan.functions.text import decimal_number, is_full_match
from speedspan.scaling.blocks import (
    BLOCK_BITS,
    find_consecutive_runs,
    with_adjacent_values,
)
from speedspan.scaling.joins import join_lookup
from speedspan.scaling.ranks import with_row_number
from speedspan.sources.delimited import REPORT_FILE, REPORT_PREFIX, parse_lines
from speedspan.workspace import cut_lineage

# Timestamp formats that have been used in report file names, each mapped to its matching regex.
TIMESTAMP_PATTERNS = {
    "yyyy-MM-dd_HH-mm-ss": rf"{YEAR_PATTERN}-\d\d-\d\d_\d\d-\d\d-\d\d",
    "yyyy-MM-dd_HH:mm:ss": rf"{YEAR_PATTERN}-\d\d-\d\d_\d\d:\d\d:\d\d",
    "dd-MMM-yyyy_HH-mm-ss": rf"\d\d-[A-Za-z]{{3}}-{YEAR_PATTERN}_\d\d-\d\d-\d\d",
    "dd-MM-yyyy": rf"\d\d-\d\d-{YEAR_PATTERN}",
}
# The current file name format for runs, which sorts chronologically.
_RUN_FILE_PATTERN = REPORT_PREFIX + r"\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d\.csv"

_FILE_KEY = ["folder", "file_name"]


def with_duration(df: DataFrame) -> DataFrame:
    """Cast the duration column of report rows to a number, or null if it is not numeric."""
    return df.withColumn("durasi_diatas_50", decimal_number("durasi_diatas_50"))


def parse_report_rows(lines: DataFrame) -> DataFrame:
    """Parse each report data line into its folder, file name, line number and three values."""
    return with_duration(parse_lines(lines, REPORT_FILE)).select(
        *_FILE_KEY, "line_no", *REPORT_FILE.columns
    )


def run_time(file_name: str = "file_name") -> Column:
    """Parse the run timestamp from a report file name, or return null if none of :data:`TIMESTAMP_PATTERNS` match."""
    timestamp_text = F.regexp_extract(file_name, rf"^{REPORT_PREFIX}(.*)\.csv\z", 1)
    return clock.seconds_to_timestamp(
        F.coalesce(
            *(
                clock.parse_epoch_seconds(timestamp_text, *pattern)
                for pattern in TIMESTAMP_PATTERNS.items()
            )
        )
    )


def build_file_catalog(lines: DataFrame) -> DataFrame:
    """List each file with its run time, data line count and the earliest identical file in its folder.

    Files are compared by fingerprint, so no file is ever collected into a single task. Lines are
    shuffled only for files with gaps in their line numbers, which must be renumbered.
    """
    files = cut_lineage(_summarise_files(lines, "line_no"))
    files_with_gaps = files.filter(F.col("has_gaps")).select(*_FILE_KEY)
    if not files_with_gaps.isEmpty():
        lines_to_renumber = join_lookup(lines, files_with_gaps, _FILE_KEY, "left_semi")
        renumbered = with_row_number(
            lines_to_renumber,
            _FILE_KEY,
            "line_no",
            bucket=F.shiftright("line_no", BLOCK_BITS),
        )
        files = cut_lineage(
            files.filter(~F.col("has_gaps")).unionByName(
                _summarise_files(renumbered, "row_no")
            )
        )
    originals = files.groupBy("folder", "fingerprint").agg(
        F.min(F.struct(F.isnull("run_time"), "run_time", "file_name"))[
            "file_name"
        ].alias("original_file"),
        F.count("*").alias("copies"),
    )
    return join_lookup(files, originals, ["folder", "fingerprint"]).select(
        *_FILE_KEY, "run_time", "data_lines", "original_file", "copies"
    )


def diff_consecutive_runs(lines: DataFrame) -> DataFrame:
    """Return the segments that each run added, removed or changed since the previous run in its folder.

    Every file in the current name format is a run, even if it is empty. If a segment appears more than
    once in a file, its first line is used.
    """
    lines = lines.filter(is_full_match("file_name", _RUN_FILE_PATTERN))
    run_day = F.substring("file_name", len(REPORT_PREFIX) + 1, len("yyyy-MM-dd"))
    runs = cut_lineage(
        with_adjacent_values(
            lines.select(*_FILE_KEY).distinct(), ["folder"], "file_name", block=run_day
        )
    )
    values = F.struct("waktu", F.col("durasi_diatas_50").alias("minutes")).alias(
        "values"
    )
    entries = (
        parse_report_rows(lines)
        .filter(F.isnotnull("nama_segment"))
        .select(*_FILE_KEY, "nama_segment", F.struct("line_no", values).alias("entry"))
    )

    # Emit each entry twice: as the new side of its own run's diff and as the old side of the next run's.
    comparisons = F.stack(
        F.lit(2),
        "previous",
        "file_name",
        F.lit(True),
        "file_name",
        "next",
        F.lit(False),
    )
    diff_sides = join_lookup(entries, runs, _FILE_KEY, typical=lines).select(
        "folder",
        "nama_segment",
        "entry",
        comparisons.alias("previous_file", "file_name", "is_new"),
    )
    is_new, entry = F.col("is_new"), F.col("entry")
    return (
        diff_sides.dropna(subset=["previous_file", "file_name"])
        .groupBy(*_FILE_KEY, "nama_segment", "previous_file")
        .agg(
            F.min(F.when(~is_new, entry))["values"].alias("old"),
            F.min(F.when(is_new, entry))["values"].alias("new"),
        )
        .filter(~F.equal_null("old", "new"))
        .select(
            *_FILE_KEY,
            "nama_segment",
            "previous_file",
            F.when(F.isnull("old"), "added")
            .when(F.isnull("new"), "removed")
            .otherwise("changed")
            .alias("change_kind"),
            F.col("old.waktu").alias("old_waktu"),
            F.col("new.waktu").alias("new_waktu"),
            F.col("old.minutes").alias("old_minutes"),
            F.col("new.minutes").alias("new_minutes"),
        )
    )


def find_streaks(lines: DataFrame, min_days: int = 3) -> DataFrame:
    """Find segments listed in an office's timestamped reports on at least ``min_days`` consecutive days."""
    run_days = (
        lines.select("file_name")
        .distinct()
        .withColumn("day_no", F.unix_date(F.to_date(run_time())))
    )
    reported_segments = parse_report_rows(lines).select(*_FILE_KEY, "nama_segment")
    segment_days = (
        join_lookup(reported_segments, run_days, ["file_name"], typical=lines)
        .drop("file_name")
        .dropna()
        .distinct()
    )
    return find_consecutive_runs(
        segment_days, ["folder", "nama_segment"], "day_no", min_length=min_days
    ).select(
        "folder",
        "nama_segment",
        F.date_from_unix_date("run_start").alias("first_date"),
        F.date_from_unix_date("run_end").alias("last_date"),
        F.col("run_length").alias("days"),
    )


def _summarise_files(lines: DataFrame, position_col: str) -> DataFrame:
    """Aggregate lines to one row per file, fingerprinted by 180 bits of the XOR of each numbered line's SHA-256."""
    digest = F.sha2(F.concat_ws(":", position_col, "line_text"), 256)
    digest_chunks = (
        F.conv(F.substring("digest", start, 15), 16, 10).cast("bigint")
        for start in (1, 16, 31)
    )
    return (
        lines.withColumn("digest", digest)
        .groupBy(*_FILE_KEY)
        .agg(
            F.count_if((F.col("line_no") > 1) & (F.col("line_text") != "")).alias(
                "data_lines"
            ),
            F.array(F.count("*"), *map(F.bit_xor, digest_chunks)).alias("fingerprint"),
            ((F.min(position_col) != 1) | (F.max(position_col) != F.count("*"))).alias(
                "has_gaps"
            ),
        )
        .withColumn("run_time", run_time())
    )

"""Publish the report as a single sorted CSV file named after its run time.

Sorting and formatting run in parallel and produce ordered part files. These are concatenated with a
byte copy in constant memory, and the result is renamed to its final name only once it is complete.
"""

import functools
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from speedspan.sinks.filesystem import FileSystem
from speedspan.sinks.folders import require_replaceable
from speedspan.sources.delimited import REPORT_FILE, REPORT_SORT_COLUMNS, REPORT_PREFIX

_HEADER_LINE = REPORT_FILE.header + "\n"
_CSV_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "compression": "none",
    **REPORT_FILE.options,
}
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*c(\d+)\.csv")
_MAX_CONCURRENT_COPIES = 8


def report_file_name(run_time: datetime | date) -> str:
    """Return the report file name for a run. A date is treated as midnight at the start of that day."""
    return f"{REPORT_PREFIX}{run_time:%Y-%m-%d_%H-%M-%S}.csv"


def write_report_folder(report: DataFrame, folder: str) -> None:
    """Overwrite the folder with the report as globally sorted CSV part files."""
    require_replaceable(report.sparkSession, folder)
    _sorted_writer(report).csv(folder, mode="overwrite")


def publish_folder(
    spark: SparkSession, folder: str, archive_dir: str, run_time: datetime
) -> str:
    """Concatenate a report folder's part files into one file in the archive, and return its path."""
    fs = FileSystem(spark, archive_dir)
    parts = _list_part_files(FileSystem(spark, folder), folder)
    if not parts:
        raise FileNotFoundError(f"no report to publish in {folder}")
    target = f"{archive_dir}/{report_file_name(run_time)}"
    with fs.staging(archive_dir) as staging_dir:
        fs.rename(_concat_parts(fs, parts, staging_dir), target)
    return target


def publish_runs(
    reports: DataFrame, archive_dir: str, run_dates: Sequence[date]
) -> list[str]:
    """Publish one file per run date from a DataFrame with a ``run_date`` column, in a single Spark job.

    Part files for different dates are concatenated concurrently, and the results are published in ``run_dates`` order.
    """
    fs = FileSystem(reports.sparkSession, archive_dir)
    targets = [f"{archive_dir}/{report_file_name(run_date)}" for run_date in run_dates]
    with fs.staging(archive_dir) as staging_dir:
        _sorted_writer(reports, "run_date").partitionBy("run_date").csv(
            f"{staging_dir}/runs"
        )
        partition_dirs = (
            f"{staging_dir}/runs/run_date={run_date}" for run_date in run_dates
        )
        with ThreadPoolExecutor(_MAX_CONCURRENT_COPIES) as pool:
            for staged_path, target in zip(
                pool.map(functools.partial(_ensure_single_file, fs), partition_dirs),
                targets,
            ):
                fs.rename(staged_path, target)
    return targets


def _ensure_single_file(files: FileSystem, folder: str) -> str:
    """Return the path of one CSV file with all the folder's rows; header-only if the folder is empty or missing."""
    parts = _list_part_files(files, folder)
    if not parts:
        files.write_text(f"{folder}/empty.csv", _HEADER_LINE)
        return f"{folder}/empty.csv"
    return parts[0] if len(parts) == 1 else _concat_parts(files, parts, folder)


def _sorted_writer(report: DataFrame, *partition_cols: str) -> DataFrameWriter:
    sorted_df = report.select(*partition_cols, *REPORT_FILE.columns).orderBy(
        *partition_cols, *REPORT_SORT_COLUMNS
    )
    return sorted_df.withColumnsRenamed(REPORT_FILE.heading_of).write.options(
        **_CSV_OPTIONS
    )


def _list_part_files(files: FileSystem, folder: str) -> list[str]:
    """List the part files in row order: by task number, then by the task's file counter."""
    matches = filter(None, map(_PART_FILE_PATTERN.fullmatch, files.names(folder)))
    return [
        f"{folder}/{match[0]}"
        for match in sorted(matches, key=lambda match: (int(match[1]), int(match[2])))
    ]


def _concat_parts(files: FileSystem, parts: Sequence[str], folder: str) -> str:
    path = f"{folder}/joined.csv"
    files.concatenate(parts, path, header_bytes=len(_HEADER_LINE.encode()))
    return path

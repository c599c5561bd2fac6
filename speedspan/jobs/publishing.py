"""Publish the exceedance report: nightly runs, backfills, and JSON export for downstream systems."""

import json
import math
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FractionalType, IntegralType

from speedspan.functions.traffic import THRESHOLD, exceeds
from speedspan.operators.archive import with_duration
from speedspan.operators.readings import with_baseline, cast_numeric_columns
from speedspan.operators.report import (
    enriched_exceedances,
    build_exceedance_report,
    build_nightly_reports,
)
from speedspan.settings import Settings
from speedspan.sinks.filesystem import FileSystem
from speedspan.sinks.folders import preview, write_json_lines
from speedspan.sinks.report_files import (
    publish_folder,
    publish_runs,
    report_file_name,
    write_report_folder,
)
from speedspan.sources.database import Database, extract_readings
from speedspan.sources.delimited import (
    RELATION_FILE,
    REPORT_FILE,
    REPORT_SORT_COLUMNS,
    VOLUME_FILE,
    read_files,
)
from speedspan.sources.headers import read_with_file_header, read_relation


def run_report(
    spark: SparkSession,
    settings: Settings,
    run_time: datetime | None = None,
    previews: bool = False,
) -> str:
    """Run the main job: overwrite the report directory, archive a timestamped file, and return its path.

    The source is read once. Previews are opt-in because they trigger additional reads.
    Raises ``SchemaError`` before writing anything if the relation file is missing required headers.
    """
    if isinstance(settings.readings, Database):
        readings = extract_readings(spark, settings.readings)
        candidates_df = push_down_threshold_filter(readings, settings.threshold)
    else:
        readings = candidates_df = spark.read.parquet(settings.readings)
    candidates_df = cast_numeric_columns(candidates_df, for_comparing=True)
    relation = read_relation(
        spark, settings.relation_path, settings.relation_full_quoting
    )
    if settings.trim_relation_names:
        relation = relation.withColumn("nama_segmen", F.trim("nama_segmen"))
    report_df = build_exceedance_report(candidates_df, relation, settings.threshold)

    if previews:
        preview("Readings", with_baseline(cast_numeric_columns(readings)))
        preview(
            "Relation",
            read_with_file_header(spark, settings.relation_path, RELATION_FILE),
        )
        if settings.volume_path:
            preview(
                "Volumes",
                read_with_file_header(spark, settings.volume_path, VOLUME_FILE),
            )
        preview(
            "Exceeding readings",
            enriched_exceedances(candidates_df, relation, settings.threshold),
        )
        preview("Report", report_df.orderBy(*REPORT_SORT_COLUMNS))

    return publish_report(
        report_df, settings.report_folder, settings.archive_folder, run_time
    )


def publish_report(
    report_df: DataFrame,
    output_dir: str,
    archive_dir: str,
    run_time: datetime | None = None,
) -> str:
    """Overwrite ``output_dir`` with the report as CSV, archive it as a single file, and return that file's path."""
    write_report_folder(report_df, output_dir)
    return publish_folder(
        report_df.sparkSession, output_dir, archive_dir, run_time or datetime.now()
    )


def push_down_threshold_filter(readings: DataFrame, threshold: float) -> DataFrame:
    """Push the threshold filter down to the database. No filter is applied if the column is stored as text.

    Spark only pushes down a comparison when the column does not need a cast.
    """
    percent = F.col("rata2_prosen_kec")
    match readings.schema["rata2_prosen_kec"].dataType:
        case IntegralType():
            return readings.filter(percent >= math.ceil(threshold))
        case DecimalType():
            return readings.filter(percent >= Decimal(str(threshold)))
        case FractionalType():
            return readings.filter(percent >= threshold)
    return readings


def backfill_reports(
    readings: DataFrame,
    relation: DataFrame,
    archive_dir: str,
    threshold: float = THRESHOLD,
    last_run: date = date.max,
) -> list[str]:
    """Backfill nightly reports missing from the archive, up to ``last_run``, and return the new file paths.

    A run is due at midnight after each day on which readings arrived, and covers everything
    received by then. The archive records each day's count of exceeding readings. If a day's count
    has since increased, all subsequent runs are republished and their previous files are moved
    to the ``_superseded`` directory.
    """
    fs = FileSystem(readings.sparkSession, archive_dir)
    fs.make_folder(archive_dir)
    exceedance_count = F.count_distinct(F.when(exceeds(threshold), F.col("reading_id")))
    counts_by_run = dict(
        sorted(
            readings.groupBy(F.date_add(F.to_date("received_at"), 1))
            .agg(exceedance_count)
            .collect()
        )
    )
    stale_runs = _invalidate_stale_reports(fs, archive_dir, counts_by_run)
    published_files = set(fs.names(archive_dir))
    missing_runs = [
        run
        for run in counts_by_run
        if report_file_name(run) not in published_files
        and (run <= last_run or run in stale_runs)
    ]
    if not missing_runs:
        return []
    return publish_runs(
        build_nightly_reports(readings, relation, missing_runs, threshold),
        archive_dir,
        missing_runs,
    )


def _invalidate_stale_reports(
    fs: FileSystem, archive_dir: str, counts_by_run: dict[date, int]
) -> list[date]:
    """Move stale reports to ``_superseded``, record the current counts, and return the stale run dates.

    ``counts_by_run`` maps each run date to the number of exceeding readings received the day before.
    Reports are moved first, so a crash at any point leaves every file either current or detectably stale.
    """
    state_dir = f"{archive_dir}/.arrivals"
    versions = fs.numbered(state_dir)
    current_counts = {run.isoformat(): count for run, count in counts_by_run.items()}
    recorded_counts = (
        json.loads(fs.read_text(f"{state_dir}/{versions[-1]}"))
        if versions
        else current_counts
    )
    first_stale_run = min(
        (
            run
            for run, count in counts_by_run.items()
            if count > recorded_counts.get(run.isoformat(), 0)
        ),
        default=date.max,
    )
    stale_runs = [
        run
        for run in counts_by_run
        if run >= first_stale_run
        and fs.exists(f"{archive_dir}/{report_file_name(run)}")
    ]
    for run in stale_runs:
        fs.make_folder(superseded_dir := f"{archive_dir}/_superseded/{len(versions)}")
        fs.rename(
            f"{archive_dir}/{report_file_name(run)}",
            f"{superseded_dir}/{report_file_name(run)}",
        )
    if recorded_counts != current_counts or not versions:
        fs.write_text(f"{state_dir}/{len(versions)}", json.dumps(current_counts))
    return stale_runs


def read_reports(
    spark: SparkSession, path: str, full_quoting: bool = False
) -> DataFrame:
    """Read published report files, including ``file_name`` and a numeric duration."""
    return with_duration(read_files(spark, path, REPORT_FILE, full_quoting))


def convert_reports(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    previews: bool = False,
    full_quoting: bool = False,
) -> DataFrame:
    """Convert the CSV reports at ``source_path`` to JSON Lines, overwriting ``output_dir``."""
    return export_json(
        read_reports(spark, source_path, full_quoting).drop("file_name"),
        output_dir,
        previews,
    )


def export_json(
    report_df: DataFrame, output_dir: str, previews: bool = False
) -> DataFrame:
    """Overwrite ``output_dir`` with the report as JSON Lines, using the published headers as field names.

    Returns the rows read back from the output.
    """
    written_df = write_json_lines(
        report_df.withColumnsRenamed(REPORT_FILE.heading_of), output_dir
    )
    if previews:
        preview("JSON lines", report_df.sparkSession.read.text(output_dir))
    return written_df.toDF(*report_df.columns)

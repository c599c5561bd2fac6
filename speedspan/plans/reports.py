"""Plans for the exceedance report variants, their underlying detail rows, and the report archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from speedspan.jobs import publishing
from speedspan.jobs.incremental import DailyReport, IncrementalReport
from speedspan.operators import archive, readings, report
from speedspan.sources.delimited import REPORT_FILE, REPORT_SORT_COLUMNS
from speedspan.sources.tables import Tables
from speedspan.workspace import resolve_job_folder


def exceedance_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each listed segment first reached 50 percent and the minutes until its last exceedance."""
    tables = Tables(spark, data_dir)
    return report.build_exceedance_report(tables.readings, tables.relation).orderBy(
        *REPORT_SORT_COLUMNS
    )


def shortest_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty rows of the report: the segments with the shortest spans."""
    tables = Tables(spark, data_dir)
    return report.get_shortest_spans(
        report.build_exceedance_report(tables.readings, tables.relation)
    )


def exceedance_report_text_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from staged readings, whose numeric fields are strings and may be malformed."""
    tables = Tables(spark, data_dir)
    return report.build_exceedance_report(
        readings.cast_numeric_columns(tables.staged_readings, for_comparing=True),
        tables.relation,
    )


def exceedance_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report at thresholds from 30 to 80 to show its sensitivity to the default of 50."""
    tables = Tables(spark, data_dir)
    return report.sweep_thresholds(tables.readings, tables.relation)


def report_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows based on readings that were later corrected, with their corrected values."""
    tables = Tables(spark, data_dir)
    return report.compute_correction_impact(tables.readings, tables.relation)


def exceedance_report_json(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the report with full timestamps as JSON Lines, and return the written rows."""
    tables = Tables(spark, data_dir)
    report_rows = report.build_timestamped_report(tables.readings, tables.relation)
    return publishing.export_json(
        report_rows, resolve_job_folder(spark, work_dir, "report_json")
    )


def published_report_json(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run both daily jobs in sequence: publish the report as a CSV file, then convert it to JSON Lines.

    The conversion reads the CSV part files rather than the concatenated file, so it runs in parallel.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_job_folder(spark, work_dir, "published")
    report_rows = report.build_exceedance_report(tables.readings, tables.relation)
    publishing.publish_report(
        report_rows, f"{output_dir}/report", f"{output_dir}/archive"
    )
    return publishing.convert_reports(
        spark, f"{output_dir}/report", f"{output_dir}/json", full_quoting=True
    )


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    last_run: date = date.max,
) -> DataFrame:
    """Backfill missing or stale nightly reports, and return the rows of all report files."""
    tables = Tables(spark, data_dir)
    archive_dir = resolve_job_folder(spark, work_dir, "archive")
    publishing.backfill_reports(
        tables.readings, tables.relation, archive_dir, last_run=last_run
    )
    return publishing.read_reports(spark, archive_dir, full_quoting=True)


def exceedance_report_incremental(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally merge unprocessed readings into the stored report, in weekly batches."""
    tables = Tables(spark, data_dir)
    incremental_report = IncrementalReport(
        spark, resolve_job_folder(spark, work_dir, "running_report")
    )
    incremental_report.catch_up(tables.readings, tables.relation)
    return incremental_report.read()


def exceedance_daily_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the daily report, overwriting only the dates affected by new readings."""
    tables = Tables(spark, data_dir)
    daily_report = DailyReport(
        spark, resolve_job_folder(spark, work_dir, "daily_report")
    )
    daily_report.catch_up(tables.readings, tables.relation)
    return daily_report.read()


def readings_baseline_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL view ``readings_baseline``, with trimmed names and the twelve-week mean."""
    return readings.register_baseline_view(Tables(spark, data_dir).readings)


def clock_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reading's 12-hour time string into a timestamp, a 24-hour string and epoch seconds."""
    return readings.parse_clock(Tables(spark, data_dir).readings)


def enriched_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each exceeding reading with its section, twelve-week mean and 24-hour time."""
    tables = Tables(spark, data_dir)
    return report.enriched_exceedances(tables.readings, tables.relation)


def enriched_exceedances_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each exceeding reading with its section and its times for the previous twelve weeks."""
    tables = Tables(spark, data_dir)
    return report.enriched_exceedances_wide(tables.readings, tables.relation)


def first_exceedance_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full row of the first reading to reach 50 percent for each listed segment."""
    tables = Tables(spark, data_dir)
    return report.get_first_exceedances(tables.readings, tables.relation)


def section_exceedance_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each exceeding reading to its segment's section as of the reading date."""
    tables = Tables(spark, data_dir)
    return report.join_sections_as_of(tables.readings, tables.relation_lines)


def report_csv_to_json(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    previews: bool = False,
) -> DataFrame:
    """Convert the archived reports to JSON Lines, and return their rows with the source file name."""
    report_rows = archive.parse_report_rows(Tables(spark, data_dir).report_lines).drop(
        "line_no"
    )
    publishing.export_json(
        report_rows.select(*REPORT_FILE.columns),
        resolve_job_folder(spark, work_dir, "archive_json"),
        previews,
    )
    return report_rows


def report_archive_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each published file with its run time, its size and the file it duplicates, if any."""
    return archive.build_file_catalog(Tables(spark, data_dir).report_lines)


def report_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments that were added, removed or changed between consecutive published runs."""
    return archive.diff_consecutive_runs(Tables(spark, data_dir).report_lines)


def report_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments that appear in an office's published reports on three or more consecutive days."""
    return archive.find_streaks(Tables(spark, data_dir).report_lines)

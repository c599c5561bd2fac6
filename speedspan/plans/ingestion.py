"""Plans that load, upsert and validate the readings, the relation and the volume files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedspan.jobs import loads
from speedspan.jobs.merges import ReadingsTable, RelationTable, VolumesTable
from speedspan.operators import history, quality, relation, uptime
from speedspan.sinks.folders import preview, write_table
from speedspan.sources.headers import parse_fields_by_header
from speedspan.sources.schemas import SPEED_READINGS, require_schema
from speedspan.sources.tables import Tables
from speedspan.workspace import resolve_job_folder


def readings_clean_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one corrected reading per segment and time, partitioned by date, and quarantine invalid rows."""
    source = Tables(spark, data_dir).as_stored("speed_readings")
    return loads.load_readings(
        source, resolve_job_folder(spark, work_dir, "clean_readings")
    ).loaded.drop("reading_date")


def staged_readings_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cast staged readings, load valid rows, quarantine the rest, and return all rows with their validation status."""
    source = Tables(spark, data_dir).as_stored("staged_readings")
    load_result = loads.load_uploads(
        source, resolve_job_folder(spark, work_dir, "uploads")
    )
    return load_result.all_rows().select(
        "staged_id",
        "nama_segment",
        "reading_time",
        "kec_saat_ini",
        "rata2_prosen_kec",
        "avg_kec",
        "junk_values",
        "verdict",
    )


def volume_file_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the volume files into a typed table, quarantine invalid lines, and return both valid and invalid rows."""
    load_result = loads.load_volume_lines(
        Tables(spark, data_dir).volume_lines,
        resolve_job_folder(spark, work_dir, "volumes"),
    )
    return load_result.all_rows().drop("line_text")


def relation_file_load(
    spark: SparkSession, data_dir: str, previews: bool = False
) -> DataFrame:
    """Parse the semicolon-delimited files that map segments to sections, keeping all fields as strings."""
    relation_rows = relation.parse_relation_lines(
        Tables(spark, data_dir).relation_lines
    )
    if previews:
        preview("Relation", relation_rows)
    return relation_rows


def semicolon_files_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every field of the relation and volume files using each file's header, and flag the relation files."""
    tables = Tables(spark, data_dir)
    relation_lines, volume_lines = (
        lines.select(
            F.lit(table_name).alias("source_table"), "file_name", "line_no", "line_text"
        )
        for table_name, lines in (
            ("relation_lines", tables.relation_lines),
            ("volume_lines", tables.volume_lines),
        )
    )
    return parse_fields_by_header(
        relation_lines.unionByName(volume_lines), ["source_table", "file_name"]
    )


def twelve_week_table_build(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each staged reading as a wide row with its segment's speeds from the previous twelve weeks."""
    tables = Tables(spark, data_dir)
    wide_readings = history.with_earlier_weeks(tables.staged_readings, tables.readings)
    return write_table(
        wide_readings, resolve_job_folder(spark, work_dir, "twelve_week_table")
    )


def readings_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert staged readings into the stored readings, keyed by segment and time."""
    tables = Tables(spark, data_dir)
    target = ReadingsTable(
        spark, resolve_job_folder(spark, work_dir, "stored_readings")
    )
    if not target.table.started:
        target.store(tables.readings)
    target.merge(tables.staged_readings)
    return target.read()


def relation_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the revision files to a stored copy of the relation."""
    tables = Tables(spark, data_dir)
    target = RelationTable(
        spark, resolve_job_folder(spark, work_dir, "stored_relation")
    )
    if not target.table.started:
        target.store(tables.relation)
    target.merge(tables.relation_lines)
    return target.read()


def volume_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the volume files and upsert their valid rows into the stored vehicle counts."""
    tables = Tables(spark, data_dir)
    target = VolumesTable(spark, resolve_job_folder(spark, work_dir, "stored_volumes"))
    if not target.table.started:
        target.store(tables.volume_counts)
    target.merge(
        loads.load_volume_lines(
            tables.volume_lines, resolve_job_folder(spark, work_dir, "volumes")
        ).loaded
    )
    return target.read()


def relation_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the effective-dated history of each segment's section assignment."""
    section_history = relation.build_section_history(
        Tables(spark, data_dir).relation_lines
    )
    return write_table(
        section_history, resolve_job_folder(spark, work_dir, "relation_history")
    )


def readings_quality_checks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate the readings schema, then write the number of rows that fail each data quality check."""
    tables = Tables(spark, data_dir)
    source = require_schema(tables.as_stored("speed_readings"), SPEED_READINGS)
    results = quality.quality_checks(source, tables.relation)
    return write_table(results, resolve_job_folder(spark, work_dir, "quality_checks"))


def relation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find relation rows that would cause a join to drop or duplicate readings."""
    return relation.find_conflicts(Tables(spark, data_dir).relation)


def segment_key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted segments that have readings, with a suggested match, and listed segments that have none."""
    tables = Tables(spark, data_dir)
    return quality.reconcile_names(tables.readings, tables.relation)


def detector_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed segment's weekly uptime: the share of its section's polls that it answered."""
    tables = Tables(spark, data_dir)
    return uptime.compute_detector_uptime(
        tables.readings, tables.relation, tables.schedule
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise arrival delays per day, to help decide how long a report should wait for late data."""
    return quality.summarise_arrival_delays(Tables(spark, data_dir).readings)

"""Plans that run the streaming jobs over stored tables until all available data is processed.

Order-independent jobs read the table's files in place. Jobs that depend on arrival order consume a
replay of the table, and are stopped and resumed between replay batches.
"""

from collections.abc import Iterator
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from speedspan.functions.traffic import WEEK_SPEED_COLUMNS, WEEK_TIME_COLUMNS
from speedspan.sinks.filesystem import FileSystem
from speedspan.sources.schemas import SPEED_READINGS, VOLUME_COUNTS, to_ddl
from speedspan.sources.tables import Tables
from speedspan.streaming.aggregates import (
    ExceedanceSessionsJob,
    LatestStatusJob,
    ExceedanceReportJob,
    SectionWindowsJob,
)
from speedspan.streaming.feeds import ExceedanceFeedJob, SpeedVolumeJoinJob
from speedspan.streaming.inbox import read_file_stream, replay
from speedspan.streaming.monitors import AlertJob, SilenceDetectionJob
from speedspan.streaming.runtime import StreamJob
from speedspan.workspace import resolve_job_folder

MAX_BATCH_BYTES = 256 << 30

_REPLAY_SCHEMA = {
    name: dtype
    for name, dtype in SPEED_READINGS.items()
    if name not in WEEK_TIME_COLUMNS + WEEK_SPEED_COLUMNS
}


def stream_exceedance_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored exceedance report from the readings stream."""
    tables = Tables(spark, data_dir)
    job = ExceedanceReportJob(spark, resolve_job_folder(spark, work_dir, "live_report"))
    job.catch_up(_stream_readings_table(tables), tables.relation)
    return job.read()


def stream_latest_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each segment's latest reading."""
    tables = Tables(spark, data_dir)
    job = LatestStatusJob(spark, resolve_job_folder(spark, work_dir, "latest_status"))
    job.catch_up(_stream_readings_table(tables))
    return job.read()


def stream_enriched_exceedances(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish each exceedance reading once per section to a JSON Lines feed."""
    tables = Tables(spark, data_dir)
    job = ExceedanceFeedJob(
        spark, resolve_job_folder(spark, work_dir, "exceedance_feed")
    )
    job.catch_up(_stream_readings_table(tables), tables.relation, tables.readings)
    return job.read()


def stream_speed_volume_join(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join the stream of exceedance readings with the stream of vehicle counts."""
    tables = Tables(spark, data_dir)
    counts_stream = read_file_stream(
        spark, tables.path("volume_counts"), VOLUME_COUNTS, MAX_BATCH_BYTES
    )
    job = SpeedVolumeJoinJob(
        spark, resolve_job_folder(spark, work_dir, "speed_volume_matches")
    )
    job.catch_up(_stream_readings_table(tables), counts_stream, tables.readings)
    return job.read()


def stream_section_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate speed and exceedance counts per section over 15-minute sliding windows."""
    tables = Tables(spark, data_dir)
    job = SectionWindowsJob(
        spark, resolve_job_folder(spark, work_dir, "section_windows")
    )
    for stream, batch_df in _replay_readings(tables, job):
        job.catch_up(stream, tables.relation, batch_df)
    return job.read()


def stream_exceedance_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionise each segment's streaming exceedances and report the span of each session."""
    job = ExceedanceSessionsJob(spark, resolve_job_folder(spark, work_dir, "sessions"))
    for stream, _ in _replay_readings(Tables(spark, data_dir), job):
        job.catch_up(stream)
    return job.read()


def stream_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Raise one alert when a segment reaches 50 percent, and clear it below 40."""
    job = AlertJob(spark, resolve_job_folder(spark, work_dir, "alerts"))
    for stream, _ in _replay_readings(Tables(spark, data_dir), job):
        job.catch_up(stream)
    return job.read()


def stream_silent_segments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect when a segment stops reporting for more than 30 minutes, and when it resumes."""
    job = SilenceDetectionJob(spark, resolve_job_folder(spark, work_dir, "silences"))
    for stream, _ in _replay_readings(Tables(spark, data_dir), job):
        job.catch_up(stream)
    return job.read()


def _stream_readings_table(tables: Tables) -> DataFrame:
    return read_file_stream(
        tables.spark, tables.path("speed_readings"), SPEED_READINGS, MAX_BATCH_BYTES
    )


def _replay_readings(
    tables: Tables, job: StreamJob
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """For each replay batch, yield the job's inbox stream and the batch's rows as a static DataFrame."""
    spark = tables.spark
    inbox_dir = f"{job.folder}/inbox"
    # Start with any batch that an interrupted run left unprocessed.
    pending_paths = (
        [inbox_dir] if FileSystem(spark, inbox_dir).exists(inbox_dir) else []
    )
    for batch_path in chain(
        pending_paths, replay(tables.readings.select(*_REPLAY_SCHEMA), inbox_dir)
    ):
        batch_df = spark.read.schema(to_ddl(_REPLAY_SCHEMA)).parquet(
            batch_path, recursiveFileLookup=True
        )
        yield read_file_stream(spark, inbox_dir, _REPLAY_SCHEMA), batch_df

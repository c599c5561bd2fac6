"""Plans for sketch-based approximate metrics, which trade a bounded error for a much smaller shuffle."""

from pyspark.sql import DataFrame, SparkSession

from speedspan.operators import sketches
from speedspan.sinks.folders import write_table
from speedspan.sources.tables import Tables
from speedspan.workspace import resolve_job_folder


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles per section and hour of day."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_speed_quantiles(tables.readings, tables.relation)


def approx_exceeding_segments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate the number of exceeding segments per day and week."""
    daily_sketches = sketches.build_daily_segment_sketches(
        Tables(spark, data_dir).readings
    )
    stored_sketches = write_table(
        daily_sketches, resolve_job_folder(spark, work_dir, "daily_sketches")
    )
    return sketches.estimate_exceeding_segment_counts(stored_sketches)


def approx_heavy_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter segments, which account for at least 1% of the rows in the readings table."""
    return sketches.find_heavy_hitter_segments(Tables(spark, data_dir).readings)

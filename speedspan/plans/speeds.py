"""Plans for speed time series per segment and section, and for their weekly history."""

from pyspark.sql import DataFrame, SparkSession

from speedspan.operators import baselines, history, pairs, sections, speeds
from speedspan.sinks.folders import write_table
from speedspan.sources.tables import Tables
from speedspan.workspace import resolve_job_folder


def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact speed percentiles and a travel time reliability index per segment."""
    return speeds.speed_percentiles(Tables(spark, data_dir).readings)


def rolling_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the segment's speed over a trailing 30-minute window for each reading."""
    return speeds.rolling_speed(Tables(spark, data_dir).readings)


def speed_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each segment's speeds to a five-minute grid, interpolating short gaps."""
    return speeds.interpolate_speed_grid(Tables(spark, data_dir).readings)


def sudden_speed_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely incidents, where the speed halves within five minutes, and their recovery."""
    return speeds.detect_sudden_drops(Tables(spark, data_dir).readings)


def stuck_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find detectors that reported the same speed for at least 30 minutes."""
    return speeds.find_stuck_detectors(Tables(spark, data_dir).readings)


def neighbour_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and lag between each segment's speed and its downstream neighbour's."""
    tables = Tables(spark, data_dir)
    return pairs.neighbour_lag_correlation(tables.readings, tables.relation)


def section_slot_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each section's travel speed, slowest segment and coverage per five-minute slot."""
    tables = Tables(spark, data_dir)
    return sections.aggregate_section_slots(tables.readings, tables.relation)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each section's typical speed and exceedance rate by weekday and hour."""
    tables = Tables(spark, data_dir)
    return sections.weekday_hour_profile(tables.readings, tables.relation)


def weekly_history_long(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Unpivot the twelve week columns and write a long-format speed history per segment."""
    history_df = history.long_history(Tables(spark, data_dir).readings)
    return write_table(history_df, resolve_job_folder(spark, work_dir, "speed_history"))


def weekly_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the week columns with the readings received in those weeks."""
    return history.audit_history(Tables(spark, data_dir).readings)


def lasting_speed_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the week in which a segment's typical speed had a sustained level shift."""
    return history.lasting_shifts(Tables(spark, data_dir).readings)


def weekly_speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's speed trend as the change per week."""
    return baselines.compute_weekly_trend(Tables(spark, data_dir).readings)


def next_week_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the twelve-week mean forward to each segment's slots in the next week."""
    return baselines.next_week_baseline(Tables(spark, data_dir).readings)


def baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that deviate from their twelve-week history, using a measure robust to past congestion."""
    return baselines.detect_anomalies(Tables(spark, data_dir).readings)


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the twelve-week mean and three other baselines against observed speeds per section."""
    tables = Tables(spark, data_dir)
    return baselines.backtest_baselines(tables.readings, tables.relation)


def percent_figure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source's percentage with the slowdown from the twelve-week mean, per segment."""
    return baselines.audit_percent_figure(Tables(spark, data_dir).readings)

"""Plans for traffic volume and volume-weighted speed metrics."""

from pyspark.sql import DataFrame, SparkSession

from speedspan.operators import volumes
from speedspan.sources.tables import Tables


def volume_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total volume, peak hour and heavy vehicle share per segment and day."""
    return volumes.find_peak_hours(Tables(spark, data_dir).volume_counts)


def volume_weighted_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted average speed per section and day."""
    tables = Tables(spark, data_dir)
    return volumes.volume_weighted_speed(
        tables.readings, tables.volume_counts, tables.relation
    )


def vehicles_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles that passed during each exceedance episode."""
    tables = Tables(spark, data_dir)
    return volumes.vehicles_affected(tables.readings, tables.volume_counts)


def speed_flow_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a speed-flow curve per segment, describing how speed decreases as volume increases."""
    tables = Tables(spark, data_dir)
    return volumes.speed_flow_curves(tables.readings, tables.volume_counts)


def section_delay_cost(
    spark: SparkSession, data_dir: str, crawl_speed: float = volumes.CRAWL_SPEED
) -> DataFrame:
    """Compute congestion delay in vehicle hours per section and day, with speeds floored at ``crawl_speed``."""
    tables = Tables(spark, data_dir)
    return volumes.compute_delay_cost(
        tables.readings, tables.volume_counts, tables.relation, crawl_speed
    )

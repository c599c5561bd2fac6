"""Plans for temporal, spatial and per-section congestion analysis."""

from pyspark.sql import DataFrame, SparkSession

from speedspan.operators import congestion, episodes, pairs, sections
from speedspan.sources.tables import Tables


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each segment's continuous episodes at or above 50 percent, which the report merges into a single span."""
    return episodes.exceedance_episodes(Tables(spark, data_dir).readings)


def exceedance_dwell_vs_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual exceedance minutes with the first-to-last span, per segment and day."""
    return episodes.compute_dwell_and_span(Tables(spark, data_dir).readings)


def episode_clearance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that an episode lasts longer than each duration, per section."""
    tables = Tables(spark, data_dir)
    return episodes.compute_clearance_curve(tables.readings, tables.relation)


def recurring_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments that exceed the threshold at the same weekday and hour across multiple weeks."""
    return episodes.recurring_bottlenecks(Tables(spark, data_dir).readings)


def section_exceedance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exceedance counts and spans by section and day, including subtotals and the grand total."""
    tables = Tables(spark, data_dir)
    return sections.rollup_exceedances(tables.readings, tables.relation)


def worst_segments_per_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three segments by exceedance minutes, per section and week."""
    tables = Tables(spark, data_dir)
    return sections.rank_worst_segments(tables.readings, tables.relation)


def co_exceedance_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of segments in a section that tend to exceed the threshold at the same time."""
    tables = Tables(spark, data_dir)
    return pairs.find_co_exceedance_pairs(tables.readings, tables.relation)


def queue_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of adjacent segments that exceed the threshold together, per section and slot."""
    return congestion.queue_extents(_load_congested_cells(spark, data_dir))


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exceedances that are adjacent in space and time into congestion events."""
    return congestion.find_congestion_events(_load_congested_cells(spark, data_dir))


def congestion_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each exceedance back to the location and time at which its queue began."""
    return congestion.find_congestion_origins(_load_congested_cells(spark, data_dir))


def queue_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far and how fast each queue spread upstream from its origin."""
    return congestion.compute_queue_growth(congestion_origins(spark, data_dir))


def _load_congested_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return congestion.find_congested_cells(tables.readings, tables.relation)

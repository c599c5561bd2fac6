"""Aggregate metrics per road section.

Readings are pre-aggregated per segment and period, so high-volume segments do not skew the join
with the relation. A segment listed in two sections counts in both.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speedspan.functions import clock
from speedspan.functions.traffic import THRESHOLD, exceeds, usable
from speedspan.operators.readings import (
    each_once,
    find_exceeding_slots,
    slot_speeds,
    filter_timed_readings,
)
from speedspan.operators.relation import segment_section_pairs


def rollup_exceedances(
    readings: DataFrame, relation: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute counts and spans per section and day, with totals per section, per day and for the network."""
    exceeded_at = F.when(exceeds(threshold), F.col("seconds")).alias("exceeded_at")
    daily_segment_stats = (
        each_once(
            filter_timed_readings(readings),
            clock.date_of("seconds").alias("reading_date"),
            exceeded_at,
        )
        .groupBy("nama_segment", "reading_date")
        .agg(
            F.count("*").alias("readings"),
            F.count("exceeded_at").alias("exceeding"),
            F.min("exceeded_at").alias("first_seconds"),
            F.max("exceeded_at").alias("last_seconds"),
        )
    )
    # Model the network as an extra section with a null name, so its totals count each segment exactly once.
    segment_sections = (
        segment_section_pairs(relation)
        .withColumn("nama_ruas", F.explode(F.array("nama_ruas", F.lit(None))))
        .distinct()
    )
    has_section = F.isnotnull("nama_ruas")
    has_date = F.isnotnull("reading_date")
    grain = (
        F.when(has_section & has_date, "section_day")
        .when(has_section, "section")
        .when(has_date, "day")
    )
    return (
        daily_segment_stats.join(segment_sections, "nama_segment")
        .groupingSets(
            [["nama_ruas", "reading_date"], ["nama_ruas"]], "nama_ruas", "reading_date"
        )
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("exceeding").alias("exceeding"),
            F.count_distinct(
                F.when(F.col("exceeding") > 0, F.col("nama_segment"))
            ).alias("exceeding_segments"),
            clock.minutes_between(F.min("first_seconds"), F.max("last_seconds")).alias(
                "span_minutes"
            ),
        )
        .select(grain.otherwise("network").alias("grain"), "*")
    )


def rank_worst_segments(
    readings: DataFrame,
    relation: DataFrame,
    threshold: float = THRESHOLD,
    count: int = 3,
) -> DataFrame:
    """Return the top ``count`` segments by exceeding minutes per section and week, with their share of the total.

    The total is computed in a separate aggregation, which lets Spark limit each partition to the top
    ``count`` rows per group before the ranking window's shuffle.
    """
    group_keys = ["nama_ruas", "week_start"]
    weekly_minutes = (
        find_exceeding_slots(readings, threshold)
        .groupBy(
            "nama_segment",
            clock.monday_of(clock.date_of(clock.slot_to_seconds("slot"))).alias(
                "week_start"
            ),
        )
        .agg((F.count("*") * clock.SLOT_MINUTES).alias("exceeding_minutes"))
        .join(segment_section_pairs(relation), "nama_segment")
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("exceeding_minutes"), "nama_segment"
    )
    return (
        weekly_minutes.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= count)
        .join(
            weekly_minutes.groupBy(*group_keys).agg(
                F.sum("exceeding_minutes").alias("total")
            ),
            group_keys,
        )
        .withColumn("section_share", F.col("exceeding_minutes") / F.col("total"))
        .select(
            *group_keys, "place", "nama_segment", "exceeding_minutes", "section_share"
        )
    )


def aggregate_section_slots(readings: DataFrame, relation: DataFrame) -> DataFrame:
    """Compute the reporting segment count, coverage, travel speed and slowest segment per section and slot.

    Travel speed is the harmonic mean, i.e. the average speed of a vehicle crossing segments of equal length.
    """
    segment_sections = segment_section_pairs(relation)
    reporting_count = F.col("reporting_segments")
    slowest_speed = F.col("slowest.speed")
    return (
        slot_speeds(readings)
        .join(segment_sections, "nama_segment")
        .groupBy("slot", "nama_ruas")
        .agg(
            F.count("*").alias("reporting_segments"),
            F.sum(F.try_divide(F.lit(1), "speed")).alias("pace"),
            F.min(F.struct("speed", "nama_segment")).alias("slowest"),
        )
        .join(
            segment_sections.groupBy("nama_ruas").agg(
                F.count("*").alias("listed_segments")
            ),
            "nama_ruas",
        )
        .select(
            "nama_ruas",
            clock.slot_start("slot").alias("slot_start"),
            reporting_count,
            (reporting_count / F.col("listed_segments")).alias("coverage"),
            F.when(slowest_speed == 0, 0.0)
            .otherwise(reporting_count / F.col("pace"))
            .alias("travel_speed"),
            F.col("slowest.nama_segment").alias("slowest_segment"),
            slowest_speed.alias("slowest_speed"),
        )
    )


def weekday_hour_profile(
    readings: DataFrame, relation: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute each section's mean speed and exceedance rate by day of week and hour.

    Segments are weighted equally, regardless of how often they report.
    """
    speeds = each_once(
        filter_timed_readings(readings.filter(usable())),
        clock.day_of_week(clock.date_of("seconds")).alias("day_of_week"),
        clock.hour_of_day("seconds").alias("hour_of_day"),
        "kec_saat_ini",
        exceeds(threshold).cast("int").alias("exceeds"),
    )
    return (
        speeds.groupBy("nama_segment", "day_of_week", "hour_of_day")
        .agg(
            F.count("*").alias("readings"),
            F.avg("kec_saat_ini").alias("speed"),
            F.avg("exceeds").alias("share"),
        )
        .join(segment_section_pairs(relation), "nama_segment")
        .groupBy("nama_ruas", "day_of_week", "hour_of_day")
        .agg(
            F.count("*").alias("segment_count"),
            F.sum("readings").alias("readings"),
            F.avg("speed").alias("mean_speed"),
            F.avg("share").alias("exceeding_share"),
        )
    )

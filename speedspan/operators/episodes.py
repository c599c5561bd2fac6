"""Congestion episodes on individual segments over time.

An episode is a maximal run of consecutive five-minute slots in which a segment exceeds the
threshold. It ends at the first slot without an exceeding reading and can span midnight.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speedspan.functions import clock
from speedspan.functions.traffic import THRESHOLD, exceeds
from speedspan.operators.readings import filter_timed_readings
from speedspan.operators.relation import segment_section_pairs
from speedspan.scaling.blocks import find_consecutive_runs, assign_overlapping_blocks


def exceedance_episodes(readings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return each episode with its duration, number of exceeding readings and peak percentage, ignoring NaN."""
    slots = (
        filter_timed_readings(readings.filter(exceeds(threshold)))
        .groupBy("nama_segment", "slot")
        .agg(
            F.count_distinct("reading_id").alias("readings"),
            F.max(F.nanvl("rata2_prosen_kec", F.lit(None))).alias("peak_percent"),
        )
    )
    aggregations = {"readings": F.sum, "peak_percent": F.max}
    return find_consecutive_runs(slots, ["nama_segment"], "slot", aggregations).select(
        "nama_segment",
        clock.slot_start("run_start").alias("start_slot"),
        clock.slot_start("run_end").alias("end_slot"),
        (F.col("run_length") * clock.SLOT_MINUTES).alias("episode_minutes"),
        *aggregations,
    )


def compute_dwell_and_span(
    readings: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the minutes spent exceeding and the span from first to last exceedance, per segment and day.

    Corrections supersede the original reading. A reading remains in effect until the next one, for at
    most five minutes. ``dips`` counts the non-exceeding readings within the span. Each window
    partition is bounded to one row per second of a day.
    """
    states = (
        filter_timed_readings(readings)
        .groupBy("nama_segment", "seconds")
        .agg(F.max_by(exceeds(threshold), "reading_id").alias("exceeding"))
    )
    day_window = Window.partitionBy("block", "nama_segment").orderBy("seconds")
    seconds_to_next = F.lead("seconds").over(day_window) - F.col("seconds")
    return (
        assign_overlapping_blocks(
            states, "seconds", clock.DAY_SECONDS, ahead=clock.SLOT_SECONDS
        )
        .withColumns(
            {
                "held": F.least(seconds_to_next, F.lit(clock.SLOT_SECONDS)),
                "position": F.row_number().over(day_window),
            }
        )
        .filter(F.col("own") & F.col("exceeding"))
        .groupBy("block", "nama_segment")
        .agg(
            clock.date_of(F.min("seconds")).alias("reading_date"),
            (F.sum("held") / 60).alias("dwell_minutes"),
            clock.minutes_between(F.min("seconds"), F.max("seconds")).alias(
                "span_minutes"
            ),
            (F.max("position") - F.min("position") + 1 - F.count("*")).alias("dips"),
        )
        .drop("block")
    )


def compute_episode_outcomes(
    readings: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each episode's ``run_start``, ``run_end`` and ``run_length`` in slots, with a ``cleared`` flag.

    An episode is cleared if its segment has a reading in the following slot. Otherwise it is
    right-censored: polling stopped first, so its length is only a lower bound.
    """
    slots = (
        filter_timed_readings(readings)
        .groupBy("nama_segment", "slot")
        .agg(F.bool_or(exceeds(threshold)).alias("exceeding"))
    )
    next_slot = F.lead("slot").over(
        Window.partitionBy("block", "nama_segment").orderBy("slot")
    )
    exceeding_slots = (
        assign_overlapping_blocks(slots, "slot", clock.SLOTS_PER_DAY, ahead=1)
        .withColumn(
            "reported_until",
            F.when(next_slot == F.col("slot") + 1, next_slot).otherwise(F.col("slot")),
        )
        .filter(F.col("own") & F.col("exceeding"))
        .select("nama_segment", "slot", "reported_until")
    )
    return (
        find_consecutive_runs(
            exceeding_slots, ["nama_segment"], "slot", {"reported_until": F.max}
        )
        .withColumn("cleared", F.col("reported_until") > F.col("run_end"))
        .drop("reported_until")
    )


def compute_clearance_curve(
    readings: DataFrame, relation: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the Kaplan-Meier probability that an episode lasts longer than each duration, per section.

    Window partitions contain only one row per distinct episode length.
    """
    section_window = Window.partitionBy("nama_ruas")
    cleared = F.col("cleared")
    return (
        compute_episode_outcomes(readings, threshold)
        .join(segment_section_pairs(relation), "nama_segment")
        .groupBy(
            "nama_ruas",
            (F.col("run_length") * clock.SLOT_MINUTES).alias("episode_minutes"),
        )
        .agg(F.count("*").alias("episodes"), F.count_if(cleared).alias("cleared"))
        .withColumn(
            "at_risk",
            F.sum("episodes").over(section_window.orderBy(F.desc("episode_minutes"))),
        )
        .select(
            "nama_ruas",
            "episode_minutes",
            "at_risk",
            "cleared",
            (F.col("episodes") - cleared).alias("censored"),
            F.product(1 - cleared / F.col("at_risk"))
            .over(section_window.orderBy("episode_minutes"))
            .alias("still_running"),
        )
    )


def recurring_bottlenecks(
    readings: DataFrame, threshold: float = THRESHOLD, min_days: int = 2
) -> DataFrame:
    """Find segments that exceed the threshold on the same weekday and hour in at least ``min_days`` weeks."""
    return (
        filter_timed_readings(readings)
        .groupBy(
            "nama_segment",
            clock.date_of("seconds").alias("day"),
            clock.hour_of_day("seconds").alias("hour_of_day"),
        )
        .agg(F.bool_or(exceeds(threshold)).alias("exceeding"))
        .groupBy(
            "nama_segment", clock.day_of_week("day").alias("day_of_week"), "hour_of_day"
        )
        .agg(
            F.count("*").alias("observed_days"),
            F.count_if("exceeding").alias("exceeding_days"),
            (F.count_if("exceeding") / F.count("*")).alias("recurrence"),
            F.max(F.when(F.col("exceeding"), F.col("day"))).alias("last_date"),
        )
        .filter(F.col("exceeding_days") >= min_days)
    )

"""Detector uptime: the share of expected polls answered, used to distinguish free flow from a detector outage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedspan.functions import clock
from speedspan.functions.traffic import usable
from speedspan.operators.readings import filter_timed_readings
from speedspan.operators.relation import segment_section_pairs
from speedspan.scaling.joins import join_large, join_lookup
from speedspan.workspace import cut_lineage

# A larger gap between reading time and arrival time indicates a faulty clock, so the reading cannot be used to infer polls.
_MAX_CLOCK_SKEW_SECONDS = 7 * clock.DAY_SECONDS


def compute_detector_uptime(
    readings: DataFrame, relation: DataFrame, schedule: DataFrame | None = None
) -> DataFrame:
    """Compute the share of section polls answered with a usable speed, per section, week and listed segment.

    A section's polls come from ``schedule``, up to the latest arrival, whether or not any segment
    responded. For sections with no scheduled polls they are inferred: a slot counts as polled if any
    segment reported, unless the only one to report sends unsolicited readings. When uptime is low,
    a segment's absence from the report says nothing about its traffic.
    """
    segment_sections = segment_section_pairs(relation)
    reported_slots = cut_lineage(
        _summarize_reported_slots(readings).join(segment_sections, "nama_segment")
    )
    if schedule is None:
        polls = _infer_polls(reported_slots)
    else:
        (latest_slot,) = readings.agg(
            clock.seconds_to_slot(clock.to_epoch_seconds(F.max("received_at")))
        ).first()
        scheduled_polls = cut_lineage(
            expand_scheduled_polls(schedule, F.lit(latest_slot).cast("long"))
        )
        unscheduled_slots = join_lookup(
            reported_slots,
            scheduled_polls.select("nama_ruas").distinct(),
            ["nama_ruas"],
            "left_anti",
        )
        polls = scheduled_polls.unionByName(_infer_polls(unscheduled_slots))
    polls = cut_lineage(
        polls.withColumn(
            "week_start", clock.monday_of(clock.date_of(clock.slot_to_seconds("slot")))
        )
    )

    group_keys = ["nama_ruas", "week_start", "nama_segment"]
    responses = reported_slots.filter("answered").select(
        "nama_ruas", "slot", "nama_segment"
    )
    poll_responses = join_lookup(responses, polls, ["nama_ruas", "slot"])
    response_counts = poll_responses.groupBy(*group_keys).agg(
        F.count("*").alias("answered_slots")
    )
    poll_counts = polls.groupBy("nama_ruas", "week_start").agg(
        F.count("*").alias("polled_slots")
    )
    return (
        join_lookup(segment_sections, poll_counts, ["nama_ruas"])
        .join(response_counts, group_keys, "left")
        .fillna({"answered_slots": 0})
        .withColumn("uptime", F.col("answered_slots") / F.col("polled_slots"))
    )


def expand_scheduled_polls(schedule: DataFrame, last_slot: Column) -> DataFrame:
    """Return each section and ``slot``, up to ``last_slot``, that starts within a poll period and outside any pause."""

    def ceil_to_slot(timestamp_col: str) -> Column:
        slot = clock.seconds_to_slot(clock.to_epoch_seconds(timestamp_col))
        return slot + (F.col(timestamp_col) > clock.slot_start(slot)).cast("int")

    start_slot = F.col("first")
    end_slot = F.col("last")
    day_start_slot = F.col("day")
    # Explode by day first, so that even a multi-year period does not build a large array.
    schedule_slots = (
        schedule.dropna(subset=["nama_ruas", "starts_at", "ends_at"])
        .withColumn("first", ceil_to_slot("starts_at"))
        .withColumn("last", F.least(ceil_to_slot("ends_at") - 1, last_slot))
        .filter((start_slot <= end_slot) & last_slot.isNotNull())
        .withColumn(
            "day",
            F.explode(F.sequence(start_slot, end_slot, F.lit(clock.SLOTS_PER_DAY))),
        )
        .withColumn(
            "slot",
            F.explode(
                F.sequence(
                    day_start_slot,
                    F.least(day_start_slot + clock.SLOTS_PER_DAY - 1, end_slot),
                )
            ),
        )
    )
    is_due = F.bool_and(F.col("entry_kind") == "poll").alias("due")
    entries = schedule_slots.filter(F.col("entry_kind").isin("poll", "pause"))
    return entries.groupBy("nama_ruas", "slot").agg(is_due).filter("due").drop("due")


def _summarize_reported_slots(readings: DataFrame) -> DataFrame:
    """Per segment and slot, flag whether any reading had a usable speed, a plausible time, or a slot-aligned time."""
    arrival_delay = clock.to_epoch_seconds("received_at") - F.col("seconds")
    return (
        filter_timed_readings(readings)
        .groupBy("nama_segment", "slot")
        .agg(
            F.bool_or(usable()).alias("answered"),
            F.bool_or(F.abs(arrival_delay) <= _MAX_CLOCK_SKEW_SECONDS).alias(
                "credible"
            ),
            F.bool_or(F.col("seconds") == clock.slot_to_seconds("slot")).alias(
                "on_mark"
            ),
        )
    )


def _infer_polls(reported_slots: DataFrame) -> DataFrame:
    """Infer each section's polled slots, ignoring slots where the only segment to report is an unsolicited sender.

    A segment is an unsolicited sender if it mostly reports off the slot boundaries, or reports
    in more than half of the slots on its active days.
    """
    reported_slots = reported_slots.filter("credible")
    slot_count = F.count("*")
    active_days = F.size(F.collect_set(F.floor(F.col("slot") / clock.SLOTS_PER_DAY)))
    is_unsolicited = (F.count_if("on_mark") * 2 < slot_count) | (
        slot_count * 2 > active_days * clock.SLOTS_PER_DAY
    )
    segment_flags = reported_slots.groupBy("nama_ruas", "nama_segment").agg(
        is_unsolicited.alias("unasked")
    )
    return (
        join_large(reported_slots, segment_flags, ["nama_ruas", "nama_segment"])
        .groupBy("nama_ruas", "slot")
        .agg(((F.count("*") > 1) | ~F.bool_and("unasked")).alias("polled"))
        .filter("polled")
        .drop("polled")
    )

"""Metrics from hourly vehicle counts, alone and joined with speeds.

Both sides are aggregated to one row per segment and hour or slot before they are joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedspan.functions import clock
from speedspan.functions.text import count_number
from speedspan.functions.traffic import THRESHOLD, usable
from speedspan.operators.readings import (
    each_once,
    find_exceeding_slots,
    filter_timed_readings,
)
from speedspan.operators.relation import segment_section_pairs
from speedspan.operators.speeds import speed_percentiles
from speedspan.scaling.blocks import find_consecutive_runs
from speedspan.scaling.columns import with_pushdown_barrier
from speedspan.scaling.joins import join_large
from speedspan.sources.delimited import VOLUME_FILE, parse_lines

HEAVY_VEHICLE_CLASSES = ("bus", "truck")
# Speed floor in km/h that keeps travel times finite. Even stopped traffic advances at about this speed.
CRAWL_SPEED = 5.0


def parse_volume_lines(lines: DataFrame) -> DataFrame:
    """Parse volume file data lines into typed fields, with the raw text and the first validation error (``problem``)."""
    fields = parse_lines(lines, VOLUME_FILE)
    validation_error = (
        F.when(F.col("ragged"), "field_count")
        .when(F.isnull("nama_segmen"), "segment")
        .when(F.isnull("hour"), "hour")
        .when(F.isnull("vehicle_class"), "class")
        .when(F.isnull("counted"), "vehicles")
    )
    return with_pushdown_barrier(
        fields, hour=clock.iso_timestamp("hour_start"), counted=count_number("vehicles")
    ).select(
        "file_name",
        "line_no",
        "nama_segmen",
        F.col("hour").alias("hour_start"),
        "vehicle_class",
        F.col("counted").alias("vehicles"),
        validation_error.alias("problem"),
        "line_text",
    )


def filter_valid_counts(counts: DataFrame) -> DataFrame:
    """Drop rows with a null field or a negative vehicle count."""
    return counts.select(*VOLUME_FILE.columns).dropna().filter(F.col("vehicles") >= 0)


def deduplicate_counts(counts: DataFrame) -> DataFrame:
    """Keep the maximum count per segment, clock hour and class, so recounts and duplicates are not double-counted."""
    return (
        filter_valid_counts(counts)
        .groupBy(
            clock.seconds_to_epoch_hour(clock.to_epoch_seconds("hour_start")).alias(
                "hour_no"
            ),
            "nama_segmen",
            "vehicle_class",
        )
        .agg(F.max("vehicles").alias("vehicles"))
        .withColumn("hour_start", clock.seconds_to_timestamp(_hour_start_seconds()))
    )


def compute_hourly_flows(counts: DataFrame) -> DataFrame:
    """Sum all vehicles (``flow``) and heavy vehicles (``heavy``) per ``nama_segment`` and ``hour_no``."""
    heavy_vehicles = F.when(
        F.col("vehicle_class").isin(*HEAVY_VEHICLE_CLASSES), F.col("vehicles")
    ).otherwise(0)
    return (
        deduplicate_counts(counts)
        .groupBy("hour_no", F.col("nama_segmen").alias("nama_segment"))
        .agg(F.sum("vehicles").alias("flow"), F.sum(heavy_vehicles).alias("heavy"))
    )


def join_speed_and_flow(readings: DataFrame, counts: DataFrame) -> DataFrame:
    """Inner-join mean ``speed`` with ``flow`` on segment and hour."""
    return (
        each_once(
            filter_timed_readings(readings.filter(usable())),
            clock.seconds_to_epoch_hour("seconds").alias("hour_no"),
            "kec_saat_ini",
        )
        .groupBy("hour_no", "nama_segment")
        .agg(F.avg("kec_saat_ini").alias("speed"))
        .transform(
            join_large, compute_hourly_flows(counts), ["hour_no", "nama_segment"]
        )
    )


def find_peak_hours(counts: DataFrame) -> DataFrame:
    """Return total traffic, peak hour (earliest on ties) and heavy-vehicle share per segment and day."""
    peak_sort_key = F.col("flow") * 24 - F.pmod("hour_no", 24)
    return (
        compute_hourly_flows(counts)
        .groupBy(
            F.col("nama_segment").alias("nama_segmen"),
            clock.date_of(_hour_start_seconds()).alias("count_date"),
        )
        .agg(
            F.count("*").alias("counted_hours"),
            F.sum("flow").alias("total_vehicles"),
            clock.seconds_to_timestamp(
                F.max_by(_hour_start_seconds(), peak_sort_key)
            ).alias("peak_hour"),
            F.max("flow").alias("peak_vehicles"),
            F.try_divide(F.sum("heavy"), F.sum("flow")).alias("heavy_share"),
        )
    )


def volume_weighted_speed(
    readings: DataFrame, counts: DataFrame, relation: DataFrame
) -> DataFrame:
    """Compute the volume-weighted and unweighted means of hourly speeds per section and day."""
    return (
        join_speed_and_flow(readings, counts)
        .join(segment_section_pairs(relation), "nama_segment")
        .groupBy(
            "nama_ruas", clock.date_of(_hour_start_seconds()).alias("reading_date")
        )
        .agg(
            F.count("*").alias("segment_hours"),
            F.sum("flow").alias("total_vehicles"),
            F.try_divide(F.sum(F.col("speed") * F.col("flow")), F.sum("flow")).alias(
                "weighted_speed"
            ),
            F.avg("speed").alias("plain_speed"),
        )
    )


def compute_delay_cost(
    readings: DataFrame,
    counts: DataFrame,
    relation: DataFrame,
    crawl_speed: float = CRAWL_SPEED,
) -> DataFrame:
    """Compute vehicle hours lost relative to free flow per section and day, assuming 1 km segments.

    A segment's free-flow speed is its 85th percentile. This metric ranks congestion by how many
    people it delays, whereas the exceedance report ignores traffic volume.

    Speeds below ``crawl_speed`` km/h are clamped to that value. It must be positive, since an hour
    at standstill would otherwise produce an infinite delay.
    """
    if not crawl_speed > 0:
        raise ValueError("crawl_speed must be positive")

    def hours_per_km(speed_col: str) -> Column:
        return 1 / F.greatest(speed_col, F.lit(float(crawl_speed)))

    lost_hours = F.sum(
        F.col("flow")
        * F.greatest(hours_per_km("speed") - hours_per_km("p85"), F.lit(0.0))
    )
    return (
        join_speed_and_flow(readings, counts)
        .transform(
            join_large,
            speed_percentiles(readings).select("nama_segment", "p85"),
            ["nama_segment"],
        )
        .join(segment_section_pairs(relation), "nama_segment")
        .groupBy(
            "nama_ruas", clock.date_of(_hour_start_seconds()).alias("reading_date")
        )
        .agg(
            F.sum("flow").alias("total_vehicles"),
            lost_hours.alias("lost_vehicle_hours"),
            F.try_divide(lost_hours * clock.HOUR_SECONDS, F.sum("flow")).alias(
                "lost_seconds_per_km"
            ),
        )
    )


def vehicles_affected(
    readings: DataFrame, counts: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Estimate the vehicles affected per episode, allocating 1/12 of the hourly flow to each slot that has a count."""
    exceeding_slots = (
        find_exceeding_slots(readings, threshold)
        .withColumn(
            "hour_no", clock.seconds_to_epoch_hour(clock.slot_to_seconds("slot"))
        )
        .transform(
            join_large,
            compute_hourly_flows(counts),
            ["hour_no", "nama_segment"],
            "left",
        )
        .select(
            "nama_segment",
            "slot",
            "flow",
            F.isnotnull("flow").cast("int").alias("counted_slots"),
        )
    )
    return find_consecutive_runs(
        exceeding_slots,
        ["nama_segment"],
        "slot",
        {"counted_slots": F.sum, "flow": F.sum},
    ).select(
        "nama_segment",
        clock.slot_start("run_start").alias("start_slot"),
        F.col("run_length").alias("slots"),
        "counted_slots",
        (F.col("flow") / clock.SLOTS_PER_HOUR).alias("affected_vehicles"),
    )


def speed_flow_curves(
    readings: DataFrame, counts: DataFrame, min_points: int = 8
) -> DataFrame:
    """Fit ``speed = free_speed - slowdown * (flow / 1000)^2`` per segment by least squares.

    The fit aggregates running moments, so a segment's points are never collected into a single task.
    """
    return (
        join_speed_and_flow(readings, counts)
        .withColumn("load", F.pow(F.col("flow") / 1000, 2))
        .groupBy("nama_segment")
        .agg(
            F.count("*").alias("point_count"),
            F.regr_intercept("speed", "load").alias("free_speed"),
            (0 - F.regr_slope("speed", "load")).alias("slowdown"),
            F.max("flow").alias("max_flow"),
            F.min("flow").alias("min_flow"),
        )
        .filter(
            (F.col("point_count") >= min_points)
            & (F.col("min_flow") < F.col("max_flow"))
        )
        .drop("min_flow")
    )


def _hour_start_seconds() -> Column:
    return F.col("hour_no") * clock.HOUR_SECONDS

"""Per-segment speed time series.

Each series is processed in time blocks with a small overlap. It is first aggregated to one row per slot,
or per second for hot keys, so window partition size is bounded regardless of a segment's data volume.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedspan.functions import clock
from speedspan.functions.traffic import is_missing, usable
from speedspan.operators.readings import (
    each_once,
    filter_named_readings,
    slot_speeds,
    filter_timed_readings,
)
from speedspan.scaling.blocks import find_consecutive_runs, assign_overlapping_blocks
from speedspan.scaling.joins import find_hot_keys, join_large, with_salts
from speedspan.scaling.ranks import exact_percentiles
from speedspan.session import get_shuffle_partitions

PERCENTILES = {"p05": 5, "p50": 50, "p85": 85}

# Number of rolling windows in each time block of a segment (the "stretch" column).
_WINDOWS_PER_BLOCK = 12
_BLOCK_KEYS = ("nama_segment", "stretch")
# Set explicitly because AQE would size partitions by compressed bytes, not by the rows the windows must sort.
_PARTITION_READINGS = 50_000


def speed_percentiles(readings: DataFrame) -> DataFrame:
    """Compute exact speed percentiles per segment. ``planning_index`` is free-flow speed (p85) divided by p05."""
    speeds = each_once(
        filter_named_readings(readings.filter(usable())),
        F.col("kec_saat_ini").alias("speed"),
    )
    frequencies = speeds.groupBy("nama_segment", "speed").count()
    return (
        exact_percentiles(
            frequencies, ["nama_segment"], "speed", PERCENTILES, bucket=F.floor("speed")
        )
        .withColumnRenamed("total", "readings")
        .withColumn("planning_index", F.try_divide("p85", "p05"))
    )


def rolling_speed(readings: DataFrame, minutes: int = 30) -> DataFrame:
    """For each reading, compute the count, mean speed and minimum speed over its segment's trailing ``minutes``.

    Readings are shuffled once, by segment and time block, with the preceding window's readings replicated
    into each block. A hot block would overload a single task, so it is distributed across many instead.
    """
    length = 60 * minutes
    num_partitions = max(
        get_shuffle_partitions(readings.sparkSession),
        math.ceil(readings.count() / _PARTITION_READINGS),
    )
    speeds = assign_overlapping_blocks(
        filter_timed_readings(readings.filter(usable())),
        "seconds",
        _WINDOWS_PER_BLOCK * length,
        behind=length - 1,
    )
    speeds = speeds.withColumnsRenamed({"block": "stretch", "own": "in_stretch"})
    speeds = with_salts(
        speeds, _BLOCK_KEYS, find_hot_keys(speeds, _BLOCK_KEYS, num_partitions)
    )
    is_hot_key = F.col("salts") > 1
    windowed_totals = _rolling_totals_by_window(
        speeds.filter(~is_hot_key).repartition(num_partitions, *_BLOCK_KEYS), length
    )
    totals = windowed_totals.unionByName(
        _rolling_totals_by_join(speeds.filter(is_hot_key), length)
    )
    return totals.select(
        "reading_id",
        "nama_segment",
        clock.seconds_to_timestamp("seconds").alias("reading_time"),
        F.col("readings").alias("window_readings"),
        (F.col("total") / F.col("readings")).alias("mean_speed"),
        F.col("lowest").alias("min_speed"),
    )


def interpolate_speed_grid(readings: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Resample speeds to the five-minute grid, linearly interpolating gaps of up to ``max_gap_minutes``."""
    max_gap_slots = max_gap_minutes // clock.SLOT_MINUTES
    slot_window = Window.partitionBy("block", "nama_segment").orderBy("slot")
    slot = F.col("slot")
    speed = F.col("speed")
    distance = F.col("distance")
    step = F.col("step")
    return (
        assign_overlapping_blocks(
            slot_speeds(readings), "slot", clock.SLOTS_PER_DAY, ahead=max_gap_slots
        )
        .withColumns(
            {
                "distance": F.lead(slot).over(slot_window) - slot,
                "change": F.lead(speed).over(slot_window) - speed,
            }
        )
        .filter(F.col("own"))
        .withColumn(
            "step",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(distance <= max_gap_slots, distance - 1).otherwise(0),
                )
            ),
        )
        .select(
            "nama_segment",
            clock.slot_start(slot + step).alias("slot_start"),
            F.when(step > 0, speed + F.col("change") * step / distance)
            .otherwise(speed)
            .alias("speed"),
            (step > 0).alias("interpolated"),
        )
    )


def detect_sudden_drops(readings: DataFrame, recovery_minutes: int = 120) -> DataFrame:
    """Detect likely incidents: slots where speed at least halves, and when it recovers above half its prior value."""
    recovery_slots = recovery_minutes // clock.SLOT_MINUTES
    slot_window = Window.partitionBy("block", "nama_segment").orderBy("slot")
    slot = F.col("slot")
    speed = F.col("speed")
    speed_before = F.col("speed_before")
    first_recovery = F.array_min(
        F.filter("later", lambda x: x["speed"] * 2 > speed_before)
    )
    return (
        assign_overlapping_blocks(
            slot_speeds(readings),
            "slot",
            clock.SLOTS_PER_DAY,
            behind=1,
            ahead=recovery_slots,
        )
        .withColumn(
            "speed_before",
            F.when(
                F.lag(slot).over(slot_window) == slot - 1,
                F.lag(speed).over(slot_window),
            ),
        )
        .withColumn(
            "dropped", F.col("own") & (speed_before > 0) & (speed * 2 <= speed_before)
        )
        # Filter first so the expensive lookahead runs only on the few slots at or shortly after a drop.
        .withColumn(
            "last_drop", F.max(F.when(F.col("dropped"), slot)).over(slot_window)
        )
        .filter(slot - F.col("last_drop") <= recovery_slots)
        .withColumn(
            "later",
            F.collect_list(F.struct(slot, speed)).over(
                slot_window.rangeBetween(1, recovery_slots)
            ),
        )
        .filter(F.col("dropped"))
        .select(
            "nama_segment",
            clock.slot_start(slot).alias("slot_start"),
            speed_before,
            speed.alias("speed_after"),
            clock.slot_start(first_recovery["slot"]).alias("recovered_slot"),
        )
    )


def find_stuck_detectors(readings: DataFrame, min_slots: int = 6) -> DataFrame:
    """Find runs of at least ``min_slots`` (>= 2) consecutive slots with the same speed, treating fault codes as speeds."""
    speeds = slot_speeds(readings, accepted=~is_missing("kec_saat_ini"))
    slot_window = Window.partitionBy("block", "nama_segment").orderBy("slot")
    # Prefilter to the few speeds that equal the previous or next one, since only those can be part of a run.
    repeated_speeds = (
        assign_overlapping_blocks(
            speeds, "slot", clock.SLOTS_PER_DAY, behind=1, ahead=1
        )
        .withColumn(
            "repeated",
            F.col("speed").isin(
                F.lag("speed").over(slot_window), F.lead("speed").over(slot_window)
            ),
        )
        .filter(F.col("own") & F.col("repeated"))
    )
    return find_consecutive_runs(
        repeated_speeds, ["speed", "nama_segment"], "slot", min_length=min_slots
    ).select(
        "nama_segment",
        clock.slot_start("run_start").alias("start_slot"),
        clock.slot_start("run_end").alias("end_slot"),
        F.col("run_length").alias("slots"),
        "speed",
    )


def _rolling_totals_by_window(speeds: DataFrame, length: int) -> DataFrame:
    """Compute rolling totals per reading. Input already partitioned by ``_BLOCK_KEYS`` needs no further shuffle."""
    same_second_window = Window.partitionBy("seconds", *_BLOCK_KEYS).orderBy(
        "reading_id"
    )
    speed = F.col("kec_saat_ini")
    # Put each second's sum on its last reading so that floating-point rounding matches the hot-key path.
    per_second_total = F.when(
        F.lead(speed).over(same_second_window).isNull(),
        F.sum(speed).over(same_second_window),
    )
    partial_totals = _deduplicate_per_block(speeds).withColumns(
        {"readings": F.lit(1), "total": per_second_total, "lowest": speed}
    )
    return _rolling_totals(partial_totals.drop("kec_saat_ini"), length)


def _rolling_totals_by_join(speeds: DataFrame, length: int) -> DataFrame:
    """Compute rolling totals per reading for time blocks of any size.

    Totals are computed once per segment and second, then joined back to the readings with a
    plain shuffle join, which AQE splits if many readings share the same second.
    """
    speeds = _deduplicate_per_block(speeds)
    join_keys = ["seconds", *_BLOCK_KEYS]
    per_second_totals = speeds.groupBy(*join_keys, "in_stretch").agg(
        F.count("*").alias("readings"),
        F.sum("kec_saat_ini").alias("total"),
        F.min("kec_saat_ini").alias("lowest"),
    )
    return join_large(
        speeds.select("reading_id", *join_keys),
        _rolling_totals(per_second_totals, length),
        join_keys,
    )


def _deduplicate_per_block(speeds: DataFrame) -> DataFrame:
    return each_once(speeds, "stretch", "in_stretch", "seconds", "kec_saat_ini")


def _rolling_totals(partial_totals: DataFrame, length: int) -> DataFrame:
    """Aggregate ``readings``, ``total`` and ``lowest`` over the trailing ``length`` seconds for ``in_stretch`` rows.

    Spark recomputes a sliding frame for every row. Splitting time into blocks of the window length
    turns each window into a prefix of one block plus a suffix of the previous block: two running
    aggregates, at a constant cost per row.
    """
    block_window = Window.partitionBy("block", *_BLOCK_KEYS)
    prefix_window = block_window.orderBy("offset")
    suffix_window = block_window.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    in_block = F.col("own")

    def rolling_sum(col_name: str) -> Column:
        prefix_sum = F.sum(F.when(in_block, F.col(col_name))).over(prefix_window)
        suffix_sum = F.sum(F.when(~in_block, F.col(col_name))).over(suffix_window)
        return prefix_sum + F.coalesce(suffix_sum, F.lit(0))

    speed = F.col("lowest")
    rolling_min = F.least(
        F.min(F.when(in_block, speed)).over(prefix_window),
        F.min(F.when(~in_block, speed)).over(suffix_window),
    )
    return (
        assign_overlapping_blocks(partial_totals, "seconds", length, behind=length - 1)
        .withColumn("offset", F.pmod("seconds", length))
        .withColumns(
            {
                "readings": rolling_sum("readings"),
                "total": rolling_sum("total"),
                "lowest": rolling_min,
            }
        )
        .filter(in_block & F.col("in_stretch"))
        .drop("block", "own", "offset", "in_stretch")
    )

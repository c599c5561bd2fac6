"""Unpivot the twelve pairs of weekly columns into a long-format speed history per segment."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedspan.functions import ColumnOrName, clock
from speedspan.functions.traffic import (
    WEEK_SPEED_COLUMNS,
    WEEK_TIME_COLUMNS,
    WEEKS,
    fixed_mean,
    usable,
    usable_or_null,
)
from speedspan.operators.readings import filter_named_readings, filter_timed_readings
from speedspan.scaling.columns import with_pushdown_barrier
from speedspan.scaling.joins import find_hot_keys, join_large, join_lookup, with_salts
from speedspan.session import get_shuffle_partitions
from speedspan.workspace import cut_lineage

# Maps a week number to its (time, speed) column names.
_WeekColumns = Mapping[int, tuple[str, str]]
_EARLIER_WEEKS: _WeekColumns = dict(
    zip(WEEKS, zip(WEEK_TIME_COLUMNS, WEEK_SPEED_COLUMNS))
)

_OBSERVATION_KEY = ("seconds", "nama_segment", "piece")
_WEEK_SECONDS = 7 * clock.DAY_SECONDS
# A task needs about 250 MB to aggregate the entries of this many readings, even if all entries are distinct.
_PARTITION_READINGS = 60_000
# Splits whose squared errors differ by no more than this are treated as tied.
_TIE_TOLERANCE = 1e-6


class PartitionLayout(NamedTuple):
    """Partitioning scheme for readings: the number of ``partitions`` and the ``hot`` segments to salt."""

    partitions: int
    hot: dict[int, int]


def unpivot_weeks(
    readings: DataFrame,
    layout: PartitionLayout | None = None,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Return ``week_no``, ``seconds`` and ``speed`` for each reading and week with a parseable time and a valid speed.

    Readings are repartitioned by segment and salt (``piece``) and deduplicated before they are exploded.
    Only hot segments have multiple salts, and entries with the same timestamp share a salt. An aggregation
    whose keys include both columns therefore avoids shuffling the exploded rows, which are twelve times as
    many, and so does a join with another DataFrame that uses the same ``layout``.

    If a ``calendar`` is given, entries that it shows to have no matching reading get speed 0 to reduce shuffle size.
    """
    num_partitions, hot_keys = layout or _plan_layout(readings)
    salted = with_salts(readings, ["nama_segment"], hot_keys).withColumnRenamed(
        "salts", "pieces"
    )
    # The digest distinguishes rows that share an ID and differ only in weeks assigned to another salt.
    hashed = salted.withColumn(
        "digest", F.hash(*WEEK_TIME_COLUMNS, *WEEK_SPEED_COLUMNS)
    )
    split_rows = _split_into_salted_rows(
        hashed, _EARLIER_WEEKS, F.col("pieces"), F.col("digest"), calendar=calendar
    )
    return _explode_week_entries(
        _keep_latest_per_key(
            _repartition_by_segment(split_rows, num_partitions), split_rows.columns
        ),
        _EARLIER_WEEKS,
    )


def _plan_layout(readings: DataFrame) -> PartitionLayout:
    num_partitions = _estimate_partition_count(readings)
    return PartitionLayout(
        num_partitions, find_hot_keys(readings, ["nama_segment"], num_partitions)
    )


def _estimate_partition_count(readings: DataFrame) -> int:
    """Size partitions by row count, because AQE uses compressed bytes and does not account for the later explode."""
    return max(
        get_shuffle_partitions(readings.sparkSession),
        math.ceil(readings.count() / _PARTITION_READINGS),
    )


def _repartition_by_segment(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by segment and ``piece``, replacing ``piece`` with the partition ID.

    Spark joins two such DataFrames without a shuffle, whereas it reshuffles inputs that are
    hash-partitioned on only a subset of the join keys.
    """
    partition_id = F.pmod(F.hash("nama_segment", "piece"), num_partitions)
    return df.withColumn("piece", partition_id).repartitionById(num_partitions, "piece")


def _keep_latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row with the highest ID per key. A window needs one sort, whereas an aggregation builds two hash tables."""
    is_last = F.lead(F.lit(False), default=True).over(
        Window.partitionBy(*keys).orderBy("reading_id")
    )
    return df.withColumn("last", is_last).filter(F.col("last")).drop("last")


def _split_into_salted_rows(
    readings: DataFrame,
    weeks: _WeekColumns,
    pieces: Column,
    *carried: Column,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Return one row per reading and salt (``piece``), with ``time_k`` and the speed of each week k that has that salt.

    The salt is the slot of the week modulo ``pieces``, and ``time_k`` is shifted forward by k weeks.
    Entries that are whole weeks apart therefore stay in one row, where their identical times compress well.
    """
    shifted_times = {
        f"time_{week}": clock.parse_clock_seconds(time_col) + week * _WEEK_SECONDS
        for week, (time_col, _) in weeks.items()
    }
    salt_by_week = {week: _slot_of_week(f"time_{week}") % pieces for week in weeks}

    def mask_by_salt(week: int, name: str) -> Column:
        return F.when(salt_by_week[week] == F.col("piece"), F.col(name)).alias(name)

    masked_times = (mask_by_salt(week, f"time_{week}") for week in weeks)
    masked_speeds = (
        mask_by_salt(week, speed_col) for week, (_, speed_col) in weeks.items()
    )
    parsed = with_pushdown_barrier(readings, **shifted_times)
    if calendar is not None:
        parsed = _mask_out_of_range_weeks(parsed, calendar)
    return (
        parsed.withColumn(
            "piece", F.explode(F.array_distinct(F.array(*salt_by_week.values())))
        )
        .filter(F.isnotnull("piece"))
        .select(
            "reading_id",
            "nama_segment",
            "piece",
            *carried,
            *masked_times,
            *masked_speeds,
        )
    )


def _mask_out_of_range_weeks(parsed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Set valid speeds to 0 where they lie more whole weeks back than ``weeks_held``. Requires the ``time_k`` columns."""

    def mask_speed(week: int, speed_col: str) -> Column:
        is_out_of_range = (F.col("weeks_held") < week) & (
            F.col(f"time_{week}") == F.col("time")
        )
        return F.when(is_out_of_range & usable(speed_col), 0.0).otherwise(
            F.col(speed_col)
        )

    return (
        parsed.withColumn("time", F.coalesce(*(f"time_{week}" for week in WEEKS)))
        .withColumn("day", clock.date_of("time"))
        .transform(join_lookup, calendar, ["day"], "left")
        .withColumns(
            {
                speed_col: mask_speed(week, speed_col)
                for week, speed_col in zip(WEEKS, WEEK_SPEED_COLUMNS)
            }
        )
        .select(*parsed.columns)
    )


def _explode_week_entries(pieces: DataFrame, weeks: _WeekColumns) -> DataFrame:
    """Explode the output of :func:`_split_into_salted_rows` into one row per valid weekly entry."""
    entries = (
        F.struct(
            F.lit(week).alias("week_no"),
            (F.col(f"time_{week}") - week * _WEEK_SECONDS).alias("seconds"),
            F.col(speed_col).alias("speed"),
        )
        for week, (_, speed_col) in weeks.items()
    )
    exploded = pieces.select(
        "reading_id", "nama_segment", "piece", F.inline(F.array(*entries))
    )
    return exploded.filter(F.isnotnull("seconds") & usable("speed"))


def _slot_of_week(seconds: ColumnOrName) -> Column:
    return F.pmod(clock.seconds_to_slot(seconds), clock.SLOTS_PER_WEEK)


def long_history(readings: DataFrame) -> DataFrame:
    """Return the speed history, deduplicated to one row per segment and historical timestamp.

    The latest reading takes precedence, and within a reading, the most recent week.
    """
    return (
        unpivot_weeks(filter_named_readings(readings))
        .withColumn("precedence", _compute_precedence())
        .groupBy("nama_segment", "piece", "seconds")
        .agg(
            F.max_by("speed", "precedence").alias("speed"),
            F.count("*").alias("entries"),
            (F.min("speed") < F.max("speed")).alias("conflicting"),
        )
        .select(
            "nama_segment",
            clock.seconds_to_timestamp("seconds").alias("history_time"),
            "speed",
            "entries",
            "conflicting",
        )
    )


def with_earlier_weeks(uploads: DataFrame, readings: DataFrame) -> DataFrame:
    """Enrich uploads that have a segment and a parseable time with twelve weeks of history from the readings.

    Week k is the slot exactly k weeks before the upload's slot. Its speed is the valid current or weekly
    speed that the latest reading reports for that slot. Within a reading, the most recent week takes precedence.
    """
    # Collect each segment's speeds for one slot of the week into a map, bounded by the number of calendar weeks.
    join_keys = ["nama_segment", "piece"]
    targets = filter_timed_readings(
        uploads.select("staged_id", "nama_segment", "kec_saat_ini", "waktu_saat_ini")
    )
    targets = cut_lineage(
        targets.withColumn("piece", _slot_of_week("seconds")).drop("seconds")
    )

    # Co-partition both sides and use a hash join, so the readings are shuffled once and never sorted.
    num_partitions = max(
        _estimate_partition_count(readings), _estimate_partition_count(targets)
    )
    weeks = {0: ("waktu_saat_ini", "kec_saat_ini"), **_EARLIER_WEEKS}
    target_keys = (
        targets.select(*join_keys).distinct().repartition(num_partitions, *join_keys)
    )
    speed_lookup = cut_lineage(
        _split_into_salted_rows(
            filter_named_readings(readings), weeks, F.lit(clock.SLOTS_PER_WEEK)
        )
        .repartition(num_partitions, *join_keys)
        .join(target_keys.hint("shuffle_hash"), join_keys)
        .transform(_explode_week_entries, weeks)
        .withColumn("slot", clock.seconds_to_slot("seconds"))
        .groupBy(*join_keys, "slot")
        .agg(F.max_by("speed", _compute_precedence()).alias("speed"))
        .groupBy(*join_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "speed"))).alias(
                "speeds"
            )
        )
    )
    history_slots = [F.col("slot") - week * clock.SLOTS_PER_WEEK for week in WEEKS]
    enriched = join_lookup(targets, speed_lookup, join_keys, "left").select(
        "staged_id",
        "nama_segment",
        "kec_saat_ini",
        "waktu_saat_ini",
        F.transform(
            F.array(*history_slots),
            lambda slot: clock.format_clock_text(clock.slot_to_seconds(slot)),
        ).alias("times"),
        *(
            F.try_element_at("speeds", slot).alias(name)
            for slot, name in zip(history_slots, WEEK_SPEED_COLUMNS)
        ),
    )
    return enriched.select(
        *enriched.columns[:4],
        *(
            F.col("times")[index].alias(name)
            for index, name in enumerate(WEEK_TIME_COLUMNS)
        ),
        *WEEK_SPEED_COLUMNS,
        F.size(F.array_compact(F.array(*WEEK_SPEED_COLUMNS))).alias("weeks_found"),
        fixed_mean().alias("avg_kec"),
    )


def _compute_precedence() -> Column:
    """Rank newer readings higher, then more recent weeks. A single numeric key keeps the aggregation hash-based."""
    return F.col("reading_id").cast("decimal(19)") * (len(WEEKS) + 1) - F.col("week_no")


def audit_history(readings: DataFrame) -> DataFrame:
    """Count mismatches between historical speeds and the readings received for those times, per segment and week.

    Historical and observed speeds are co-partitioned and hash-joined, so the exploded rows are never shuffled or sorted.
    """
    layout = _plan_layout(filter_named_readings(readings))
    # Entries for days with no readings only need to be counted, so their speeds are zeroed to shrink the shuffle.
    calendar = cut_lineage(_build_calendar(readings))
    history_entries = unpivot_weeks(filter_timed_readings(readings), layout, calendar)
    abs_diff = F.abs(F.col("witnessed") - F.col("speed"))
    return (
        join_large(
            history_entries,
            _get_observed_speeds(readings, layout),
            _OBSERVATION_KEY,
            "left",
            by_hash=True,
        )
        .groupBy("nama_segment", "week_no")
        .agg(
            F.count("*").alias("claims"),
            F.count(abs_diff).alias("checked"),
            F.count_if(abs_diff > 0).alias("mismatched"),
            F.max(abs_diff).alias("largest_gap"),
        )
    )


def _build_calendar(readings: DataFrame) -> DataFrame:
    """Return each ``day`` with readings. ``weeks_held`` is the most weeks back, up to twelve, that its weekday has readings."""
    weekday_window = (
        Window.partitionBy(F.weekday("day"))
        .orderBy(F.unix_date("day"))
        .rangeBetween(-7 * len(WEEKS), 0)
    )
    days = (
        filter_timed_readings(readings)
        .select(clock.date_of("seconds").alias("day"))
        .distinct()
    )
    return days.withColumn(
        "weeks_held",
        (F.datediff("day", F.min("day").over(weekday_window)) / 7).cast("int"),
    )


def _get_observed_speeds(readings: DataFrame, layout: PartitionLayout) -> DataFrame:
    """Return the latest reading's speed as ``witnessed`` (null if invalid) per segment, ``piece`` and second."""
    salted = with_salts(
        filter_named_readings(readings.filter(F.isnotnull("reading_id"))),
        ["nama_segment"],
        layout.hot,
    )
    num_salts = F.col("salts")
    speeds = filter_timed_readings(salted).withColumns(
        {"piece": _slot_of_week("seconds") % num_salts, "witnessed": usable_or_null()}
    )
    # Only hot segments can cause skew on a single timestamp, so only they are pre-aggregated before repartitioning.
    preaggregated = (
        speeds.filter(num_salts > 1)
        .groupBy(*_OBSERVATION_KEY)
        .agg(
            F.max("reading_id").alias("reading_id"),
            F.max_by("witnessed", "reading_id").alias("witnessed"),
        )
    )
    candidates = (
        speeds.filter(num_salts == 1)
        .select(*preaggregated.columns)
        .unionByName(preaggregated)
    )
    return _keep_latest_per_key(
        _repartition_by_segment(candidates, layout.partitions), _OBSERVATION_KEY
    ).drop("reading_id")


def lasting_shifts(
    readings: DataFrame, min_weeks: int = 3, min_change: float = 0.1
) -> DataFrame:
    """Detect the change point week in which a segment's typical speed shifted to a new level, e.g. after road works.

    Among all splits of the weekly means with at least ``min_weeks`` on each side, the one that minimises the
    squared error is chosen, with near ties going to the earliest. Window partitions contain one row per calendar week.
    """
    weekly_means = (
        unpivot_weeks(filter_named_readings(readings))
        .select("nama_segment", "piece", "seconds", "speed")
        .distinct()
        .groupBy(
            "nama_segment",
            clock.monday_of(clock.date_of("seconds")).alias("shift_week"),
        )
        .agg(F.avg("speed").alias("speed"))
    )
    segment_window = Window.partitionBy("nama_segment")
    before_window = segment_window.orderBy("shift_week").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_window = segment_window.orderBy(F.desc("shift_week"))
    splits = weekly_means.withColumns(
        {
            "weeks_before": F.count("*").over(before_window),
            "speed_before": F.avg("speed").over(before_window),
            "weeks_after": F.count("*").over(after_window),
            "speed_after": F.avg("speed").over(after_window),
        }
    )
    weeks_before = F.col("weeks_before")
    weeks_after = F.col("weeks_after")
    speed_change = F.col("speed_after") - F.col("speed_before")
    # A split's residual error is the segment's total sum of squares minus the part explained by the shift.
    explained_sum_squares = (
        weeks_before
        * weeks_after
        / (weeks_before + weeks_after)
        * speed_change
        * speed_change
    )
    return (
        splits.filter(F.least(weeks_before, weeks_after) >= min_weeks)
        .withColumn(
            "shortfall",
            F.max(explained_sum_squares).over(segment_window) - explained_sum_squares,
        )
        .filter(F.col("shortfall") <= _TIE_TOLERANCE)
        .withColumn(
            "chosen", F.col("shift_week") == F.min("shift_week").over(segment_window)
        )
        .filter(
            F.col("chosen") & (F.abs(speed_change) > min_change * F.col("speed_before"))
        )
        .select(
            "nama_segment",
            "shift_week",
            "speed_before",
            "speed_after",
            (weeks_before + weeks_after).alias("weeks_seen"),
        )
    )

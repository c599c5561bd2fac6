"""Speed baselines computed from the twelve weeks of history in each reading.

The twelve columns are reduced within each row first, so the shuffles that deduplicate redelivered
readings move only a few values instead of the full history.
"""

import math
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedspan.functions import clock, traffic
from speedspan.functions.traffic import WEEK_SPEED_COLUMNS, WEEKS
from speedspan.operators.readings import (
    each_once,
    filter_named_readings,
    filter_timed_readings,
    trim_segment_names,
)
from speedspan.operators.relation import segment_section_pairs
from speedspan.scaling.columns import time_id_sort_key
from speedspan.scaling.columns import with_pushdown_barrier

# Lower bound on the median absolute deviation (MAD), 1 km/h, for segments whose weekly speeds barely vary.
_MIN_MAD_TENTHS = 10


def build_candidate_baselines() -> dict[str, Column]:
    """Return the baseline speed expressions that :func:`backtest_baselines` compares, keyed by name."""
    return {
        "mean_12": traffic.fixed_mean(),
        "median_12": traffic.median_of_sorted(
            F.sort_array(F.array(*WEEK_SPEED_COLUMNS))
        ),
        "mean_4": traffic.fixed_mean(WEEK_SPEED_COLUMNS[:4]),
        "last_week": F.col(WEEK_SPEED_COLUMNS[0]),
    }


def next_week_baseline(readings: DataFrame) -> DataFrame:
    """Compute the baseline for each segment and slot of the week, one week after its latest reading.

    The twelve-week window rolls forward: the current speed is added and the oldest week is dropped.
    """
    rolling_cols = ("kec_saat_ini", *WEEK_SPEED_COLUMNS[:-1])
    metrics = {
        "avg_kec": traffic.fixed_mean(rolling_cols),
        "usable_weeks": F.size(traffic.filter_valid_speeds(rolling_cols)),
        "usable_mean": traffic.usable_mean(rolling_cols),
    }
    return (
        filter_timed_readings(readings)
        .withColumns({**metrics, "order": time_id_sort_key("slot")})
        .groupBy(F.pmod("slot", clock.SLOTS_PER_WEEK), "nama_segment")
        .agg(
            F.max("slot").alias("slot"),
            *(F.max_by(name, "order").alias(name) for name in metrics)
        )
        .select(
            "nama_segment",
            clock.slot_start(F.col("slot") + clock.SLOTS_PER_WEEK).alias("target_slot"),
            *metrics
        )
    )


def detect_anomalies(
    readings: DataFrame, min_weeks: int = 8, mad_threshold: float = 6
) -> DataFrame:
    """Return readings more than ``mad_threshold`` median absolute deviations from their historical median.

    Medians make the score robust to past congestion. Speeds are compared as integer tenths of a km/h,
    so rounding errors cannot affect borderline cases.
    """
    current_speed = F.col("now")
    median = F.col("median")
    mad = F.col("spread")
    abs_deviation = F.abs(current_speed - median)
    speeds = trim_segment_names(readings.filter(traffic.usable())).select(
        "reading_id",
        "nama_segment",
        traffic.tenths("kec_saat_ini").alias("now"),
        F.sort_array(traffic.filter_valid_speeds()).alias("weeks"),
    )
    lower, upper = map(traffic.tenths, traffic.get_middle_elements("weeks"))
    speeds = with_pushdown_barrier(
        speeds, median=F.when(F.size("weeks") >= min_weeks, (lower + upper) / 2)
    )

    # Prefilter on the minimum MAD, which eliminates most readings before their own MAD is computed.
    candidates = speeds.filter(
        abs_deviation > mad_threshold * _MIN_MAD_TENTHS
    ).withColumn(
        "deviations",
        F.sort_array(
            F.transform("weeks", lambda speed: F.abs(traffic.tenths(speed) - median))
        ),
    )
    return (
        with_pushdown_barrier(
            candidates,
            spread=F.greatest(
                traffic.median_of_sorted("deviations"), F.lit(_MIN_MAD_TENTHS)
            ),
        )
        .filter(abs_deviation > mad_threshold * mad)
        .transform(
            each_once,
            (current_speed / 10).alias("speed"),
            (median / 10).alias("median_speed"),
            (mad / 10).alias("spread"),
            ((current_speed - median) / mad).alias("score"),
        )
    )


def backtest_baselines(readings: DataFrame, relation: DataFrame) -> DataFrame:
    """Compute each section's MAE and RMSE against the current speed for :func:`build_candidate_baselines`."""
    baselines = build_candidate_baselines()
    complete_readings = filter_named_readings(
        readings.filter(traffic.all_speeds_valid(("kec_saat_ini", *WEEK_SPEED_COLUMNS)))
    )
    abs_errors = (
        F.abs(baseline - F.col("kec_saat_ini")).alias(name)
        for name, baseline in baselines.items()
    )
    error_sums = (
        F.struct(
            F.sum(name).alias("absolute"), F.sum(F.pow(name, 2)).alias("squared")
        ).alias(name)
        for name in baselines
    )
    reading_count = F.sum("readings")
    return (
        each_once(complete_readings, *abs_errors)
        .groupBy("nama_segment")
        .agg(F.count("*").alias("readings"), *error_sums)
        .join(segment_section_pairs(relation), "nama_segment")
        .unpivot(["nama_ruas", "readings"], list(baselines), "baseline", "errors")
        .groupBy("nama_ruas", "baseline")
        .agg(
            reading_count.alias("readings"),
            (F.sum("errors.absolute") / reading_count).alias("mean_abs_error"),
            F.sqrt(F.sum("errors.squared") / reading_count).alias("rms_error"),
        )
    )


def audit_percent_figure(
    readings: DataFrame, threshold: float = traffic.THRESHOLD
) -> DataFrame:
    """Compare the source's percentage with the slowdown relative to ``avg_kec``, per segment.

    The source does not document how it calculates its percentage. ``disputed`` counts the readings
    for which the two values disagree on whether the threshold is reached.
    """
    source_percent = F.col("rata2_prosen_kec")
    slowdown = F.col("slowdown")
    mean_speed = traffic.fixed_mean()
    is_comparable = (
        traffic.all_speeds_valid(("kec_saat_ini", *WEEK_SPEED_COLUMNS))
        & (mean_speed > 0)
        & (F.abs(source_percent) < math.inf)
    )
    computed_slowdown = 100 * (1 - F.try_divide("kec_saat_ini", mean_speed))
    return (
        each_once(
            filter_named_readings(readings.filter(is_comparable)),
            source_percent,
            computed_slowdown.alias("slowdown"),
        )
        .groupBy("nama_segment")
        .agg(
            F.count("*").alias("readings"),
            F.avg(source_percent - slowdown).alias("mean_gap"),
            F.max(F.abs(source_percent - slowdown)).alias("largest_gap"),
            F.count_if((source_percent >= threshold) != (slowdown >= threshold)).alias(
                "disputed"
            ),
        )
    )


def compute_weekly_trend(readings: DataFrame) -> DataFrame:
    """Compute the least-squares slope of each segment's twelve weekly means, in km/h per week.

    The slope is linear in the speeds, so the slope of the means equals the mean of the per-reading slopes.
    """
    centered_weeks = [fmean(WEEKS) - week for week in WEEKS]
    weighted_sum = sum(
        F.col(speed_col) * weight
        for speed_col, weight in zip(WEEK_SPEED_COLUMNS, centered_weeks)
    )
    reading_slope = weighted_sum / sum(weight**2 for weight in centered_weeks)
    complete_readings = filter_named_readings(
        readings.filter(traffic.all_speeds_valid(WEEK_SPEED_COLUMNS))
    )
    slope = F.avg("own_slope")
    return (
        each_once(
            complete_readings,
            traffic.fixed_mean().alias("level"),
            reading_slope.alias("own_slope"),
        )
        .groupBy("nama_segment")
        .agg(
            F.count("*").alias("readings"),
            F.avg("level").alias("mean_speed"),
            F.when(F.abs(slope) < 1e-9, 0.0).otherwise(slope).alias("slope"),
        )
    )

"""Approximate aggregations using bounded-size sketches that are partially merged before the shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedspan.functions import ColumnOrName, clock
from speedspan.functions.traffic import THRESHOLD, exceeds, usable
from speedspan.operators.readings import filter_named_readings, filter_timed_readings
from speedspan.operators.relation import segment_section_pairs
from speedspan.scaling.joins import join_lookup

QUANTILES = {"p15": 0.15, "p50": 0.5, "p85": 0.85}

# 2^15 HyperLogLog registers: at most 32 KB per daily sketch, with a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15
# Per-partition frequent-items sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 1024


def estimate_speed_quantiles(
    readings: DataFrame, relation: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the speed :data:`QUANTILES` per section and hour of day, without deduplicating readings."""
    speeds = filter_timed_readings(readings.filter(usable())).select(
        "nama_segment",
        clock.hour_of_day("seconds").alias("hour_of_day"),
        "kec_saat_ini",
    )
    quantiles = F.percentile_approx(
        "kec_saat_ini", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        join_lookup(
            speeds,
            segment_section_pairs(relation),
            ["nama_segment"],
            typical=filter_named_readings(readings),
        )
        .groupBy("nama_ruas", "hour_of_day")
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def build_daily_segment_sketches(
    readings: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Count the exceeding rows per day and build a HyperLogLog ``sketch`` of their segments."""
    return (
        filter_timed_readings(readings.filter(exceeds(threshold)))
        .groupBy(clock.date_of("seconds").alias("reading_date"))
        .agg(
            F.count("*").alias("exceeding_rows"),
            F.hll_sketch_agg("nama_segment", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_exceeding_segment_counts(
    sketches: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct segment counts per day and over the trailing ``window_days``, using only the daily sketches."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("reading_date", "age").alias("reading_date"))
        .agg(
            F.max(F.when(is_current_day, F.col("exceeding_rows"))).alias(
                "exceeding_rows"
            ),
            F.max(F.when(is_current_day, _estimate_cardinality("sketch"))).alias(
                "day_segments"
            ),
            _estimate_cardinality(F.hll_union_agg("sketch")).alias("week_segments"),
        )
        .filter(F.isnotnull("exceeding_rows"))
    )


def find_heavy_hitter_segments(
    readings: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find segments that account for at least ``min_share`` of all rows, in one pass with bounded memory.

    The frequent-items sketch is sized to keep the count error below 5% of that share, and the reporting
    cutoff is 90% of it. As a result, there are no false negatives, and no segment below 80% of
    ``min_share`` is returned.
    """
    max_items_tracked = F.lit(math.ceil(100 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    return (
        filter_named_readings(readings)
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", "nama_segment", max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
        # Group by a constant so empty input yields no groups; Spark cannot merge an empty set of these sketches.
        .groupBy(F.lit("network"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(
            F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k)),
            "total_rows",
        )
        .toDF("nama_segment", "estimated_rows", "total_rows")
        .filter(F.col("estimated_rows") >= 0.9 * min_share * F.col("total_rows"))
    )


def _estimate_cardinality(sketch: ColumnOrName) -> Column:
    # Union the sketch with itself so the estimate uses only its registers and is independent of row order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

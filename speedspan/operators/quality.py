"""Data quality checks on readings: failed expectations, unmatched segment names and late arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedspan.functions import clock
from speedspan.functions.text import is_blank, is_padded, loose_name
from speedspan.functions.traffic import (
    THRESHOLD,
    WEEK_SPEED_COLUMNS,
    exceeds,
    is_missing,
    usable_or_null,
)
from speedspan.operators.readings import each_once, filter_named_readings, with_seconds
from speedspan.operators.relation import distinct_segment_names
from speedspan.scaling.joins import join_lookup
from speedspan.scaling.ranks import exact_percentiles
from speedspan.workspace import cut_lineage

ON_TIME_SECONDS = 300
LATE_SECONDS = 7200


def build_row_checks() -> dict[str, Column]:
    """Return the row-level checks as a mapping of check name to failure condition."""
    return {
        "segment_missing": is_blank("nama_segment"),
        "segment_padded": is_padded("nama_segment"),
        "time_unreadable": F.isnull("seconds"),
        "time_ahead": F.col("seconds") > clock.to_epoch_seconds("received_at"),
        "speed_unusable": F.isnull(usable_or_null()),
        "percent_missing": is_missing("rata2_prosen_kec"),
        "history_incomplete": F.greatest(*map(is_missing, WEEK_SPEED_COLUMNS)),
    }


def quality_checks(readings: DataFrame, relation: DataFrame) -> DataFrame:
    """Return one row per check with its failed row count, including checks with no failures."""
    checks = build_row_checks()
    segment_counts = (
        with_seconds(readings)
        .groupBy(F.trim("nama_segment").alias("nama_segment"))
        .agg(
            F.count("*").alias("rows"),
            *(F.count_if(condition).alias(name) for name, condition in checks.items()),
        )
        .join(_flag_listed_names(relation), "nama_segment", "left")
    )
    # IDs are sequential, so counting distinct IDs with a bitmap makes this shuffle up to 64 times smaller.
    distinct_id_counts = readings.groupBy(
        F.shiftright("reading_id", 6).alias("word")
    ).agg(
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, int(reading_id & 63))"))).alias(
            "ids"
        )
    )
    failure_counts = {
        **{name: F.sum(name) for name in checks},
        "segment_unlisted": F.sum(
            F.when(F.isnull("listed") & (F.col("nama_segment") != ""), F.col("rows"))
        ),
        "row_repeated": F.sum("rows") - F.sum("ids"),
    }
    return (
        segment_counts.unionByName(distinct_id_counts, allowMissingColumns=True)
        .agg(
            F.sum("rows").alias("total_rows"),
            *(count.alias(name) for name, count in failure_counts.items()),
        )
        .fillna(0)
        .unpivot("total_rows", list(failure_counts), "check_name", "failed_rows")
        .select("check_name", "failed_rows", "total_rows")
    )


def reconcile_names(
    readings: DataFrame, relation: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Find unmatched segment names: ``unlisted`` (only in the readings) and ``silent`` (only in the relation).

    For an unlisted segment, ``suggestion`` is a listed name that differs only in whitespace and case.
    Distinct names are compared first, so only the readings of unlisted segments need to be counted.
    """
    listed_names = _flag_listed_names(relation)
    is_unlisted = F.isnull("listed")
    named_readings = filter_named_readings(readings).select(
        "reading_id", "nama_segment", exceeds(threshold).alias("exceeds")
    )
    observed_names = (
        named_readings.select("nama_segment")
        .distinct()
        .withColumn("reporting", F.lit(True))
    )
    unmatched_names = cut_lineage(
        observed_names.join(listed_names, "nama_segment", "full").filter(
            is_unlisted | F.isnull("reporting")
        )
    )
    unlisted_counts = (
        join_lookup(
            named_readings,
            unmatched_names.filter(is_unlisted).select("nama_segment"),
            ["nama_segment"],
            "left_semi",
        )
        .transform(each_once, "exceeds")
        .groupBy("nama_segment")
        .agg(F.count("*").alias("readings"), F.count_if("exceeds").alias("exceeding"))
    )
    normalized_name = loose_name("nama_segment").alias("loose")
    return (
        unmatched_names.join(unlisted_counts, "nama_segment", "left")
        .select("*", normalized_name)
        .join(
            listed_names.groupBy(normalized_name).agg(
                F.min("nama_segment").alias("suggestion")
            ),
            "loose",
            "left",
        )
        .select(
            F.col("nama_segment").alias("segment_name"),
            F.when(is_unlisted, "unlisted").otherwise("silent").alias("finding"),
            F.zeroifnull("readings").alias("readings"),
            F.zeroifnull("exceeding").alias("exceeding"),
            F.when(is_unlisted, F.col("suggestion")).alias("suggestion"),
        )
    )


def summarise_arrival_delays(readings: DataFrame) -> DataFrame:
    """Count readings per arrival date and delay bucket, with the exact 95th percentile and maximum delay."""
    delay_counts = (
        with_seconds(readings)
        .select(
            "reading_id",
            F.to_date("received_at").alias("received_date"),
            (clock.to_epoch_seconds("received_at") - F.col("seconds")).alias("delay"),
        )
        .distinct()
        .groupBy("received_date", "delay")
        .count()
        .transform(cut_lineage)
    )
    delay = F.col("delay")
    delay_buckets = {
        "unreadable": delay.isNull(),
        "ahead": delay < 0,
        "prompt": delay.between(0, ON_TIME_SECONDS),
        "late": delay.between(ON_TIME_SECONDS + 1, LATE_SECONDS),
        "very_late": delay > LATE_SECONDS,
    }
    daily_stats = delay_counts.groupBy("received_date").agg(
        F.sum("count").alias("readings"),
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in delay_buckets.items()
        ),
        F.max(delay).alias("max_delay"),
    )
    percentiles = exact_percentiles(
        delay_counts.filter(delay.isNotNull()),
        ["received_date"],
        "delay",
        {"p95_delay": 95},
        F.shiftright(delay, 16),
    )
    return daily_stats.join(percentiles, "received_date", "left").select(
        "received_date", "readings", *delay_buckets, "p95_delay", "max_delay"
    )


def _flag_listed_names(relation: DataFrame) -> DataFrame:
    return distinct_segment_names(relation).withColumn("listed", F.lit(True))

"""The exceedance report and its underlying readings.

For each listed segment, the report gives ``waktu``, the time of day at which its percentage first
reached the threshold, and ``durasi_diatas_50``, the minutes between its first and last exceedance.
This is an elapsed span, not time spent in congestion: it includes dips and whole days in between.

Readings are aggregated to one row per segment before the join with the relation. Min and max are
partially aggregated before the shuffle, so a hot segment shuffles only one row per input partition.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedspan.functions import clock
from speedspan.functions.traffic import (
    THRESHOLD,
    WEEK_TIME_COLUMNS,
    exceeds,
    fixed_mean,
)
from speedspan.operators.readings import (
    each_once,
    filter_timed_readings,
    trim_segment_names,
    with_seconds,
)
from speedspan.operators.relation import (
    daily_section_assignments,
    normalize_relation,
    only_listed,
)
from speedspan.scaling.joins import join_lookup
from speedspan.sources.delimited import REPORT_SORT_COLUMNS

SWEEP_THRESHOLDS = (30, 40, 50, 60, 70, 80)


def span_aggregates() -> list[Column]:
    """Return the ``first_seconds`` and ``last_seconds`` aggregates, which ignore unparseable times."""
    return [
        F.min("seconds").alias("first_seconds"),
        F.max("seconds").alias("last_seconds"),
    ]


def span_timestamp_columns() -> list[Column]:
    """Return the span's start and end as the timestamp columns ``min_time`` and ``max_time``."""
    return [
        clock.seconds_to_timestamp("first_seconds").alias("min_time"),
        clock.seconds_to_timestamp("last_seconds").alias("max_time"),
    ]


def span_minutes() -> Column:
    return clock.minutes_between("first_seconds", "last_seconds").alias(
        "durasi_diatas_50"
    )


def report_value_columns() -> list[Column]:
    """Return the report columns for a span: ``waktu`` (start time) and ``durasi_diatas_50`` (duration)."""
    return [clock.hh_mm("first_seconds").alias("waktu"), span_minutes()]


def filter_exceeding_readings(
    readings: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that reach the threshold, trimming segment names and adding a nullable ``seconds`` column."""
    return with_seconds(trim_segment_names(readings.filter(exceeds(threshold))))


def compute_segment_spans(
    readings: DataFrame,
    relation: DataFrame,
    threshold: float = THRESHOLD,
    by: Sequence[Column] = (),
) -> DataFrame:
    """Compute the first and last exceedance time per listed segment and any extra grouping columns in ``by``."""
    spans = (
        filter_exceeding_readings(readings, threshold)
        .groupBy("nama_segment", *by)
        .agg(*span_aggregates())
    )
    return only_listed(spans, relation)


def build_exceedance_report(
    readings: DataFrame, relation: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Build the exceedance report. A segment whose exceedance times are all unparseable is kept with null values."""
    return compute_segment_spans(readings, relation, threshold).select(
        "nama_segment", *report_value_columns()
    )


def build_timestamped_report(
    readings: DataFrame, relation: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Build the report with each span's start and end as full timestamps."""
    spans = compute_segment_spans(readings, relation, threshold)
    return spans.select(
        "nama_segment", *span_timestamp_columns(), span_minutes()
    ).withColumnRenamed("min_time", "waktu")


def get_shortest_spans(report: DataFrame, count: int = 20) -> DataFrame:
    """Return the first ``count`` rows in report order, ranked by ``place``, using a top-k instead of a full sort."""
    return (
        report.orderBy(*REPORT_SORT_COLUMNS)
        .limit(count)
        .agg(
            F.sort_array(F.collect_list(F.struct(*REPORT_SORT_COLUMNS, "waktu"))).alias(
                "ranking"
            )
        )
        .select(F.posexplode("ranking").alias("index", "entry"))
        .select(
            (F.col("index") + 1).alias("place"),
            "entry.nama_segment",
            "entry.waktu",
            "entry.durasi_diatas_50",
        )
    )


def sweep_thresholds(
    readings: DataFrame,
    relation: DataFrame,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Build the report for several thresholds in a single scan, with the count of readings that reach each."""
    spans = (
        each_once(
            filter_exceeding_readings(readings, min(thresholds)),
            "seconds",
            "rata2_prosen_kec",
        )
        .withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))
        .filter(exceeds(F.col("threshold")))
        .groupBy("threshold", "nama_segment")
        .agg(*span_aggregates(), F.count("*").alias("readings"))
    )
    return only_listed(spans, relation).select(
        "threshold", "nama_segment", *report_value_columns(), "readings"
    )


def compute_correction_impact(
    readings: DataFrame, relation: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the report rows that include exceedances retracted by a later correction.

    Each row has the published values and corrected values that exclude the retracted exceedances,
    which are counted in ``withdrawn_times``. The corrected values are null if the segment would drop
    out of the report. Only readings with a parseable time can be matched to corrections.
    """
    still_exceeds = F.col("stands")
    seconds = F.col("seconds")
    corrected_start = F.min(F.when(still_exceeds, seconds))
    corrected_end = F.max(F.when(still_exceeds, seconds))
    return (
        filter_timed_readings(readings)
        .groupBy("nama_segment", "seconds")
        .agg(
            F.bool_or(exceeds(threshold)).alias("counted"),
            F.max_by(exceeds(threshold), "reading_id").alias("stands"),
        )
        .filter(F.col("counted"))
        .groupBy("nama_segment")
        .agg(
            *span_aggregates(),
            clock.hh_mm(corrected_start).alias("corrected_waktu"),
            clock.minutes_between(corrected_start, corrected_end).alias(
                "corrected_minutes"
            ),
            F.count_if(~still_exceeds).alias("withdrawn_times"),
        )
        .filter(F.col("withdrawn_times") > 0)
        .transform(only_listed, relation)
        .select(
            "nama_segment",
            *report_value_columns(),
            "corrected_waktu",
            "corrected_minutes",
            "withdrawn_times",
        )
    )


def build_nightly_reports(
    readings: DataFrame,
    relation: DataFrame,
    run_dates: Sequence[date],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Build a point-in-time report as of the start of each ``run_date``, all in a single scan.

    A segment's span accumulates over arrival dates, and each cumulative span applies to every run up to
    the segment's next arrival date. Window partitions hold one row per segment and calendar day.
    """

    def is_span_valid_on(run_date: Column) -> Column:
        return (run_date > F.col("received_date")) & (
            run_date <= F.coalesce("next_date", run_date)
        )

    run_date_array = F.array(*map(clock.date_literal, run_dates))
    cumulative_window = Window.partitionBy("nama_segment").orderBy("received_date")
    return (
        compute_segment_spans(
            readings,
            relation,
            threshold,
            by=[F.to_date("received_at").alias("received_date")],
        )
        .withColumns(
            {
                "next_date": F.lead("received_date").over(cumulative_window),
                "first_seconds": F.min("first_seconds").over(cumulative_window),
                "last_seconds": F.max("last_seconds").over(cumulative_window),
            }
        )
        .select(
            F.explode(F.filter(run_date_array, is_span_valid_on)).alias("run_date"),
            "nama_segment",
            *report_value_columns(),
        )
    )


def get_first_exceedances(
    readings: DataFrame, relation: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the earliest exceeding reading per listed segment, ordering unparseable times last."""
    sortable_reading = F.struct(
        F.isnull("seconds"),
        "seconds",
        "reading_id",
        "kec_saat_ini",
        "rata2_prosen_kec",
        fixed_mean().alias("avg_kec"),
    )
    sections = (
        normalize_relation(relation)
        .groupBy("nama_segment")
        .agg(F.min("nama_ruas").alias("nama_ruas"))
    )
    return (
        filter_exceeding_readings(readings, threshold)
        .groupBy("nama_segment")
        .agg(F.min(sortable_reading).alias("earliest"))
        .join(sections, "nama_segment")
        .select(
            "nama_segment",
            "earliest.reading_id",
            clock.seconds_to_timestamp("earliest.seconds").alias("reading_time"),
            "earliest.kec_saat_ini",
            "earliest.rata2_prosen_kec",
            "earliest.avg_kec",
            "nama_ruas",
        )
    )


def enriched_exceedances(
    readings: DataFrame, relation: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each exceeding row with its baseline and 24-hour time, once per matching relation row."""
    return (
        with_seconds(_exceedances_with_sections(readings, relation, threshold, ()))
        .withColumns(
            {
                "reading_time": clock.seconds_to_timestamp("seconds"),
                "time_only": clock.format_time_of_day("seconds"),
            }
        )
        .drop("seconds")
    )


def enriched_exceedances_wide(
    readings: DataFrame, relation: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the same rows as :func:`enriched_exceedances` with the raw time strings of the twelve baseline weeks."""
    return _exceedances_with_sections(readings, relation, threshold, WEEK_TIME_COLUMNS)


def join_sections_as_of(
    readings: DataFrame, relation_lines: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Join each exceeding reading to its segment's section as of the reading date, using the revision files.

    A segment's revisions, at most one per calendar day, are collected into one array, so the as-of
    lookup is a plain equi-join with no fan-out.
    """
    revisions = (
        daily_section_assignments(relation_lines)
        .groupBy(F.col("nama_segmen").alias("nama_segment"))
        .agg(F.collect_list(F.struct("issued_on", "nama_ruas")).alias("revisions"))
    )
    exceedances = readings.filter(exceeds(threshold))
    revisions_to_date = F.filter(
        "revisions", lambda revision: revision["issued_on"] <= clock.date_of("seconds")
    )
    return (
        each_once(filter_timed_readings(exceedances), "seconds")
        .transform(
            join_lookup,
            revisions,
            ["nama_segment"],
            "left",
            typical=trim_segment_names(exceedances),
        )
        .withColumns(
            {
                "reading_time": clock.seconds_to_timestamp("seconds"),
                "valid": F.array_max(revisions_to_date),
            }
        )
        .select(
            "reading_id",
            "nama_segment",
            "reading_time",
            "valid.nama_ruas",
            "valid.issued_on",
        )
    )


def _exceedances_with_sections(
    readings: DataFrame,
    relation: DataFrame,
    threshold: float,
    extra_columns: Sequence[str],
) -> DataFrame:
    # The source database may not have a reading_id column.
    id_columns = ["reading_id"] if "reading_id" in readings.columns else []
    exceedances = trim_segment_names(readings.filter(exceeds(threshold))).select(
        *id_columns,
        "nama_segment",
        "kec_saat_ini",
        "waktu_saat_ini",
        *extra_columns,
        "rata2_prosen_kec",
        fixed_mean().alias("avg_kec"),
    )
    sections = normalize_relation(relation).select("nama_segment", "nama_ruas")
    return join_lookup(exceedances, sections, ["nama_segment"]).select(
        *exceedances.columns, "nama_ruas"
    )

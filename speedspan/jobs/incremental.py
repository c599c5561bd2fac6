"""Incrementally update stored reports from newly arrived readings, without reprocessing history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speedspan.functions import clock
from speedspan.functions.traffic import THRESHOLD, exceeds
from speedspan.operators.readings import filter_timed_readings
from speedspan.operators.relation import only_listed
from speedspan.operators.report import (
    report_value_columns,
    compute_segment_spans,
    span_aggregates,
    span_timestamp_columns,
)
from speedspan.sinks.filesystem import FileSystem
from speedspan.sinks.folders import write_partitioned
from speedspan.sinks.versioned import UpsertTable
from speedspan.workspace import cut_lineage

_SPAN_COLUMNS = ("first_seconds", "last_seconds")


def filter_by_arrival_time(
    readings: DataFrame, start: date | str | None, end: date | None
) -> DataFrame:
    """Filter to readings with ``start <= received_at < end``. Either bound may be None."""
    if start:
        readings = readings.filter(
            F.col("received_at") >= clock.timestamp_literal(start)
        )
    if end:
        readings = readings.filter(F.col("received_at") < clock.timestamp_literal(end))
    return readings


class IncrementalReport:
    """Exceedance report table that is loaded incrementally, in one batch per calendar week of arrival.

    Each batch records its latest arrival time as a watermark. The next load starts at that watermark
    (inclusive), so a partially loaded week is completed later.
    """

    _SCHEMA = "nama_segment string, first_seconds bigint, last_seconds bigint, changed_week date"

    def __init__(self, spark: SparkSession, path: str, threshold: float = THRESHOLD):
        self.table = UpsertTable(spark, path, self._SCHEMA, ["nama_segment"])
        self.threshold = threshold

    def loaded_weeks(self) -> list[date]:
        """Return the start dates (Mondays) of the loaded weeks. The last week may be incomplete."""
        return sorted(map(date.fromisoformat, self._loaded_until))

    def catch_up(
        self, readings: DataFrame, relation: DataFrame, before: date | None = None
    ) -> list[date]:
        """Merge readings received since the watermark and return the start dates of the merged weeks.

        ``before`` is an optional exclusive upper bound on the arrival date. All pending weeks are
        aggregated into spans in a single scan, and each week is then committed separately.
        """
        pending_df = filter_by_arrival_time(
            readings, max(self._loaded_until.values(), default=None), before
        )
        week = clock.monday_of(F.to_date("received_at")).alias("week")
        pending_weeks = sorted(
            pending_df.groupBy(week).agg(F.max("received_at").cast("string")).collect()
        )
        if not pending_weeks:
            return []
        merged_weeks = []
        with FileSystem(self.table.spark, self.table.path).staging(
            self.table.path
        ) as staging_dir:
            spans_df = compute_segment_spans(
                pending_df, relation, self.threshold, by=[week]
            )
            staged_df = write_partitioned(spans_df, f"{staging_dir}/loads", "week")
            for week_start, latest_arrival in pending_weeks:
                changes_df = self._changes(
                    staged_df.filter(F.col("week") == clock.date_literal(week_start))
                )
                watermarks = self._loaded_until | {
                    week_start.isoformat(): latest_arrival
                }
                if watermarks != self._loaded_until or not changes_df.isEmpty():
                    self.table.upsert(changes_df, self.table.next_step, note=watermarks)
                    merged_weeks.append(week_start)
        return merged_weeks

    def read(self) -> DataFrame:
        return self.table.read().select(
            "nama_segment",
            *span_timestamp_columns(),
            *report_value_columns(),
            "changed_week",
        )

    @property
    def _loaded_until(self) -> dict[str, str]:
        """Watermark (latest merged arrival time) for each loaded week, keyed by week start date."""
        return self.table.note or {}

    def _changes(self, spans_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for one batch: new spans, and existing spans that the batch extends."""
        existing_df = self.table.read().select(
            "nama_segment", F.struct(*_SPAN_COLUMNS).alias("stored")
        )
        merged_bounds = {
            "first_seconds": F.least("first_seconds", "stored.first_seconds"),
            "last_seconds": F.greatest("last_seconds", "stored.last_seconds"),
        }
        return (
            spans_df.join(existing_df, "nama_segment", "left")
            .withColumns(merged_bounds)
            .filter(~F.equal_null(F.struct(*_SPAN_COLUMNS), "stored"))
            .select("nama_segment", *_SPAN_COLUMNS, F.col("week").alias("changed_week"))
        )


class DailyReport:
    """Exceedance report table with one row per segment and day, partitioned by ``reading_date``.

    Each row stores its reading counts by arrival date. A refresh can therefore merge new arrivals
    into existing rows, and replaying a day's arrivals does not double-count them.

    Spark overwrites a partition by deleting it and renaming the new files into place. To avoid data loss on a
    crash between those steps, merged rows are first written to ``<path>_journal``, from which a refresh resumes.
    """

    _SCHEMA = (
        "nama_segment string, waktu string, durasi_diatas_50 double, readings bigint, late_readings bigint, "
        "first_seconds bigint, last_seconds bigint, arrivals array<struct<received_date: date, readings: bigint>>, "
        "reading_date date"
    )
    _GRAIN = ("reading_date", "nama_segment", "received_date")
    _REFRESHED = "refreshed_day_"

    def __init__(self, spark: SparkSession, path: str, threshold: float = THRESHOLD):
        self.spark = spark
        self.path = path
        self.threshold = threshold
        self._journal = f"{path.rstrip('/')}_journal"
        self._files = FileSystem(spark, path)

    def catch_up(self, readings: DataFrame, relation: DataFrame) -> None:
        """Refresh with readings received on or after the last refreshed day, which may have been incomplete.

        The first call builds the table from all but the latest day, and then refreshes it with that day.
        """
        refreshed_ordinals = self._files.numbered(self._journal, self._REFRESHED)
        start_date = (
            date.fromordinal(refreshed_ordinals[-1]) if refreshed_ordinals else None
        )
        (latest_date,) = (
            filter_by_arrival_time(readings, start_date, None)
            .agg(F.to_date(F.max("received_at")))
            .first()
        )
        if not refreshed_ordinals:
            self.refresh(filter_by_arrival_time(readings, None, latest_date), relation)
        self.refresh(
            filter_by_arrival_time(readings, start_date or latest_date, None), relation
        )
        if latest_date and latest_date != start_date:
            self._files.write_text(
                f"{self._journal}/{self._REFRESHED}{latest_date.toordinal()}", ""
            )

    def refresh(self, readings: DataFrame, relation: DataFrame) -> None:
        """Merge readings into the table, overwriting only the affected date partitions.

        For each arrival date it covers, ``readings`` must contain every reading received so far on that date.
        """
        arrivals_df = (
            filter_timed_readings(readings.filter(exceeds(self.threshold)))
            .withColumns(
                {
                    "reading_date": clock.date_of("seconds"),
                    "received_date": F.to_date("received_at"),
                }
            )
            .groupBy(*self._GRAIN)
            .agg(*span_aggregates(), F.count_distinct("reading_id").alias("readings"))
            .transform(only_listed, relation)
        )
        if not self._files.exists(self.path):
            write_partitioned(_aggregate_daily(arrivals_df), self.path, "reading_date")
            return
        self._apply_journal()
        arrivals_df = cut_lineage(arrivals_df)
        changes_df = arrivals_df.join(
            self._stored_arrivals(_collect_reading_dates(arrivals_df)),
            [*self._GRAIN, "readings"],
            "left_anti",
        )
        if affected_dates := _collect_reading_dates(changes_df):
            combined_df = self._stored_arrivals(affected_dates).unionByName(
                arrivals_df.filter(F.col("reading_date").isin(affected_dates))
            )
            merged_df = combined_df.groupBy(*self._GRAIN).agg(
                *_build_span_aggregates(), F.max("readings").alias("readings")
            )
            entry_id = max(self._files.numbered(self._journal), default=0) + 1
            _aggregate_daily(merged_df).write.parquet(f"{self._journal}/{entry_id}")
            self._files.write_text(f"{self._journal}/{entry_id}.written", "")
            self._apply_journal()

    def read(self) -> DataFrame:
        return self._stored().select(
            "nama_segment",
            "reading_date",
            "waktu",
            "durasi_diatas_50",
            "readings",
            "late_readings",
        )

    def _apply_journal(self) -> None:
        """Overwrite partitions from the latest complete journal entry, unless it has already been applied."""
        for entry_id in self._files.numbered(self._journal, suffix=".written")[-1:]:
            if not self._files.exists(f"{self._journal}/{entry_id}.applied"):
                daily_df = self.spark.read.schema(self._SCHEMA).parquet(
                    f"{self._journal}/{entry_id}"
                )
                write_partitioned(
                    daily_df, self.path, "reading_date", keep_other_partitions=True
                )
                self._files.write_text(f"{self._journal}/{entry_id}.applied", "")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(self.path)

    def _stored_arrivals(self, dates: list[Column]) -> DataFrame:
        """Read only the given date partitions and explode each row into one row per arrival date."""
        daily_df = self._stored().filter(F.col("reading_date").isin(dates))
        return daily_df.select(
            "reading_date", "nama_segment", *_SPAN_COLUMNS, F.inline("arrivals")
        )


def _collect_reading_dates(arrivals_df: DataFrame) -> list[Column]:
    return [
        clock.date_literal(day)
        for (day,) in arrivals_df.select("reading_date").distinct().collect()
    ]


def _aggregate_daily(arrivals_df: DataFrame) -> DataFrame:
    """Roll up rows keyed by segment, reading date and arrival date into daily report rows."""
    late_count = F.when(
        F.col("received_date") > F.col("reading_date"), F.col("readings")
    ).otherwise(0)
    daily_df = arrivals_df.groupBy("reading_date", "nama_segment").agg(
        *_build_span_aggregates(),
        F.sum("readings").alias("readings"),
        F.sum(late_count).alias("late_readings"),
        F.sort_array(F.collect_list(F.struct("received_date", "readings"))).alias(
            "arrivals"
        ),
    )
    return daily_df.select("*", *report_value_columns())


def _build_span_aggregates() -> list[Column]:
    return [
        F.min("first_seconds").alias("first_seconds"),
        F.max("last_seconds").alias("last_seconds"),
    ]

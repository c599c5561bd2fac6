"""Streaming aggregations over readings, materialized as tables.

All jobs use partial aggregation before the shuffle, so a skewed segment or section is not a bottleneck.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from speedspan.functions import clock
from speedspan.functions.traffic import exceeds, fixed_mean, usable_or_null
from speedspan.operators.readings import filter_timed_readings
from speedspan.operators.report import (
    build_exceedance_report,
    span_aggregates,
    span_minutes,
    span_timestamp_columns,
)
from speedspan.sinks.filesystem import FileSystem
from speedspan.sinks.versioned import UpsertTable
from speedspan.streaming.runtime import (
    AppendJob,
    UpsertJob,
    deduplicate_with_watermark,
    join_sections,
)

WINDOW_SECONDS = 15 * 60
SLIDE_SECONDS = 5 * 60
SESSION_GAP = "15 minutes"

# With longer blocks, an isolated reading would use more memory than it would with one row per window.
_BLOCK_SECONDS = 2 * WINDOW_SECONDS


class ExceedanceReportJob(UpsertJob):
    """Maintains the exceedance report. State holds one span per segment, and late readings are never dropped."""

    schema = "nama_segment string, waktu string, durasi_diatas_50 double"
    keys = ("nama_segment",)

    def writer(self, readings: DataFrame, relation: DataFrame) -> DataStreamWriter:
        return self._upserts(
            build_exceedance_report(readings, relation, self.threshold)
        )


class LatestStatusJob(UpsertJob):
    """Tracks each segment's latest reading by event time, so an older reading arriving late cannot overwrite it."""

    schema = (
        "nama_segment string, reading_id bigint, reading_time timestamp_ntz, kec_saat_ini double, "
        "rata2_prosen_kec double, avg_kec double, is_exceeding boolean"
    )
    keys = ("nama_segment",)

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        sortable_reading = F.struct(
            "seconds",
            "reading_id",
            "kec_saat_ini",
            "rata2_prosen_kec",
            fixed_mean().alias("avg_kec"),
        )
        return self._upserts(
            filter_timed_readings(readings)
            .groupBy("nama_segment")
            .agg(F.max(sortable_reading).alias("newest"))
            .select("nama_segment", "newest.*")
            .withColumns(
                {
                    "reading_time": clock.seconds_to_timestamp("seconds"),
                    "is_exceeding": exceeds(self.threshold),
                }
            )
            .drop("seconds")
        )


class SectionWindowsJob(UpsertJob):
    """Computes mean speed and exceedance counts per section over 15-minute windows sliding every 5 minutes.

    A window is written from its first reading onward and evicted from state when the watermark passes its block.
    The table is partitioned by date, so days whose windows have closed are not rewritten.
    """

    schema = "nama_ruas string, window_start timestamp_ntz, readings bigint, exceeding bigint, mean_speed double"
    keys = ("window_start", "nama_ruas")

    def writer(
        self, readings: DataFrame, relation: DataFrame, typical: DataFrame | None = None
    ) -> DataStreamWriter:
        events = deduplicate_with_watermark(
            readings,
            exceeds(self.threshold).alias("exceeds"),
            usable_or_null().alias("speed"),
        )
        return self._upserts(self._windows(join_sections(events, relation, typical)))

    @staticmethod
    def _windows(events: DataFrame) -> DataFrame:
        """Aggregate all windows that start in the same time block in a single row, then explode them.

        Deduplication spreads a section's readings across all tasks, which makes partial aggregation
        ineffective. Grouping by window would shuffle up to three rows per reading.
        """
        window_offsets = range(0, _BLOCK_SECONDS, SLIDE_SECONDS)
        block = F.window(
            "event_time",
            f"{window_offsets[-1] + WINDOW_SECONDS} seconds",
            f"{_BLOCK_SECONDS} seconds",
        )
        block_start = F.unix_seconds("block.start")

        def aggregate_window(window_offset: int) -> Column:
            in_window = F.col("offset").between(
                window_offset, window_offset + WINDOW_SECONDS - 1
            )
            return F.struct(
                clock.seconds_to_timestamp(block_start + window_offset).alias(
                    "window_start"
                ),
                F.count_if(in_window).alias("readings"),
                F.count_if(in_window & F.col("exceeds")).alias("exceeding"),
                F.avg(F.when(in_window, F.col("speed"))).alias("mean_speed"),
            )

        return (
            events.withColumn("block", block)
            .withColumn("offset", F.unix_seconds("event_time") - block_start)
            .groupBy("block", "nama_ruas")
            .agg(F.array(*map(aggregate_window, window_offsets)).alias("windows"))
            .select("nama_ruas", F.inline("windows"))
            .filter(F.col("readings") > 0)
        )

    def _table(self, spark: SparkSession) -> UpsertTable:
        return UpsertTable(
            spark, self.output, self.schema, self.keys, day=F.to_date("window_start")
        )


class ExceedanceSessionsJob(AppendJob):
    """Sessionizes each segment's exceeding readings; a gap of more than 15 minutes starts a new session.

    A session is appended to the output once no late reading can extend it or merge it with another.
    Sessions still open when ``catch_up`` finishes are stored in the ``open`` table next to the output.
    """

    schema = "nama_segment string, min_time timestamp_ntz, max_time timestamp_ntz, durasi_diatas_50 double, readings bigint"
    # Merge sessions locally before the shuffle to reduce skew from hot segments.
    defaults = AppendJob.defaults | {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        sessions = (
            deduplicate_with_watermark(readings.filter(exceeds(self.threshold)))
            .groupBy("nama_segment", F.session_window("event_time", SESSION_GAP))
            .agg(*span_aggregates(), F.count("*").alias("readings"))
        )
        return self._appends(self._described(sessions))

    def catch_up(self, *inputs: DataFrame) -> None:
        super().catch_up(*inputs)
        table = self._open_sessions()
        batch_ids = FileSystem(self.spark, self.checkpoint).numbered(
            f"{self.checkpoint}/commits"
        )
        if batch_ids and batch_ids[-1] != table.note:
            state = self.spark.read.format("statestore").load(self.checkpoint)
            raw_sessions = state.select(
                "key.nama_segment", "value.min", "value.max", "value.count"
            )
            open_sessions = raw_sessions.toDF(
                "nama_segment", "first_seconds", "last_seconds", "readings"
            )
            table.replace(
                self._described(open_sessions), table.next_step, note=batch_ids[-1]
            )

    def read(self) -> DataFrame:
        """Return the closed sessions, plus those open at the last ``catch_up`` that have not closed since."""
        closed_sessions = super().read()
        latest_end_times = closed_sessions.groupBy("nama_segment").agg(
            F.max("max_time").alias("closed_until")
        )
        is_still_open = F.isnull("closed_until") | (
            F.col("min_time") > F.col("closed_until")
        )
        open_sessions = (
            self._open_sessions()
            .read()
            .join(latest_end_times, "nama_segment", "left")
            .filter(is_still_open)
        )
        return closed_sessions.unionByName(open_sessions.drop("closed_until"))

    def _open_sessions(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/open", self.schema, ["nama_segment", "min_time"]
        )

    @staticmethod
    def _described(sessions: DataFrame) -> DataFrame:
        return sessions.select(
            "nama_segment", *span_timestamp_columns(), span_minutes(), "readings"
        )

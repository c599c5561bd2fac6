"""Monitors that depend on the order of a segment's readings: alerting and silence detection.

A per-key stateful function would route all rows of a hot segment through a single Python task. Instead,
each micro-batch runs as a regular DataFrame transformation over the new rows and the pending rows that
the previous batch stored in a ledger table. Both monitors expect the stream in arrival order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from speedspan.functions import clock
from speedspan.functions.traffic import THRESHOLD, exceeds
from speedspan.operators.readings import filter_named_readings
from speedspan.scaling.columns import time_id_sort_key
from speedspan.scaling.joins import join_lookup
from speedspan.streaming.runtime import (
    TOLERANCE_SECONDS,
    LedgerJob,
    filter_on_time_readings,
)
from speedspan.workspace import cut_lineage

_SIGNAL_COLUMNS = ("nama_segment", "reading_id", "seconds", "high")


class AlertJob(LedgerJob):
    """Opens an alert when a segment reaches the threshold and closes it when it falls below ``clear_below``.

    An alert is written in the micro-batch that opens it. It remains pending, and is recomputed from
    the recent signals, for as long as a late reading could still change its start or end.
    """

    schema = (
        "nama_segment string, reading_id bigint, seconds bigint, high boolean, "
        "is_alert boolean, closing_id bigint, closing_seconds bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = THRESHOLD,
        clear_below: float = 40,
    ):
        super().__init__(spark, folder, threshold)
        self.clear_below = clear_below

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        is_high = exceeds(self.threshold)
        signal_readings = readings.filter(
            is_high | (F.col("rata2_prosen_kec") < self.clear_below)
        )
        return self._steps(
            filter_on_time_readings(signal_readings)
            .withColumn("high", is_high)
            .select(*_SIGNAL_COLUMNS, "received_at")
        )

    def read(self) -> DataFrame:
        alerts = self._ledger(self.spark).read().filter(F.col("is_alert"))
        return alerts.select(
            F.col("reading_id").alias("opening_id"),
            "nama_segment",
            clock.seconds_to_timestamp("seconds").alias("opened_at"),
            "closing_id",
            clock.seconds_to_timestamp("closing_seconds").alias("closed_at"),
        )

    def _step(
        self,
        batch_df: DataFrame,
        pending_df: DataFrame,
        prev_max_arrival: Column,
        max_arrival: Column,
    ) -> DataFrame:
        def is_finalized(seconds_col: str, as_of: Column) -> Column:
            return F.isnotnull(seconds_col) & (
                F.col(seconds_col) < clock.to_epoch_seconds(as_of) - TOLERANCE_SECONDS
            )

        # Input is in arrival order, so a signal in the already finalized time range must be a duplicate.
        new_signals = batch_df.filter(
            prev_max_arrival.isNull() | ~is_finalized("seconds", prev_max_arrival)
        )
        signals = new_signals.select(*_SIGNAL_COLUMNS).unionByName(
            pending_df.select(*_SIGNAL_COLUMNS)
        )
        alerts = detect_alerts(_candidate_transitions(signals)).withColumns(
            {
                "is_alert": F.lit(True),
                "settled": is_finalized("closing_seconds", max_arrival),
            }
        )
        pending_signals = (
            signals.filter(~is_finalized("seconds", max_arrival))
            .distinct()
            .withColumn("settled", F.lit(False))
        )
        return alerts.unionByName(pending_signals, allowMissingColumns=True)


class SilenceDetectionJob(LedgerJob):
    """Detects gaps longer than ``minutes`` in which no readings arrived from a segment.

    The current time is the latest arrival across all segments, never the wall clock. Each segment's last
    arrival is carried over between micro-batches and reported as a silence as soon as it is old enough.
    """

    schema = "nama_segment string, last_heard timestamp_ntz, resumed_at timestamp_ntz, silent boolean"

    def __init__(self, spark: SparkSession, folder: str, minutes: int = 30):
        super().__init__(spark, folder)
        self.minutes = minutes

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        return self._steps(
            filter_named_readings(readings).select("nama_segment", "received_at")
        )

    def read(self) -> DataFrame:
        return self._ledger(self.spark).read().filter(F.col("silent")).drop("silent")

    def _step(
        self,
        batch_df: DataFrame,
        pending_df: DataFrame,
        prev_max_arrival: Column,
        max_arrival: Column,
    ) -> DataFrame:
        last_heard = F.col("last_heard")
        previous_arrivals = pending_df.select(
            "nama_segment", last_heard.alias("received_at")
        )
        # Input is in arrival order, so a row received before the latest second already seen must be a duplicate.
        new_arrivals = batch_df.filter(
            prev_max_arrival.isNull()
            | (
                clock.to_epoch_seconds("received_at")
                >= clock.to_epoch_seconds(prev_max_arrival)
            )
        )
        # A silence is longer than one period, so only each period's first and last arrivals are needed.
        period = F.floor(clock.to_epoch_seconds("received_at") / (self.minutes * 60))
        gap = F.coalesce("resumed_at", max_arrival) - last_heard
        return (
            new_arrivals.unionByName(previous_arrivals)
            .groupBy("nama_segment", period.alias("period"))
            .agg(
                F.min("received_at").alias("first_heard"),
                F.max("received_at").alias("last_heard"),
            )
            .withColumn(
                "resumed_at",
                F.lead("first_heard").over(
                    Window.partitionBy("nama_segment").orderBy("period")
                ),
            )
            .withColumn("silent", gap > F.make_dt_interval(mins=F.lit(self.minutes)))
            .withColumn("settled", F.isnotnull("resumed_at"))
            .filter(F.col("silent") | ~F.col("settled"))
            .drop("period", "first_heard")
        )


def _candidate_transitions(signals: DataFrame) -> DataFrame:
    """Return the distinct signals that could open or close an alert.

    In most hours a segment has no high signal, in which case only its earliest low signal is needed.
    """
    hour_keys = ["nama_segment", "hour_no"]
    signals = signals.withColumns(
        {
            "hour_no": clock.seconds_to_epoch_hour("seconds"),
            "order": time_id_sort_key("seconds"),
        }
    )
    hourly_summary = cut_lineage(
        signals.groupBy(*hour_keys).agg(
            F.min_by("reading_id", "order").alias("reading_id"),
            F.min("seconds").alias("seconds"),
            F.max("high").alias("high"),
        )
    )
    high_hour_signals = (
        join_lookup(
            signals,
            hourly_summary.filter("high").select(*hour_keys),
            hour_keys,
            "left_semi",
        )
        .select(*_SIGNAL_COLUMNS)
        .distinct()
    )
    return high_hour_signals.unionByName(
        hourly_summary.filter(~F.col("high")).select(*_SIGNAL_COLUMNS)
    )


def detect_alerts(signals: DataFrame) -> DataFrame:
    """Return each ``high`` signal that opens an alert, with the ID and time of the low signal that closes it.

    Signals are range-partitioned into evenly sized blocks, regardless of skew. Alerts that open and
    close inside a block are resolved per block, and at most three signals per segment and block are
    passed to the cross-block window.
    """
    is_high = F.col("high")
    block_window = Window.partitionBy("block", "nama_segment").orderBy(
        "seconds", "reading_id"
    )
    transition_no = F.row_number().over(block_window)
    is_block_local = F.when(
        is_high, (transition_no > 1) & F.lead(is_high).over(block_window).isNotNull()
    ).otherwise(transition_no > 2)
    transitions = (
        signals.repartitionByRange("nama_segment", "seconds", "reading_id")
        .withColumn("block", F.spark_partition_id())
        .withColumn("repeats", F.equal_null(is_high, F.lag(is_high).over(block_window)))
        .filter(~F.col("repeats"))
        .withColumn("inner_block", F.when(is_block_local, F.col("block")))
    )
    pairing_window = Window.partitionBy("inner_block", "nama_segment").orderBy(
        "seconds", "reading_id"
    )
    return (
        transitions.withColumn(
            "repeats", is_high == F.lag(is_high, default=False).over(pairing_window)
        )
        .filter(~F.col("repeats"))
        .select(
            *_SIGNAL_COLUMNS,
            F.lead("reading_id").over(pairing_window).alias("closing_id"),
            F.lead("seconds").over(pairing_window).alias("closing_seconds"),
        )
        .filter(is_high)
    )

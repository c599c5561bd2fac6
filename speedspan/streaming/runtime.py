"""Shared building blocks for streaming jobs: configuration, event-time handling and restartable sinks."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from speedspan.functions import ColumnOrName, clock
from speedspan.functions.traffic import THRESHOLD
from speedspan.operators.readings import filter_timed_readings, trim_segment_names
from speedspan.operators.relation import segment_section_pairs
from speedspan.scaling.copies import thin_out_copies
from speedspan.scaling.joins import join_lookup
from speedspan.session import is_local, with_defaults
from speedspan.sinks.filesystem import FileSystem
from speedspan.sinks.versioned import UpsertTable, LedgerTable
from speedspan.workspace import persisted

# Event-time jobs exclude readings whose event time and arrival time differ by more than this.
TOLERANCE_SECONDS = 2 * clock.HOUR_SECONDS

STREAM_DEFAULTS = {
    # Keep state on disk instead of the heap, and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and output (typed by ``schema``) under ``folder``."""

    schema: str
    # Spark settings applied when the query starts, unless the session already sets them.
    defaults = STREAM_DEFAULTS

    def __init__(self, spark: SparkSession, folder: str, threshold: float = THRESHOLD):
        self.spark = spark
        self.folder = folder
        self.output = f"{folder}/output"
        self.checkpoint = f"{folder}/checkpoint"
        self.threshold = threshold

    def start(self, *inputs: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query, passing ``inputs`` to :meth:`writer`. Accepts any Spark trigger."""
        writer = self.writer(*inputs)
        defaults = dict(self.defaults)
        if is_local(self.spark):
            # Each shuffle partition has its own state stores; the default of 200 would overload a single machine.
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with with_defaults(self.spark, defaults):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *inputs: DataFrame) -> None:
        """Resume the query, process all available data, and stop."""
        query = self.start(*inputs, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    @abstractmethod
    def writer(self, readings: DataFrame, *extra_inputs: DataFrame) -> DataStreamWriter:
        """Build the stream writer from a stream of readings and any job-specific inputs."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output of all committed micro-batches."""

    def _checkpointed(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.option("checkpointLocation", self.checkpoint)


class AppendJob(StreamJob):
    """An append-only job that relies on Spark's file sink for exactly-once writes."""

    file_format = "parquet"

    def read(self) -> DataFrame:
        output_exists = FileSystem(self.spark, self.output).exists(self.output)
        return self.spark.read.load(
            [self.output] if output_exists else [], self.file_format, self.schema
        )

    def _appends(self, df: DataFrame) -> DataStreamWriter:
        return (
            self._checkpointed(df).format(self.file_format).option("path", self.output)
        )


class UpsertJob(StreamJob):
    """A streaming aggregation that upserts changed rows into a keyed table, exactly once per micro-batch."""

    keys: tuple[str, ...]
    # Rows are written without waiting for the watermark, so no-data micro-batches would produce no output.
    defaults = STREAM_DEFAULTS | {
        "spark.sql.streaming.noDataMicroBatches.enabled": "false"
    }

    def read(self) -> DataFrame:
        return self._table(self.spark).read()

    def _table(self, spark: SparkSession) -> UpsertTable:
        return UpsertTable(spark, self.output, self.schema, self.keys)

    def _upserts(self, aggregated_df: DataFrame) -> DataStreamWriter:
        return (
            self._checkpointed(aggregated_df)
            .outputMode("update")
            .foreachBatch(self._write_batch)
        )

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table(batch_df.sparkSession)
        if table.is_done(batch_id):
            # The rows are already written, but the aggregation only commits its state if the batch is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(batch_df, batch_id)


class LedgerJob(StreamJob):
    """A job that stores its state as pending rows in a ledger table, written together with its results."""

    @abstractmethod
    def _step(
        self,
        batch_df: DataFrame,
        state_df: DataFrame,
        previous_max_arrival: Column,
        max_arrival: Column,
    ) -> DataFrame:
        """Compute the next ledger rows. ``previous_max_arrival`` excludes this batch; ``max_arrival`` includes it."""

    def _ledger(self, spark: SparkSession) -> LedgerTable:
        return LedgerTable(spark, self.output, self.schema)

    def _steps(self, df: DataFrame) -> DataStreamWriter:
        return self._checkpointed(df).foreachBatch(self._write_batch)

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        ledger = self._ledger(batch_df.sparkSession)
        if ledger.is_done(batch_id):
            return
        with persisted(batch_df):
            previous_max_arrival = clock.timestamp_literal(ledger.note)
            (max_arrival,) = batch_df.agg(
                F.greatest(F.max("received_at"), previous_max_arrival).cast("string")
            ).first()
            ledger_df = self._step(
                batch_df,
                ledger.carried(),
                previous_max_arrival,
                clock.timestamp_literal(max_arrival),
            )
            ledger.advance(ledger_df, batch_id, note=max_arrival)


def join_sections(
    events: DataFrame, relation: DataFrame, sample_readings: DataFrame | None
) -> DataFrame:
    """Join events to the sections of their segment, returning one row per event and section.

    If the relation is too large to broadcast, the static ``sample_readings`` identify the skewed segments to split.
    """
    sample_df = None if sample_readings is None else trim_segment_names(sample_readings)
    return join_lookup(
        events, segment_section_pairs(relation), ["nama_segment"], typical=sample_df
    )


def filter_on_time_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a valid event time at most :data:`TOLERANCE_SECONDS` before or after their arrival."""
    offset = F.abs(clock.seconds_to_timestamp("seconds") - F.col("received_at"))
    return filter_timed_readings(readings).filter(
        offset <= F.make_dt_interval(secs=F.lit(TOLERANCE_SECONDS))
    )


def deduplicate_with_watermark(
    readings: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Return deduplicated on-time readings with ``seconds``, a watermarked ``event_time`` and the given columns.

    A reading that is early by the full tolerance can be followed by one that is equally late. The
    watermark delay covers both, so no on-time reading is dropped if the stream is in arrival order.
    """
    return (
        filter_on_time_readings(readings)
        .select("reading_id", "nama_segment", "seconds", *columns)
        .transform(thin_out_copies, ["reading_id"])
        .withColumn("event_time", F.timestamp_seconds("seconds"))
        .withWatermark("event_time", f"{2 * TOLERANCE_SECONDS + 1} seconds")
        .dropDuplicates(["reading_id", "event_time"])
    )

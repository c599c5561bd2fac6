"""Append-only feeds of exceeding readings.

Neither feed uses a watermark, since duplicates and volume counts can arrive arbitrarily late. State
therefore grows with the number of exceeding readings and counts, and is stored on disk in RocksDB.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from speedspan.functions import clock
from speedspan.functions.traffic import exceeds, fixed_mean
from speedspan.operators.readings import filter_named_readings, filter_timed_readings
from speedspan.operators.report import filter_exceeding_readings
from speedspan.operators.volumes import filter_valid_counts
from speedspan.scaling.copies import thin_out_copies
from speedspan.scaling.joins import find_hot_keys, with_salts
from speedspan.sinks.filesystem import FileSystem
from speedspan.sinks.folders import JSON_OPTIONS
from speedspan.sources.schemas import VOLUME_COUNTS
from speedspan.streaming.runtime import AppendJob, join_sections


class ExceedanceFeedJob(AppendJob):
    """Writes each exceeding reading and its twelve-week mean as JSON Lines, once per section."""

    file_format = "json"
    schema = (
        "reading_id bigint, nama_ruas string, nama_segment string, reading_time timestamp_ntz, "
        "kec_saat_ini double, rata2_prosen_kec double, avg_kec double"
    )

    def writer(
        self, readings: DataFrame, relation: DataFrame, typical: DataFrame | None = None
    ) -> DataStreamWriter:
        deduplicated_readings = (
            filter_exceeding_readings(readings, self.threshold)
            .select(
                "reading_id",
                "nama_segment",
                clock.seconds_to_timestamp("seconds").alias("reading_time"),
                "kec_saat_ini",
                "rata2_prosen_kec",
                fixed_mean().alias("avg_kec"),
            )
            .transform(thin_out_copies, ["reading_id"])
            .dropDuplicates(["reading_id"])
        )
        return self._appends(
            join_sections(deduplicated_readings, relation, typical)
        ).options(**JSON_OPTIONS)


class SpeedVolumeJoinJob(AppendJob):
    """Joins each exceeding reading to every distinct volume count whose hour contains the reading time.

    The clock hour is part of the join key, so each reading is compared with only one hour of counts.
    Segments that are hot keys in the ``typical`` sample are also salted: their readings are distributed
    by ID, and their counts are replicated across all salts.
    """

    schema = (
        "reading_id bigint, hour_start timestamp_ntz, vehicle_class string, vehicles int, "
        "nama_segment string, reading_time timestamp_ntz"
    )

    def writer(
        self, readings: DataFrame, counts: DataFrame, typical: DataFrame | None = None
    ) -> DataStreamWriter:
        hot_keys = self._hot_segments(typical)
        salted_readings = (
            filter_timed_readings(readings.filter(exceeds(self.threshold)))
            .select(
                "reading_id",
                "nama_segment",
                clock.seconds_to_timestamp("seconds").alias("reading_time"),
                clock.seconds_to_epoch_hour("seconds").alias("hour_no"),
            )
            .transform(thin_out_copies, ["reading_id"])
            .dropDuplicates(["reading_id"])
            .transform(with_salts, ["nama_segment"], hot_keys)
            .withColumn("salt", F.pmod(F.xxhash64("reading_id"), "salts"))
            .drop("salts")
        )
        # A count that does not start on the hour also overlaps the next clock hour.
        hour_start = F.col("hour_start")
        reading_time = F.col("reading_time")
        first_hour = clock.seconds_to_epoch_hour(clock.to_epoch_seconds(hour_start))
        overlaps_next_hour = hour_start > clock.seconds_to_timestamp(
            first_hour * clock.HOUR_SECONDS
        )
        salted_counts = (
            filter_valid_counts(counts)
            .transform(thin_out_copies, list(VOLUME_COUNTS))
            .distinct()
            .withColumnRenamed("nama_segmen", "nama_segment")
            .withColumn(
                "hour_no",
                F.explode(
                    F.sequence(first_hour, first_hour + overlaps_next_hour.cast("int"))
                ),
            )
            .transform(with_salts, ["nama_segment"], hot_keys)
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
            .drop("salts")
        )
        return self._appends(
            salted_readings.join(salted_counts, ["nama_segment", "hour_no", "salt"])
            .filter(
                (reading_time >= hour_start)
                & (reading_time < F.timestamp_add("HOUR", F.lit(1), hour_start))
            )
            .drop("hour_no", "salt")
        )

    def _hot_segments(self, typical: DataFrame | None) -> dict[int, int]:
        """Return the hot keys, computed once and saved next to the checkpoint because the join state depends on them."""
        fs = FileSystem(self.spark, self.folder)
        path = f"{self.folder}/salts.json"
        if not fs.exists(path):
            hot_keys = (
                {}
                if typical is None
                else find_hot_keys(
                    filter_named_readings(typical.filter(exceeds(self.threshold))),
                    ["nama_segment"],
                )
            )
            fs.write_text(path, json.dumps(list(hot_keys.items())))
        return dict(json.loads(fs.read_text(path)))

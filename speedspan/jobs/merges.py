"""Upsert corrections, revisions and recounts into the readings, relation and volumes tables.

Each row records the change that produced it, and only a change with higher precedence replaces it.
Merges are therefore idempotent and order-independent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speedspan.operators.cleaning import (
    READING_KEY,
    get_latest_readings,
    get_latest_uploads,
)
from speedspan.operators.relation import get_latest_revisions
from speedspan.operators.volumes import deduplicate_counts
from speedspan.sinks.versioned import UpsertTable


class ReadingsTable:
    """Speed and percentage values, keyed by segment and timestamp."""

    _SCHEMA = (
        "nama_segment string, reading_time timestamp_ntz, kec_saat_ini double, rata2_prosen_kec double, "
        "reading_id bigint, staged_id bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, self._SCHEMA, READING_KEY)

    def store(self, readings: DataFrame) -> None:
        """Overwrite the table with the latest detector reading for each key."""
        initial_df = get_latest_readings(readings).withColumn(
            "staged_id", F.lit(None).cast("bigint")
        )
        self.table.replace(initial_df, self.table.next_step)

    def merge(self, staged_df: DataFrame) -> None:
        """Upsert uploads by segment and timestamp. Uploaded nulls also overwrite existing values."""
        existing_df = self.table.read().select(
            *READING_KEY, "reading_id", F.col("staged_id").alias("applied")
        )
        changes_df = (
            get_latest_uploads(staged_df)
            .join(existing_df, READING_KEY, "left")
            .filter(_is_newer_than_applied("staged_id"))
        )
        self.table.upsert(changes_df.drop("applied"), self.table.next_step)

    def read(self) -> DataFrame:
        outcome = (
            F.when(F.isnull("staged_id"), "kept")
            .when(F.isnull("reading_id"), "inserted")
            .otherwise("updated")
        )
        return self.table.read().select(
            *READING_KEY,
            "kec_saat_ini",
            "rata2_prosen_kec",
            outcome.alias("outcome"),
            "reading_id",
            "staged_id",
        )


class RelationTable:
    """Segment-to-section mapping. A revision replaces all rows for its segment name."""

    _REVISION = "struct<issued_on: date, file_name: string, line_no: bigint>"
    _SCHEMA = f"nomor bigint, nama_segmen string, nama_ruas string, outcome string, revision {_REVISION}"

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, self._SCHEMA, ["nama_segmen"])

    def store(self, relation: DataFrame) -> None:
        """Overwrite the table with the deduplicated relation rows."""
        initial_df = relation.distinct().withColumns(
            {"outcome": F.lit("kept"), "revision": F.lit(None).cast(self._REVISION)}
        )
        self.table.replace(initial_df, self.table.next_step)

    def merge(self, relation_lines: DataFrame) -> None:
        """Upsert the latest revision for each segment name."""
        existing_df = (
            self.table.read()
            .groupBy("nama_segmen")
            .agg(
                F.bool_or(F.col("outcome") != "inserted").alias("original"),
                F.max("revision").alias("applied"),
            )
        )
        changes_df = (
            get_latest_revisions(relation_lines)
            .join(existing_df, "nama_segmen", "left")
            .filter(_is_newer_than_applied("revision"))
            .withColumn(
                "outcome", F.when(F.col("original"), "replaced").otherwise("inserted")
            )
        )
        self.table.upsert(changes_df.drop("original", "applied"), self.table.next_step)

    def read(self) -> DataFrame:
        return self.table.read().drop("revision")


class VolumesTable:
    """Vehicle counts, keyed by segment, hour and vehicle class. A recount is applied only if it is higher."""

    _KEY = ("nama_segmen", "hour_start", "vehicle_class")
    _SCHEMA = "nama_segmen string, hour_start timestamp_ntz, vehicle_class string, vehicles int, original_vehicles int"

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, self._SCHEMA, self._KEY)

    def store(self, counts_df: DataFrame) -> None:
        """Overwrite the table with the valid, deduplicated counts."""
        initial_df = deduplicate_counts(counts_df).select(
            *self._KEY, "vehicles", F.col("vehicles").alias("original_vehicles")
        )
        self.table.replace(initial_df, self.table.next_step)

    def merge(self, counts_df: DataFrame) -> None:
        """Insert counts for new keys, and update existing rows where the new count is higher."""
        existing_df = self.table.read().withColumnRenamed("vehicles", "applied")
        changes_df = (
            deduplicate_counts(counts_df)
            .join(existing_df, list(self._KEY), "left")
            .filter(_is_newer_than_applied("vehicles"))
        )
        self.table.upsert(changes_df.drop("hour_no", "applied"), self.table.next_step)

    def read(self) -> DataFrame:
        original_count = F.col("original_vehicles")
        outcome = (
            F.when(original_count.isNull(), "inserted")
            .when(F.col("vehicles") > original_count, "raised")
            .otherwise("kept")
        )
        return self.table.read().withColumn("outcome", outcome)


def _is_newer_than_applied(precedence_column: str) -> Column:
    return F.isnull("applied") | (F.col(precedence_column) > F.col("applied"))

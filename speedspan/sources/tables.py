"""Input tables in a data directory, each stored as a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from speedspan.sinks.filesystem import FileSystem
from speedspan.sources import schemas


class Tables:
    """Reads the input tables with explicit schemas, so no files are opened for schema inference."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for jobs that validate the schema."""
        return self.spark.read.parquet(self.path(name))

    @property
    def readings(self) -> DataFrame:
        return self._read("speed_readings", schemas.SPEED_READINGS)

    @property
    def staged_readings(self) -> DataFrame:
        return self._read("staged_readings", schemas.STAGED_READINGS)

    @property
    def relation(self) -> DataFrame:
        return self._read("segment_sections", schemas.SEGMENT_SECTIONS)

    @property
    def volume_counts(self) -> DataFrame:
        return self._read("volume_counts", schemas.VOLUME_COUNTS)

    @property
    def schedule(self) -> DataFrame:
        """The polling schedule, or an empty DataFrame if the table does not exist."""
        if not FileSystem(self.spark, self.data_dir).exists(
            self.path("polling_schedule")
        ):
            return self.spark.read.schema(
                schemas.to_ddl(schemas.POLLING_SCHEDULE)
            ).parquet()
        return self._read("polling_schedule", schemas.POLLING_SCHEDULE)

    @property
    def relation_lines(self) -> DataFrame:
        return self._read("relation_lines", schemas.RELATION_LINES)

    @property
    def volume_lines(self) -> DataFrame:
        return self._read("volume_lines", schemas.VOLUME_LINES)

    @property
    def report_lines(self) -> DataFrame:
        return self._read("report_lines", schemas.REPORT_LINES)

    def _read(self, name: str, schema: schemas.Schema) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(self.path(name))

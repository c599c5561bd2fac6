"""Parquet file stream source, and replay of stored readings into its input directory (the inbox)."""

import math
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedspan.functions import clock
from speedspan.session import get_shuffle_partitions
from speedspan.sinks.filesystem import FileSystem
from speedspan.sources import schemas

# State is only evicted between micro-batches, so limiting the delivery size bounds the state size.
ROWS_PER_PARTITION = 5_000_000

_DELIVERY_PREFIX = "until_"
# By default, Spark silently skips new files modified more than a week before the latest file.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files of any age from ``path``, oldest first and up to ``max_batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(schemas.to_ddl(schema)).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


def replay(
    readings: DataFrame, inbox_dir: str, min_deliveries: int = 2
) -> Iterator[str]:
    """Replay stored readings into ``inbox_dir`` in arrival order, delivering one time interval per iteration.

    Readings are partitioned without a shuffle, and the number of deliveries scales with the row count.
    Each delivery is named after the last second it covers, so a later replay resumes where this one
    stopped, including any readings that have since arrived within that second.
    """
    spark = readings.sparkSession
    fs = FileSystem(spark, inbox_dir)
    arrival_seconds = clock.to_epoch_seconds("received_at")
    if delivered_ends := fs.numbered(inbox_dir, _DELIVERY_PREFIX):
        readings = _filter_undelivered(
            readings,
            delivered_ends[-1],
            _list_deliveries_ending_at(fs, inbox_dir, delivered_ends[-1]),
        )
    row_count, min_arrival, max_arrival = readings.agg(
        F.count("*"), F.min(arrival_seconds), F.max(arrival_seconds)
    ).first()
    if not row_count:
        return
    num_deliveries = max(
        min_deliveries,
        math.ceil(row_count / (ROWS_PER_PARTITION * get_shuffle_partitions(spark))),
    )
    interval_seconds = math.ceil((max_arrival - min_arrival + 1) / num_deliveries)

    with fs.staging(inbox_dir) as staging_dir:
        partitioned_dir = f"{staging_dir}/split"
        readings.withColumn(
            "until",
            arrival_seconds + (max_arrival - arrival_seconds) % interval_seconds,
        ).write.parquet(partitioned_dir, partitionBy="until")
        for end_second in fs.numbered(partitioned_dir, "until="):
            existing_count = len(_list_deliveries_ending_at(fs, inbox_dir, end_second))
            delivery_path = f"{inbox_dir}/{_DELIVERY_PREFIX}{end_second}" + (
                f"_{existing_count}" if existing_count else ""
            )
            fs.rename(f"{partitioned_dir}/until={end_second}", delivery_path)
            yield delivery_path


def _list_deliveries_ending_at(
    fs: FileSystem, inbox_dir: str, end_second: int
) -> list[str]:
    """List the paths of deliveries ending at ``end_second``, including later ones with a numeric suffix."""
    pattern = re.compile(rf"{_DELIVERY_PREFIX}{end_second}(_\d+)?")
    return [
        f"{inbox_dir}/{name}" for name in fs.names(inbox_dir) if pattern.fullmatch(name)
    ]


def _filter_undelivered(
    readings: DataFrame, last_second: int, last_delivery_paths: list[str]
) -> DataFrame:
    start, end = (
        clock.seconds_to_timestamp(F.lit(second))
        for second in (last_second, last_second + 1)
    )
    in_last_second = (F.col("received_at") >= start) & (F.col("received_at") < end)
    delivered = (
        readings.sparkSession.read.schema(readings.schema)
        .parquet(*last_delivery_paths)
        .filter(in_last_second)
    )
    undelivered = readings.filter(in_last_second).join(
        delivered.select("reading_id").distinct(), "reading_id", "left_anti"
    )
    return readings.filter(F.col("received_at") >= end).unionByName(undelivered)

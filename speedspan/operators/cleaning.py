"""Cast, validate and deduplicate readings before they are written to tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedspan.functions import clock
from speedspan.functions.text import is_blank
from speedspan.functions.traffic import fixed_mean
from speedspan.operators.readings import (
    each_once,
    filter_timed_readings,
    trim_segment_names,
    cast_numeric_columns,
)
from speedspan.scaling.columns import with_pushdown_barrier
from speedspan.sources.schemas import MEASUREMENT, NUMERIC_COLUMNS

READING_KEY = ["nama_segment", "reading_time"]
_MEASURE_COLUMNS = ("kec_saat_ini", "rata2_prosen_kec")


def clean_readings(readings: DataFrame) -> DataFrame:
    """Return the latest version of the reading for each segment and time, with a count of its ``versions``."""
    versions = each_once(
        filter_timed_readings(readings),
        "seconds",
        *_MEASURE_COLUMNS,
        fixed_mean().alias("avg_kec"),
        "received_at",
    )
    return _latest(
        versions,
        "reading_id",
        ("reading_id", *_MEASURE_COLUMNS, "avg_kec", "received_at"),
    )


def find_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return the original rows that have a blank segment or an unparseable time, with a ``reason`` column."""
    reason = _get_key_error(clock.parse_clock_seconds("waktu_saat_ini"))
    return readings.filter(reason.isNotNull()).withColumn("reason", reason)


def validate_uploads(staged: DataFrame) -> DataFrame:
    """Return each upload with typed columns, its original text in a ``raw`` struct, and a ``verdict``.

    A blank numeric field is treated as missing. Any other non-numeric text makes the row invalid.
    """
    typed = trim_segment_names(
        cast_numeric_columns(staged.withColumn("raw", F.struct(*MEASUREMENT)))
    )
    malformed_count = sum(
        (F.isnull(name) & ~is_blank(f"raw.{name}")).cast("int")
        for name in NUMERIC_COLUMNS
    )
    verdict = (
        _get_key_error(F.col("seconds"))
        .when(F.col("junk_values") > 0, "bad_number")
        .otherwise("ok")
    )
    return with_pushdown_barrier(
        typed,
        seconds=clock.parse_clock_seconds("waktu_saat_ini"),
        junk_values=malformed_count,
    ).select(
        "staged_id",
        *MEASUREMENT,
        clock.seconds_to_timestamp("seconds").alias("reading_time"),
        fixed_mean().alias("avg_kec"),
        "junk_values",
        verdict.alias("verdict"),
        "raw",
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the measures and ID of the most recently received reading for each segment and time."""
    return _latest(
        filter_timed_readings(readings), "reading_id", (*_MEASURE_COLUMNS, "reading_id")
    ).drop("versions")


def get_latest_uploads(staged: DataFrame) -> DataFrame:
    """Return the measures and ID of the most recently uploaded row for each segment and time."""
    return _latest(
        filter_timed_readings(cast_numeric_columns(staged)),
        "staged_id",
        (*_MEASURE_COLUMNS, "staged_id"),
    ).drop("versions")


def _get_key_error(seconds: Column) -> Column:
    return F.when(is_blank("nama_segment"), "no_segment").when(
        seconds.isNull(), "bad_time"
    )


def _latest(df: DataFrame, id_col: str, value_cols: Sequence[str]) -> DataFrame:
    # The ID determines the rest of the row, so max_by can safely be applied to each column separately.
    # Unlike max_by on a struct, this keeps the aggregation hash-based.
    return df.groupBy(
        "nama_segment", clock.seconds_to_timestamp("seconds").alias("reading_time")
    ).agg(
        *(F.max_by(name, id_col).alias(name) for name in value_cols),
        F.count("*").alias("versions"),
    )

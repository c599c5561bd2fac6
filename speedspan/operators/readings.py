"""Base transformations of raw readings, shared by all analyses.

Raw readings may have space-padded segment names and store their time as a string. Rows that share a
``reading_id`` are duplicate deliveries of the same reading.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedspan.functions import ColumnOrName, clock, traffic
from speedspan.functions.text import plain_number
from speedspan.functions.traffic import THRESHOLD, exceeds, fixed_mean, usable
from speedspan.scaling.columns import with_pushdown_barrier
from speedspan.sources.schemas import MEASUREMENT, NUMERIC_COLUMNS

# Double precision distinguishes all values below 1000 with this many decimal places.
_EXACT_DECIMALS = 12


def cast_numeric_columns(readings: DataFrame, for_comparing: bool = False) -> DataFrame:
    """Cast the speed and percentage columns to double, whether the source stores numbers or strings.

    ``for_comparing`` prevents a string such as 49.99999999999999999 from being rounded up to a threshold.
    """
    max_decimals = _EXACT_DECIMALS if for_comparing else None
    return readings.withColumns(
        {
            name: (
                plain_number(name, max_decimals)
                if data_type == "string"
                else F.col(name).cast("double")
            )
            for name, data_type in readings.dtypes
            if name in NUMERIC_COLUMNS and data_type != "double"
        }
    )


def trim_segment_names(readings: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from segment names, preserving tabs, non-breaking spaces and case."""
    return readings.withColumn("nama_segment", F.trim("nama_segment"))


def with_seconds(readings: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``seconds``, the measurement time in epoch seconds, or null if the time string is unparseable."""
    return with_pushdown_barrier(
        readings, seconds=clock.parse_clock_seconds("waktu_saat_ini", strict)
    )


def filter_named_readings(readings: DataFrame) -> DataFrame:
    """Trim segment names and drop readings whose name is null or empty."""
    return trim_segment_names(readings).filter(F.col("nama_segment") != "")


def filter_timed_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a segment name and a parseable time, adding ``seconds`` and ``slot``."""
    return (
        with_seconds(filter_named_readings(readings))
        .filter(F.isnotnull("seconds"))
        .withColumn("slot", clock.seconds_to_slot("seconds"))
    )


def each_once(readings: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate readings, keeping only the ID, the segment name and the given columns.

    Only these columns are shuffled, and duplicates within a partition are removed before the shuffle.
    """
    return readings.select("reading_id", "nama_segment", *columns).distinct()


def with_usual_speed(readings: DataFrame) -> DataFrame:
    """Add the mean (``weekly_mean``) and median (``usual_speed``) of the valid weekly speeds.

    The median is robust to outliers caused by past congestion.
    """
    with_history = with_pushdown_barrier(
        readings,
        weeks=F.sort_array(traffic.filter_valid_speeds()),
        weekly_mean=traffic.usable_mean(),
    )
    return with_history.withColumn(
        "usual_speed", traffic.median_of_sorted("weeks")
    ).drop("weeks")


def slot_speeds(readings: DataFrame, accepted: Column | None = None) -> DataFrame:
    """Return the ``speed`` of the last received valid reading per segment and slot.

    If given, the ``accepted`` predicate replaces the default validity filter.
    """
    return (
        filter_timed_readings(
            readings.filter(usable() if accepted is None else accepted)
        )
        .groupBy("nama_segment", "slot")
        .agg(F.max_by("kec_saat_ini", "reading_id").alias("speed"))
    )


def find_exceeding_slots(
    readings: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the distinct (segment, slot) pairs in which at least one reading reaches the threshold."""
    return (
        filter_timed_readings(readings.filter(exceeds(threshold)))
        .select("nama_segment", "slot")
        .distinct()
    )


def parse_clock(readings: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each row's time into a timestamp, 24-hour time strings and epoch seconds."""
    return with_seconds(readings, strict).select(
        "reading_id",
        clock.seconds_to_timestamp("seconds").alias("reading_time"),
        clock.format_time_of_day("seconds").alias("time_only"),
        clock.hh_mm("seconds").alias("waktu"),
        F.col("seconds").alias("epoch_seconds"),
    )


def with_baseline(readings: DataFrame) -> DataFrame:
    """Return every row with a trimmed segment name and ``avg_kec``, its mean speed over the previous twelve weeks."""
    columns = [
        name for name in ("reading_id", *MEASUREMENT) if name in readings.columns
    ]
    return trim_segment_names(readings).select(*columns, fixed_mean().alias("avg_kec"))


def register_baseline_view(
    readings: DataFrame, name: str = "readings_baseline"
) -> DataFrame:
    """Register the output of :func:`with_baseline` as the temporary view ``name`` and return the view."""
    with_baseline(readings).createOrReplaceTempView(name)
    return readings.sparkSession.sql(
        "SELECT * FROM IDENTIFIER(:name)", args={"name": name}
    )

"""Column expressions for congestion detection, speed validation and segment baseline speeds."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from speedspan.functions import ColumnOrName, to_column

THRESHOLD = 50.0
MAX_SPEED = 200.0

# Each reading includes the values for the same five-minute slot in each of the previous twelve weeks.
WEEKS = range(1, 13)
WEEK_TIME_COLUMNS = tuple(f"waktu_minggu_{week}" for week in WEEKS)
WEEK_SPEED_COLUMNS = tuple(f"kec_{week}" for week in WEEKS)


def exceeds(
    threshold: float | Column = THRESHOLD, percent: ColumnOrName = "rata2_prosen_kec"
) -> Column:
    """Return whether the percentage is at or above the threshold: true for NaN, false for null.

    Spark already orders NaN above every number, but Parquet writers omit it from their statistics.
    Without the explicit check, predicate pushdown would skip row groups where only NaN matches.
    """
    percent = to_column(percent)
    return F.isnotnull(percent) & ((percent >= threshold) | F.isnan(percent))


def is_missing(figure: ColumnOrName) -> Column:
    """Return whether the value is null or NaN."""
    return F.isnull(figure) | F.isnan(figure)


def usable(speed: ColumnOrName = "kec_saat_ini") -> Column:
    """Return whether a speed is in the valid range: false for NaN and the fault codes -1 and 255, null for null."""
    speed = to_column(speed)
    return (speed >= 0.0) & (speed <= MAX_SPEED)


def all_speeds_valid(speed_columns: Sequence[str]) -> Column:
    """Return whether all the speed columns are non-null and valid according to :func:`usable`."""
    all_not_null = F.isnotnull(_sum_columns(speed_columns))
    return (
        all_not_null
        & (F.least(*speed_columns) >= 0.0)
        & (F.greatest(*speed_columns) <= MAX_SPEED)
    )


def usable_or_null(speed: ColumnOrName = "kec_saat_ini") -> Column:
    speed = to_column(speed)
    return F.when(usable(speed), speed)


def filter_valid_speeds(speed_columns: Sequence[str] = WEEK_SPEED_COLUMNS) -> Column:
    """Return the valid speeds as an array.

    Spark does not generate code for higher-order functions, so fully valid rows skip the filter as a fast path.
    """
    speeds = F.array(*speed_columns)
    return F.when(all_speeds_valid(speed_columns), speeds).otherwise(
        F.filter(speeds, usable)
    )


def usable_mean(speed_columns: Sequence[str] = WEEK_SPEED_COLUMNS) -> Column:
    """Return the mean of the valid speeds, or null if there are none."""
    valid_speeds = F.filter(F.array(*speed_columns), usable)
    valid_mean = F.try_divide(
        F.aggregate(valid_speeds, F.lit(0.0), lambda acc, x: acc + x),
        F.size(valid_speeds),
    )
    return F.when(all_speeds_valid(speed_columns), fixed_mean(speed_columns)).otherwise(
        valid_mean
    )


def clip_speed(speed: Column) -> Column:
    """Clip a speed estimate to the valid range, preserving nulls."""
    return F.when(speed < 0, 0.0).when(speed > MAX_SPEED, MAX_SPEED).otherwise(speed)


def fixed_mean(speed_columns: Sequence[str] = WEEK_SPEED_COLUMNS) -> Column:
    """Return the mean of all the columns, including fault codes; null if any input is null."""
    return _sum_columns(speed_columns) / len(speed_columns)


def get_middle_elements(sorted_values: ColumnOrName) -> tuple[Column, Column]:
    """Return the two middle elements of a sorted array. For odd lengths, both are the same element."""
    size = F.size(sorted_values)
    return F.get(sorted_values, F.shiftright(size - 1, 1)), F.get(
        sorted_values, F.shiftright(size, 1)
    )


def median_of_sorted(sorted_values: ColumnOrName) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    lower, upper = get_middle_elements(sorted_values)
    return (lower + upper) / 2


def tenths(speed: ColumnOrName) -> Column:
    """Convert a non-negative speed to integer tenths, rounding half up on its decimal representation.

    Comparing against the midpoint gives the same result as decimal rounding using only
    floating-point arithmetic.
    """
    speed = to_column(speed)
    lower = F.floor(speed * 10)
    return lower + (speed >= (lower + 0.5) / 10).cast("int")


def _sum_columns(names: Sequence[str]) -> Column:
    return F.expr(" + ".join(f"`{name}`" for name in names))

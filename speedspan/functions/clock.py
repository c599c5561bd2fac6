"""Wall-clock time helpers that are independent of the session time zone and locale.

Detectors report local time without a time zone. Spark's ``to_timestamp``, ``date_format`` and
``date_trunc`` apply the session time zone and shift times that fall into a daylight-saving gap.
The library therefore uses integer offsets from 1970-01-01 00:00:00 (``seconds``,
five-minute ``slot``, ``hour_no``) and converts to ``timestamp_ntz`` only for output.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from speedspan.functions import ColumnOrName, to_column
from speedspan.functions.text import null_unless_match

SLOT_MINUTES = 5
SLOT_SECONDS = 60 * SLOT_MINUTES
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
SLOTS_PER_HOUR = HOUR_SECONDS // SLOT_SECONDS
SLOTS_PER_DAY = DAY_SECONDS // SLOT_SECONDS
SLOTS_PER_WEEK = 7 * SLOTS_PER_DAY

EPOCH = date(1970, 1, 1)
YEAR_PATTERN = r"(?!0000)\d{4}"

# Datetime format and validation regex for detector timestamps, such as "3/5/2024 40500 PM".
CLOCK_FORMAT = "M/d/yyyy hmmss a"
_CLOCK_PATTERN = (
    rf"\d\d?/\d\d?/{YEAR_PATTERN} (?:1[0-2]|0?[1-9])[0-5]\d[0-5]\d [AaPp][Mm]"
)

_ISO_PATTERN = rf"{YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d"


def parse_epoch_seconds(text: ColumnOrName, time_format: str, pattern: str) -> Column:
    """Parse text in ``time_format`` to epoch seconds; null unless it matches ``pattern`` and is a valid datetime.

    The regex rejects input that Spark's parser would accept, such as a three-digit month.
    """
    utc_text = F.concat(null_unless_match(text, pattern), F.lit("Z"))
    return F.unix_seconds(F.try_to_timestamp(utc_text, F.lit(f"{time_format}X")))


def parse_clock_seconds(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a detector timestamp to epoch seconds. Malformed input returns null, or fails the job if ``strict``."""
    seconds = parse_epoch_seconds(text, CLOCK_FORMAT, _CLOCK_PATTERN)
    if not strict:
        return seconds
    parse_error = F.raise_error(
        F.concat(F.lit(f"clock text is not {CLOCK_FORMAT}: "), text)
    )
    return F.coalesce(seconds, F.when(F.isnotnull(text), parse_error))


def iso_timestamp(text: ColumnOrName) -> Column:
    """The moment written ``yyyy-MM-dd HH:mm:ss``; null for other text and impossible dates."""
    return null_unless_match(text, _ISO_PATTERN).try_cast("timestamp_ntz")


def timestamp_literal(value: datetime | date | str | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would interpret a datetime in the system time zone."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return a date literal that, unlike ``lit``, does not depend on the system time zone."""
    return F.date_from_unix_date(F.lit((day - EPOCH).days))


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to integer epoch seconds."""
    return F.unix_timestamp(timestamp)


def seconds_to_slot(seconds: ColumnOrName) -> Column:
    return F.floor(to_column(seconds) / SLOT_SECONDS)


def date_to_slot(day: date) -> int:
    """Return the index of the day's first slot."""
    return (day - EPOCH).days * SLOTS_PER_DAY


def slot_to_seconds(slot: ColumnOrName) -> Column:
    """Return the slot's start time in epoch seconds."""
    return to_column(slot) * SLOT_SECONDS


def seconds_to_epoch_hour(seconds: ColumnOrName) -> Column:
    return F.floor(to_column(seconds) / HOUR_SECONDS)


def hour_of_day(seconds: ColumnOrName) -> Column:
    return F.pmod(seconds_to_epoch_hour(seconds), 24).cast("int")


def date_of(seconds: ColumnOrName) -> Column:
    return F.date_from_unix_date(F.floor(to_column(seconds) / DAY_SECONDS).cast("int"))


def day_of_week(day: ColumnOrName) -> Column:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return F.weekday(day) + 1


def monday_of(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its calendar week."""
    return F.trunc(day, "week")


def seconds_to_timestamp(seconds: ColumnOrName) -> Column:
    return F.timestamp_add("SECOND", seconds, timestamp_literal(EPOCH))


def slot_start(slot: ColumnOrName) -> Column:
    return seconds_to_timestamp(slot_to_seconds(slot))


def hh_mm(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as 24-hour ``HH:mm``, truncating the seconds."""
    minute = F.pmod(F.floor(to_column(seconds) / 60), 60)
    return F.concat(
        _pad_two_digits(hour_of_day(seconds)), F.lit(":"), _pad_two_digits(minute)
    )


def format_time_of_day(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as 24-hour ``HH:mm:ss``."""
    return F.concat(hh_mm(seconds), F.lit(":"), _pad_two_digits(F.pmod(seconds, 60)))


def format_clock_text(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as a detector timestamp, with uppercase AM/PM and unpadded month, day and hour."""
    day, hour = date_of(seconds), hour_of_day(seconds)
    date_text = F.concat_ws(
        "/", F.month(day), F.dayofmonth(day), F.lpad(F.year(day).cast("string"), 4, "0")
    )
    time_text = F.concat(
        ((hour + 11) % 12 + 1).cast("string"),
        F.replace(F.right(format_time_of_day(seconds), F.lit(5)), F.lit(":")),
    )
    return F.when(
        day.isNotNull(),
        F.concat_ws(" ", date_text, time_text, F.when(hour < 12, "AM").otherwise("PM")),
    )


def minutes_between(start_seconds: ColumnOrName, end_seconds: ColumnOrName) -> Column:
    return (to_column(end_seconds) - to_column(start_seconds)) / 60


def _pad_two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")

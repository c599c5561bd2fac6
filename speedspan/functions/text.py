"""Strict string validation and parsing. Malformed input parses to null and never fails a job."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from speedspan.functions import ColumnOrName, to_column


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches the regex."""
    return to_column(text).rlike(rf"^(?:{pattern})\z")


def null_unless_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the string if it fully matches the regex, otherwise null."""
    text = to_column(text)
    return F.when(is_full_match(text, pattern), text)


def plain_number(text: ColumnOrName, max_decimals: int | None = None) -> Column:
    """Parse an uploaded number: optional minus sign, digits, optional decimals. Surrounding spaces are allowed.

    Decimal places beyond ``max_decimals`` are truncated, not rounded.
    """
    number_text = null_unless_match(text, r" *-?\d+(?:\.\d+)? *")
    if max_decimals is not None:
        number_text = F.left(
            number_text, F.length(F.substring_index(text, ".", 1)) + 1 + max_decimals
        )
    return number_text.try_cast("double")


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a floating-point number, allowing a plus sign, a leading or trailing decimal point, and an exponent."""
    return null_unless_match(
        text, r" *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *"
    ).try_cast("double")


def count_number(text: ColumnOrName) -> Column:
    """Parse 1 to 9 digits as an int. The length limit prevents overflow."""
    return null_unless_match(text, r"\d{1,9}").cast("int")


def serial_number(text: ColumnOrName) -> Column:
    """Parse 1 to 18 digits as a bigint. The length limit prevents overflow."""
    return null_unless_match(text, r"\d{1,18}").cast("bigint")


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the string is null, empty or contains only spaces."""
    return F.isnull(text) | (F.trim(text) == "")


def is_padded(text: ColumnOrName) -> Column:
    """Return whether the string has leading or trailing spaces; false for null."""
    return ~F.equal_null(text, F.trim(text))


def loose_name(text: ColumnOrName) -> Column:
    """Normalize a name by removing spaces, tabs and non-breaking spaces and lowercasing ASCII letters."""
    return F.translate(
        text, string.ascii_uppercase + " \t\u00a0", string.ascii_lowercase
    )

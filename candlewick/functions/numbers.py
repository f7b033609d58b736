"""Numbers and epoch times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z, the SQL timestamp range.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

# Plain decimal text in ASCII digits: optional sign, digits with an optional point, optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def text_to_float(text: Column) -> Column:
    """32-bit float as a SQL cast of text reads it; unreadable text gives NULL instead of an error.

    Outer white space is ignored and NaN and Infinity are accepted.
    """
    return text.try_cast("float")


def text_to_decimal(text: Column, precision: int = 28, scale: int = 8) -> Column:
    """Exact decimal from ASCII decimal text, rounded half up; NULL for NaN, Infinity, other text,
    digits of other scripts, or values needing more integer digits than the type holds."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(_DECIMAL_TEXT), trimmed.try_cast(f"decimal({precision},{scale})"))


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """UTC timestamp from epoch milliseconds, keeping the milliseconds; NULL when out of range."""
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))

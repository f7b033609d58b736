"""Message bytes as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(value: Column) -> tuple[Column, Column]:
    """(text, is_valid) of a binary value.

    ``text`` has invalid byte sequences replaced by U+FFFD; ``is_valid`` is NULL for a NULL value.
    A plain cast to string would keep the invalid bytes and let the JSON parser read them.
    """
    raw = value.cast("string")
    return F.make_valid_utf8(raw), F.is_valid_utf8(raw)

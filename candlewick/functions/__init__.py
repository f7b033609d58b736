"""Column expressions used inside the operators: JSON values, numbers, UTF-8 text and time.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from candlewick.functions import json_values
from candlewick.functions.numbers import epoch_ms_to_timestamp, text_to_decimal, text_to_float
from candlewick.functions.text import decode_utf8
from candlewick.functions.timecols import floor_time, utc_date

__all__ = [
    "decode_utf8",
    "epoch_ms_to_timestamp",
    "floor_time",
    "json_values",
    "text_to_decimal",
    "text_to_float",
    "utc_date",
]

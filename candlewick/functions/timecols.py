"""Time arithmetic that does not depend on the session time zone.

Buckets are computed on epoch microseconds, so a minute, an hour or a UTC day is the same
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def floor_time(ts: Column, micros: int) -> Column:
    """Start of the ``micros``-long bucket holding ``ts``, buckets aligned to the epoch (UTC)."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS["day"])).cast("int"))

"""Compare Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter
from decimal import Decimal, InvalidOperation

import duckdb

TABLES = ("kline_frames", "book_frames", "kline_messages", "book_messages", "kline_1m_data", "order_book_data")
_NUMBER = re.compile(r"^-?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$")


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, str) and _NUMBER.match(v):
        try:
            return ("num", Decimal(v).normalize())
        except InvalidOperation:
            return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def as_multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, root: str, sql: str, digits: int = 9):
    s_rows = [tuple(r) for r in spark_df.collect()]
    cols, d_rows = duck_rows(root, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    s, d = as_multiset(s_rows, digits), as_multiset(d_rows, digits)
    only_s, only_d = s - d, d - s
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only in Spark, {sum(only_d.values())} only in reference; "
        f"e.g. spark={list(only_s)[:3]} ref={list(only_d)[:3]}")

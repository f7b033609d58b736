"""Laws of the reductions over stored rows: repeated rows and the symbol's case change nothing."""

import pytest
from pyspark.sql import functions as F

from candlewick.operators import candles as cd
from candlewick.operators import quotes as qt
from candlewick.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def klines(spark, sf01):
    return read_table(spark, sf01, "kline_1m_data")


@pytest.fixture(scope="module")
def quotes(spark, sf01):
    return read_table(spark, sf01, "order_book_data")


def test_latest_state_ignores_copies(klines):
    assert _same(cd.latest_state(klines), cd.latest_state(klines.unionAll(klines.sample(0.3, seed=7))))


def test_latest_state_ignores_symbol_case(klines):
    assert _same(cd.latest_state(klines), cd.latest_state(klines.withColumn("symbol", F.lower("symbol"))))


def test_quote_dedup_ignores_copies_and_case(quotes):
    base = qt.dedup(quotes)
    assert _same(base, qt.dedup(quotes.unionAll(quotes.sample(0.3, seed=11))))
    assert _same(base, qt.dedup(quotes.withColumn("symbol", F.lower("symbol"))))


def test_closed_candles_are_unique_per_key(klines):
    closed = cd.closed_candles(klines)
    assert closed.count() == closed.select("symbol", "interval", "starttime").distinct().count()


def test_results_do_not_depend_on_the_session_time_zone(spark, sf01):
    import math

    from candlewick.plans import analytics

    def instants(name):
        df = getattr(analytics, name)(spark, sf01)
        ts = [f.name for f in df.schema.fields if f.dataType.simpleString() == "timestamp"]
        df = df.select(*[F.unix_micros(c).alias(c) if c in ts else F.col(c) for c in df.columns])
        return sorted(map(tuple, df.collect()), key=lambda r: repr(r[:3]))

    def same(a, b):
        if len(a) != len(b):
            return False
        for ra, rb in zip(a, b):
            for x, y in zip(ra, rb):
                if isinstance(x, float) and isinstance(y, float):
                    if not (x == y or (math.isnan(x) and math.isnan(y)) or abs(x - y) <= 1e-9 * max(abs(x), abs(y))):
                        return False
                elif x != y:
                    return False
        return True

    names = ["daily_symbol_summary", "candle_resample_1h", "quote_staleness"]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = {n: instants(n) for n in names}
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = {n: instants(n) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for n in names:
        assert same(utc[n], shifted[n]), n

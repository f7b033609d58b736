"""The bucketed series helpers against plain whole-series windows (brute force)."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlewick.operators import candles as cd
from candlewick.operators import series
from candlewick.plans import analytics_sql as S
from candlewick.sources.tables import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("chunk", [7, 50])
def test_ema_over_many_chunks(spark, sf01, chunk):
    closed = cd.closed_candles(read_table(spark, sf01, "kline_1m_data"))
    assert_same_rows(cd.ema(closed, 20, chunk_rows=chunk), sf01, S.EMA_CLOSE_SQL)


@pytest.mark.parametrize("chunk", [1, 5, 19, 64])
def test_moving_average_over_many_chunks(spark, sf01, chunk):
    closed = cd.closed_candles(read_table(spark, sf01, "kline_1m_data"))
    assert_same_rows(cd.moving_average(closed, 20, chunk_rows=chunk), sf01, S.MOVING_AVERAGE_CLOSE_SQL)


@pytest.fixture(scope="module")
def hot_series(spark):
    # Made-up series: symbol HOT holds most rows, with ties in time and gaps of several buckets.
    rows = []
    base = dt.datetime(2026, 1, 1)
    for i in range(3000):
        rows.append(("HOT", base + dt.timedelta(seconds=(i * 7) // 3 + (3600 if i > 2000 else 0)), i, (i * 7919) % 1009))
    for i in range(40):
        rows.append(("COLD", base + dt.timedelta(minutes=i * 13), 100000 + i, (i * 31) % 17))
    return spark.createDataFrame(rows, "symbol STRING, ts TIMESTAMP, seq BIGINT, v BIGINT").withColumn(
        "t", F.unix_micros("ts"))


def test_neighbors_match_a_whole_series_window(spark, hot_series):
    w = Window.partitionBy("symbol").orderBy("t", "seq")
    expected = hot_series.select("symbol", "seq", F.lag("seq").over(w).alias("prev"), F.lead("seq").over(w).alias("next"))
    bucket = F.floor(F.col("t") / 60_000_000)
    prev = series.with_neighbor(hot_series, ["symbol"], ["t", "seq"], bucket, ["v"], "prev", "_p")
    nxt = series.with_neighbor(hot_series, ["symbol"], ["t", "seq"], bucket, ["v"], "next", "_n")
    got = prev.select("symbol", "seq", F.col("_p.seq").alias("prev")).join(
        nxt.select("symbol", "seq", F.col("_n.seq").alias("next")), ["symbol", "seq"])
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_prior_max_matches_a_whole_series_window(spark, hot_series):
    w = Window.partitionBy("symbol").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    expected = hot_series.select("symbol", "seq", F.max("v").over(w).alias("m"))
    got = series.with_prior_max(hot_series, ["symbol"], "t", "v", 60_000_000, name="m").select("symbol", "seq", "m")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_row_index_matches_row_number(spark, hot_series):
    w = Window.partitionBy("symbol").orderBy("t", "seq")
    expected = hot_series.select("symbol", "seq", (F.row_number().over(w) - 1).cast("bigint").alias("i"))
    got = series.with_row_index(hot_series, ["symbol"], ["t", "seq"], F.floor(F.col("t") / 600_000_000), "i")
    assert got.select("symbol", "seq", "i").exceptAll(expected).count() == 0


def test_asof_matches_a_brute_force_lookup(spark, hot_series):
    left = hot_series.where(F.col("seq") % 5 == 0).select("symbol", "seq", (F.col("t") + 1).alias("lt"))
    right = hot_series.where(F.col("seq") % 5 != 0).select("symbol", F.col("seq").alias("rid"), F.col("t").alias("rt"), "v")
    got = series.asof_match(left, right, ["symbol"], "lt", "rt", "rid", ["rid", "v"], 60_000_000, name="m").select(
        "symbol", "seq", F.col("m.rid").alias("rid"))
    pairs = left.join(right, "symbol").where(F.col("rt") <= F.col("lt"))
    best = pairs.groupBy("symbol", "seq").agg(F.max(F.struct("rt", "rid")).alias("b")).select("symbol", "seq", F.col("b.rid").alias("rid"))
    expected = left.join(best, ["symbol", "seq"], "left").select("symbol", "seq", "rid")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_hot_symbol_is_spread_over_buckets(spark, hot_series):
    counts = (hot_series.where(F.col("symbol") == "HOT")
              .groupBy(F.floor(F.col("t") / 60_000_000)).count().agg(F.max("count"), F.count(F.lit(1))).collect()[0])
    largest, buckets = counts[0], counts[1]
    assert buckets > 50 and largest < 3000 / 10

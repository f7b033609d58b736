"""Market studies against plain versions that compare all pairs or run one recursion over a whole series."""

import pytest
from pyspark.sql import functions as F

from candlewick.operators import lead_lag, patterns, regimes
from candlewick.plans import analytics, studies
from candlewick.plans import studies_sql as S
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("bucket_moves", [lead_lag.BUCKET_MOVES, 300])
def test_lead_lag_matches_a_join_of_all_moves(spark, sf01, bucket_moves):
    found = lead_lag.lead_lag(analytics.quote_spread_mid(spark, sf01), bucket_moves=bucket_moves)
    assert_same_rows(found, sf01, S.PRICE_LEAD_LAG_SQL, digits=7)


def test_lead_lag_of_odd_rows(spark, odd_root):
    assert_same_rows(studies.price_lead_lag(spark, odd_root), odd_root, S.PRICE_LEAD_LAG_SQL, digits=7)


@pytest.mark.parametrize("minutes", [1440, 200])
def test_regimes_match_one_run_over_the_series(spark, sf01, minutes):
    candles = analytics.closed_candles(spark, sf01).where("interval = '1m'")
    assert_same_rows(regimes.regimes(candles, bucket_us=minutes * 60_000_000), sf01, S.VOLATILITY_REGIMES_SQL)


def test_regimes_of_odd_rows(spark, odd_root):
    assert_same_rows(studies.volatility_regimes(spark, odd_root), odd_root, S.VOLATILITY_REGIMES_SQL)


@pytest.mark.parametrize("chunk_rows", [4096, 50])
def test_matches_are_the_most_similar_stretches(spark, sf01, chunk_rows):
    candles = analytics.closed_candles(spark, sf01).where("interval = '1m'")
    found = patterns.closest_stretches(candles, chunk_rows=chunk_rows).cache()
    assert_same_rows(found.drop("match_time"), sf01, S.PRICE_PATTERN_SIMILARITY_SQL, digits=8)
    # the named partner has that similarity
    order = candles.where("close > 0").groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("starttime", "close"))).alias("all"))
    cut = lambda time: F.slice("all", F.array_position(F.transform("all", lambda c: c["starttime"]), F.col(time)).cast("int"), 30)
    pairs = found.join(order, "symbol").select("symbol", "start_time", "similarity", F.explode(F.arrays_zip(cut("start_time")["close"].alias("x"), cut("match_time")["close"].alias("y"))).alias("p"))
    again = pairs.groupBy("symbol", "start_time", "similarity").agg(F.corr(F.col("p.x").cast("double"), F.col("p.y").cast("double")).alias("c"))
    assert again.where(F.abs(F.col("c") - F.col("similarity")) > 1e-9).count() == 0 and again.count() == found.count()


def test_studies_of_empty_tables(spark, sf01):
    candles, mids = analytics.closed_candles(spark, sf01).limit(0), analytics.quote_spread_mid(spark, sf01).limit(0)
    assert lead_lag.lead_lag(mids).count() == regimes.regimes(candles).count() == patterns.closest_stretches(candles).count() == 0

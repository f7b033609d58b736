import math

import pytest
from pyspark.sql import functions as F

from candlewick.operators import candles, quotes
from candlewick.plans import analytics as A
from candlewick.plans import analytics_sql as S
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (A.candle_latest_state, S.LATEST_STATE_SQL),
    (A.closed_candles, S.CLOSED_CANDLES_SQL),
    (A.candle_resample_5m, S.CANDLE_RESAMPLE_5M_SQL),
    (A.candle_resample_1h, S.CANDLE_RESAMPLE_1H_SQL),
    (A.daily_symbol_summary, S.DAILY_SYMBOL_SUMMARY_SQL),
    (A.top_movers_daily, S.TOP_MOVERS_DAILY_SQL),
    (A.candle_gaps, S.CANDLE_GAPS_SQL),
    (A.candle_returns, S.CANDLE_RETURNS_SQL),
    (A.rolling_volatility_1h, S.ROLLING_VOLATILITY_1H_SQL),
    (A.moving_average_close, S.MOVING_AVERAGE_CLOSE_SQL),
    (A.ema_close, S.EMA_CLOSE_SQL),
    (A.ticker_24h, S.TICKER_24H_SQL),
    (A.return_correlation, S.RETURN_CORRELATION_SQL),
    (A.candle_consistency_violations, S.CANDLE_CONSISTENCY_VIOLATIONS_SQL),
    (A.quote_dedup, S.QUOTE_DEDUP_SQL),
    (A.quote_spread_mid, S.QUOTE_SPREAD_MID_SQL),
    (A.latest_quote_per_symbol, S.LATEST_QUOTE_PER_SYMBOL_SQL),
    (A.quote_rate_per_minute, S.QUOTE_RATE_PER_MINUTE_SQL),
    (A.feed_latency_stats, S.FEED_LATENCY_STATS_SQL),
    (A.crossed_quotes, S.CROSSED_QUOTES_SQL),
    (A.quote_sequence_regressions, S.QUOTE_SEQUENCE_REGRESSIONS_SQL),
    (A.book_imbalance_minute, S.BOOK_IMBALANCE_MINUTE_SQL),
    (A.time_weighted_spread, S.TIME_WEIGHTED_SPREAD_SQL),
    (A.quote_staleness, S.QUOTE_STALENESS_SQL),
    (A.candles_from_quotes, S.CANDLES_FROM_QUOTES_SQL),
    (A.quote_at_candle_close, S.QUOTE_AT_CANDLE_CLOSE_SQL),
    (A.duplicate_row_report, S.DUPLICATE_ROW_REPORT_SQL),
    (A.feed_coverage_hourly, S.FEED_COVERAGE_HOURLY_SQL),
    (A.max_drawdown, S.MAX_DRAWDOWN_SQL),
    (A.market_minute_table, S.MARKET_MINUTE_TABLE_SQL),
    (A.quote_outliers, S.QUOTE_OUTLIERS_SQL),
    (A.trend_rule_backtest, S.TREND_RULE_BACKTEST_SQL),
    (A.market_replay_log, S.MARKET_REPLAY_LOG_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), odd_root, sql)


def test_filled_seconds_match_reference_sql(spark, odd_root, tmp_path):
    out = str(tmp_path / "seconds")  # millions of rows, compared in DuckDB
    A.quote_gap_fill(spark, odd_root).write.parquet(out)
    own = f"SELECT symbol, second, update_id, quote_time, bestbidprice, bestaskprice FROM read_parquet('{out}/*.parquet')"
    _, [(n, only_own, only_reference)] = duck_rows(odd_root, f"""
        WITH own AS MATERIALIZED ({own}), reference AS MATERIALIZED ({S.QUOTE_GAP_FILL_SQL})
        SELECT (SELECT count(*) FROM own), (SELECT count(*) FROM (FROM own EXCEPT ALL FROM reference)),
               (SELECT count(*) FROM (FROM reference EXCEPT ALL FROM own))""")
    assert n > 0 and only_own == only_reference == 0


def _exact_ranks(values, p):
    values = sorted(values)
    n = len(values)
    return values, n, max(1, math.ceil(p * n))


def _within_rank(values, reported, p, slack=0.01):
    values, n, rank = _exact_ranks(values, p)
    lo, hi = max(1, int(rank - slack * n)), min(n, int(math.ceil(rank + slack * n)))
    return reported in values[lo - 1:hi]


def test_latency_percentiles_rank_error(spark, sf01):
    got = {r.symbol: r for r in A.latency_percentiles_approx(spark, sf01).collect()}
    _, rows = duck_rows(sf01, f"SELECT symbol, (epoch_us(eventtime) - epoch_us(transactiontime)) // 1000 FROM ({S.QUOTE_DEDUP_SQL}) "
                              "WHERE eventtime IS NOT NULL AND transactiontime IS NOT NULL")
    per = {}
    for s, d in rows:
        per.setdefault(s, []).append(d)
    assert set(per) == set(got)
    for s, ds in per.items():
        assert got[s].n == len(ds)
        for p, v in [(0.5, got[s].p50_ms), (0.9, got[s].p90_ms), (0.99, got[s].p99_ms)]:
            assert _within_rank(ds, v, p), (s, p, v)


def test_spread_quantiles_rank_error(spark, sf01):
    got = {(r.symbol, r.day): r for r in A.spread_quantiles_approx(spark, sf01).collect()}
    _, rows = duck_rows(sf01, f"SELECT symbol, (eventtime AT TIME ZONE 'UTC')::DATE, spread_bps FROM ({S.QUOTE_SPREAD_MID_SQL}) "
                              "WHERE spread_bps IS NOT NULL AND eventtime IS NOT NULL")
    per = {}
    for s, d, v in rows:
        per.setdefault((s, d), []).append(v)
    assert set(per) == set(got)
    for k, vs in per.items():
        assert got[k].n == len(vs)
        assert _within_rank(vs, got[k].p50_bps, 0.5) and _within_rank(vs, got[k].p95_bps, 0.95)


def test_distinct_candles_estimate_within_five_percent(spark, sf01):
    got = {r.symbol: r for r in A.distinct_candles_approx(spark, sf01).collect()}
    _, rows = duck_rows(sf01, "SELECT upper(symbol), count(*), count(DISTINCT starttime) FROM kline_1m_data "
                              "WHERE symbol IS NOT NULL AND starttime IS NOT NULL GROUP BY 1")
    assert len(rows) == len(got)
    for s, n, d in rows:
        assert got[s].n_rows == n and abs(got[s].candles_est - d) <= 0.05 * d


def test_top_symbols_are_exact_counts(spark, sf01):
    out = A.top_symbols_approx(spark, sf01)
    assert out.groupBy("feed").count().where(F.col("count") > 20).count() == 0
    ranks = out.where(F.col("feed") == "kline").orderBy("rank").collect()
    assert [r.rank for r in ranks] == list(range(1, len(ranks) + 1))
    assert all(a.frames_est >= b.frames_est for a, b in zip(ranks, ranks[1:]))


def test_liquidity_quantiles_are_depths_of_nearly_the_right_rank(spark, odd_root):
    columns, stored = duck_rows(odd_root, S.QUOTE_DEDUP_SQL)
    at = {c: i for i, c in enumerate(columns)}
    groups = {}
    for q in stored:
        sides = [q[at[c]] for c in ("bestbidprice", "bestbidqty", "bestaskprice", "bestaskqty")]
        time = q[at["eventtime"]]
        time = time and time.replace(tzinfo=None)
        if time is not None and all(x is not None and math.isfinite(x) for x in sides):
            hour = time.replace(minute=0, second=0, microsecond=0)
            for span, start in (("hour", hour), ("day", hour.replace(hour=0)), ("total", None)):
                groups.setdefault((q[at["symbol"]], span, start), []).append((sides[0] * sides[1] + sides[2] * sides[3], hour))
    found = {(r.symbol, r.span, None if r.span == "total" else r.span_start): r for r in A.liquidity_quantiles(spark, odd_root).collect()}
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        depths, r = sorted(d for d, _ in rows), found[key]
        assert r.n == len(depths) and (key[1] != "total" or r.span_start == min(h for _, h in rows))
        for p, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            ranks = [i for i, d in enumerate(depths, 1) if math.isclose(d, value, rel_tol=1e-12)]
            assert ranks and min(abs(i - math.ceil(p * len(depths))) for i in ranks) <= 0.01 * len(depths) + 1


@pytest.mark.parametrize("chunk_rows", [3, 10, 64])
def test_outliers_over_many_chunks(spark, sf01, chunk_rows):
    assert_same_rows(quotes.outliers(A.quote_spread_mid(spark, sf01), chunk_rows=chunk_rows), sf01, S.QUOTE_OUTLIERS_SQL)


@pytest.mark.parametrize("chunk_rows", [5, 40])
def test_trades_over_many_chunks(spark, sf01, chunk_rows):
    assert_same_rows(candles.trend_trades(A.closed_candles(spark, sf01).where("interval = '1m'"), chunk_rows=chunk_rows), sf01, S.TREND_RULE_BACKTEST_SQL)


def test_the_replay_log_reads_back_in_order(spark, sf01):
    files = A.market_replay_log(spark, sf01).withColumn("file", F.input_file_name())
    spans = sorted((r.first, r.last, r.n) for r in files.groupBy("file").agg(F.min("seq").alias("first"), F.max("seq").alias("last"), F.count("*").alias("n")).collect())
    assert all(last - first + 1 == n for first, last, n in spans) and all(a[1] + 1 == b[0] for a, b in zip(spans, spans[1:]))

"""Reference SQL (DuckDB dialect) for the analytics jobs, over views named like the input tables.

Written directly from the definitions (plain windows over whole series, self-joins, recursion),
without the bucketing the Spark jobs use to spread work, so the tests can compare the two.
"""

from __future__ import annotations


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


LATEST_STATE_SQL = f"""
WITH base AS (
  SELECT upper(symbol) AS symbol, interval, starttime, closetime, open, high, low, close, volume, num_trades, isKlineClosed,
         CASE WHEN isKlineClosed THEN 2 WHEN NOT isKlineClosed THEN 1 ELSE 0 END AS cr
  FROM kline_1m_data WHERE symbol IS NOT NULL AND interval IS NOT NULL AND starttime IS NOT NULL),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY symbol, interval, starttime ORDER BY cr DESC, num_trades DESC NULLS LAST) AS rk FROM base),
top AS (
  SELECT DISTINCT symbol, interval, starttime, closetime, open, high, low, close, volume, num_trades, isKlineClosed
  FROM ranked WHERE rk = 1)
SELECT symbol, interval, starttime,
  CASE WHEN count(*) = 1 THEN first(closetime) ELSE max(closetime) END AS closetime,
  CASE WHEN count(*) = 1 THEN first(open) ELSE max({_clean('open')}) END AS open,
  CASE WHEN count(*) = 1 THEN first(high) ELSE max({_clean('high')}) END AS high,
  CASE WHEN count(*) = 1 THEN first(low) ELSE max({_clean('low')}) END AS low,
  CASE WHEN count(*) = 1 THEN first(close) ELSE max({_clean('close')}) END AS close,
  CASE WHEN count(*) = 1 THEN first(volume) ELSE max({_clean('volume')}) END AS volume,
  CASE WHEN count(*) = 1 THEN first(num_trades) ELSE max(num_trades) END AS num_trades,
  CASE WHEN count(*) = 1 THEN first(isKlineClosed) ELSE max(isKlineClosed) END AS isKlineClosed
FROM top GROUP BY symbol, interval, starttime
"""

CLOSED_CANDLES_SQL = f"""
SELECT symbol, interval, starttime, closetime, open, high, low, close, volume, num_trades
FROM ({LATEST_STATE_SQL}) WHERE isKlineClosed
"""


def _resample_sql(bucket_us: int, full: int) -> str:
    return f"""
SELECT symbol, make_timestamp(epoch_us(starttime) - epoch_us(starttime) % {bucket_us}) AS bucket_start,
  first(open ORDER BY starttime) AS open, max({_clean('high')}) AS high, min({_clean('low')}) AS low,
  last(close ORDER BY starttime) AS close, sum({_clean('volume')}::DOUBLE) AS volume, sum(num_trades) AS num_trades,
  count(*) AS candles, count(*) = {full} AS complete
FROM ({CLOSED_CANDLES_SQL}) GROUP BY ALL
"""


CANDLE_RESAMPLE_5M_SQL = _resample_sql(300_000_000, 5)
CANDLE_RESAMPLE_1H_SQL = _resample_sql(3_600_000_000, 60)

DAILY_SYMBOL_SUMMARY_SQL = f"""
SELECT *, CASE WHEN open IS NOT NULL AND close IS NOT NULL AND NOT isnan(open) AND NOT isnan(close) AND open <> 0
               THEN (close::DOUBLE - open::DOUBLE) / open::DOUBLE * 100 END AS change_pct
FROM (
  SELECT symbol, (starttime AT TIME ZONE 'UTC')::DATE AS day, first(open ORDER BY starttime) AS open, max({_clean('high')}) AS high,
    min({_clean('low')}) AS low, last(close ORDER BY starttime) AS close, sum({_clean('volume')}::DOUBLE) AS volume,
    sum(num_trades) AS trades, count(*) AS candles
  FROM ({CLOSED_CANDLES_SQL}) GROUP BY ALL)
"""

TOP_MOVERS_DAILY_SQL = f"""
SELECT day, rank::INTEGER AS rank, symbol, change_pct FROM (
  SELECT day, symbol, change_pct, row_number() OVER (PARTITION BY day ORDER BY abs(change_pct) DESC, symbol) AS rank
  FROM ({DAILY_SYMBOL_SUMMARY_SQL}) WHERE change_pct IS NOT NULL AND NOT isnan(change_pct))
WHERE rank <= 5
"""

CANDLE_GAPS_SQL = """
WITH m AS (
  SELECT DISTINCT upper(symbol) AS symbol, starttime AS minute FROM kline_1m_data
  WHERE symbol IS NOT NULL AND starttime IS NOT NULL AND interval = '1m'),
n AS (SELECT symbol, minute, lead(minute) OVER (PARTITION BY symbol ORDER BY minute) AS nxt FROM m)
SELECT symbol, minute + INTERVAL 1 MINUTE AS gap_start, nxt - INTERVAL 1 MINUTE AS gap_end,
       ((epoch_us(nxt) - epoch_us(minute)) // 60000000 - 1)::BIGINT AS missing_minutes
FROM n WHERE nxt > minute + INTERVAL 1 MINUTE
"""

CANDLE_RETURNS_SQL = f"""
WITH c AS (SELECT symbol, starttime, close FROM ({CLOSED_CANDLES_SQL})
           WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0)
SELECT c.symbol, c.starttime, c.close, ln(c.close::DOUBLE / p.close::DOUBLE) AS log_return
FROM c LEFT JOIN c AS p ON p.symbol = c.symbol AND p.starttime = c.starttime - INTERVAL 1 MINUTE
"""

ROLLING_VOLATILITY_1H_SQL = f"""
WITH r AS ({CANDLE_RETURNS_SQL})
SELECT a.symbol, a.starttime, count(b.log_return) AS n_returns,
       CASE WHEN count(b.log_return) >= 2 THEN stddev_samp(b.log_return) END AS volatility
FROM r a LEFT JOIN r b ON b.symbol = a.symbol AND b.starttime > a.starttime - INTERVAL 60 MINUTE AND b.starttime <= a.starttime
GROUP BY a.symbol, a.starttime
"""

MOVING_AVERAGE_CLOSE_SQL = f"""
SELECT symbol, starttime,
  (count(close) OVER w)::INTEGER AS n, avg(close::DOUBLE) OVER w AS sma_20
FROM ({CLOSED_CANDLES_SQL}) WHERE close IS NOT NULL AND NOT isnan(close)
WINDOW w AS (PARTITION BY symbol ORDER BY starttime ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

EMA_CLOSE_SQL = f"""
WITH RECURSIVE c AS (
  SELECT symbol, starttime, close::DOUBLE AS x, row_number() OVER (PARTITION BY symbol ORDER BY starttime) AS i
  FROM ({CLOSED_CANDLES_SQL}) WHERE close IS NOT NULL AND NOT isnan(close)),
e AS (
  SELECT symbol, starttime, i, x AS ema_20 FROM c WHERE i = 1
  UNION ALL
  SELECT c.symbol, c.starttime, c.i, (2.0 / 21) * c.x + (1 - 2.0 / 21) * e.ema_20
  FROM e JOIN c ON c.symbol = e.symbol AND c.i = e.i + 1)
SELECT symbol, starttime, ema_20 FROM e
"""

TICKER_24H_SQL = f"""
WITH c AS ({CLOSED_CANDLES_SQL}),
l AS (SELECT symbol, max(starttime) AS ls FROM c GROUP BY symbol),
w AS (SELECT c.* , l.ls FROM c JOIN l USING (symbol) WHERE c.starttime > l.ls - INTERVAL 24 HOUR AND c.starttime <= l.ls),
a AS (
  SELECT symbol, first(closetime ORDER BY starttime DESC) AS as_of, first(close ORDER BY starttime DESC) AS last_price,
    first(open ORDER BY starttime) AS open_price, max({_clean('high')}) AS high, min({_clean('low')}) AS low,
    sum({_clean('volume')}::DOUBLE) AS volume, sum(num_trades) AS trades, count(*) AS candles
  FROM w GROUP BY symbol)
SELECT *, CASE WHEN last_price IS NOT NULL AND open_price IS NOT NULL AND NOT isnan(last_price) AND NOT isnan(open_price)
               AND open_price <> 0 THEN (last_price::DOUBLE - open_price::DOUBLE) / open_price::DOUBLE * 100 END AS change_pct
FROM a
"""

RETURN_CORRELATION_SQL = f"""
WITH r AS (SELECT symbol, starttime, log_return FROM ({CANDLE_RETURNS_SQL}) WHERE log_return IS NOT NULL)
SELECT a.symbol AS sym_a, b.symbol AS sym_b, count(*) AS n,
  CASE WHEN count(*) >= 3 AND var_pop(a.log_return) > 0 AND var_pop(b.log_return) > 0 THEN corr(a.log_return, b.log_return) END AS corr
FROM r a JOIN r b ON a.starttime = b.starttime AND a.symbol < b.symbol
GROUP BY ALL
"""

CANDLE_CONSISTENCY_VIOLATIONS_SQL = """
WITH k AS (SELECT * FROM kline_1m_data),
ok AS (SELECT *,
  open IS NOT NULL AND NOT isnan(open) AS o_ok, high IS NOT NULL AND NOT isnan(high) AS h_ok,
  low IS NOT NULL AND NOT isnan(low) AS l_ok, close IS NOT NULL AND NOT isnan(close) AS c_ok FROM k)
SELECT close, high, low, open, volume, symbol, interval, num_trades, isKlineClosed, closetime, starttime, rule FROM (
  SELECT *, 'null_value' AS rule FROM ok WHERE close IS NULL OR high IS NULL OR low IS NULL OR open IS NULL OR volume IS NULL
    OR symbol IS NULL OR interval IS NULL OR num_trades IS NULL OR isKlineClosed IS NULL OR closetime IS NULL OR starttime IS NULL
  UNION ALL SELECT *, 'nan_value' FROM ok WHERE isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR isnan(volume)
  UNION ALL SELECT *, 'nonpositive_price' FROM ok WHERE (o_ok AND open <= 0) OR (h_ok AND high <= 0) OR (l_ok AND low <= 0) OR (c_ok AND close <= 0)
  UNION ALL SELECT *, 'high_below_low' FROM ok WHERE h_ok AND l_ok AND high < low
  UNION ALL SELECT *, 'high_below_body' FROM ok WHERE (h_ok AND o_ok AND high < open) OR (h_ok AND c_ok AND high < close)
  UNION ALL SELECT *, 'low_above_body' FROM ok WHERE (l_ok AND o_ok AND low > open) OR (l_ok AND c_ok AND low > close)
  UNION ALL SELECT *, 'bad_closetime' FROM ok WHERE closetime IS NOT NULL AND starttime IS NOT NULL
    AND epoch_us(closetime) <> epoch_us(starttime) + 59999000
  UNION ALL SELECT *, 'bad_trades' FROM ok WHERE num_trades < 1)
"""

QUOTE_DEDUP_SQL = """
SELECT upper(symbol) AS symbol, update_id,
  coalesce(max(CASE WHEN isnan(bestbidprice) THEN NULL ELSE bestbidprice END), max(bestbidprice)) AS bestbidprice,
  coalesce(max(CASE WHEN isnan(bestbidqty) THEN NULL ELSE bestbidqty END), max(bestbidqty)) AS bestbidqty,
  coalesce(max(CASE WHEN isnan(bestaskprice) THEN NULL ELSE bestaskprice END), max(bestaskprice)) AS bestaskprice,
  coalesce(max(CASE WHEN isnan(bestaskqty) THEN NULL ELSE bestaskqty END), max(bestaskqty)) AS bestaskqty,
  max(eventtime) AS eventtime, max(transactiontime) AS transactiontime
FROM order_book_data WHERE symbol IS NOT NULL AND update_id IS NOT NULL GROUP BY 1, 2
"""

_USABLE = ("bestbidprice IS NOT NULL AND NOT isnan(bestbidprice) AND bestaskprice IS NOT NULL "
           "AND NOT isnan(bestaskprice)")

QUOTE_SPREAD_MID_SQL = f"""
SELECT symbol, update_id, eventtime, (bestbidprice::DOUBLE + bestaskprice::DOUBLE) / 2 AS mid,
  bestaskprice::DOUBLE - bestbidprice::DOUBLE AS spread,
  CASE WHEN (bestbidprice::DOUBLE + bestaskprice::DOUBLE) / 2 > 0
       THEN (bestaskprice::DOUBLE - bestbidprice::DOUBLE) / ((bestbidprice::DOUBLE + bestaskprice::DOUBLE) / 2) * 10000 END AS spread_bps
FROM ({QUOTE_DEDUP_SQL}) WHERE {_USABLE}
"""

LATEST_QUOTE_PER_SYMBOL_SQL = f"""
SELECT symbol, update_id, eventtime, bestbidprice, bestbidqty, bestaskprice, bestaskqty FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY eventtime DESC, update_id DESC) AS rn
  FROM ({QUOTE_DEDUP_SQL}) WHERE eventtime IS NOT NULL) WHERE rn = 1
"""

QUOTE_RATE_PER_MINUTE_SQL = f"""
SELECT symbol, make_timestamp(epoch_us(eventtime) - epoch_us(eventtime) % 60000000) AS minute, count(*) AS quotes
FROM ({QUOTE_DEDUP_SQL}) WHERE eventtime IS NOT NULL GROUP BY ALL
"""

FEED_LATENCY_STATS_SQL = f"""
SELECT symbol, count(*) AS n, min(d) AS min_ms, max(d) AS max_ms, avg(d::DOUBLE) AS avg_ms FROM (
  SELECT symbol, (epoch_us(eventtime) - epoch_us(transactiontime)) // 1000 AS d FROM ({QUOTE_DEDUP_SQL})
  WHERE eventtime IS NOT NULL AND transactiontime IS NOT NULL) GROUP BY symbol
"""

CROSSED_QUOTES_SQL = f"""
SELECT symbol, update_id, eventtime, bestbidprice, bestaskprice FROM ({QUOTE_DEDUP_SQL})
WHERE {_USABLE} AND bestbidprice >= bestaskprice
"""

QUOTE_SEQUENCE_REGRESSIONS_SQL = f"""
WITH q AS (SELECT symbol, update_id, eventtime FROM ({QUOTE_DEDUP_SQL}) WHERE eventtime IS NOT NULL)
SELECT * FROM (
  SELECT a.symbol, a.update_id, a.eventtime, max(b.update_id) AS max_prior_update_id
  FROM q a JOIN q b ON b.symbol = a.symbol AND b.eventtime < a.eventtime GROUP BY ALL)
WHERE update_id < max_prior_update_id
"""

BOOK_IMBALANCE_MINUTE_SQL = f"""
SELECT symbol, make_timestamp(epoch_us(eventtime) - epoch_us(eventtime) % 60000000) AS minute, count(*) AS quotes,
  avg((bestbidqty::DOUBLE - bestaskqty::DOUBLE) / (bestbidqty::DOUBLE + bestaskqty::DOUBLE)) AS avg_imbalance
FROM ({QUOTE_DEDUP_SQL})
WHERE eventtime IS NOT NULL AND bestbidqty IS NOT NULL AND NOT isnan(bestbidqty) AND bestaskqty IS NOT NULL
  AND NOT isnan(bestaskqty) AND bestbidqty + bestaskqty > 0
GROUP BY ALL
"""

TIME_WEIGHTED_SPREAD_SQL = f"""
WITH q AS (
  SELECT symbol, epoch_us(eventtime) AS t, bestaskprice::DOUBLE - bestbidprice::DOUBLE AS spread,
    lead(epoch_us(eventtime)) OVER (PARTITION BY symbol ORDER BY eventtime, update_id) AS e
  FROM ({QUOTE_DEDUP_SQL}) WHERE eventtime IS NOT NULL AND {_USABLE}),
p AS (
  SELECT symbol, spread, t, e, unnest(range(t - t % 60000000, e, 60000000)) AS m FROM q WHERE e > t)
SELECT symbol, make_timestamp(m) AS minute, (sum(least(e, m + 60000000) - greatest(t, m)) // 1000)::BIGINT AS covered_ms,
  sum(spread * (least(e, m + 60000000) - greatest(t, m))) / sum(least(e, m + 60000000) - greatest(t, m)) AS tw_spread
FROM p GROUP BY symbol, m HAVING sum(least(e, m + 60000000) - greatest(t, m)) > 0
"""

QUOTE_STALENESS_SQL = f"""
WITH q AS (
  SELECT symbol, eventtime, (epoch_us(eventtime) - epoch_us(lag(eventtime) OVER (PARTITION BY symbol ORDER BY eventtime, update_id))) // 1000 AS gap
  FROM ({QUOTE_DEDUP_SQL}) WHERE eventtime IS NOT NULL)
SELECT symbol, make_timestamp(epoch_us(eventtime) - epoch_us(eventtime) % 3600000000) AS hour, count(*) AS quotes, max(gap)::BIGINT AS max_gap_ms FROM q GROUP BY ALL
"""

CANDLES_FROM_QUOTES_SQL = f"""
SELECT symbol, make_timestamp(epoch_us(eventtime) - epoch_us(eventtime) % 60000000) AS minute,
  first(mid ORDER BY eventtime, update_id) AS open_mid, max(mid) AS high_mid, min(mid) AS low_mid,
  last(mid ORDER BY eventtime, update_id) AS close_mid, count(*) AS quotes
FROM (SELECT *, (bestbidprice::DOUBLE + bestaskprice::DOUBLE) / 2 AS mid FROM ({QUOTE_DEDUP_SQL})
      WHERE eventtime IS NOT NULL AND {_USABLE})
GROUP BY ALL
"""

QUOTE_AT_CANDLE_CLOSE_SQL = f"""
WITH c AS ({CLOSED_CANDLES_SQL}),
q AS (SELECT symbol, eventtime, update_id, bestbidprice, bestaskprice
      FROM ({QUOTE_DEDUP_SQL}) WHERE eventtime IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY symbol, eventtime ORDER BY update_id DESC) = 1),
m AS (SELECT c.symbol, c.starttime, c.close, q.update_id AS quote_update_id, q.eventtime AS quote_time,
             q.bestbidprice, q.bestaskprice
      FROM c ASOF LEFT JOIN q ON c.symbol = q.symbol AND c.closetime >= q.eventtime),
n AS (SELECT *, CASE WHEN bestbidprice IS NOT NULL AND NOT isnan(bestbidprice) AND bestaskprice IS NOT NULL
                     AND NOT isnan(bestaskprice) THEN (bestbidprice::DOUBLE + bestaskprice::DOUBLE) / 2 END AS mid FROM m)
SELECT *, CASE WHEN close IS NOT NULL AND NOT isnan(close) AND mid > 0 THEN (close::DOUBLE - mid) / mid * 10000 END AS deviation_bps
FROM n
"""

DUPLICATE_ROW_REPORT_SQL = """
SELECT table_name, symbol, sum(n)::BIGINT AS n_rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS duplicate_rows FROM (
  SELECT 'kline_1m_data' AS table_name, symbol, count(*) AS n FROM kline_1m_data
  GROUP BY close, high, low, open, volume, symbol, interval, num_trades, isKlineClosed, closetime, starttime
  UNION ALL
  SELECT 'order_book_data', symbol, count(*) FROM order_book_data
  GROUP BY update_id, symbol, bestbidprice, bestbidqty, bestaskprice, bestaskqty, eventtime, transactiontime)
GROUP BY table_name, symbol
"""

FEED_COVERAGE_HOURLY_SQL = f"""
WITH u AS (
  SELECT upper(symbol) AS symbol, make_timestamp(epoch_us(starttime) - epoch_us(starttime) % 3600000000) AS hour,
         count(*) AS candle_updates
  FROM kline_1m_data WHERE symbol IS NOT NULL AND starttime IS NOT NULL GROUP BY ALL),
c AS (
  SELECT symbol, make_timestamp(epoch_us(starttime) - epoch_us(starttime) % 3600000000) AS hour, count(*) AS closed_candles
  FROM ({CLOSED_CANDLES_SQL}) GROUP BY ALL),
q AS (
  SELECT symbol, make_timestamp(epoch_us(eventtime) - epoch_us(eventtime) % 3600000000) AS hour, count(*) AS quotes
  FROM ({QUOTE_DEDUP_SQL}) WHERE eventtime IS NOT NULL GROUP BY ALL)
SELECT coalesce(u.symbol, c.symbol, q.symbol) AS symbol, coalesce(u.hour, c.hour, q.hour) AS hour,
       coalesce(candle_updates, 0) AS candle_updates, coalesce(closed_candles, 0) AS closed_candles,
       coalesce(quotes, 0) AS quotes
FROM u FULL OUTER JOIN c ON u.symbol = c.symbol AND u.hour = c.hour
FULL OUTER JOIN q ON coalesce(u.symbol, c.symbol) = q.symbol AND coalesce(u.hour, c.hour) = q.hour
"""

MAX_DRAWDOWN_SQL = f"""
WITH c AS (
  SELECT symbol, starttime, close FROM ({CLOSED_CANDLES_SQL}) WHERE "interval" = '1m' AND isfinite(close) AND close > 0),
p AS (SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY starttime) AS peak FROM c),
w AS (
  SELECT symbol, (peak::DOUBLE - close::DOUBLE) / peak::DOUBLE * 100 AS drawdown_pct, peak, starttime, close FROM p
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY (peak::DOUBLE - close::DOUBLE) / peak::DOUBLE * 100 DESC, starttime) = 1)
SELECT symbol, drawdown_pct, (SELECT min(c.starttime) FROM c WHERE c.symbol = w.symbol AND c.close = w.peak) AS peak_time,
  peak AS peak_close, starttime AS trough_time, close AS trough_close
FROM w
"""

MARKET_MINUTE_TABLE_SQL = f"""
WITH c AS (
  SELECT symbol, starttime AS minute, open, high, low, close, volume, num_trades FROM ({CLOSED_CANDLES_SQL})
  WHERE "interval" = '1m' AND epoch_us(starttime) % 60000000 = 0),
q AS (
  SELECT symbol, make_timestamp(epoch_us(eventtime) - epoch_us(eventtime) % 60000000) AS minute, eventtime, update_id,
         bestbidprice, bestaskprice, bestbidprice::DOUBLE AS b, bestaskprice::DOUBLE AS a
  FROM ({QUOTE_DEDUP_SQL}) WHERE eventtime IS NOT NULL),
m AS (
  SELECT symbol, minute, count(*) AS quotes,
    last(bestbidprice ORDER BY eventtime, update_id) AS last_bid, last(bestaskprice ORDER BY eventtime, update_id) AS last_ask,
    avg(CASE WHEN isfinite(a) AND isfinite(b) AND (a + b) / 2 > 0 THEN (a - b) / ((a + b) / 2) * 10000 END) AS avg_spread_bps
  FROM q GROUP BY ALL)
SELECT symbol, minute, open, high, low, close, volume, num_trades, coalesce(quotes, 0) AS quotes, last_bid, last_ask, avg_spread_bps
FROM c FULL JOIN m USING (symbol, minute)
"""

QUOTE_GAP_FILL_SQL = f"""
WITH q AS (
  SELECT *, CAST(ceil(epoch_us(eventtime) / 1000000.0) AS BIGINT) AS s
  FROM ({QUOTE_DEDUP_SQL}) WHERE eventtime IS NOT NULL AND {_USABLE}),
last_quotes AS (SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY symbol, eventtime ORDER BY update_id DESC) = 1),
clock AS (SELECT symbol, unnest(range(min(s), max(s) + 1)) AS s FROM q GROUP BY symbol)
SELECT c.symbol, to_timestamp(c.s) AS second, update_id, eventtime AS quote_time, bestbidprice, bestaskprice
FROM clock c ASOF JOIN last_quotes l ON c.symbol = l.symbol AND to_timestamp(c.s) >= l.eventtime
"""

QUOTE_OUTLIERS_SQL = f"""
WITH q AS (
  SELECT symbol, update_id, eventtime, mid, list(mid) OVER (PARTITION BY symbol ORDER BY eventtime, update_id ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING) AS near
  FROM ({QUOTE_SPREAD_MID_SQL}) WHERE eventtime IS NOT NULL AND isfinite(mid)),
m AS (SELECT *, list_median(near) AS median FROM q),
d AS (SELECT *, list_median(list_transform(near, lambda x: abs(x - median))) AS mad FROM m)
SELECT symbol, update_id, eventtime, mid, median, mad FROM d WHERE abs(mid - median) > 5 * mad
"""

TREND_RULE_BACKTEST_SQL = f"""
WITH c AS (
  SELECT symbol, starttime, close, row_number() OVER w >= 20 AND close::DOUBLE > avg(close::DOUBLE) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS is_on
  FROM ({CLOSED_CANDLES_SQL}) WHERE interval = '1m' AND close > 0 AND isfinite(close) WINDOW w AS (PARTITION BY symbol ORDER BY starttime)),
t AS (SELECT *, coalesce(lag(is_on) OVER (PARTITION BY symbol ORDER BY starttime), false) AS was_on FROM c),
e AS (
  SELECT *, lead(starttime) OVER w AS exit_time, lead(close) OVER w AS exit_price
  FROM t WHERE is_on != was_on WINDOW w AS (PARTITION BY symbol ORDER BY starttime))
SELECT symbol, starttime AS entry_time, close AS entry_price, exit_time, exit_price,
  (exit_price::DOUBLE - close::DOUBLE) / close::DOUBLE * 100 AS return_pct
FROM e WHERE is_on
"""

MARKET_REPLAY_LOG_SQL = f"""
WITH e AS (
  SELECT closetime AS event_time, 'candle' AS kind, symbol, interval, starttime, open, high, low, close, volume, NULL::BIGINT AS update_id,
    NULL::FLOAT AS bestbidprice, NULL::FLOAT AS bestbidqty, NULL::FLOAT AS bestaskprice, NULL::FLOAT AS bestaskqty
  FROM ({CLOSED_CANDLES_SQL}) WHERE closetime IS NOT NULL
  UNION ALL
  SELECT eventtime, 'quote', symbol, NULL, NULL, NULL, NULL, NULL, NULL, NULL, update_id, bestbidprice, bestbidqty, bestaskprice, bestaskqty
  FROM ({QUOTE_DEDUP_SQL}) WHERE eventtime IS NOT NULL)
SELECT row_number() OVER (ORDER BY event_time, kind, symbol, interval, starttime, update_id) AS seq, * FROM e
"""

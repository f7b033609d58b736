"""Reference SQL (DuckDB dialect) for the market studies, comparing all pairs and running plain recursions."""

from __future__ import annotations

from candlewick.plans.analytics_sql import CLOSED_CANDLES_SQL, QUOTE_SPREAD_MID_SQL

USABLE_CLOSES_SQL = f"""
SELECT symbol, starttime, close::DOUBLE AS close, row_number() OVER (PARTITION BY symbol ORDER BY starttime) AS i
FROM ({CLOSED_CANDLES_SQL}) WHERE interval = '1m' AND close > 0 AND isfinite(close)
"""

PRICE_LEAD_LAG_SQL = f"""
WITH quotes AS (
  SELECT symbol, eventtime, max_by(mid, update_id) AS mid FROM ({QUOTE_SPREAD_MID_SQL})
  WHERE eventtime IS NOT NULL AND mid > 0 AND isfinite(mid) GROUP BY ALL),
moves AS (
  SELECT * FROM (SELECT symbol, epoch_us(eventtime) AS a, lead(epoch_us(eventtime)) OVER w AS b, ln(lead(mid) OVER w / mid) AS r
                 FROM quotes WINDOW w AS (PARTITION BY symbol ORDER BY eventtime)) WHERE b IS NOT NULL),
totals AS (SELECT symbol, sum(r * r) AS squares FROM moves GROUP BY symbol),
met AS (
  SELECT x.symbol AS sym_a, y.symbol AS sym_b, lag_s, count(*) AS n, sum(x.r * y.r) AS product
  FROM (SELECT unnest([-300, -60, 0, 60, 300])::INT AS lag_s), moves x, moves y
  WHERE x.symbol < y.symbol AND greatest(x.a, y.a - lag_s * 1000000) < least(x.b, y.b - lag_s * 1000000) GROUP BY ALL)
SELECT t.symbol AS sym_a, u.symbol AS sym_b, l.lag_s, coalesce(n, 0) AS "overlaps",
  CASE WHEN t.squares > 0 AND u.squares > 0 THEN coalesce(product, 0) / sqrt(t.squares * u.squares) END AS corr
FROM totals t JOIN totals u ON t.symbol < u.symbol CROSS JOIN (SELECT unnest([-300, -60, 0, 60, 300])::INT AS lag_s) l
LEFT JOIN met ON met.sym_a = t.symbol AND met.sym_b = u.symbol AND met.lag_s = l.lag_s
"""

VOLATILITY_REGIMES_SQL = f"""
WITH RECURSIVE closes AS ({USABLE_CLOSES_SQL}),
moves AS (
  SELECT symbol, starttime, i - 1 AS i, abs(ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY i))) AS move FROM closes),
scaled AS MATERIALIZED (
  SELECT *, CASE WHEN avg(move) OVER s > 0 THEN move / avg(move) OVER s ELSE 1 END AS x FROM moves WHERE i > 0 WINDOW s AS (PARTITION BY symbol)),
sums AS (
  SELECT symbol, 0::BIGINT AS i, 0::DOUBLE AS up, 0::DOUBLE AS down, 1::BIGINT AS regime, NULL::VARCHAR AS ended_by FROM scaled GROUP BY symbol
  UNION ALL
  SELECT symbol, i, up, down, regime, CASE WHEN up > 5 THEN 'up' WHEN down > 5 THEN 'down' END
  FROM (SELECT s.symbol, s.i, s.regime + (s.ended_by IS NOT NULL)::BIGINT AS regime,
          greatest(0, CASE WHEN s.ended_by IS NULL THEN s.up ELSE 0 END + x - 1.25::DOUBLE) AS up,
          greatest(0, CASE WHEN s.ended_by IS NULL THEN s.down ELSE 0 END + 0.75::DOUBLE - x) AS down
        FROM (SELECT symbol, i + 1 AS i, up, down, regime, ended_by FROM sums) s JOIN scaled USING (symbol, i)))
SELECT symbol, regime, min(starttime) AS from_time, max(starttime) AS to_time, count(*) AS moves, avg(move) AS mean_move, max(ended_by) AS ended_by
FROM sums JOIN scaled USING (symbol, i) GROUP BY symbol, regime
"""

#: ``match_time`` is left out, since several stretches may be equally similar.
PRICE_PATTERN_SIMILARITY_SQL = f"""
WITH closes AS MATERIALIZED ({USABLE_CLOSES_SQL}),
stretches AS MATERIALIZED (
  SELECT symbol, i, starttime, list(close) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS p FROM closes),
varied AS MATERIALIZED (
  SELECT symbol, i, starttime, list_transform(p, lambda x: (x - list_avg(p)) / (list_stddev_pop(p) * sqrt(30))) AS z
  FROM stretches WHERE len(p) = 30 AND list_max(p) > list_min(p))
SELECT a.symbol, a.starttime AS start_time, max(list_inner_product(a.z, b.z)) AS similarity
FROM varied a JOIN varied b ON a.symbol = b.symbol AND abs(a.i - b.i) >= 30 GROUP BY ALL
"""

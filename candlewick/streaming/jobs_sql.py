"""Reference SQL (DuckDB dialect) for the stream jobs: the rows each job ends with, stated as
batch queries over views named like the input tables."""

from __future__ import annotations

from candlewick.feeds import BOOK, KLINE
from candlewick.plans import ingest_sql as ing

_POS = ("timestamp", "partition", "offset")

KLINE_TOPIC_TO_TABLE_SQL = ing.typed_messages_sql(KLINE)
BOOK_TOPIC_TO_TABLE_SQL = ing.typed_messages_sql(BOOK)
KLINE_FRAMES_TO_TOPIC_SQL = ing.KLINE_SUBSCRIPTION_SQL
BOOK_FRAMES_TO_TOPIC_SQL = ing.BOOK_SUBSCRIPTION_SQL
KLINE_FRAMES_TO_TABLE_SQL = ing._typed_from(KLINE, ing.KLINE_SUBSCRIPTION_SQL)
BOOK_FRAMES_TO_TABLE_SQL = ing._typed_from(BOOK, ing.BOOK_SUBSCRIPTION_SQL)
BOOK_KEYED_PUBLISH_SQL = f"SELECT upper(symbol) AS key_text, * FROM ({ing.BOOK_SUBSCRIPTION_SQL})"
KLINE_TABLE_READBACK_SQL = "SELECT * FROM kline_1m_data"
BOOK_TABLE_READBACK_SQL = "SELECT * FROM order_book_data"

_SYMBOL = ("CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' "
           "AND json_type(t, '$.symbol') = 'VARCHAR' THEN json_extract_string(t, '$.symbol') END")
COMBINED_TOPIC_LOAD_SQL = f"""
SELECT topic, "partition", "offset", CASE WHEN topic = 'kline_data' THEN 'kline_1m_data' ELSE 'order_book_data' END AS target,
       {_SYMBOL} AS symbol
FROM (SELECT topic, "partition", "offset", TRY(CASE WHEN octet_length(value) > 0 THEN decode(value) END) AS t FROM kline_messages
      UNION ALL
      SELECT topic, "partition", "offset", TRY(CASE WHEN octet_length(value) > 0 THEN decode(value) END) FROM book_messages)
"""

KLINE_UPSERT_SQL = f"""
SELECT upper(symbol) AS symbol, interval, starttime, close, high, low, open, volume, num_trades, isKlineClosed, closetime
FROM ({ing.typed_messages_sql(KLINE, _POS)})
WHERE symbol IS NOT NULL AND interval IS NOT NULL AND starttime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upper(symbol), interval, starttime ORDER BY
  CASE WHEN isKlineClosed THEN 2 WHEN NOT isKlineClosed THEN 1 ELSE 0 END DESC, num_trades DESC NULLS LAST,
  "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

_BOOK_OUT = "upper(symbol) AS symbol, update_id, bestbidprice, bestbidqty, bestaskprice, bestaskqty, eventtime, transactiontime"

BOOK_UPSERT_SQL = f"""
SELECT {_BOOK_OUT} FROM ({ing.typed_messages_sql(BOOK, _POS)})
WHERE symbol IS NOT NULL AND update_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upper(symbol), update_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

QUOTE_DEDUP_STREAM_SQL = f"""
SELECT {_BOOK_OUT} FROM ({ing.typed_messages_sql(BOOK, _POS)})
WHERE symbol IS NOT NULL AND update_id IS NOT NULL AND eventtime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upper(symbol), update_id ORDER BY "timestamp", "partition", "offset") = 1
"""

STREAMING_LATEST_QUOTE_SQL = f"""
SELECT upper(symbol) AS symbol, update_id, eventtime, bestbidprice, bestbidqty, bestaskprice, bestaskqty
FROM ({ing.typed_messages_sql(BOOK, _POS)})
WHERE symbol IS NOT NULL AND eventtime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upper(symbol) ORDER BY eventtime DESC, update_id DESC NULLS LAST,
  "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

LATE_QUOTE_QUARANTINE_SQL = f"""
SELECT topic, "partition", "offset", symbol, update_id,
  CASE WHEN eventtime BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(eventtime) END AS eventtime,
  "timestamp" AS broker_time, epoch_us("timestamp") // 1000 - eventtime AS delay_ms
FROM ({ing.decode_sql(BOOK, ("topic", "partition", "offset", "timestamp"))})
WHERE epoch_us("timestamp") // 1000 - eventtime > 60000
"""

STREAMING_QUOTE_WINDOW_STATS_SQL = f"""
WITH q AS (
  SELECT upper(symbol) AS symbol, make_timestamp(epoch_us(eventtime) - epoch_us(eventtime) % 60000000) AS window_start, bestbidprice::DOUBLE AS b,
         bestaskprice::DOUBLE AS a, "timestamp"
  FROM ({ing.typed_messages_sql(BOOK, _POS)}) WHERE symbol IS NOT NULL AND eventtime IS NOT NULL)
SELECT symbol, window_start, count(*) AS quotes,
  avg(CASE WHEN b IS NOT NULL AND NOT isnan(b) AND a IS NOT NULL AND NOT isnan(a) THEN (b + a) / 2 END) AS avg_mid,
  max(CASE WHEN b IS NOT NULL AND NOT isnan(b) AND a IS NOT NULL AND NOT isnan(a) THEN a - b END) AS max_spread
FROM q WHERE "timestamp" <= window_start + INTERVAL 11 MINUTE GROUP BY ALL
"""

STREAMING_RESAMPLE_5M_SQL = f"""
WITH r AS (
  SELECT upper(symbol) AS symbol, starttime, open, high, low, close, volume, num_trades, "timestamp", "partition", "offset",
         make_timestamp(epoch_us(starttime) - epoch_us(starttime) % 300000000) AS bucket_start
  FROM ({ing.typed_messages_sql(KLINE, _POS)}) WHERE isKlineClosed AND symbol IS NOT NULL AND starttime IS NOT NULL),
c AS (
  SELECT * FROM r WHERE "timestamp" <= bucket_start + INTERVAL 15 MINUTE
  QUALIFY row_number() OVER (PARTITION BY symbol, starttime ORDER BY num_trades DESC NULLS LAST, "timestamp" DESC,
                             "partition" DESC, "offset" DESC) = 1)
SELECT symbol, bucket_start, first(open ORDER BY starttime) AS open,
  max(CASE WHEN isnan(high) THEN NULL ELSE high END) AS high, min(CASE WHEN isnan(low) THEN NULL ELSE low END) AS low,
  last(close ORDER BY starttime) AS close, sum(CASE WHEN isnan(volume) THEN NULL ELSE volume END::DOUBLE) AS volume,
  sum(num_trades) AS num_trades, count(*) AS candles
FROM c GROUP BY ALL
"""

STREAMING_PRICE_ALERTS_SQL = f"""
WITH r AS (
  SELECT upper(symbol) AS symbol, starttime, close
  FROM ({ing.typed_messages_sql(KLINE, _POS)})
  WHERE isKlineClosed AND symbol IS NOT NULL AND starttime IS NOT NULL AND "timestamp" <= starttime + INTERVAL 11 MINUTE
  QUALIFY row_number() OVER (PARTITION BY upper(symbol), starttime ORDER BY "timestamp", "partition", "offset") = 1),
c AS (SELECT * FROM r WHERE isfinite(close) AND close > 0)
SELECT c.symbol, c.starttime, c.close, p.close AS previous_close,
  (c.close::DOUBLE - p.close::DOUBLE) / p.close::DOUBLE * 100 AS change_pct
FROM c JOIN c p ON p.symbol = c.symbol AND p.starttime = c.starttime - INTERVAL 5 MINUTE
WHERE abs((c.close::DOUBLE - p.close::DOUBLE) / p.close::DOUBLE * 100) >= 1
"""

LIVE_HOURLY_TOTALS_SQL = f"""
SELECT symbol, date_trunc('hour', starttime) AS hour, count(*) AS candles, count(*) FILTER (isKlineClosed) AS closed_candles,
  sum(volume::DOUBLE) FILTER (isfinite(volume)) AS volume, sum(num_trades)::BIGINT AS num_trades
FROM ({KLINE_UPSERT_SQL}) WHERE interval = '1m' GROUP BY ALL
"""

STALLED_FEED_ALARMS_SQL = f"""
WITH beats AS (
  SELECT upper(symbol) AS symbol, "timestamp" AS last_seen, lead("timestamp") OVER (PARTITION BY upper(symbol) ORDER BY "timestamp") AS following
  FROM ({ing.typed_messages_sql(BOOK, _POS)}) WHERE symbol IS NOT NULL)
SELECT symbol, last_seen, last_seen + INTERVAL 10 MINUTE AS alarm_time FROM beats
WHERE (following IS NULL OR following > last_seen + INTERVAL 10 MINUTE)
  AND last_seen + INTERVAL 10 MINUTE < (SELECT max("timestamp") FROM book_messages)
"""

"""Reference SQL (DuckDB dialect) for the data-quality reports."""

from __future__ import annotations

from candlewick.feeds import BOOK, KLINE, SUBSCRIBED_SYMBOLS, Feed
from candlewick.operators.quality import NUMERIC_WIRE
from candlewick.plans.ingest_sql import _frame_columns, _parsed_frames, typed_frames_sql, typed_messages_sql


def _frames_with_symbol(feed: Feed) -> str:
    sym = f"json_extract_string(j, '$.{'.'.join(feed.payload_path)}.s')"
    return f"SELECT *, CASE WHEN reason IS NULL THEN {sym} END AS symbol FROM ({_parsed_frames(feed)})"


def _frame_duplicates(feed: Feed) -> str:
    return (f"SELECT '{feed.name}' AS feed, symbol, count(*) AS frames, count(DISTINCT frame) AS distinct_frames, "
            f"count(*) - count(DISTINCT frame) AS repeated_frames FROM ({_frames_with_symbol(feed)}) "
            f"WHERE reason IS NULL GROUP BY symbol")


FRAME_DUPLICATE_REPORT_SQL = f"{_frame_duplicates(KLINE)} UNION ALL {_frame_duplicates(BOOK)}"


def _census(feed: Feed) -> str:
    stream = "json_extract_string(j, '$.stream')"
    channel = (f"CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.stream') = 'VARCHAR' AND position('@' IN {stream}) > 0 "
               f"THEN substr({stream}, position('@' IN {stream}) + 1) END")
    event = ("CASE WHEN json_type(j, '$.data') = 'OBJECT' AND json_type(j, '$.data.e') = 'VARCHAR' "
             "THEN json_extract_string(j, '$.data.e') END")
    return (f"SELECT '{feed.name}' AS feed, {channel} AS channel, {event} AS event, count(*) AS frames, "
            f"count(*) FILTER (WHERE reason IS NULL) AS valid_frames, count(DISTINCT symbol) AS symbols "
            f"FROM ({_frames_with_symbol(feed)}) GROUP BY ALL")


FRAME_CHANNEL_CENSUS_SQL = f"{_census(KLINE)} UNION ALL {_census(BOOK)}"

LATE_KLINE_FRAMES_SQL = f"""
SELECT received_at, symbol, interval,
  CASE WHEN "startTime" BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms("startTime") END AS starttime,
  CASE WHEN e BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(e) END AS event_time,
  epoch_us(received_at) // 1000 - e AS lateness_ms
FROM (SELECT received_at, {', '.join(_frame_columns(KLINE))},
        CASE WHEN json_type(j, '$.data.E') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.E') AS BIGINT) END AS e
      FROM ({_parsed_frames(KLINE)}) WHERE reason IS NULL)
WHERE e IS NOT NULL AND epoch_us(received_at) // 1000 - e > 60000
"""


def _top(feed: Feed) -> str:
    return (f"SELECT feed, rank::INTEGER AS rank, symbol, frames_est FROM (SELECT '{feed.name}' AS feed, upper(symbol) AS symbol, "
            f"count(*) AS frames_est, row_number() OVER (ORDER BY count(*) DESC, upper(symbol)) AS rank "
            f"FROM ({_frames_with_symbol(feed)}) WHERE reason IS NULL AND symbol IS NOT NULL GROUP BY upper(symbol)) "
            f"WHERE rank <= 20")


TOP_SYMBOLS_EXACT_SQL = f"{_top(KLINE)} UNION ALL {_top(BOOK)}"


def _conformance(feed: Feed) -> str:
    fields = feed.wire_fields
    missing = " OR ".join(f"NOT json_exists(j, '$.{f.wire}')" for f in fields)
    nulls = " OR ".join(f"json_type(j, '$.{f.wire}') = 'NULL'" for f in fields)
    wrong = []
    for f in fields:
        ok = {"string": "('VARCHAR')", "bigint": "('BIGINT', 'UBIGINT')", "boolean": "('BOOLEAN')"}[f.wire_type]
        wrong.append(f"json_type(j, '$.{f.wire}') NOT IN {ok}")
    bad = " OR ".join(f"NOT regexp_full_match(json_extract_string(j, '$.{w}'), '-?[0-9]+(\\.[0-9]+)?')"
                      for w in NUMERIC_WIRE[feed.name])
    names = ", ".join(f"'{w}'" for w in feed.wire_order)
    return f"""
SELECT topic, problem, count(*) AS messages FROM (
  SELECT topic, CASE WHEN value IS NULL THEN 'null_value' WHEN octet_length(value) = 0 THEN 'empty'
    WHEN t IS NULL THEN 'invalid_utf8' WHEN j IS NULL THEN 'not_object' WHEN {missing} THEN 'missing_field'
    WHEN {nulls} THEN 'null_field' WHEN {' OR '.join(wrong)} THEN 'wrong_type' WHEN {bad} THEN 'bad_number'
    WHEN len(list_filter(json_keys(j), lambda x: x NOT IN ({names}))) > 0 THEN 'unknown_field' ELSE 'ok' END AS problem
  FROM (SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t::JSON END AS j FROM
        (SELECT topic, value, TRY(decode(value)) AS t FROM {feed.name}_messages)))
GROUP BY ALL
"""


WIRE_CONFORMANCE_REPORT_SQL = f"{_conformance(KLINE)} UNION ALL {_conformance(BOOK)}"


def _candles_at(source: str) -> str:
    symbols = ", ".join(f"'{s}'" for s in SUBSCRIBED_SYMBOLS)
    return (f"SELECT DISTINCT upper(symbol) AS symbol, starttime FROM ({source}) "
            f"WHERE \"interval\" = '1m' AND starttime IS NOT NULL AND lower(symbol) IN ({symbols})")


CANDLE_DELIVERY_AUDIT_SQL = f"""
WITH f AS ({_candles_at(typed_frames_sql(KLINE))}), t AS ({_candles_at(typed_messages_sql(KLINE))}),
s AS ({_candles_at("SELECT * FROM kline_1m_data")}),
c AS (SELECT * FROM f UNION SELECT * FROM t UNION SELECT * FROM s),
h AS (
  SELECT c.symbol, make_timestamp(epoch_us(c.starttime) - epoch_us(c.starttime) % 3600000000) AS hour,
    f.symbol IS NOT NULL AS in_f, t.symbol IS NOT NULL AS in_t, s.symbol IS NOT NULL AS in_s
  FROM c LEFT JOIN f USING (symbol, starttime) LEFT JOIN t USING (symbol, starttime) LEFT JOIN s USING (symbol, starttime))
SELECT symbol, hour, count(*) FILTER (in_f) AS in_frames, count(*) FILTER (in_t) AS in_topic, count(*) FILTER (in_s) AS in_table,
  count(*) FILTER (in_f AND NOT in_t) AS lost_before_topic, count(*) FILTER (in_t AND NOT in_s) AS lost_before_table
FROM h GROUP BY ALL
"""

_CANDLE = "symbol IS NOT NULL AND interval IS NOT NULL AND starttime IS NOT NULL"
_STATE_RANK = "(CASE WHEN isKlineClosed THEN 2 WHEN NOT isKlineClosed THEN 1 ELSE 0 END)::HUGEINT * 100000000000000000000 + coalesce(num_trades::HUGEINT + 10000000000000000000, 0)"
CANDLE_TABLE_REPAIR_SQL = f"""
WITH sent AS (
  SELECT * REPLACE (upper(symbol) AS symbol), {_STATE_RANK} AS state
  FROM ({typed_messages_sql(KLINE, keep=("timestamp", "partition", "offset"))}) WHERE {_CANDLE}
  QUALIFY row_number() OVER (PARTITION BY upper(symbol), interval, starttime
                             ORDER BY state DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) = 1),
kept AS (SELECT upper(symbol) AS symbol, interval, starttime, max({_STATE_RANK}) AS state FROM kline_1m_data WHERE {_CANDLE} GROUP BY ALL)
SELECT CASE WHEN k.state IS NULL THEN 'missing' ELSE 'outdated' END AS reason,
       s.close, s.high, s.low, s.open, s.volume, s.symbol, s.interval, s.num_trades, s.isKlineClosed, s.closetime, s.starttime
FROM sent s LEFT JOIN kept k ON s.symbol = k.symbol AND s.interval = k.interval AND s.starttime = k.starttime
WHERE k.state IS NULL OR s.state > k.state
"""

REPEATED_MESSAGES_SQL = """
WITH m AS (SELECT topic, value, "timestamp" AS t FROM kline_messages UNION ALL SELECT topic, value, "timestamp" FROM book_messages),
c AS (SELECT topic, value, count(*) AS copies, min(t) AS first_seen, max(t) AS last_seen FROM m GROUP BY ALL)
SELECT topic, value, copies, copies / n AS share, first_seen, last_seen
FROM c JOIN (SELECT topic, count(*) AS n FROM m GROUP BY topic) USING (topic) WHERE copies >= 2 AND copies * 2000 > n
"""

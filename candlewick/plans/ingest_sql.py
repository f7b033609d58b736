"""Reference SQL (DuckDB dialect) for the ingest jobs, over views named like the input tables.

These state the same results as the Spark jobs with a different engine and JSON reader; the tests
compare the two.
"""

from __future__ import annotations

from candlewick.feeds import BOOK, KLINE, SUBSCRIBED_SYMBOLS, Feed


def _frame_columns(feed: Feed, j: str = "j") -> list[str]:
    base = "$." + ".".join(feed.payload_path)
    cols = []
    for f in feed.wire_fields:
        p = f"{base}.{f.key}"
        if f.wire_type == "string":
            cols.append(f"json_extract_string({j}, '{p}') AS \"{f.wire}\"")
        elif f.wire_type == "bigint":
            cols.append(
                f"CASE WHEN json_type({j}, '{p}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract({j}, '{p}') AS BIGINT) "
                f"WHEN json_type({j}, '{p}') = 'VARCHAR' AND regexp_full_match(json_extract_string({j}, '{p}'), '-?[0-9]+') "
                f"THEN TRY_CAST(json_extract_string({j}, '{p}') AS BIGINT) END AS \"{f.wire}\"")
        else:
            cols.append(f"CASE WHEN json_type({j}, '{p}') = 'BOOLEAN' THEN json_extract({j}, '{p}')::BOOLEAN END AS \"{f.wire}\"")
    return cols


def _frame_reason(feed: Feed, j: str = "j") -> str:
    keys = " AND ".join(f"json_exists({j}, '$.{'.'.join(feed.payload_path)}.{k}')" for k in feed.keys)
    payload = ""
    if len(feed.payload_path) > 1:
        payload = f"WHEN json_type({j}, '$.data.k') IS DISTINCT FROM 'OBJECT' THEN 'no_payload' "
    return (f"CASE WHEN {j} IS NULL THEN 'not_json' WHEN json_type({j}) <> 'OBJECT' THEN 'not_object' "
            f"WHEN json_type({j}, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data' {payload}"
            f"WHEN NOT ({keys}) THEN 'missing_key' END")


def _parsed_frames(feed: Feed) -> str:
    return (f"SELECT received_at, frame, j, {_frame_reason(feed)} AS reason FROM "
            f"(SELECT received_at, frame, CASE WHEN json_valid(frame) THEN frame::JSON END AS j FROM {feed.name}_frames)")


def normalize_sql(feed: Feed) -> str:
    return f"SELECT {', '.join(_frame_columns(feed))} FROM ({_parsed_frames(feed)}) WHERE reason IS NULL"


def subscription_sql(feed: Feed) -> str:
    symbols = ", ".join(f"'{s}'" for s in SUBSCRIBED_SYMBOLS)
    cond = f"lower(symbol) IN ({symbols})"
    if feed.interval:
        cond += f" AND interval = '{feed.interval}'"
    return f"SELECT * FROM ({normalize_sql(feed)}) WHERE {cond}"


def frame_rejects_sql(feed: Feed) -> str:
    return f"SELECT received_at, frame, reason FROM ({_parsed_frames(feed)}) WHERE reason IS NOT NULL"


def _typed_from(feed: Feed, source: str, numeric: str = "float", keep: tuple[str, ...] = ()) -> str:
    cols = [f'"{k}"' for k in keep]
    for f in feed.table_fields:
        if f.column_type == "float":
            if numeric == "decimal":
                cols.append(f"CASE WHEN regexp_full_match(trim(\"{f.wire}\"), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                            f"THEN TRY_CAST(TRY_CAST(trim(\"{f.wire}\") AS DOUBLE) AS DECIMAL(28,8)) END AS \"{f.column}\"")
            else:
                cols.append(f"TRY_CAST(\"{f.wire}\" AS FLOAT) AS \"{f.column}\"")
        elif f.column_type == "timestamp":
            cols.append(f"CASE WHEN \"{f.wire}\" BETWEEN -62135596800000 AND 253402300799999 "
                        f"THEN epoch_ms(\"{f.wire}\") END AS \"{f.column}\"")
        else:
            cols.append(f"\"{f.wire}\" AS \"{f.column}\"")
    return f"SELECT {', '.join(cols)} FROM ({source})"


def typed_frames_sql(feed: Feed) -> str:
    return _typed_from(feed, normalize_sql(feed))


def decode_sql(feed: Feed, keep: tuple[str, ...] = ()) -> str:
    cols = [f'"{k}"' for k in keep]
    for f in feed.wire_fields:
        p = f"$.{f.wire}"
        if f.wire_type == "string":
            cols.append(f"json_extract_string(j, '{p}') AS \"{f.wire}\"")
        elif f.wire_type == "bigint":
            cols.append(f"CASE WHEN json_type(j, '{p}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '{p}') AS BIGINT) END AS \"{f.wire}\"")
        else:
            cols.append(f"CASE WHEN json_type(j, '{p}') = 'BOOLEAN' THEN json_extract(j, '{p}')::BOOLEAN END AS \"{f.wire}\"")
    text = "CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN decode(value) END"
    kept = "".join(f'"{k}", ' for k in keep)
    inner = (f"SELECT {kept}CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t::JSON END AS j FROM "
             f"(SELECT {kept}TRY({text}) AS t FROM {feed.name}_messages)")
    return f"SELECT {', '.join(cols)} FROM ({inner})"


def typed_messages_sql(feed: Feed, keep: tuple[str, ...] = ()) -> str:
    return _typed_from(feed, decode_sql(feed, keep), keep=keep)


def typed_decimal_sql(feed: Feed) -> str:
    return _typed_from(feed, decode_sql(feed), numeric="decimal")


KLINE_NORMALIZE_SQL = normalize_sql(KLINE)
BOOK_NORMALIZE_SQL = normalize_sql(BOOK)
KLINE_SUBSCRIPTION_SQL = subscription_sql(KLINE)
BOOK_SUBSCRIPTION_SQL = subscription_sql(BOOK)
KLINE_FRAME_REJECTS_SQL = frame_rejects_sql(KLINE)
BOOK_FRAME_REJECTS_SQL = frame_rejects_sql(BOOK)
KLINE_TYPED_SQL = typed_frames_sql(KLINE)
BOOK_TYPED_SQL = typed_frames_sql(BOOK)
KLINE_DECODE_SQL = decode_sql(KLINE)
BOOK_DECODE_SQL = decode_sql(BOOK)
KLINE_TYPED_DECIMAL_SQL = typed_decimal_sql(KLINE)
BOOK_TYPED_DECIMAL_SQL = typed_decimal_sql(BOOK)


KLINE_FRAME_SCAN_SQL = "SELECT received_at, frame FROM kline_frames"
BOOK_FRAME_SCAN_SQL = "SELECT received_at, frame FROM book_frames"
KLINE_ENCODE_SQL = f"SELECT *, {len(KLINE.fields)} AS n_fields FROM ({KLINE_NORMALIZE_SQL})"
BOOK_ENCODE_SQL = f"SELECT *, {len(BOOK.fields)} AS n_fields FROM ({BOOK_NORMALIZE_SQL})"
KLINE_WIRE_ROUNDTRIP_SQL = KLINE_NORMALIZE_SQL
BOOK_WIRE_ROUNDTRIP_SQL = BOOK_NORMALIZE_SQL


def message_rejects_sql(feed: Feed) -> str:
    wrong = []
    for f in feed.wire_fields:
        if f.wire_type == "string":
            continue
        p = f"$.{f.wire}"
        ok = "('BIGINT', 'UBIGINT')" if f.wire_type == "bigint" else "('BOOLEAN')"
        wrong.append(f"(json_type(j, '{p}') IS NOT NULL AND json_type(j, '{p}') <> 'NULL' AND json_type(j, '{p}') NOT IN {ok})")
    return f"""
SELECT topic, "partition", "offset", value_text, reason FROM (
  SELECT topic, "partition", "offset", CASE WHEN value IS NULL THEN NULL ELSE coalesce(t, '<invalid>') END AS value_text,
    CASE WHEN value IS NULL THEN 'null_value' WHEN octet_length(value) = 0 THEN 'empty' WHEN t IS NULL THEN 'invalid_utf8'
         WHEN j IS NULL THEN 'not_object' WHEN {' OR '.join(wrong)} THEN 'wrong_type' END AS reason
  FROM (SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t::JSON END AS j FROM
        (SELECT topic, "partition", "offset", value, TRY(decode(value)) AS t FROM {feed.name}_messages)))
WHERE reason IS NOT NULL AND reason <> 'invalid_utf8'
"""


# Invalid UTF-8 values are left out: their text (with U+FFFD replacements) is not reproduced here.
KLINE_MESSAGE_REJECTS_VALID_UTF8_SQL = message_rejects_sql(KLINE)
BOOK_MESSAGE_REJECTS_VALID_UTF8_SQL = message_rejects_sql(BOOK)

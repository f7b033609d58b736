"""Small hand-built inputs covering the odd cases of frames, messages and numbers.

Every symbol, price and frame below is made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlewick.feeds import BOOK, KLINE
from candlewick.functions.numbers import epoch_ms_to_timestamp, text_to_decimal, text_to_float
from candlewick.operators import frames as fr
from candlewick.operators import messages as msg

KLINE_OK = ('{"stream":"btcusdt@kline_1m","data":{"e":"kline","E":1704067260000,"k":{"t":1704067200000,'
            '"T":1704067259999,"s":"BTCUSDT","i":"1m","o":"100.25","c":"101.25","h":"101.50","l":"99.75",'
            '"x":true,"q":"2003.50","n":4}}}')
BOOK_OK = '{"data":{"u":7,"s":"BTCUSDT","b":"106.50","B":"70","a":"106.75","A":"31","E":1704067200073,"T":1704067200070}}'


def frames_df(spark, texts):
    t0 = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(t0, t) for t in texts], "received_at TIMESTAMP, frame STRING")


def test_valid_kline_frame_becomes_the_expected_row(spark):
    out = msg.to_typed(fr.normalize(frames_df(spark, [KLINE_OK]), KLINE), KLINE).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.close, r.high, r.low, r.open, r.volume) == (101.25, 101.5, 99.75, 100.25, 2003.5)
    assert (r.symbol, r.interval, r.num_trades, r.isKlineClosed) == ("BTCUSDT", "1m", 4, True)
    assert r.closetime == dt.datetime(2024, 1, 1, 0, 0, 59, 999000)
    assert r.starttime == dt.datetime(2024, 1, 1)


def test_keys_differing_only_by_case_reach_their_own_columns(spark):
    r = fr.normalize(frames_df(spark, [BOOK_OK]), BOOK).collect()[0]
    assert (r.bestbidprice, r.bestbidqty, r.bestaskprice, r.bestaskqty) == ("106.50", "70", "106.75", "31")
    assert (r.eventtime, r.transactiontime) == (1704067200073, 1704067200070)
    k = fr.normalize(frames_df(spark, [KLINE_OK]), KLINE).collect()[0]
    assert (k.startTime, k.closeTime) == (1704067200000, 1704067259999)


@pytest.mark.parametrize("text,reason", [
    ("not json", "not_json"),
    ("", "not_json"),
    ("   ", "not_json"),
    ('{"data":{"u":1}} trailing', "not_json"),
    ('{"data":', "not_json"),
    ("[1]", "not_object"),
    ('"text"', "not_object"),
    ("null", "not_object"),
    ('{"result":null,"id":1}', "no_data"),
    ('{"data":[1]}', "no_data"),
    ('{"data":"btcusdt@bookTicker"}', "no_data"),
    ('{"data":{"u":7,"s":"X","b":"1","B":"1","a":"1","A":"1","E":1}}', "missing_key"),
    ('{"data":{"u":7,"s":"X","b":"1","B":"1","a":"1","A":"1","E":1,"t":2}}', "missing_key"),
])
def test_book_frame_rejects(spark, text, reason):
    out = fr.rejects(frames_df(spark, [text]), BOOK).collect()
    assert [(r.frame, r.reason) for r in out] == [(text, reason)]


def test_kline_without_payload_object(spark):
    out = fr.rejects(frames_df(spark, ['{"data":{"e":"kline","k":5}}', '{"data":{}}']), KLINE).collect()
    assert sorted(r.reason for r in out) == ["no_payload", "no_payload"]


def test_null_values_count_as_present_and_extra_keys_are_ignored(spark):
    text = ('{"data":{"u":null,"s":"X","b":null,"B":"1","a":"2","A":"3","E":"5","T":1.5,"extra":{"deep":[1]}}}')
    r = fr.normalize(frames_df(spark, [text]), BOOK).collect()[0]
    assert r.update_id is None and r.bestbidprice is None
    assert r.eventtime == 5  # quoted integer text is read as its number
    assert r.transactiontime is None  # not an integer


def test_numbers_in_text_fields_and_escapes(spark):
    text = ('{"data":{"u":1,"s":"\\u0042TC","b":106.5,"B":"70","a":"1e3","A":" 31 ","E":1,"T":2}}')
    r = fr.normalize(frames_df(spark, [text]), BOOK).collect()[0]
    assert r.symbol == "BTC"
    assert Decimal(r.bestbidprice) == Decimal("106.5")
    assert r.bestaskqty == " 31 "
    t = msg.to_typed(fr.normalize(frames_df(spark, [text]), BOOK), BOOK).collect()[0]
    assert t.bestaskprice == 1000.0 and t.bestaskqty == 31.0


def test_subscription_ignores_case_and_keeps_symbol_text(spark):
    rows = [KLINE_OK.replace('"s":"BTCUSDT"', f'"s":"{s}"') for s in ("btcusdt", "BtcUsdt", " BTCUSDT", "XXXUSDT")]
    rows.append(KLINE_OK.replace('"i":"1m"', '"i":"5m"'))
    out = fr.subscribe(fr.normalize(frames_df(spark, rows), KLINE), KLINE).collect()
    assert sorted(r.symbol for r in out) == ["BtcUsdt", "btcusdt"]


def messages_df(spark, values):
    return spark.createDataFrame([(None, v, "t", 0, i, dt.datetime(2024, 1, 1), 0) for i, v in enumerate(values)],
                                 "key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
                                 "`timestamp` TIMESTAMP, timestampType INT")


def test_message_decoding_rules(spark):
    values = [
        b'{"update_id": 7, "symbol": "BTCUSDT", "bestbidprice": 1.50, "Bestbidqty": "9", "eventtime": "12", "x": 1}',
        b"{}",
        b"not json",
        b"[1]",
        b'{"symbol": "A"} trailing',
        b"",
        None,
        b'{"symbol": "A\xff"}',
    ]
    out = msg.decode_messages(messages_df(spark, values).coalesce(1), BOOK, keep=("offset",)).orderBy("offset").collect()
    first = out[0]
    assert first.update_id == 7 and first.symbol == "BTCUSDT"
    assert Decimal(first.bestbidprice) == Decimal("1.5")
    assert first.bestbidqty is None  # a field name in the wrong case is absent
    assert first.eventtime is None  # quoted integer in a message: that field alone is null
    for r in out[1:]:
        assert all(getattr(r, c) is None for c in BOOK.wire_order)


def test_message_problems(spark):
    values = [None, b"", b'{"symbol": "A\xff"}', b"[1]", b'{"update_id": "7"}', b'{"update_id": null}', b'{"Symbol": 1}']
    out = msg.message_problems(messages_df(spark, values), BOOK).orderBy("offset").collect()
    assert [r.reason for r in out] == ["null_value", "empty", "invalid_utf8", "not_object", "wrong_type", None, None]
    assert out[0].value_text is None and "�" in out[2].value_text


@pytest.mark.parametrize("text,as_float,as_decimal", [
    ("118234.57", 118234.5703125, Decimal("118234.57000000")),
    ("16777217", 16777216.0, Decimal("16777217.00000000")),
    ("1e3", 1000.0, Decimal("1000.00000000")),
    (" 12.5 ", 12.5, Decimal("12.50000000")),
    ("-0.000000005", -5e-9, Decimal("-0.00000001")),
    ("NaN", "nan", None),
    ("Infinity", float("inf"), None),
    ("abc", None, None),
    ("", None, None),
    ("0x1A", None, None),
    ("١٢", None, None),
    ("123456789012345678901", 1.2345679e20, None),
])
def test_number_text(spark, text, as_float, as_decimal):
    r = spark.createDataFrame([(text,)], "t STRING").select(
        text_to_float(F.col("t")).alias("f"), text_to_decimal(F.col("t")).alias("d")).collect()[0]
    if as_float == "nan":
        assert r.f != r.f
    elif as_float is None:
        assert r.f is None
    else:
        assert r.f == pytest.approx(as_float, rel=1e-7)
    assert r.d == as_decimal


def test_epoch_millis_out_of_range_is_null(spark):
    r = spark.createDataFrame([(1704067259999,), (10 ** 17,), (-(10 ** 17),)], "ms BIGINT").select(
        epoch_ms_to_timestamp(F.col("ms")).alias("ts")).collect()
    assert r[0].ts == dt.datetime(2024, 1, 1, 0, 0, 59, 999000)
    assert r[1].ts is None and r[2].ts is None


text_field = st.one_of(st.none(), st.text(max_size=12))
long_field = st.one_of(st.none(), st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1))
record = st.tuples(long_field, text_field, text_field, text_field, text_field, text_field, long_field, long_field)


@settings(max_examples=10, deadline=None)
@given(st.lists(record, min_size=1, max_size=20))
def test_book_wire_round_trip_keeps_every_field(spark, rows):
    wire = spark.createDataFrame(rows, BOOK.wire_ddl())
    back = msg.decode_messages(msg.encode_messages(wire, BOOK), BOOK)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, wire.collect()), key=repr)


def test_split_frames_returns_both_sides(spark):
    valid, bad = fr.split_frames(frames_df(spark, [BOOK_OK, "not json", BOOK_OK]), BOOK)
    assert valid.count() == 2 and [r.reason for r in bad.collect()] == ["not_json"]

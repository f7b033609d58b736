"""Stream jobs on a few records made up for these tests, one file and micro-batch each."""

import datetime as dt
import json

import pytest

from candlewick.streaming import jobs

START = dt.datetime(2026, 4, 6, 12)
SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def ms(minutes):
    return int(at(minutes).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def quote(update_id, event, bid="1", symbol="BTCUSDT"):
    return {"update_id": update_id, "symbol": symbol, "bestbidprice": bid, "bestbidqty": "1", "bestaskprice": "9", "bestaskqty": "1", "eventtime": ms(event), "transactiontime": ms(event)}


def candle(start, closed, trades, close, symbol="BTCUSDT"):
    return {"close": close, "open": "1", "high": "1", "low": "1", "interval": "1m", "klineClosed": closed, "symbol": symbol, "volume": "1", "numTrades": trades, "closeTime": ms(start + 1), "startTime": ms(start)}


@pytest.fixture
def publish(spark, tmp_path):
    def write(table, topic, records):
        """``records``: (broker time in minutes, message)."""
        for offset, (minutes, message) in enumerate(records):
            value = message if isinstance(message, str) else json.dumps(message)
            row = (None, bytearray(value.encode()), topic, 0, offset, at(minutes), 0)
            spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")
        return str(tmp_path)

    return write


def test_candles_keep_their_best_update(spark, publish):
    root = publish("kline_messages", "kline_data", [
        (1, candle(0, True, 5, "1.5")), (2, candle(0, False, 9, "2.5")), (3, candle(0, True, 5, "3.5", "btcusdt")), (4, candle(1, False, 7, "4.5")),
        (5, candle(1, False, 6, "5.5")), (6, candle(2, None, None, "6.5")), (7, candle(2, False, None, "7.5")), (8, candle(3, True, 1, "8.5", None)), (9, "junk")])
    rows = jobs.kline_upsert(spark, root).collect()
    assert sorted((r.symbol, r.starttime, r.close) for r in rows) == [("BTCUSDT", at(0), 3.5), ("BTCUSDT", at(1), 4.5), ("BTCUSDT", at(2), 7.5)]


def test_quotes_keep_their_last_record(spark, publish):
    root = publish("book_messages", "order_book_data", [
        (10, quote(1, 10, "1")), (12, quote(1, 10, "2", "btcusdt")), (11, quote(1, 10, "3")), (11, quote(2, 10, "4")), (13, quote(None, 10)), (13, quote(3, 10, symbol=True))])
    assert sorted((r.symbol, r.update_id, r.bestbidprice) for r in jobs.book_upsert(spark, root).collect()) == [("BTCUSDT", 1, 2.0), ("BTCUSDT", 2, 4.0)]


def test_latest_quote_is_never_replaced_by_an_older_one(spark, publish):
    root = publish("book_messages", "order_book_data", [
        (1, quote(5, 10, "1")), (2, quote(6, 10, "2")), (3, quote(9, 8, "3")), (4, quote(None, 10, "4")), (5, quote(1, 3, "5", "ethusdt"))])
    assert sorted((r.symbol, r.update_id, r.bestbidprice) for r in jobs.streaming_latest_quote(spark, root).collect()) == [("BTCUSDT", 6, 2.0), ("ETHUSDT", 1, 5.0)]


def test_only_quotes_over_a_minute_late_are_set_aside(spark, publish):
    root = publish("book_messages", "order_book_data", [(10, quote(1, 10)), (11, quote(2, 10)), (12, quote(3, 10)), (5, quote(4, 10)), (99, "junk")])
    assert [(r.update_id, r.delay_ms, r.broker_time) for r in jobs.late_quote_quarantine(spark, root).collect()] == [(3, 120_000, at(12))]


def test_each_record_of_two_topics_goes_to_its_own_table(spark, publish):
    publish("kline_messages", "kline_data", [(1, candle(0, True, 5, "1")), (2, "[]")])
    root = publish("book_messages", "order_book_data", [(1, quote(1, 1, symbol="ethusdt"))])
    rows = jobs.combined_topic_load(spark, root).collect()
    assert sorted((r.topic, r.offset, r.target, r.symbol or "") for r in rows) == [
        ("kline_data", 0, "kline_1m_data", "BTCUSDT"), ("kline_data", 1, "kline_1m_data", ""), ("order_book_data", 0, "order_book_data", "ethusdt")]

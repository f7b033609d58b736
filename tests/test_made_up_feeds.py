"""Jobs on small feeds made up for these tests, with results written out by hand."""

import datetime as dt
import json
import math
import time

from pyspark.sql import functions as F

from candlewick.feeds import KLINE
from candlewick.functions import json_values as jv
from candlewick.operators import candles, quotes
from candlewick.operators import frames as fr
from candlewick.streaming import jobs
from candlewick.streaming.load import KeyedTable

START = dt.datetime(2026, 4, 6, 12)


def test_only_a_single_json_value_is_a_document(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} junk', '{"a":1}] junk', '{"a":1},{"a":2}', '{"a":1},', "", "  ", '{"a":1,"a":2}', "null", "[1]"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = jv.with_json_root(df, F.col("t"), [F.col("i")]).select("i", F.col("_root").isNotNull().alias("ok")).orderBy("i").collect()
    assert [r.ok for r in rows] == [True, True, False, False, False, False, False, False, False, True, True]


def test_text_fields_take_strings_and_numbers_only(spark):
    values = ['"x"', "1.50", "7", "true", '{"a":1}', "[1]", "null", '"12\\n"', '"-12"']
    df = spark.createDataFrame([(i, f'{{"f":{v}}}') for i, v in enumerate(values)], "i int, t string")
    p = jv.doc_path("f")
    rows = jv.with_json_root(df, F.col("t"), [F.col("i")]).select("i", jv.text(F.col("_root"), p).alias("text"), jv.integer_or_text(F.col("_root"), p).alias("whole")).orderBy("i").collect()
    assert [r.text for r in rows] == ["x", "1.5", "7", None, None, None, None, "12\n", "-12"]
    assert [r.whole for r in rows] == [None, None, 7, None, None, None, None, None, -12]


def _frame(symbol="abcusdt", **kline):
    k = {"t": 1775476800000, "T": 1775476859999, "s": symbol, "i": "1m", "o": "1", "c": "1", "h": "1", "l": "1", "v": "4", "n": 5, "x": True, "q": "10"} | kline
    return json.dumps({"stream": "s", "data": {"e": "kline", "E": 1, "k": k}})


def test_frames_with_text_after_the_object_are_rejected(spark):
    df = spark.createDataFrame([(START, _frame()), (START, _frame() + "] junk")], "received_at timestamp, frame string")
    assert fr.normalize(df, KLINE).count() == 1
    assert [r.reason for r in fr.rejects(df, KLINE).collect()] == ["not_json"]


def test_vwap_takes_the_closed_frame_with_most_trades(spark):
    frames = [_frame(n=5, q="10"), _frame(n=9, q="12"), _frame(n=9, q="12"), _frame(n=20, x=False, q="99"), _frame("zero", v="0"), _frame("bad", v="abc"), _frame("flag", v=True), _frame("number", v=2.5), _frame("open", x=False)]
    df = spark.createDataFrame([(START + dt.timedelta(seconds=i), f) for i, f in enumerate(frames)], "received_at timestamp, frame string")
    rows = {r.symbol: (r.base_volume, r.quote_volume, r.vwap) for r in candles.vwap(df).collect()}
    assert rows == {"ABCUSDT": (4, 12, 3), "ZERO": (0, 10, None), "BAD": (None, 10, None), "FLAG": (None, 10, None), "NUMBER": (2.5, 10, 4)}


def test_lost_candle_states_are_restored_once(spark):
    at = [START + dt.timedelta(minutes=i) for i in range(6)]
    sent = [("btc", at[0], 5, True, 1.0, 0), ("BTC", at[0], 5, True, 2.0, 1), ("BTC", at[1], 9, False, 3.0, 2), ("BTC", at[2], 4, True, 4.0, 3),
            ("BTC", at[3], None, None, 5.0, 4), ("BTC", at[4], 7, True, 6.0, 5), (None, at[5], 7, True, 6.0, 6)]
    kept = [("btc", at[1], 8, True, 1.0), ("BTC", at[2], 90, False, 1.0), ("BTC", at[3], None, None, 1.0), ("BTC", at[5], 1, True, 1.0)]
    columns = "symbol string, starttime timestamp, num_trades long, isKlineClosed boolean, close float"

    def full(df):
        same = [F.col("close").alias(c) for c in ("open", "high", "low", "volume")]
        return df.select("*", *same, F.lit("1m").alias("interval"), F.col("starttime").alias("closetime"))

    records = full(spark.createDataFrame(sent, columns + ", offset long")).withColumn("timestamp", F.lit(START)).withColumn("partition", F.lit(0))
    stored = full(spark.createDataFrame(kept, columns))
    found = candles.lost_states(records.unionAll(records), stored)
    assert sorted((r.starttime, r.reason, r.symbol, r.close) for r in found.collect()) == [
        (at[0], "missing", "BTC", 2.0), (at[2], "outdated", "BTC", 4.0), (at[4], "missing", "BTC", 6.0)]
    assert candles.lost_states(records, stored.unionByName(found.drop("reason"))).count() == 0


def test_quotes_are_carried_over_silent_seconds(spark):
    t = lambda seconds: START + dt.timedelta(seconds=seconds)
    rows = [("A", 1, t(0.5), 1.0, 2.0), ("A", 2, t(0.9), 1.5, 2.0), ("A", 3, t(0.9), 1.6, 2.0), ("A", 4, t(4), 3.0, 4.0), ("A", 5, t(3700.1), 5.0, 6.0),
            ("A", 6, t(2), None, 2.0), ("A", 7, t(2), math.nan, 2.0), ("B", 1, t(1), 1.0, 1.0), ("C", 1, None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "symbol string, update_id long, eventtime timestamp, bestbidprice float, bestaskprice float")
    filled = {(r.symbol, r.second): (r.update_id, r.quote_time) for r in quotes.fill_seconds(df).collect()}
    expected = {("A", t(s)): (3, t(0.9)) if s < 4 else (4, t(4)) for s in range(1, 3701)} | {("A", t(3701)): (5, t(3700.1)), ("B", t(1)): (1, t(1))}
    assert filled == expected


def test_exponential_average_stays_infinite(spark):
    closes = [1.0 + i % 7 for i in range(3000)]
    closes[500] = math.inf
    df = spark.createDataFrame([("A", START + dt.timedelta(minutes=i), c) for i, c in enumerate(closes)] + [("B", START, 2.0)], "symbol string, starttime timestamp, close float")
    rows = {(r.symbol, r.starttime): r.ema_20 for r in candles.ema(df).collect()}
    average = None
    for i, c in enumerate(closes):
        average = c if average is None else 2 / 21 * c + 19 / 21 * average
        assert math.isclose(rows["A", START + dt.timedelta(minutes=i)], average, rel_tol=1e-9)
    assert rows["B", START] == 2


def _quotes(spark, root, records):
    """One file for each record: (minutes of broker time, minutes of event time, update id, bid)."""
    for i, (at, event, update_id, bid) in enumerate(records):
        ms = int((START + dt.timedelta(minutes=event)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        value = {"update_id": update_id, "symbol": "BTCUSDT", "bestbidprice": bid, "bestbidqty": "1", "bestaskprice": "9", "bestaskqty": "1", "eventtime": ms, "transactiontime": ms}
        row = (None, bytearray(json.dumps(value).encode()), "order_book_data", 0, i, START + dt.timedelta(minutes=at), 0)
        df = spark.createDataFrame([row], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
        df.coalesce(1).write.mode("append").parquet(f"{root}/book_messages.parquet")


def test_quote_dedup_loses_no_late_record_and_keeps_the_first(spark, tmp_path):
    _quotes(spark, tmp_path, [(600, 600, 1, "1.5"), (601, 601, 2, "2"), (300, 300, 3, "3"), (603, 603, 1, "7"), (605, 605, 1, "1.5")])
    rows = jobs.quote_dedup_stream(spark, str(tmp_path), max_files_per_trigger=1).collect()
    assert sorted((r.update_id, r.bestbidprice) for r in rows) == [(1, 1.5), (2, 2.0), (3, 3.0)]


def test_keyed_table_with_many_ranges(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), ["k"], ["v"], ["k", "v"], compact_every=0, key_range=F.col("k") % 10_000)
    index = {r: r % 3 for r in range(10_000)}
    schema, batches = "k long, v long", [spark.range(20).selectExpr("id as k", f"id * {b} as v") for b in range(4)]
    for b in (0, 1, 2):
        table.write_batch(batches[b], b)
    began = time.time()
    assert table._batches(spark, schema).where(table._after_snapshots(index)).count() == 0
    assert time.time() - began < 20
    table.compact(spark, 2, schema)
    expected = {(k, 2 * k) for k in range(20)}
    assert {tuple(r) for r in table.read(spark, schema).collect()} == expected
    table.write_batch(batches[2], 2)  # a retried batch changes nothing
    assert {tuple(r) for r in table.read(spark, schema).collect()} == expected
    table.write_batch(batches[3], 3)
    assert {tuple(r) for r in table.read(spark, schema).collect()} == {(k, 3 * k) for k in range(20)}

import datetime as dt
import json
import time

import pytest

from candlewick.streaming import jobs as J
from candlewick.streaming import jobs_sql as S
from tests.oracle import assert_same_rows

CASES = [
    (J.kline_topic_to_table, S.KLINE_TOPIC_TO_TABLE_SQL),
    (J.book_topic_to_table, S.BOOK_TOPIC_TO_TABLE_SQL),
    (J.kline_frames_to_topic, S.KLINE_FRAMES_TO_TOPIC_SQL),
    (J.book_frames_to_topic, S.BOOK_FRAMES_TO_TOPIC_SQL),
    (J.kline_frames_to_table, S.KLINE_FRAMES_TO_TABLE_SQL),
    (J.book_frames_to_table, S.BOOK_FRAMES_TO_TABLE_SQL),
    (J.book_keyed_publish, S.BOOK_KEYED_PUBLISH_SQL),
    (J.kline_table_readback, S.KLINE_TABLE_READBACK_SQL),
    (J.book_table_readback, S.BOOK_TABLE_READBACK_SQL),
    (J.combined_topic_load, S.COMBINED_TOPIC_LOAD_SQL),
    (J.kline_upsert, S.KLINE_UPSERT_SQL),
    (J.book_upsert, S.BOOK_UPSERT_SQL),
    (J.quote_dedup_stream, S.QUOTE_DEDUP_STREAM_SQL),
    (J.streaming_latest_quote, S.STREAMING_LATEST_QUOTE_SQL),
    (J.late_quote_quarantine, S.LATE_QUOTE_QUARANTINE_SQL),
    (J.streaming_quote_window_stats, S.STREAMING_QUOTE_WINDOW_STATS_SQL),
    (J.streaming_resample_5m, S.STREAMING_RESAMPLE_5M_SQL),
    (J.streaming_price_alerts, S.STREAMING_PRICE_ALERTS_SQL),
    (J.live_hourly_totals, S.LIVE_HOURLY_TOTALS_SQL),
    (J.stalled_feed_alarms, S.STALLED_FEED_ALARMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_reference_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_reference_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), odd_root, sql)


def test_frame_stream_read_equals_batch_read(spark, sf01, tmp_path):
    from candlewick.sources.frames import read_frames

    stream = read_frames(spark, sf01, "kline", streaming=True)
    out = str(tmp_path / "out")
    q = (stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ck"))
         .trigger(availableNow=True).start(out))
    q.awaitTermination()
    got = spark.read.schema("received_at TIMESTAMP, frame STRING").parquet(out)
    batch = read_frames(spark, sf01, "kline")
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_load_requires_a_checkpoint(spark, sf01):
    import pytest as _pytest

    from candlewick.streaming.load import start_load
    from candlewick.sources.frames import read_frames

    with _pytest.raises(ValueError):
        start_load(read_frames(spark, sf01, "kline", streaming=True), lambda df, i: None, "")


def test_keyed_table_compaction_keeps_the_best_row_per_key(spark, tmp_path):
    from candlewick.streaming.load import KeyedTable

    # Made-up keyed rows arriving over several batches.
    schema = "k STRING, v BIGINT, payload STRING"
    table = KeyedTable(str(tmp_path / "t"), ["k"], ["v"], ["k", "v", "payload"], compact_every=2)
    batches = [[("a", 1, "a1"), ("b", 5, "b5")], [("a", 3, "a3")], [("b", 2, "b2"), ("c", 1, "c1")],
               [("a", 2, "a2")], [("c", 9, "c9")]]
    for i, rows in enumerate(batches):
        table.write_batch(spark.createDataFrame(rows, schema), i)
    table.write_batch(spark.createDataFrame(batches[1], schema), 1)  # a retried batch changes nothing
    got = sorted(tuple(r) for r in table.read(spark, schema).collect())
    assert got == [("a", 3, "a3"), ("b", 5, "b5"), ("c", 9, "c9")]


def test_keyed_publish_puts_each_key_on_one_partition(spark, sf01, tmp_path):
    from pyspark.sql import functions as F

    from candlewick.feeds import BOOK
    from candlewick.operators import frames as fr
    from candlewick.operators import messages as msg
    from candlewick.sources.frames import read_frames
    from candlewick.sources.topics import TopicConnection, read_topic, write_topic

    topics = TopicConnection(folder=str(tmp_path))
    wire = fr.subscribe(fr.normalize(read_frames(spark, sf01, "book"), BOOK), BOOK)
    write_topic(msg.encode_messages(wire, BOOK, key=F.upper("symbol")), BOOK.topic, topics)
    published = read_topic(spark, BOOK.topic, topics, streaming=False)
    per_key = published.groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert per_key.where(F.col("n") > 1).count() == 0
    assert published.select("partition").distinct().count() > 1


def test_keyed_table_compacts_only_touched_ranges(spark, tmp_path):
    import os

    from pyspark.sql import functions as F

    from candlewick.streaming.load import KeyedTable

    # Made-up rows; the key's range is its first letter's code, so "a..." and "b..." keys differ.
    schema = "k STRING, v BIGINT, payload STRING"
    table = KeyedTable(str(tmp_path / "t"), ["k"], ["v"], ["k", "v", "payload"], compact_every=2,
                       key_range=F.ascii(F.col("k")))
    batches = [[("a1", 1, "x"), ("b1", 5, "x")], [("a1", 3, "y")], [("a2", 2, "z")], [("a1", 0, "w")], [("a2", 9, "q")]]
    for i, rows in enumerate(batches):
        table.write_batch(spark.createDataFrame(rows, schema), i)
    got = sorted(tuple(r) for r in table.read(spark, schema).collect())
    assert got == [("a1", 3, "y"), ("a2", 9, "q"), ("b1", 5, "x")]
    snaps = sorted(os.listdir(tmp_path / "t" / "snapshots" / "upto=4"))
    assert "_range=97" in snaps and "_range=98" not in snaps  # only range "a" was touched after batch 2


def test_frames_to_table_with_and_without_topic_hop_agree(spark, sf01):
    from candlewick.feeds import BOOK

    a = J.frames_to_table(spark, sf01, BOOK, through_topic=True)
    b = J.frames_to_table(spark, sf01, BOOK, through_topic=False)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_load_rejects_an_unknown_error_policy(spark, sf01):
    import pytest as _pytest

    from candlewick.sources.frames import read_frames
    from candlewick.streaming.load import start_load

    with _pytest.raises(ValueError):
        start_load(read_frames(spark, sf01, "kline", streaming=True), lambda df, i: None, "/unused", on_error="ignore")


def test_window_stats_over_several_micro_batches(spark, tmp_path):
    from pyspark.sql import functions as F

    # Made-up quotes of symbol AAA arriving in broker-time order over three files; delays sit just
    # inside and just outside the eleven-minute bound of their window.
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(90):
        event = base + dt.timedelta(seconds=20 * i)
        delay = [dt.timedelta(milliseconds=5), dt.timedelta(minutes=4), dt.timedelta(minutes=10, seconds=30),
                 dt.timedelta(minutes=13)][i % 4]
        value = {"update_id": i, "symbol": "aaa", "bestbidprice": str(100 + i % 7), "bestbidqty": "1",
                 "bestaskprice": str(101 + i % 5), "bestaskqty": "1", "eventtime": int(event.timestamp() * 1000),
                 "transactiontime": int(event.timestamp() * 1000)}
        rows.append((None, bytearray(json.dumps(value).encode()), "order_book_data", 0, i, event + delay, 0))
    rows.sort(key=lambda r: r[5])
    schema = ("key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
              "`timestamp` TIMESTAMP, timestampType INT")
    folder = str(tmp_path / "book_messages.parquet")
    for part in range(3):
        chunk = rows[part * 30:(part + 1) * 30]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(folder)
    got = J.streaming_quote_window_stats(spark, str(tmp_path), max_files_per_trigger=1)
    # The batch definition: a record counts when it reached the broker by window start + 11 minutes.
    expected = {}
    for _, value, _, _, _, ts, _ in rows:
        v = json.loads(bytes(value))
        start = dt.datetime.fromtimestamp(v["eventtime"] // 60000 * 60, dt.timezone.utc).replace(tzinfo=None)
        if ts <= start + dt.timedelta(minutes=11):
            expected[start] = expected.get(start, 0) + 1
    counts = {r.window_start: r.quotes for r in got.where(F.col("symbol") == "AAA").collect()}
    assert counts == expected


def test_resample_over_several_micro_batches(spark, tmp_path):
    # Made-up closed candle updates of symbol BBB: each candle gets updates with growing trade
    # counts and a re-sent copy of its final update, some copies past the 15-minute bound.
    base = dt.datetime(2026, 1, 1)
    rows, offset = [], 0
    for minute in range(40):
        start = base + dt.timedelta(minutes=minute)
        for n, delay in [(3, dt.timedelta(seconds=61)), (5, dt.timedelta(seconds=62)),
                         (5, dt.timedelta(minutes=[2, 14, 16, 25][minute % 4]))]:
            value = {"symbol": "BBB", "interval": "1m", "open": str(10 + minute % 3), "high": "12", "low": "9",
                     "close": str(11 + n), "volume": "1.5", "klineClosed": True, "numTrades": n,
                     "startTime": int(start.timestamp() * 1000), "closeTime": int(start.timestamp() * 1000) + 59999}
            rows.append((None, bytearray(json.dumps(value).encode()), "kline_data", 0, offset, start + delay, 0))
            offset += 1
    rows.sort(key=lambda r: r[5])
    schema = ("key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
              "`timestamp` TIMESTAMP, timestampType INT")
    folder = str(tmp_path / "kline_messages.parquet")
    for part in range(4):
        spark.createDataFrame(rows[part * 30:(part + 1) * 30], schema).coalesce(1).write.mode("append").parquet(folder)
    got = J.streaming_resample_5m(spark, str(tmp_path), max_files_per_trigger=1)
    # Updates that reached the broker later than bucket start + 15 minutes change nothing.
    kept = set()
    for _, value, _, _, _, ts, _ in rows:
        start = dt.datetime.fromtimestamp(json.loads(bytes(value))["startTime"] // 1000, dt.timezone.utc).replace(tzinfo=None)
        bucket = start - dt.timedelta(minutes=start.minute % 5)
        if ts <= bucket + dt.timedelta(minutes=15):
            kept.add((bucket, start))
    expected = {bucket: sum(b == bucket for b, _ in kept) for bucket, _ in kept}
    assert {r.bucket_start: r.candles for r in got.collect()} == expected


def test_dedup_stream_keeps_the_first_record_across_micro_batches(spark, tmp_path):
    # Made-up quotes; every third one is re-sent 3 hours later (past the stream's dedup horizon),
    # once with a lower-case symbol and a changed price, so only the keyed table can drop it.
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(60):
        event = base + dt.timedelta(seconds=30 * i)
        value = {"update_id": 1000 + i, "symbol": "CCC", "bestbidprice": "5", "bestbidqty": "1",
                 "bestaskprice": "6", "bestaskqty": "1", "eventtime": int(event.timestamp() * 1000),
                 "transactiontime": int(event.timestamp() * 1000)}
        rows.append((None, bytearray(json.dumps(value).encode()), "order_book_data", 0, i, event, 0))
        if i % 3 == 0:
            copy = dict(value, symbol="ccc", bestbidprice="4")
            rows.append((None, bytearray(json.dumps(copy).encode()), "order_book_data", 1, i,
                         event + dt.timedelta(hours=3), 0))
    rows.sort(key=lambda r: r[5])
    schema = ("key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
              "`timestamp` TIMESTAMP, timestampType INT")
    folder = str(tmp_path / "book_messages.parquet")
    for part in range(4):
        spark.createDataFrame(rows[part * 20:(part + 1) * 20], schema).coalesce(1).write.mode("append").parquet(folder)
    got = J.quote_dedup_stream(spark, str(tmp_path), max_files_per_trigger=1).collect()
    assert len(got) == 60 and {r.symbol for r in got} == {"CCC"}
    assert all(r.bestbidprice == 5.0 for r in got)


def _write_topic(spark, folder, topic, files):
    """Made-up topic records ``(value, partition, offset, broker time)``, one file per batch."""
    schema = ("key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
              "`timestamp` TIMESTAMP, timestampType INT")
    for records in files:
        rows = [(None, bytearray(json.dumps(v).encode()), topic, p, o, ts, 0) for v, p, o, ts in records]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)  # files are taken in order of their time


def test_a_fast_clock_and_a_lagging_partition_change_no_other_window(spark, tmp_path):
    base = dt.datetime(2026, 1, 1)

    def quote(minute, partition, ahead=dt.timedelta(0)):
        event = base + dt.timedelta(minutes=minute) + ahead
        value = {"update_id": minute, "symbol": "DDD", "bestbidprice": "1", "bestbidqty": "1", "bestaskprice": "3",
                 "bestaskqty": "1", "eventtime": int(event.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)}
        return value, partition, minute, base + dt.timedelta(minutes=minute, seconds=1)

    # partition 0 runs two hours ahead of partition 1, and one sender's clock is a day fast
    files = [[quote(m, 0) for m in range(0, 60)] + [quote(5, 0, dt.timedelta(days=1))],
             [quote(m, 0) for m in range(60, 120)],
             [quote(m, 1) for m in range(0, 60)],
             [quote(m, 1) for m in range(60, 120)]]
    _write_topic(spark, str(tmp_path / "book_messages.parquet"), "order_book_data", files)
    got = J.streaming_quote_window_stats(spark, str(tmp_path), max_files_per_trigger=1).collect()
    assert len(got) == 121
    assert {r.window_start: r.quotes for r in got} == {
        **{base + dt.timedelta(minutes=m): 2 for m in range(120)}, base + dt.timedelta(days=1, minutes=5): 1}
    assert {(r.avg_mid, r.max_spread) for r in got} == {(2.0, 2.0)}


def test_price_alerts_are_raised_once(spark, tmp_path):
    base = dt.datetime(2026, 1, 1)

    def candle(minute, close, offset, delay=1, symbol="EEE"):
        start = base + dt.timedelta(minutes=minute)
        value = {"symbol": symbol, "interval": "1m", "close": close, "klineClosed": True, "numTrades": 1,
                 "startTime": int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)}
        return value, 0, offset, start + dt.timedelta(minutes=delay)

    files = [[candle(0, "100", 0), candle(1, "100", 1), candle(2, "0", 2)],
             [candle(5, "101", 3), candle(6, "100.5", 4), candle(7, "50", 5)],
             [candle(5, "150", 6, delay=3, symbol="eee"), candle(10, "99.5", 7), candle(11, "200", 8, delay=12)],
             [candle(40, "99", 9)]]
    _write_topic(spark, str(tmp_path / "kline_messages.parquet"), "kline_data", files)
    got = J.streaming_price_alerts(spark, str(tmp_path), max_files_per_trigger=1).collect()
    found = {((r.starttime - base).seconds // 60, r.close, r.previous_close) for r in got}
    assert len(got) == 2 and found == {(5, 101.0, 100.0), (10, 99.5, 101.0)}

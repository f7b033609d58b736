"""Window results, silence alarms and running totals over several batches of records made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewick.functions.timecols import MICROS, floor_time
from candlewick.streaming.silences import SilenceAlarms
from candlewick.streaming.totals import TOTALS, HourlyTotals, hourly_totals
from candlewick.streaming.windows import FinalWindows

START = dt.datetime(2026, 4, 6, 12)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def counts(path, partitions):
    """Records per minute, final one minute after the window's start."""
    prepare = lambda rows: rows.select(floor_time(F.col("timestamp"), MICROS["minute"]).alias("window_start"), "timestamp", F.lit(1).cast("long").alias("n"))
    reduce = lambda rows: rows.groupBy("window_start").agg(F.sum("n").alias("n"))
    return FinalWindows(path, prepare, reduce, lambda rows: rows.select("window_start", "n"), "window_start TIMESTAMP, n BIGINT", 1, partitions)


def batch(spark, rows):
    return spark.createDataFrame([(p, at(t)) for p, t in rows], "partition INT, timestamp TIMESTAMP")


def test_a_silent_partition_holds_no_window_back(spark, tmp_path):
    windows = counts(str(tmp_path), None)
    batches = [[(0, 0.1), (1, 0.2)], [(0, 3.1), (0, 5.5)], [(0, 9.5)], [(0, 20.0), (1, 20.1)]]
    done = []
    for i, rows in enumerate(batches):
        windows.write_batch(batch(spark, rows), i)
        windows.write_batch(batch(spark, rows), i)  # a batch tried again
        done.append(sorted((r.window_start, r.n) for r in windows.read(spark).collect()))
    assert done == [[], [(at(0), 2), (at(3), 1)], [(at(0), 2), (at(3), 1), (at(5), 1)], [(at(0), 2), (at(3), 1), (at(5), 1), (at(9), 1)]]
    again = counts(str(tmp_path), None)  # after a restart, without new input
    assert sorted(r.n for r in again.read(spark, ended=True).collect()) == [1, 1, 1, 2, 2]
    assert spark.read.parquet(f"{tmp_path}/open-1").count() == 2 and counts(f"{tmp_path}/none", None).read(spark).count() == 0


def test_records_of_a_lagging_partition_are_not_lost(spark, tmp_path):
    windows = counts(str(tmp_path), 2)
    for i, rows in enumerate([[(0, 0.1), (0, 7.0)], [(0, 9.0)], [(1, 0.3)], [(1, 8.5)]]):
        windows.write_batch(batch(spark, rows), i)
    assert sorted((r.window_start, r.n) for r in windows.read(spark).collect()) == [(at(0), 2), (at(7), 1)]


BEATS = {"A": [0, 1, 11, 21.5, 40], "B": [0, 5, 41], "C": [30.5], "D": [31]}
SILENCES = [("A", 11), ("A", 21.5), ("B", 5), ("C", 30.5)]


@pytest.mark.parametrize("order", ["time", "partition", "one batch"])
def test_each_silence_raises_one_alarm(spark, tmp_path, order):
    records = sorted((t, i % 2, s if i % 3 else s.lower()) for s, times in BEATS.items() for i, t in enumerate(times)) + [(41, 0, None), (41, 1, None)]
    if order == "partition":  # one partition is read long before the other
        records.sort(key=lambda r: r[1])
    batches = [records] if order == "one batch" else [records[i:i + 3] for i in range(0, len(records), 3)]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame([(s, p, at(t)) for t, p, s in rows], "symbol STRING, partition INT, timestamp TIMESTAMP")
        for _ in range(2):  # a new process, and a batch tried again
            alarms = SilenceAlarms(str(tmp_path), 10, 2)
            alarms.write_batch(df, i)
    found = sorted((r.symbol, r.last_seen, r.alarm_time) for r in alarms.read(spark, ended=True).collect())
    assert found == [(s, at(t), at(t + 10)) for s, t in SILENCES]


def test_totals_equal_a_full_recomputation_after_every_batch(spark, tmp_path):
    totals = HourlyTotals(str(tmp_path))
    totals.candles.compact_every = 2
    seen = []
    for i in range(6):
        for k in range(12):
            minute, closed = (i * 17 + k * 29) % 150, (i + k) % 3 == 0
            seen.append(("AB"[k % 2], at(minute), 2 if closed else 1, True, i + k, at(200 + i), 0, i * 100 + k, [1.5 * k, float("nan"), None][k % 5 % 3], i + k, closed, i))
        names = ["symbol", "starttime", "_closed", "_has_trades", "_trades", "timestamp", "partition", "offset", "volume", "num_trades", "isKlineClosed", "i"]
        kinds = ["STRING", "TIMESTAMP", "INT", "BOOLEAN", "BIGINT", "TIMESTAMP", "INT", "BIGINT", "FLOAT", "BIGINT", "BOOLEAN", "INT"]
        every = spark.createDataFrame(seen, ", ".join(f"`{n}` {t}" for n, t in zip(names, kinds, strict=True)))
        for _ in range(1 + i % 2):  # some batches are tried again
            totals.write_batch(every.where(F.col("i") == i).drop("i"), i)
        best = every.groupBy("symbol", "starttime").agg(F.max_by(F.struct("volume", "num_trades", "isKlineClosed"), F.struct(*names[2:8])).alias("b"))
        expected = sorted(map(str, hourly_totals(best.select("symbol", "starttime", "b.*")).select(*TOTALS).collect()))
        assert sorted(map(str, totals.read(spark).collect())) == expected
    log = totals.log(spark)
    assert log.where("change = -1").count() > 0 and log.groupBy(*TOTALS).agg(F.sum("change").alias("n")).where("n not in (0, 1)").count() == 0

"""Hourly totals of the candle stream, kept up to date together with a log of every change.

The best record of each candle is kept in a keyed table. A batch touches few hours; their totals are worked out anew from
the candles, and the log withdraws the row that was valid before and adds the new one. The log alone gives the table at
any batch: a row is valid if it was added more often than withdrawn. A retried batch finds the log as it was before it
and replaces its own entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.timecols import MICROS, floor_time
from candlewick.streaming.load import KeyedTable

RANK = ["_closed", "_has_trades", "_trades", "timestamp", "partition", "offset"]
CANDLES = ("symbol STRING, starttime TIMESTAMP, _closed INT, _has_trades BOOLEAN, _trades BIGINT, `timestamp` TIMESTAMP, "
           "`partition` INT, `offset` BIGINT, volume FLOAT, num_trades BIGINT, isKlineClosed BOOLEAN")
TOTALS = ["symbol", "hour", "candles", "closed_candles", "volume", "num_trades"]
LOG = "symbol STRING, hour TIMESTAMP, candles BIGINT, closed_candles BIGINT, volume DOUBLE, num_trades BIGINT, change INT, day BIGINT, batch BIGINT"


def hourly_totals(candles: DataFrame) -> DataFrame:
    """``TOTALS`` of candle states, one row each."""
    volume = F.when(F.abs("volume") < float("inf"), F.col("volume").cast("double"))
    return candles.groupBy("symbol", floor_time(F.col("starttime"), MICROS["hour"]).alias("hour")).agg(
        F.count("*").alias("candles"), F.count_if("isKlineClosed").alias("closed_candles"), F.sum(volume).alias("volume"), F.sum("num_trades").alias("num_trades"))


class HourlyTotals:
    """A per-batch sink of candle records: ``symbol, starttime, volume, num_trades, isKlineClosed`` and the ``RANK`` columns."""

    def __init__(self, path: str):
        self.path = path
        day = F.floor(F.unix_micros("starttime") / MICROS["day"])
        self.candles = KeyedTable(f"{path}/candles", ["symbol", "starttime"], RANK, ["symbol", "starttime", "volume", "num_trades", "isKlineClosed"], key_range=day)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        self.candles.write_batch(rows, batch_id)
        new = spark.read.schema(CANDLES + ", _range BIGINT").parquet(f"{self.path}/candles/batches/batch={batch_id}")
        touched = new.select("symbol", floor_time(F.col("starttime"), MICROS["hour"]).alias("hour"), "_range").distinct()
        days = [r[0] for r in touched.select("_range").distinct().collect()]  # as many as the batch has days
        hours = touched.drop("_range")
        now = hourly_totals(self.candles.read(spark, CANDLES, ranges=days)).join(hours, ["symbol", "hour"], "left_semi")
        changes = now.withColumn("change", F.lit(1))
        if batch_id > 0:
            before = self.read(spark, before=batch_id, days=days).join(hours, ["symbol", "hour"], "left_semi")
            changes = changes.unionByName(before.withColumn("change", F.lit(-1)))
        changes = changes.groupBy(*TOTALS).agg(F.sum("change").cast("int").alias("change")).where("change != 0")
        changes = changes.withColumn("day", F.floor(F.unix_micros("hour") / MICROS["day"]))
        changes.write.mode("overwrite").partitionBy("day").parquet(f"{self.path}/log/batch={batch_id}")

    def log(self, spark: SparkSession) -> DataFrame:
        """Every change: the row, 1 for added or -1 for withdrawn, and the batch."""
        return spark.read.schema(LOG).parquet(f"{self.path}/log")

    def read(self, spark: SparkSession, before: int | None = None, days: list[int] | None = None) -> DataFrame:
        """The table as the log tells it: now, or as it was before a batch."""
        log = self.log(spark)
        log = log if before is None else log.where(F.col("batch") < before)
        log = log if days is None else log.where(F.col("day").isin(days))
        return log.groupBy(*TOTALS).agg(F.sum("change").alias("valid")).where("valid > 0").select(*TOTALS)

"""Alarms for symbols that stop sending while the topic goes on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.timecols import MICROS
from candlewick.streaming.load import batch_files, last_batch, read_batch_files
from candlewick.streaming.progress import TopicProgress

ALARM_SCHEMA = "symbol STRING, last_seen TIMESTAMP, alarm_time TIMESTAMP"


class SilenceAlarms:
    """A per-batch sink of ``(symbol, partition, timestamp)`` records that raises an alarm for each long silence.

    Records count by broker time. Whether a silence follows a record is known once the topic is complete up to the end
    of the wait, so neither the order of partitions nor the split into batches changes an alarm. Until then the
    first and last record of each symbol and minute are carried along: state for the wait, whatever the traffic.
    Carried state and alarms are files by batch, so a retried batch replaces its own.
    """

    def __init__(self, path: str, wait_minutes: int, partitions: int | None):
        self.path, self.wait = path, wait_minutes * MICROS["minute"]
        self.progress, self.alarms = TopicProgress(path, partitions), batch_files(f"{path}/alarms")

    def _beats(self, batch_id: int) -> str:
        return f"{self.path}/beats-{batch_id % 2}"

    def _silences(self, beats: DataFrame, known: Column) -> DataFrame:
        """Silences after those records of which it is ``known`` whether others follow."""
        following = F.lead("first").over(Window.partitionBy("symbol").orderBy("minute"))
        end = F.col("last") + self.wait
        found = beats.withColumn("following", following).where(known & (F.col("following").isNull() | (F.col("following") > end)))
        return found.select("symbol", F.timestamp_micros("last").alias("last_seen"), F.timestamp_micros(end).alias("alarm_time"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark, time = batch.sparkSession, F.unix_micros("timestamp")
        rows = batch.where(F.col("symbol").isNotNull()).select(F.upper("symbol").alias("symbol"), F.floor(time / MICROS["minute"]).alias("minute"), time.alias("first"), time.alias("last"))
        if batch_id > 0:
            before = self.progress.reached(spark, batch_id - 1)
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(self._beats(batch_id - 1)).where(F.col("last") + self.wait >= before))
        rows.groupBy("symbol", "minute").agg(F.min("first").alias("first"), F.max("last").alias("last")).write.mode("overwrite").parquet(self._beats(batch_id))
        reached = self.progress.advance(batch, batch_id)
        beats = spark.read.schema(rows.schema).parquet(self._beats(batch_id))
        self.alarms(self._silences(beats, F.col("last") + self.wait < reached), batch_id)

    def read(self, spark: SparkSession, ended: bool = False) -> DataFrame:
        """The alarms so far. Once the input has ended, the topic is complete up to its last record."""
        batch_id = last_batch(spark, f"{self.path}/alarms")
        if batch_id is None:
            return spark.createDataFrame([], ALARM_SCHEMA)
        alarms = read_batch_files(spark, f"{self.path}/alarms", ALARM_SCHEMA)
        if not ended:
            return alarms
        end = F.col("last") + self.wait
        open_still = (end >= self.progress.reached(spark, batch_id)) & (end < self.progress.latest(spark, batch_id))
        return alarms.unionByName(self._silences(spark.read.parquet(self._beats(batch_id)), open_still))

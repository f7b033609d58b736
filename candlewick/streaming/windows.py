"""Results per time window of a topic, each given out once, when its window can receive no more.

A record counts for its window only if it reached the broker within a fixed wait after the window's
start. So the broker's clock alone tells when a window is final: once the topic has been read completely up to the
window's deadline. A sender whose clock runs ahead opens windows early but closes none, and a topic
partition that lags holds results back instead of losing its records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.timecols import MICROS
from candlewick.streaming.load import batch_files, last_batch, read_batch_files
from candlewick.streaming.progress import TopicProgress


class FinalWindows:
    """A per-batch sink of topic records that writes the results of final windows.

    ``prepare`` turns records into rows with ``window_start``, the broker's ``timestamp`` and whatever
    ``reduce`` aggregates. ``reduce`` keeps its columns, so that it also combines its own results.
    ``finish`` makes the result rows (``schema``) of complete windows. ``partitions`` is the number of the topic's
    partitions, or None where the source tells by itself what is unread (see ``progress``).

    Open windows are carried from batch to batch in two folders that take turns, so a batch that is
    retried finds what its predecessor left, and storage stays bounded by the open windows.
    """

    def __init__(self, path: str, prepare: Callable[[DataFrame], DataFrame], reduce: Callable[[DataFrame], DataFrame],
                 finish: Callable[[DataFrame], DataFrame], schema: str, wait_minutes: int, partitions: int | None):
        self.path, self.prepare, self.reduce, self.finish = path, prepare, reduce, finish
        self.schema, self.wait = schema, wait_minutes * MICROS["minute"]
        self.progress, self.results = TopicProgress(path, partitions), batch_files(f"{path}/results")

    def _deadline(self) -> Column:
        return F.unix_micros("window_start") + F.lit(self.wait)

    def _open(self, batch_id: int) -> str:
        return f"{self.path}/open-{batch_id % 2}"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = self.prepare(batch).where(F.unix_micros("timestamp") <= self._deadline()).drop("timestamp")
        if batch_id > 0:
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(self._open(batch_id - 1)))
            rows = rows.where(self._deadline() >= self.progress.reached(spark, batch_id - 1))
        self.reduce(rows).write.mode("overwrite").parquet(self._open(batch_id))
        reached = self.progress.advance(batch, batch_id)
        held = spark.read.schema(rows.schema).parquet(self._open(batch_id))
        self.results(self.finish(held.where(self._deadline() < reached)), batch_id)

    def read(self, spark: SparkSession, ended: bool = False) -> DataFrame:
        """The results so far. Once the input has ended, the windows still open are final as well."""
        batch_id = last_batch(spark, f"{self.path}/results")
        if batch_id is None:
            return spark.createDataFrame([], self.schema)
        results = read_batch_files(spark, f"{self.path}/results", self.schema)
        if not ended:
            return results
        held = spark.read.parquet(self._open(batch_id)).where(self._deadline() >= self.progress.reached(spark, batch_id))
        return results.unionByName(self.finish(held))

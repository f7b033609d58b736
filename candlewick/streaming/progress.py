"""How far a topic has been read, told by the broker's clock.

Within a topic partition broker timestamps must rise (``message.timestamp.type=LogAppendTime``). So the topic is complete
up to the time that every partition has reached. A partition whose producers fall silent must not hold that back:
the Kafka source brings records of every partition that has unread ones with each batch, so a partition missing from a
batch has been read to its end, and counts as up to date but for ``GRACE``. Topics kept in files come in any
order; there the number of partitions must be given, and each of them counts by its last record only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.timecols import MICROS

#: How far the clocks of brokers may differ, with the time a record takes to become readable.
GRACE = 30 * MICROS["second"]
SCHEMA = "`partition` INT, seen BIGINT, batch BIGINT"
#: Stands for the whole topic in the table of partitions.
TOPIC = -1


class TopicProgress:
    """Keeps, per batch, each partition's last broker time in two folders under ``path`` that take turns."""

    def __init__(self, path: str, partitions: int | None):
        self.path, self.partitions = path, partitions

    def _read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.schema(SCHEMA).parquet(f"{self.path}/seen-{batch_id % 2}")

    def advance(self, batch: DataFrame, batch_id: int) -> int:
        """Take in a batch; the time in microseconds up to which the topic is complete (0: not known yet)."""
        spark = batch.sparkSession
        seen = batch.groupBy("partition").agg(F.max(F.unix_micros("timestamp")).alias("seen")).withColumn("batch", F.lit(batch_id).cast("long"))
        if batch_id > 0:
            seen = seen.unionByName(self._read(spark, batch_id - 1))
        rows = [tuple(r) for r in seen.groupBy("partition").agg(F.max("seen").alias("seen"), F.max("batch").alias("batch")).collect()]  # one per partition
        reached = max((t for p, t, _ in rows if p == TOPIC), default=0)
        parts = [(t, b) for p, t, b in rows if p != TOPIC]
        if self.partitions is None and any(b == batch_id for _, b in parts):
            latest = max(t for t, _ in parts)
            reached = max(reached, min(t if b == batch_id else max(t, latest - GRACE) for t, b in parts))
        elif self.partitions is not None and len(parts) >= self.partitions:
            reached = max(reached, min(t for t, _ in parts))
        rows = [r for r in rows if r[0] != TOPIC] + [(TOPIC, reached, batch_id)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/seen-{batch_id % 2}")
        return reached

    def reached(self, spark: SparkSession, batch_id: int) -> int:
        """The time up to which the topic was complete after a batch."""
        return self._read(spark, batch_id).where(F.col("partition") == TOPIC).agg(F.max("seen")).first()[0] or 0

    def latest(self, spark: SparkSession, batch_id: int) -> int:
        """The time of the latest record up to a batch."""
        return self._read(spark, batch_id).where(F.col("partition") != TOPIC).agg(F.max("seen")).first()[0] or 0

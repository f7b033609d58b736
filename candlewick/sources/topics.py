"""Message topics.

With a broker, topics are read and written by Spark's Kafka source and sink. Where no broker is
reachable (tests, replays of captured topics) a topic is a folder of Parquet files with the exact
columns the Kafka source delivers; the same decoding code runs on either.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pyspark
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.sources.tables import MESSAGE_SCHEMA, read_parquet

MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def kafka_package() -> str:
    """Maven coordinate of the Kafka connector that matches the running Spark and Scala version."""
    return f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"


def _jaas_quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace('"', '\\"')


@dataclass(frozen=True)
class TopicConnection:
    """Where topics live: a Kafka cluster, or Parquet files with the Kafka source's columns.

    File-backed topics live in ``folder/<topic>``, unless ``paths`` names a file or folder for a
    topic (for example a captured topic stored as one table).
    """

    bootstrap_servers: str | None = None
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    security_protocol: str = "SASL_SSL"
    sasl_mechanism: str = "PLAIN"
    folder: str | None = None
    paths: tuple[tuple[str, str], ...] = ()

    def kafka_options(self) -> dict[str, str]:
        """Options for Spark's Kafka source and sink. Credentials are escaped for the JAAS line;
        never log the result."""
        if not self.bootstrap_servers:
            raise ValueError("no bootstrap servers configured")
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        if self.username is not None:
            opts["kafka.security.protocol"] = self.security_protocol
            opts["kafka.sasl.mechanism"] = self.sasl_mechanism
            opts["kafka.sasl.jaas.config"] = (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f'username="{_jaas_quote(self.username)}" password="{_jaas_quote(self.password or "")}";'
            )
        return opts

    def topic_folder(self, topic: str) -> str:
        named = dict(self.paths)
        if topic in named:
            return named[topic]
        if not self.folder:
            raise ValueError("no topic folder configured")
        return f"{self.folder.rstrip('/')}/{topic}"


def read_topic_options(conn: TopicConnection, topics: list[str] | tuple[str, ...], start: str = "earliest",
                       group_id: str | None = None, max_offsets_per_trigger: int | None = None,
                       min_partitions: int | None = None) -> dict[str, str]:
    """Kafka source options: one subscription listing every topic, replay from ``start`` when the
    query has no checkpoint, optional consumer group, rate limit and read parallelism."""
    opts = dict(conn.kafka_options())
    opts["subscribe"] = ",".join(topics)
    opts["startingOffsets"] = start
    opts["failOnDataLoss"] = "true"
    if group_id:
        opts["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def read_topic(spark: SparkSession, topics: str | list[str], conn: TopicConnection, streaming: bool = True,
               start: str = "earliest", group_id: str | None = None,
               max_offsets_per_trigger: int | None = None, max_files_per_trigger: int | None = None,
               min_partitions: int | None = None) -> DataFrame:
    """Messages ``[key, value, topic, partition, offset, timestamp, timestampType]`` of the topics."""
    names = [topics] if isinstance(topics, str) else list(topics)
    if conn.bootstrap_servers:
        reader = spark.readStream if streaming else spark.read
        opts = read_topic_options(conn, names, start, group_id, max_offsets_per_trigger, min_partitions)
        if not streaming:
            opts.pop("maxOffsetsPerTrigger", None)
        return reader.format("kafka").options(**opts).load()
    frames = [read_parquet(spark, conn.topic_folder(name), MESSAGE_SCHEMA, streaming, max_files_per_trigger)
              .select(*MESSAGE_COLUMNS).where(F.col("topic") == name) for name in names]
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def kafka_like(messages: DataFrame, topic: str, partitions: int = 4) -> DataFrame:
    """Give ``[key, value]`` messages the columns a topic would: keyed messages go to the
    partition of their key's hash, so one key's messages share a partition; unkeyed messages are
    spread by a hash of their value, which a retried task reproduces exactly. Offsets are
    assigned by the broker and stay NULL here."""
    part = F.pmod(F.xxhash64(F.coalesce(F.col("key"), F.col("value"))), F.lit(partitions))
    return messages.select(
        "key", "value", F.lit(topic).alias("topic"), part.cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))


def write_topic(messages: DataFrame, topic: str, conn: TopicConnection, partitions: int = 4,
                batch_id: int | None = None) -> None:
    """Publish a batch of ``[key, value]`` messages (key may be NULL) to ``topic``.

    Kafka delivery is at least once: a retried batch is sent again. A file-backed topic written
    with ``batch_id`` replaces that batch's earlier (partial) output, so a retry adds nothing.
    """
    if conn.bootstrap_servers:
        (messages.select("key", "value").write.format("kafka").options(**conn.kafka_options())
         .option("topic", topic).save())
        return
    out = kafka_like(messages, topic, partitions)
    folder = conn.topic_folder(topic)
    if batch_id is None:
        out.write.mode("append").parquet(folder)
    else:
        out.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

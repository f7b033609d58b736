"""Checkpointed loads and per-batch sinks.

``start_load`` runs a streaming DataFrame into a sink of ``(batch_df, batch_id)`` through
``foreachBatch``. Progress is kept in a stable checkpoint location, so a restart resumes after
the last committed batch and never replays what was committed. By default a failing write fails
the query, so the batch is retried on restart instead of being lost; ``on_error="skip"`` keeps
the older policy of logging the error and dropping the batch.

Delivery: file sinks here replace their output for a batch id, so a retried batch is written
exactly once. JDBC appends and Kafka publishes are at least once: a batch that failed after
writing part of its rows writes those rows again when retried.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.sources import jdbc

log = logging.getLogger(__name__)

Sink = Callable[[DataFrame, int], None]


def start_load(df: DataFrame, sink: Sink, checkpoint: str, trigger: dict | None = None,
               on_error: str = "fail", query_name: str | None = None) -> StreamingQuery:
    """Start an append-only load of ``df`` into ``sink``; ``trigger`` as for ``DataStreamWriter.trigger``
    (``{"availableNow": True}`` for a bounded run, default: micro-batches as fast as data comes)."""
    if not checkpoint:
        raise ValueError("a stable checkpoint location is required")
    if on_error not in ("fail", "skip"):
        raise ValueError("on_error must be 'fail' or 'skip'")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            sink(batch, batch_id)
        except Exception:
            if on_error == "fail":
                raise
            log.exception("batch %s was not written and is skipped", batch_id)

    writer = df.writeStream.foreachBatch(each_batch).outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def run_until_done(query: StreamingQuery) -> None:
    """Block until the query ends; raise its error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


# Sinks -------------------------------------------------------------------------------------------

def jdbc_append(conn: jdbc.JdbcConnection, table: str) -> Sink:
    """Append each batch to a SQL table (at least once)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        jdbc.append_table(batch, table, conn)
    return sink


def batch_files(path: str) -> Sink:
    """Write each batch to ``path/batch=<id>`` in Parquet, replacing any earlier output of the same
    batch: a retried batch never leaves a row twice."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return sink


def read_batch_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by ``batch_files`` (without the batch column)."""
    cols = [f.split(" ")[0].strip("`") for f in _split_ddl(schema)]
    return spark.read.schema(schema + ", batch BIGINT").parquet(path).select(*cols)


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The number of the newest batch that ``batch_files`` has written completely, if any."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = files(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = [s.getPath() for s in fs.listStatus(root) if fs.exists(files(s.getPath(), "_SUCCESS"))]
    return max((int(p.getName().removeprefix("batch=")) for p in done), default=None)


def _split_ddl(ddl: str) -> list[str]:
    depth, cur, out = 0, "", []
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur.strip())
            cur = ""
        else:
            cur += ch
    if cur.strip():
        out.append(cur.strip())
    return out


class KeyedTable:
    """A table holding one row per key, merged from batches (merge on read).

    Each batch is reduced to its best row per key and written under ``batches/batch=<id>`` (a
    retried batch replaces its own output). ``order`` columns decide which row wins, highest first
    (or lowest first with ``lowest_wins``); ties must not occur.

    Keys fall into ranges, given by ``key_range`` (a BIGINT expression over the key columns; one
    range when omitted), so that a key's rows always share a range. Every ``compact_every``
    batches, and on ``compact()``, the ranges that received rows since their last snapshot are
    reduced into ``snapshots/upto=<id>/_range=<r>``; untouched ranges keep their snapshot. A read
    takes each range's latest snapshot plus the batch rows after it and reduces them once more, one
    partial aggregation. With ranges that follow time (the candle's day, blocks of rising update
    ids), compaction rewrites only recent data, however large the table grows.
    """

    def __init__(self, path: str, keys: list[str], order: list[str], columns: list[str], lowest_wins: bool = False,
                 compact_every: int = 50, key_range: Column | None = None):
        self.path, self.keys, self.order, self.columns, self.lowest_wins = path, keys, order, columns, lowest_wins
        self.compact_every = compact_every
        self.key_range = F.lit(0).cast("bigint") if key_range is None else key_range.cast("bigint")

    def _reduce(self, df: DataFrame) -> DataFrame:
        rank = F.struct(*[F.col(c) for c in self.order])
        row = F.struct(*[F.col(c) for c in self.columns if c not in self.keys and c not in self.order])
        pick = F.min if self.lowest_wins else F.max
        best = pick(F.struct(rank.alias("_rank"), row.alias("_row"))).alias("_best")
        return df.groupBy(*self.keys).agg(best).select(*self.keys, "_best._rank.*", "_best._row.*")

    def _stored_columns(self) -> list[str]:
        return list(dict.fromkeys(self.keys + self.order + self.columns))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        reduced = self._reduce(batch.select(*self._stored_columns())).withColumn("_range", self.key_range)
        reduced.write.mode("overwrite").parquet(f"{self.path}/batches/batch={batch_id}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch.sparkSession, batch_id, schema=_ddl(reduced.drop("_range")))

    def _fs(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path
        return path, path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # A finished compaction covers all batches up to its number, in every range: ranges without a new
    # snapshot had no rows since their last one. So only the newest number tells batches apart.

    def _snapshot_index(self, spark: SparkSession) -> dict[int, int]:
        """Latest completed snapshot version per range."""
        path, fs = self._fs(spark)
        root = path(f"{self.path}/snapshots")
        if not fs.exists(root):
            return {}
        index: dict[int, int] = {}
        for version in fs.listStatus(root):
            name = version.getPath().getName()
            if not name.startswith("upto=") or not fs.exists(path(version.getPath(), "_SUCCESS")):
                continue
            upto = int(name.split("=", 1)[1])
            for part in fs.listStatus(version.getPath()):
                pname = part.getPath().getName()
                if part.isDirectory() and pname.startswith("_range="):
                    r = int(pname.split("=", 1)[1])
                    index[r] = max(index.get(r, -1), upto)
        return index

    @staticmethod
    def _after_snapshots(index: dict[int, int]) -> Column:
        """Batch rows that no snapshot holds yet."""
        return F.col("batch") > max(index.values(), default=-1)

    def _batches(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.schema(schema + ", _range BIGINT, batch BIGINT").parquet(f"{self.path}/batches")

    def _live(self, spark: SparkSession, schema: str, upto: int | None = None,
              ranges: list[int] | None = None) -> DataFrame:
        index = self._snapshot_index(spark)
        live = self._batches(spark, schema).where(self._after_snapshots(index))
        if upto is not None:
            live = live.where(F.col("batch") <= upto)
        if ranges is not None:
            live = live.where(F.col("_range").isin(*ranges))
        live = live.drop("batch")
        snaps = [f"{self.path}/snapshots/upto={v}/_range={r}" for r, v in index.items()
                 if ranges is None or r in ranges]
        if snaps:
            live = live.unionByName(spark.read.schema(schema + ", _r BIGINT").parquet(*snaps)
                                    .withColumnRenamed("_r", "_range"))
        return live

    def compact(self, spark: SparkSession, upto: int, schema: str) -> None:
        """Reduce, for every range with batch rows up to ``upto`` newer than its snapshot, the
        snapshot and those rows into a new snapshot version of that range."""
        pending = self._batches(spark, schema).where(self._after_snapshots(self._snapshot_index(spark))
                                                     & (F.col("batch") <= upto))
        touched = [row[0] for row in pending.select("_range").distinct().collect()]
        if not touched:
            return
        snapshot = self._reduce(self._live(spark, schema, upto, ranges=touched)).withColumn("_range", self.key_range)
        (snapshot.withColumn("_r", F.col("_range")).write.mode("overwrite").partitionBy("_range")
         .parquet(f"{self.path}/snapshots/upto={upto}"))

    def read(self, spark: SparkSession, schema: str, ranges: list[int] | None = None) -> DataFrame:
        """One row per key, of all keys or of those in some ranges."""
        return self._reduce(self._live(spark, schema, ranges=ranges)).select(*self.columns)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)

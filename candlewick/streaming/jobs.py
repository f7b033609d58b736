"""Stream jobs. Each takes ``(spark, root)``, runs its streaming query over the input tables under
``root`` until the input is exhausted (``availableNow``), and returns what the query wrote.

Topics are read through ``TopicConnection``: from Kafka when bootstrap servers are configured,
otherwise from Parquet files with the Kafka source's columns (here: the captured topic tables).
Outputs, checkpoints and quarantine folders go to a new folder under ``spark.checkpoint.dir``.

Jobs that load SQL tables take the database as ``db``; without one they use an in-process database, in
local mode only. ``max_files_per_trigger`` bounds a micro-batch, so that a backlog is not read at once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.feeds import BOOK, KLINE, Feed
from candlewick.functions import json_values as jv
from candlewick.functions.numbers import epoch_ms_to_timestamp
from candlewick.functions.timecols import MICROS, floor_time
from candlewick.operators import frames as fr
from candlewick.operators import messages as msg
from candlewick.operators.common import nan_to_null
from candlewick.sources import jdbc
from candlewick.sources.frames import read_frames
from candlewick.sources.tables import read_parquet, spread_rows, table_path
from candlewick.sources.topics import TopicConnection, read_topic, write_topic
from candlewick.streaming.load import (
    KeyedTable,
    batch_files,
    jdbc_append,
    read_batch_files,
    run_until_done,
    start_load,
)
from candlewick.streaming.silences import SilenceAlarms
from candlewick.streaming.totals import HourlyTotals
from candlewick.streaming.windows import FinalWindows
from candlewick.workspace import new_run_folder

BOOK_GROUP_ID = "spark_order_book_consumer"
AVAILABLE_NOW = {"availableNow": True}


def captured_topics(root: str) -> TopicConnection:
    """Topics replayed from the captured topic tables under ``root``."""
    return TopicConnection(paths=((KLINE.topic, table_path(root, "kline_messages")),
                                  (BOOK.topic, table_path(root, "book_messages"))))


def scratch_database(run: str) -> jdbc.JdbcConnection:
    """An in-process database for a run (used where no SQL server is configured).

    Only this process sees it, so executors elsewhere would each write to an empty one of their own.
    """
    session = SparkSession.getActiveSession()
    if session is not None and not re.match(r"local(\[|$)", session.sparkContext.master):
        raise RuntimeError("the in-process database works in local mode only; load into a SQL server on a cluster")
    return jdbc.derby_memory("db_" + run.rstrip("/").rsplit("/", 1)[-1].replace("-", "_"))


def _group(feed: Feed) -> str | None:
    return BOOK_GROUP_ID if feed is BOOK else None


# Topic to table ----------------------------------------------------------------------------------

def typed_messages(messages: DataFrame, feed: Feed, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode and type topic records; one row per record, unreadable ones as all-NULL rows."""
    return msg.to_typed(msg.decode_messages(messages, feed, keep=keep), feed, keep=keep)


def typed_batches(feed: Feed, sink, keep: tuple[str, ...] = ()):
    """Wrap a sink of typed rows into a sink of raw topic records: each micro-batch is spread over
    the cores when it arrives in fewer partitions, then decoded and typed."""
    def each(batch: DataFrame, batch_id: int) -> None:
        sink(typed_messages(spread_rows(batch), feed, keep=keep), batch_id)
    return each


def load_topic(spark: SparkSession, topics: TopicConnection, feed: Feed, sink, checkpoint: str,
               trigger: dict | None = None, on_error: str = "fail", max_files_per_trigger: int | None = None):
    """Start the load of ``feed``'s topic from the earliest offset into ``sink`` (typed rows)."""
    source = read_topic(spark, feed.topic, topics, streaming=True, start="earliest", group_id=_group(feed),
                        max_files_per_trigger=max_files_per_trigger)
    return start_load(source, typed_batches(feed, sink), checkpoint, trigger, on_error, query_name=None)


def topic_to_table(spark: SparkSession, root: str, feed: Feed, db: jdbc.JdbcConnection | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    run = new_run_folder(spark, f"{feed.name}_topic_to_table")
    db = db or scratch_database(run)
    run_until_done(load_topic(spark, captured_topics(root), feed, jdbc_append(db, feed.table),
                              f"{run}/checkpoint", AVAILABLE_NOW, max_files_per_trigger=max_files_per_trigger))
    return jdbc.read_table(spark, feed.table, db, feed.table_ddl())


def kline_topic_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Consume topic kline_data from the earliest offset into table kline_1m_data."""
    return topic_to_table(spark, root, KLINE)


def book_topic_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Consume topic order_book_data from the earliest offset into table order_book_data."""
    return topic_to_table(spark, root, BOOK)


# Frames to topic and to table --------------------------------------------------------------------

def frames_to_topic(spark: SparkSession, root: str, feed: Feed, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream frames, set invalid ones aside, publish subscribed wire records unkeyed to the topic;
    return the published messages' fields read back."""
    run = new_run_folder(spark, f"{feed.name}_frames_to_topic")
    topics = TopicConnection(folder=f"{run}/topics")
    quarantine = batch_files(f"{run}/quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = fr.parse_frames(spread_rows(batch), feed).persist()
        try:
            quarantine(parsed.where(F.col("reason").isNotNull()).select("received_at", "frame", "reason"), batch_id)
            wire = fr.subscribe(parsed.where(F.col("reason").isNull()).select(*feed.wire_order), feed)
            write_topic(msg.encode_messages(wire, feed), feed.topic, topics, batch_id=batch_id)
        finally:
            parsed.unpersist()

    run_until_done(start_load(read_frames(spark, root, feed.name, True, max_files_per_trigger), sink,
                              f"{run}/checkpoint", AVAILABLE_NOW))
    published = read_topic(spark, feed.topic, topics, streaming=False)
    return msg.decode_messages(published, feed)


def kline_frames_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Candle frames to JSON messages on topic kline_data, malformed frames set aside."""
    return frames_to_topic(spark, root, KLINE)


def book_frames_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Quote frames to JSON messages on topic order_book_data, malformed frames set aside."""
    return frames_to_topic(spark, root, BOOK)


def frames_to_table(spark: SparkSession, root: str, feed: Feed, through_topic: bool = True,
                    db: jdbc.JdbcConnection | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The whole flow in one streaming job: frames, set invalid ones aside, subscribe, optional
    topic hop (encode and decode), type, append to the feed's table."""
    run = new_run_folder(spark, f"{feed.name}_frames_to_table")
    db = db or scratch_database(run)
    quarantine = batch_files(f"{run}/quarantine")
    append = jdbc_append(db, feed.table)

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = fr.parse_frames(spread_rows(batch), feed).persist()
        try:
            quarantine(parsed.where(F.col("reason").isNotNull()).select("received_at", "frame", "reason"), batch_id)
            wire = fr.subscribe(parsed.where(F.col("reason").isNull()).select(*feed.wire_order), feed)
            if through_topic:
                wire = msg.decode_messages(msg.encode_messages(wire, feed), feed)
            append(msg.to_typed(wire, feed), batch_id)
        finally:
            parsed.unpersist()

    run_until_done(start_load(read_frames(spark, root, feed.name, True, max_files_per_trigger), sink,
                              f"{run}/checkpoint", AVAILABLE_NOW))
    return jdbc.read_table(spark, feed.table, db, feed.table_ddl())


def kline_frames_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Raw candle frames to typed rows of the subscribed one-minute candles, appended to the table."""
    return frames_to_table(spark, root, KLINE)


def book_frames_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Raw quote frames to typed rows of the subscribed symbols, appended to the table."""
    return frames_to_table(spark, root, BOOK)


def book_keyed_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish subscribed quote records keyed by upper-cased symbol; read the messages back."""
    run = new_run_folder(spark, "book_keyed_publish")
    topics = TopicConnection(folder=f"{run}/topics")
    wire = fr.subscribe(fr.normalize(read_frames(spark, root, "book"), BOOK), BOOK)
    write_topic(msg.encode_messages(wire, BOOK, key=F.upper("symbol")), BOOK.topic, topics)
    published = read_topic(spark, BOOK.topic, topics, streaming=False)
    decoded = msg.decode_messages(published.withColumn("key_text", F.col("key").cast("string")), BOOK, keep=("key_text",))
    return decoded.select("key_text", *BOOK.wire_order)


# Table read-back ---------------------------------------------------------------------------------

def table_readback(spark: SparkSession, root: str, feed: Feed, db: jdbc.JdbcConnection | None = None) -> DataFrame:
    """Append the stored table through the database connection and read every row back."""
    db = db or scratch_database(new_run_folder(spark, f"{feed.name}_table_readback"))
    jdbc.append_table(read_parquet(spark, table_path(root, feed.table), feed.table_ddl()), feed.table, db)
    return jdbc.read_table(spark, feed.table, db, feed.table_ddl())


def kline_table_readback(spark: SparkSession, root: str) -> DataFrame:
    """Candle table as stored, read back over the database connection."""
    return table_readback(spark, root, KLINE)


def book_table_readback(spark: SparkSession, root: str) -> DataFrame:
    """Quote table as stored, read back over the database connection."""
    return table_readback(spark, root, BOOK)


# Both topics in one query ------------------------------------------------------------------------

ROUTE_SCHEMA = "topic STRING, `partition` INT, `offset` BIGINT, target STRING, symbol STRING"


def combined_topic_load(spark: SparkSession, root: str, db: jdbc.JdbcConnection | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """One subscription to both topics; each record's typed row goes to its feed's table. Returns
    the routing log: topic, partition, offset, target table and decoded symbol per record."""
    run = new_run_folder(spark, "combined_topic_load")
    db = db or scratch_database(run)
    routes = batch_files(f"{run}/routes")
    source = read_topic(spark, [KLINE.topic, BOOK.topic], captured_topics(root), streaming=True,
                        max_files_per_trigger=max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = spread_rows(batch).persist()
        try:
            for feed in (KLINE, BOOK):
                rows = batch.where(F.col("topic") == feed.topic)
                jdbc.append_table(typed_messages(rows, feed), feed.table, db)
            text = F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))
            parsed = jv.with_json_root(batch, text, [F.col("topic"), F.col("partition"), F.col("offset")])
            p = jv.doc_path("symbol")
            sym = F.when(jv.kind(F.col("_root"), p) == "STRING", jv.text(F.col("_root"), p))
            target = F.when(F.col("topic") == KLINE.topic, KLINE.table).when(F.col("topic") == BOOK.topic, BOOK.table)
            routes(parsed.select("topic", "partition", "offset", target.alias("target"), sym.alias("symbol")), batch_id)
        finally:
            batch.unpersist()

    run_until_done(start_load(source, sink, f"{run}/checkpoint", AVAILABLE_NOW))
    return read_batch_files(spark, f"{run}/routes", ROUTE_SCHEMA)


# Keyed tables: upserts, deduplication, latest quote ------------------------------------------------

KLINE_UPSERT_COLUMNS = ["symbol", "interval", "starttime", "close", "high", "low", "open", "volume",
                        "num_trades", "isKlineClosed", "closetime"]
BOOK_COLUMNS = ["symbol", "update_id", "bestbidprice", "bestbidqty", "bestaskprice", "bestaskqty",
                "eventtime", "transactiontime"]
_POSITION = ("timestamp", "partition", "offset")
# Update ids rise with time, so blocks of them are the key ranges of the quote tables: compaction
# then rewrites recent blocks only.
def _id_block() -> Column:
    return F.floor(F.col("update_id") / F.lit(100_000_000))


def _keyed_load(spark: SparkSession, root: str, feed: Feed, table: KeyedTable, prepare, checkpoint: str) -> None:
    """Load ``feed``'s topic into a keyed table; each batch is spread, decoded, typed with its
    broker position, upper-cased and passed through ``prepare`` before the merge."""
    source = read_topic(spark, feed.topic, captured_topics(root), streaming=True)

    def merge(typed: DataFrame, batch_id: int) -> None:
        table.write_batch(prepare(typed.withColumn("symbol", F.upper("symbol"))), batch_id)

    run_until_done(start_load(source, typed_batches(feed, merge, keep=_POSITION), checkpoint, AVAILABLE_NOW))


def _ranked_candles(rows: DataFrame) -> DataFrame:
    """Candle records that name their candle, with the columns by which the best one of a candle is told."""
    closed = F.when(F.col("isKlineClosed"), 2).when(~F.col("isKlineClosed"), 1).otherwise(0)
    return (rows.where(F.col("symbol").isNotNull() & F.col("interval").isNotNull() & F.col("starttime").isNotNull())
            .withColumn("_closed", closed).withColumn("_has_trades", F.col("num_trades").isNotNull())
            .withColumn("_trades", F.coalesce("num_trades", F.lit(0))))


def kline_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the candle stream into a table keyed by symbol, interval and start: each candle holds
    its latest update (closed first, then most trades, then latest broker position)."""
    run = new_run_folder(spark, "kline_upsert")
    table = KeyedTable(f"{run}/table", ["symbol", "interval", "starttime"],
                       ["_closed", "_has_trades", "_trades", *_POSITION], KLINE_UPSERT_COLUMNS,
                       key_range=F.floor(F.unix_micros("starttime") / MICROS["day"]))
    _keyed_load(spark, root, KLINE, table, _ranked_candles, f"{run}/checkpoint")
    schema = ("symbol STRING, interval STRING, starttime TIMESTAMP, _closed INT, _has_trades BOOLEAN, _trades BIGINT, "
              "`timestamp` TIMESTAMP, `partition` INT, `offset` BIGINT, close FLOAT, high FLOAT, low FLOAT, open FLOAT, "
              "volume FLOAT, num_trades BIGINT, isKlineClosed BOOLEAN, closetime TIMESTAMP")
    return table.read(spark, schema)


_BOOK_KEYED_SCHEMA = ("symbol STRING, update_id BIGINT, `timestamp` TIMESTAMP, `partition` INT, `offset` BIGINT, "
                      "bestbidprice FLOAT, bestbidqty FLOAT, bestaskprice FLOAT, bestaskqty FLOAT, "
                      "eventtime TIMESTAMP, transactiontime TIMESTAMP")


def book_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the quote stream into a table keyed by symbol and update id; the record with the
    latest broker position wins, so a replayed quote is stored once."""
    run = new_run_folder(spark, "book_upsert")
    table = KeyedTable(f"{run}/table", ["symbol", "update_id"], list(_POSITION), BOOK_COLUMNS, key_range=_id_block())
    _keyed_load(spark, root, BOOK, table, lambda rows: rows.where(F.col("symbol").isNotNull() & F.col("update_id").isNotNull()),
                f"{run}/checkpoint")
    return table.read(spark, _BOOK_KEYED_SCHEMA)


def quote_dedup_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop re-sent quotes while loading: the table keeps each (symbol, update id) once, from its
    first record by broker position.

    The keyed table alone removes copies, so the stream holds no state and no record is too late.
    """
    run = new_run_folder(spark, "quote_dedup_stream")
    source = read_topic(spark, BOOK.topic, captured_topics(root), streaming=True,
                        max_files_per_trigger=max_files_per_trigger)
    rows = (typed_messages(source, BOOK, keep=_POSITION).withColumn("symbol", F.upper("symbol"))
            .where(F.col("symbol").isNotNull() & F.col("update_id").isNotNull() & F.col("eventtime").isNotNull()))
    table = KeyedTable(f"{run}/{BOOK.table}", ["symbol", "update_id"], list(_POSITION), BOOK_COLUMNS, lowest_wins=True,
                       key_range=_id_block())
    run_until_done(start_load(rows, table.write_batch, f"{run}/checkpoint", AVAILABLE_NOW))
    return table.read(spark, _BOOK_KEYED_SCHEMA)


def streaming_latest_quote(spark: SparkSession, root: str) -> DataFrame:
    """Keep a table with the latest quote per symbol (latest eventtime, then highest update id,
    then broker position); a late record with an older eventtime never replaces a newer quote."""
    run = new_run_folder(spark, "streaming_latest_quote")

    def prepare(rows: DataFrame) -> DataFrame:
        return (rows.where(F.col("symbol").isNotNull() & F.col("eventtime").isNotNull())
                .withColumn("_has_id", F.col("update_id").isNotNull()).withColumn("_id", F.coalesce("update_id", F.lit(0))))

    cols = ["symbol", "update_id", "eventtime", "bestbidprice", "bestbidqty", "bestaskprice", "bestaskqty"]
    table = KeyedTable(f"{run}/latest", ["symbol"], ["eventtime", "_has_id", "_id", *_POSITION], cols)
    _keyed_load(spark, root, BOOK, table, prepare, f"{run}/checkpoint")
    schema = ("symbol STRING, eventtime TIMESTAMP, _has_id BOOLEAN, _id BIGINT, `timestamp` TIMESTAMP, `partition` INT, "
              "`offset` BIGINT, update_id BIGINT, bestbidprice FLOAT, bestbidqty FLOAT, bestaskprice FLOAT, bestaskqty FLOAT")
    return table.read(spark, schema)


# Quarantine of late records ----------------------------------------------------------------------

QUARANTINE_SCHEMA = ("topic STRING, `partition` INT, `offset` BIGINT, symbol STRING, update_id BIGINT, "
                     "eventtime TIMESTAMP, broker_time TIMESTAMP, delay_ms BIGINT")


def late_quote_quarantine(spark: SparkSession, root: str, max_delay_ms: int = 60_000) -> DataFrame:
    """Route quote records that reached the broker more than ``max_delay_ms`` after their event
    time to a quarantine table, all others to the quote table; each record lands in one of them."""
    run = new_run_folder(spark, "late_quote_quarantine")
    source = read_topic(spark, BOOK.topic, captured_topics(root), streaming=True)
    keep = ("topic", "partition", "offset", "timestamp")
    delay = F.floor(F.unix_micros("timestamp") / 1000).cast("bigint") - F.col("eventtime")
    quarantine, main = batch_files(f"{run}/quarantine"), batch_files(f"{run}/{BOOK.table}")

    def sink(raw: DataFrame, batch_id: int) -> None:
        decoded = msg.decode_messages(spread_rows(raw), BOOK, keep=keep)
        batch = decoded.withColumn("delay_ms", delay).withColumn(
            "_late", F.coalesce(F.col("delay_ms") > max_delay_ms, F.lit(False))).persist()
        try:
            late = batch.where("_late")
            quarantine(late.select("topic", "partition", "offset", "symbol", "update_id",
                                   epoch_ms_to_timestamp(F.col("eventtime")).alias("eventtime"),
                                   F.col("timestamp").alias("broker_time"), "delay_ms"), batch_id)
            main(msg.to_typed(batch.where(~F.col("_late")), BOOK), batch_id)
        finally:
            batch.unpersist()

    run_until_done(start_load(source, sink, f"{run}/checkpoint", AVAILABLE_NOW))
    return read_batch_files(spark, f"{run}/quarantine", QUARANTINE_SCHEMA)


# Results per window ------------------------------------------------------------------------------

def _file_partitions(spark: SparkSession, topics: TopicConnection, feed: Feed) -> int | None:
    """How many partitions a topic kept in files has; None for Kafka, where it need not be known."""
    if topics.bootstrap_servers:
        return None
    return read_topic(spark, feed.topic, topics, streaming=False).select("partition").distinct().count()


def _windowed(spark: SparkSession, root: str, feed: Feed, name: str, prepare, reduce, finish, schema: str,
              wait_minutes: int, max_files_per_trigger: int | None) -> DataFrame:
    """Run ``feed``'s topic through ``FinalWindows`` until its input ends."""
    run, topics = new_run_folder(spark, name), captured_topics(root)
    windows = FinalWindows(f"{run}/windows", lambda batch: prepare(typed_messages(spread_rows(batch), feed, keep=_POSITION)),
                           reduce, finish, schema, wait_minutes, _file_partitions(spark, topics, feed))
    source = read_topic(spark, feed.topic, topics, streaming=True, max_files_per_trigger=max_files_per_trigger)
    run_until_done(start_load(source, windows.write_batch, f"{run}/checkpoint", AVAILABLE_NOW))
    return windows.read(spark, ended=True)


WINDOW_STATS_SCHEMA = "symbol STRING, window_start TIMESTAMP, quotes BIGINT, avg_mid DOUBLE, max_spread DOUBLE"


def streaming_quote_window_stats(spark: SparkSession, root: str, lateness_minutes: int = 10,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One-minute event-time windows of quotes per symbol, emitted once when final. A record counts
    for its window only if it reached the broker within ``lateness_minutes`` of the window end."""
    bid, ask = F.col("bestbidprice").cast("double"), F.col("bestaskprice").cast("double")
    usable = bid.isNotNull() & ~F.isnan(bid) & ask.isNotNull() & ~F.isnan(ask)

    def prepare(typed: DataFrame) -> DataFrame:
        return typed.where(F.col("symbol").isNotNull() & F.col("eventtime").isNotNull()).select(
            F.upper("symbol").alias("symbol"), floor_time(F.col("eventtime"), MICROS["minute"]).alias("window_start"), "timestamp",
            F.lit(1).cast("bigint").alias("quotes"), F.when(usable, 1).otherwise(0).cast("bigint").alias("usable"),
            F.when(usable, (bid + ask) / 2).alias("mids"), F.when(usable, ask - bid).alias("max_spread"))

    def reduce(rows: DataFrame) -> DataFrame:
        return rows.groupBy("symbol", "window_start").agg(
            *[F.sum(c).alias(c) for c in ("quotes", "usable", "mids")], F.max("max_spread").alias("max_spread"))

    def finish(rows: DataFrame) -> DataFrame:
        mean = F.when(F.col("usable") > 0, F.col("mids") / F.col("usable"))
        return rows.select("symbol", "window_start", "quotes", mean.alias("avg_mid"), "max_spread")

    return _windowed(spark, root, BOOK, "streaming_quote_window_stats", prepare, reduce, finish, WINDOW_STATS_SCHEMA,
                     1 + lateness_minutes, max_files_per_trigger)


RESAMPLE_SCHEMA = ("symbol STRING, bucket_start TIMESTAMP, open FLOAT, high FLOAT, low FLOAT, close FLOAT, "
                   "volume DOUBLE, num_trades BIGINT, candles BIGINT")


def _closed_updates(typed: DataFrame) -> DataFrame:
    return (typed.where(F.col("isKlineClosed") & F.col("symbol").isNotNull() & F.col("starttime").isNotNull())
            .withColumn("symbol", F.upper("symbol")))


def streaming_resample_5m(spark: SparkSession, root: str, lateness_minutes: int = 15,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Final five-minute candles from the candle stream, each bucket emitted once.

    Closed updates count if they reached the broker within ``lateness_minutes`` of their bucket's
    start; later ones change nothing. Of a candle's updates the one with most trades is taken, then
    the latest by broker position.
    """
    def prepare(typed: DataFrame) -> DataFrame:
        rank = F.struct(F.col("num_trades").isNotNull().alias("known"), F.coalesce("num_trades", F.lit(0)).alias("trades"), *_POSITION)
        row = F.struct("open", "high", "low", "close", "volume", "num_trades")
        return _closed_updates(typed).select(
            "symbol", floor_time(F.col("starttime"), 5 * MICROS["minute"]).alias("window_start"), "starttime", "timestamp",
            F.struct(rank.alias("rank"), row.alias("row")).alias("best"))

    def reduce(rows: DataFrame) -> DataFrame:
        return rows.groupBy("symbol", "window_start", "starttime").agg(F.max("best").alias("best"))

    def finish(rows: DataFrame) -> DataFrame:
        return rows.select("symbol", F.col("window_start").alias("bucket_start"), "starttime", "best.row.*").groupBy("symbol", "bucket_start").agg(
            F.min_by("open", "starttime").alias("open"), F.max(nan_to_null(F.col("high"))).alias("high"),
            F.min(nan_to_null(F.col("low"))).alias("low"), F.max_by("close", "starttime").alias("close"),
            F.sum(nan_to_null(F.col("volume")).cast("double")).alias("volume"),
            F.sum("num_trades").alias("num_trades"), F.count(F.lit(1)).alias("candles"))

    return _windowed(spark, root, KLINE, "streaming_resample_5m", prepare, reduce, finish, RESAMPLE_SCHEMA,
                     lateness_minutes, max_files_per_trigger)


ALERT_SCHEMA = "symbol STRING, starttime TIMESTAMP, close FLOAT, previous_close FLOAT, change_pct DOUBLE"


def streaming_price_alerts(spark: SparkSession, root: str, least_pct: float = 1.0, lateness_minutes: int = 11,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per finished candle whose close lies ``least_pct`` percent or more from the close
    five minutes before. The first update of a candle counts, if it reached the broker within
    ``lateness_minutes`` of the candle's start, so messages sent again raise no second alert."""
    back = 5 * MICROS["minute"]

    def prepare(typed: DataFrame) -> DataFrame:
        start = F.unix_micros("starttime")
        in_time = _closed_updates(typed).where(F.unix_micros("timestamp") <= start + lateness_minutes * MICROS["minute"])
        # a candle belongs to its own window, and to that of the candle compared with it five minutes later
        return in_time.select("symbol", F.explode(F.array(F.timestamp_micros(start), F.timestamp_micros(start + back))).alias("window_start"),
                              "starttime", "timestamp", F.struct(*_POSITION, "close").alias("first"))

    def reduce(rows: DataFrame) -> DataFrame:
        return rows.groupBy("symbol", "window_start", "starttime").agg(F.min("first").alias("first"))

    def finish(rows: DataFrame) -> DataFrame:
        close, own = F.col("first.close"), F.col("starttime") == F.col("window_start")
        priced = rows.where((close > 0) & (close < float("inf")))
        pairs = priced.groupBy("symbol", F.col("window_start").alias("starttime")).agg(
            F.max(F.when(own, close)).alias("close"), F.max(F.when(~own, close)).alias("previous_close"))
        now, before = F.col("close").cast("double"), F.col("previous_close").cast("double")
        return pairs.withColumn("change_pct", (now - before) / before * 100).where(F.abs("change_pct") >= least_pct)

    return _windowed(spark, root, KLINE, "streaming_price_alerts", prepare, reduce, finish, ALERT_SCHEMA,
                     lateness_minutes, max_files_per_trigger)


# Running totals and alarms -----------------------------------------------------------------------

def live_hourly_totals(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Volume and trades of every symbol and hour, open candles included, kept up to date from the candle stream."""
    run = new_run_folder(spark, "live_hourly_totals")
    totals = HourlyTotals(f"{run}/totals")

    def update(typed: DataFrame, batch_id: int) -> None:
        totals.write_batch(_ranked_candles(typed.where("interval = '1m'").withColumn("symbol", F.upper("symbol"))), batch_id)

    source = read_topic(spark, KLINE.topic, captured_topics(root), streaming=True, max_files_per_trigger=max_files_per_trigger)
    run_until_done(start_load(source, typed_batches(KLINE, update, keep=_POSITION), f"{run}/checkpoint", AVAILABLE_NOW))
    return totals.read(spark)


def stalled_feed_alarms(spark: SparkSession, root: str, wait_minutes: int = 10, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alarm for each time a symbol sent nothing for ``wait_minutes`` while the quote topic went on."""
    run, topics = new_run_folder(spark, "stalled_feed_alarms"), captured_topics(root)
    alarms = SilenceAlarms(f"{run}/alarms", wait_minutes, _file_partitions(spark, topics, BOOK))
    source = read_topic(spark, BOOK.topic, topics, streaming=True, max_files_per_trigger=max_files_per_trigger)
    run_until_done(start_load(source, typed_batches(BOOK, alarms.write_batch, keep=_POSITION), f"{run}/checkpoint", AVAILABLE_NOW))
    return alarms.read(spark, ended=True)

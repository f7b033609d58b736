"""Data-quality reports over frames, topic records and stored tables."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.feeds import KLINE, Feed
from candlewick.functions import json_values as jv
from candlewick.functions.numbers import epoch_ms_to_timestamp
from candlewick.functions.text import decode_utf8
from candlewick.functions.timecols import MICROS, floor_time
from candlewick.operators import frames as fr

_PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
NUMERIC_WIRE = {"kline": ("close", "open", "high", "low", "volume"),
                "book": ("bestbidprice", "bestbidqty", "bestaskprice", "bestaskqty")}


def duplicate_rows(table: DataFrame, table_name: str) -> DataFrame:
    """Per symbol as stored (NULL its own group): rows, distinct rows and their difference.

    Rows are compared over all columns with NULL equal to NULL and NaN equal to NaN, as grouping
    does. Both aggregations combine map-side.
    """
    per_row = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))
    g = per_row.groupBy("symbol").agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return g.select(F.lit(table_name).alias("table_name"), "symbol", "n_rows", "distinct_rows",
                    (F.col("n_rows") - F.col("distinct_rows")).alias("duplicate_rows"))


def frame_digest(frame: Column) -> Column:
    """128-bit digest plus length of a frame text: byte-identical texts share it, and a false match
    between different texts is astronomically unlikely. Shuffling the digest instead of the text
    keeps the shuffle small."""
    return F.struct(F.octet_length(frame).alias("len"), F.unhex(F.md5(frame)).alias("md5"))


def frame_duplicates(frames: DataFrame, feed: Feed) -> DataFrame:
    """Per feed and symbol text of valid frames: frames, distinct frame texts, repeats."""
    p = fr.parse_frames(frames, feed, keep=("frame",)).where(F.col("reason").isNull())
    per_text = p.groupBy("symbol", frame_digest(F.col("frame")).alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
    g = per_text.groupBy("symbol").agg(F.sum("_n").alias("frames"), F.count(F.lit(1)).alias("distinct_frames"))
    return g.select(F.lit(feed.name).alias("feed"), "symbol", "frames", "distinct_frames",
                    (F.col("frames") - F.col("distinct_frames")).alias("repeated_frames"))


def _channel(root: Column, payload: str) -> Column:
    p = jv.doc_path("stream")
    stream = F.when(jv.kind(root, p) == "STRING", jv.text(root, p))
    at = F.instr(stream, "@")
    return F.when(at > 0, stream.substr(at + 1, F.lit(1 << 30)))


def _event(root: Column, payload: str) -> Column:
    e = jv.doc_path("data", "e")
    return F.when(jv.is_object(root, jv.doc_path("data")) & (jv.kind(root, e) == "STRING"), jv.text(root, e))


def channel_census(frames: DataFrame, feed: Feed) -> DataFrame:
    """Per feed, stream channel and event type: frames, valid frames, distinct valid symbols."""
    p = fr.parse_frames(frames, feed, keep=(), extra={"channel": _channel, "event": _event})
    valid = F.col("reason").isNull()
    g = p.groupBy("channel", "event").agg(
        F.count(F.lit(1)).alias("frames"), F.count(F.when(valid, 1)).alias("valid_frames"),
        F.count_distinct(F.when(valid, F.col("symbol"))).alias("symbols"))
    return g.select(F.lit(feed.name).alias("feed"), "channel", "event", "frames", "valid_frames", "symbols")


def late_frames(frames: DataFrame, feed: Feed, threshold_ms: int = 60_000) -> DataFrame:
    """Valid frames received more than ``threshold_ms`` after their event time ``data.E``."""
    p = fr.parse_frames(frames, feed, keep=("received_at",),
                        extra={"_e": lambda root, payload: jv.integer(root, jv.doc_path("data", "E"))})
    p = p.where(F.col("reason").isNull() & F.col("_e").isNotNull())
    received_ms = F.floor(F.unix_micros("received_at") / 1000).cast("bigint")
    late = p.withColumn("lateness_ms", received_ms - F.col("_e")).where(F.col("lateness_ms") > threshold_ms)
    return late.select("received_at", "symbol", "interval", epoch_ms_to_timestamp(F.col("startTime")).alias("starttime"),
                       epoch_ms_to_timestamp(F.col("_e")).alias("event_time"), "lateness_ms")


def busiest_symbols(frames: DataFrame, feed: Feed, k: int = 20) -> DataFrame:
    """The ``k`` symbols (upper-cased) with the most valid frames. Counts are exact: one partial
    aggregation per symbol costs no more than a sketch here; ranking runs on one row per symbol."""
    p = fr.normalize(frames, feed).where(F.col("symbol").isNotNull())
    counts = p.groupBy(F.lit(feed.name).alias("feed"), F.upper("symbol").alias("symbol")).agg(
        F.count(F.lit(1)).alias("frames_est"))
    w = Window.partitionBy("feed").orderBy(F.col("frames_est").desc(), F.col("symbol").asc())
    top = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.select("feed", "rank", "symbol", "frames_est")


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def wire_conformance(messages: DataFrame, feed: Feed) -> DataFrame:
    """Per topic, the number of records with each first problem against the feed's wire schema."""
    text, valid = decode_utf8(F.col("value"))
    base = jv.with_json_root(messages, F.when(valid, text),
                             [F.col("topic"), F.col("value").isNull().alias("_null"),
                              (F.length(F.col("value")) == 0).alias("_empty"),
                              F.coalesce(valid, F.lit(True)).alias("_utf8"), text.alias("_text")])
    root = F.col("_root")
    missing, nulls, wrong, bad = [], [], [], []
    for f in feed.wire_fields:
        p = jv.doc_path(f.wire)
        k = jv.kind(root, p)
        missing.append(~jv.is_present(root, p))
        nulls.append(k == "VOID")
        if f.wire_type == "string":
            wrong.append(k != "STRING")
        elif f.wire_type == "bigint":
            wrong.append(~jv.is_integer(root, p))
        else:
            wrong.append(k != "BOOLEAN")
        if f.wire in NUMERIC_WIRE[feed.name]:
            bad.append(~jv.text(root, p).rlike(_PLAIN_NUMBER))
    extra = F.size(F.array_except(F.json_object_keys(F.col("_text")), F.array(*[F.lit(w) for w in feed.wire_order]))) > 0
    problem = (F.when(F.col("_null"), "null_value").when(F.col("_empty"), "empty")
               .when(~F.col("_utf8"), "invalid_utf8").when(~jv.is_object(root, jv.doc_path()), "not_object")
               .when(_any(missing), "missing_field").when(_any(nulls), "null_field")
               .when(_any(wrong), "wrong_type").when(_any(bad), "bad_number")
               .when(extra, "unknown_field").otherwise("ok"))
    return base.groupBy("topic", problem.alias("problem")).agg(F.count(F.lit(1)).alias("messages"))


def delivery_audit(hops: dict[str, DataFrame]) -> DataFrame:
    """Per symbol and UTC hour, the distinct subscribed candles at each hop of the flow, and how many
    of them each next hop lacks (``lost_before_<hop>``).

    ``hops``: typed candle rows by the name of the hop, in order of the flow. Repeats and the number of
    updates of a candle change nothing.
    """
    names = list(hops)
    seen = [fr.subscribe(rows, KLINE).where(F.col("starttime").isNotNull()).select(
        F.upper("symbol").alias("symbol"), "starttime", *[F.lit(int(n == name)).alias(n) for n in names])
        for name, rows in hops.items()]
    candles = reduce(DataFrame.unionByName, seen).groupBy("symbol", "starttime").agg(*[F.max(n).alias(n) for n in names])
    lost = [F.sum(F.col(a) * (1 - F.col(b))).alias(f"lost_before_{b}") for a, b in pairwise(names)]
    return candles.groupBy("symbol", floor_time(F.col("starttime"), MICROS["hour"]).alias("hour")).agg(
        *[F.sum(n).alias(f"in_{n}") for n in names], *lost)


def repeated_values(messages: DataFrame, one_in: int = 2000, buckets: int = 1 << 16) -> DataFrame:
    """Message values that make up more than one in ``one_in`` records of their topic, exactly counted.

    Records are first counted by a hash of their value into ``buckets``: a small table that tasks add up before the
    shuffle. A frequent value makes its bucket frequent, so only records in frequent buckets, a few percent, are then
    grouped by their whole value. A null value is a value of its own.
    """
    rows = messages.select("topic", "value", "timestamp", F.pmod(F.xxhash64("value"), F.lit(buckets)).alias("bucket"))
    sizes = rows.groupBy("topic", "bucket").agg(F.count("*").alias("n"))
    totals = sizes.groupBy("topic").agg(F.sum("n").alias("total"))
    frequent = sizes.join(totals, "topic").where(F.col("n") * one_in > F.col("total")).select("topic", "bucket", "total")
    # fewer than ``one_in`` rows for each topic
    found = rows.join(F.broadcast(frequent), ["topic", "bucket"]).groupBy("topic", "value", "total").agg(
        F.count("*").alias("copies"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    found = found.where((F.col("copies") >= 2) & (F.col("copies") * one_in > F.col("total")))
    return found.select("topic", "value", "copies", (F.col("copies") / F.col("total")).alias("share"), "first_seen", "last_seen")

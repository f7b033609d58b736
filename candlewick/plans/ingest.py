"""Jobs over the landed frames and the topic messages: normalise, filter, reject, encode, decode
and type the two feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.feeds import BOOK, KLINE, Feed
from candlewick.operators import frames as fr
from candlewick.operators import messages as msg
from candlewick.sources.frames import read_frames
from candlewick.sources.tables import read_table, spread_rows
from candlewick.workspace import new_run_folder


def _frames(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    return spread_rows(read_frames(spark, root, feed.name))


def _messages(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    return spread_rows(read_table(spark, root, f"{feed.name}_messages"))


# Frame scans -------------------------------------------------------------------------------------

def kline_frame_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landed candle frames exactly as stored, schema declared."""
    return read_frames(spark, root, KLINE.name)


def book_frame_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landed quote frames exactly as stored, schema declared."""
    return read_frames(spark, root, BOOK.name)


# Normalise and filter ----------------------------------------------------------------------------

def kline_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Wire records of every valid candle frame, all symbols and intervals."""
    return fr.normalize(_frames(spark, root, KLINE), KLINE)


def book_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Wire records of every valid quote frame, all symbols."""
    return fr.normalize(_frames(spark, root, BOOK), BOOK)


def kline_subscription_filter(spark: SparkSession, root: str) -> DataFrame:
    """Candle wire records of the ten subscribed symbols on the one-minute channel."""
    return fr.subscribe(kline_normalize(spark, root), KLINE)


def book_subscription_filter(spark: SparkSession, root: str) -> DataFrame:
    """Quote wire records of the ten subscribed symbols."""
    return fr.subscribe(book_normalize(spark, root), BOOK)


# Rejects -----------------------------------------------------------------------------------------

def quarantine(spark: SparkSession, rejected: DataFrame, label: str) -> DataFrame:
    """Write rejected rows to a new quarantine folder and return them as stored there."""
    path = new_run_folder(spark, label)
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def kline_frame_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Candle frames that cannot be normalised, with the first failing reason, quarantined."""
    return quarantine(spark, fr.rejects(_frames(spark, root, KLINE), KLINE), "kline_frame_rejects")


def book_frame_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quote frames that cannot be normalised, with the first failing reason, quarantined."""
    return quarantine(spark, fr.rejects(_frames(spark, root, BOOK), BOOK), "book_frame_rejects")


def kline_message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Candle topic records that do not decode cleanly, with a reason, quarantined."""
    return quarantine(spark, msg.message_rejects(_messages(spark, root, KLINE), KLINE), "kline_message_rejects")


def book_message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quote topic records that do not decode cleanly, with a reason, quarantined."""
    return quarantine(spark, msg.message_rejects(_messages(spark, root, BOOK), BOOK), "book_message_rejects")


# Encode and decode -------------------------------------------------------------------------------

def encoded_fields(messages: DataFrame, feed: Feed) -> DataFrame:
    """The wire fields read back from encoded values, plus the number of members of each object."""
    decoded = msg.decode_messages(messages.withColumn("n_fields", msg.object_field_count(F.col("value")).cast("int")),
                                  feed, keep=("n_fields",))
    return decoded.select(*feed.wire_order, "n_fields")


def kline_encode(spark: SparkSession, root: str) -> DataFrame:
    """Candle wire records as UTF-8 JSON message values with nulls kept, read back."""
    return encoded_fields(msg.encode_messages(kline_normalize(spark, root), KLINE), KLINE)


def book_encode(spark: SparkSession, root: str) -> DataFrame:
    """Quote wire records as UTF-8 JSON message values with nulls kept, read back."""
    return encoded_fields(msg.encode_messages(book_normalize(spark, root), BOOK), BOOK)


def kline_decode(spark: SparkSession, root: str) -> DataFrame:
    """Candle topic records parsed against the eleven-field wire schema."""
    return msg.decode_messages(_messages(spark, root, KLINE), KLINE)


def book_decode(spark: SparkSession, root: str) -> DataFrame:
    """Quote topic records parsed against the eight-field wire schema."""
    return msg.decode_messages(_messages(spark, root, BOOK), BOOK)


def kline_wire_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Candle wire records encoded as messages and decoded again."""
    return msg.decode_messages(msg.encode_messages(kline_normalize(spark, root), KLINE), KLINE)


def book_wire_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Quote wire records encoded as messages and decoded again."""
    return msg.decode_messages(msg.encode_messages(book_normalize(spark, root), BOOK), BOOK)


# Typed rows --------------------------------------------------------------------------------------

def kline_typed(spark: SparkSession, root: str) -> DataFrame:
    """Candle wire records of all valid frames cast to the table types."""
    return msg.to_typed(kline_normalize(spark, root), KLINE)


def book_typed(spark: SparkSession, root: str) -> DataFrame:
    """Quote wire records of all valid frames cast to the table types."""
    return msg.to_typed(book_normalize(spark, root), BOOK)


def kline_typed_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Decoded candle messages typed with DECIMAL(28,8) prices and volume."""
    return msg.to_typed(kline_decode(spark, root), KLINE, numeric="decimal")


def book_typed_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Decoded quote messages typed with DECIMAL(28,8) prices and quantities."""
    return msg.to_typed(book_decode(spark, root), BOOK, numeric="decimal")


# Whole flows as one batch job ------------------------------------------------------------------------

def frames_to_typed(frames: DataFrame, feed: Feed, through_topic: bool = True) -> DataFrame:
    """Frames to typed rows of the subscribed symbols: normalise, subscribe, and optionally encode
    and decode as the topic hop would, then type. The hop changes no row."""
    wire = fr.subscribe(fr.normalize(frames, feed), feed)
    if through_topic:
        wire = msg.decode_messages(msg.encode_messages(wire, feed), feed)
    return msg.to_typed(wire, feed)


def kline_subscribed_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed one-minute candle updates of the ten subscribed symbols, from raw frames."""
    return frames_to_typed(_frames(spark, root, KLINE), KLINE)


def book_subscribed_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed best bid/ask quotes of the ten subscribed symbols, from raw frames."""
    return frames_to_typed(_frames(spark, root, BOOK), BOOK)

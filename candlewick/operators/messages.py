"""Wire records to and from topic message values, and wire records to typed table rows.

Decoding reads the value as UTF-8 and matches wire fields by exact name. Text fields take a JSON
string as is and a JSON number as its text; integer fields need JSON integers and the closed flag a
JSON boolean, otherwise that field alone is NULL. A NULL or empty value, invalid UTF-8, or text that
is not exactly one JSON object gives all NULL fields. ``message_problems`` names why a value did not
decode cleanly instead of letting it pass as an all-NULL row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.feeds import Feed
from candlewick.functions import json_values as jv
from candlewick.functions.numbers import epoch_ms_to_timestamp, text_to_decimal, text_to_float
from candlewick.functions.text import decode_utf8


def encode_value(feed: Feed) -> Column:
    """UTF-8 JSON object of the wire fields, JSON null written for NULL fields."""
    record = F.struct(*[F.col(w) for w in feed.wire_order])
    return F.encode(F.to_json(record, {"ignoreNullFields": "false"}), "UTF-8")


def encode_messages(wire: DataFrame, feed: Feed, key: Column | None = None) -> DataFrame:
    """Topic messages ``[key, value]`` from wire records; without ``key`` messages are unkeyed."""
    k = F.lit(None).cast("binary") if key is None else key.cast("string").cast("binary")
    return wire.select(k.alias("key"), encode_value(feed).alias("value"))


def _parsed(messages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    text, valid = decode_utf8(F.col("value"))
    cols = [*[F.col(c) for c in keep],
            F.col("value").isNull().alias("_null"),
            (F.length(F.col("value")) == 0).alias("_empty"),
            F.coalesce(valid, F.lit(True)).alias("_utf8"),
            text.alias("_text")]
    # Invalid UTF-8 is never parsed: the JSON reader would accept the broken bytes.
    return jv.with_json_root(messages, F.when(valid, text), cols)


def _wire_fields(feed: Feed, fields: Column) -> list[Column]:
    out = []
    for i, f in enumerate(feed.wire_fields):
        v = fields.getField(f"_{i}")
        if f.wire_type == "string":
            out.append(jv.text(v, "$").alias(f.wire))
        elif f.wire_type == "bigint":
            out.append(jv.integer(v, "$").alias(f.wire))
        else:
            out.append(jv.boolean(v, "$").alias(f.wire))
    return out


def decode_messages(messages: DataFrame, feed: Feed, keep: tuple[str, ...] = ()) -> DataFrame:
    """Wire records from a ``value BINARY`` column, one row per message; ``keep`` columns ride along.

    The value is parsed once and its wire fields are fetched in one lookup."""
    parsed = _parsed(messages, keep)
    fields = jv.members(F.col("_root"), jv.doc_path(), feed.wire_order)
    step = parsed.select(F.inline(F.array(F.struct(*[F.col(c) for c in keep], fields.alias("_f")))))
    return step.select(*[F.col(c) for c in keep], *_wire_fields(feed, F.col("_f")))


def _problem(feed: Feed, root: Column) -> Column:
    wrong = []
    for f in feed.wire_fields:
        if f.wire_type == "string":
            continue
        p = jv.doc_path(f.wire)
        k = jv.kind(root, p)
        ok = jv.is_integer(root, p) if f.wire_type == "bigint" else k == "BOOLEAN"
        wrong.append(jv.is_present(root, p) & (k != "VOID") & ~ok)
    return reduce(lambda a, b: a | b, wrong)


def message_problems(messages: DataFrame, feed: Feed, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Every message with ``value_text`` and ``reason``: null_value, empty, invalid_utf8,
    not_object, wrong_type, or NULL when the value decodes cleanly."""
    parsed = _parsed(messages, keep)
    root = F.col("_root")
    reason = (F.when(F.col("_null"), "null_value").when(F.col("_empty"), "empty")
              .when(~F.col("_utf8"), "invalid_utf8").when(~jv.is_object(root, jv.doc_path()), "not_object")
              .when(_problem(feed, root), "wrong_type"))
    return parsed.select(*[F.col(c) for c in keep], F.col("_text").alias("value_text"), reason.alias("reason"))


def message_rejects(messages: DataFrame, feed: Feed) -> DataFrame:
    """Messages whose value cannot be decoded cleanly, with the first reason that applies."""
    return message_problems(messages, feed).where(F.col("reason").isNotNull())


def typed_columns(feed: Feed, numeric: str = "float") -> list[Column]:
    """Table columns from wire columns: numbers from text, epoch milliseconds to UTC timestamps."""
    cols = []
    for f in feed.table_fields:
        src = F.col(f.wire)
        if f.column_type == "float":
            c = text_to_decimal(src) if numeric == "decimal" else text_to_float(src)
        elif f.column_type == "timestamp":
            c = epoch_ms_to_timestamp(src)
        else:
            c = src
        cols.append(c.alias(f.column))
    return cols


def to_typed(wire: DataFrame, feed: Feed, numeric: str = "float", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed table rows in table column order. ``numeric="decimal"`` gives DECIMAL(28,8) prices."""
    return wire.select(*[F.col(c) for c in keep], *typed_columns(feed, numeric))


def object_field_count(value: Column) -> Column:
    """Number of members of the JSON object held by a binary message value."""
    return F.size(F.json_object_keys(value.cast("string")))



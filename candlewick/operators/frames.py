"""Raw exchange frames to flat wire records.

A frame is valid when it is one JSON object whose payload object (``data.k`` for candles, ``data``
for quotes) holds every key the feed reads, compared in exact case. A key present with a JSON null
counts as present. Invalid frames get the first reason that applies:

``not_json`` (not exactly one JSON value), ``not_object``, ``no_data`` (no object under ``data``),
``no_payload`` (candles only: no object under ``data.k``), ``missing_key``.
"""

from __future__ import annotations

from collections.abc import Callable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.feeds import SUBSCRIBED_SYMBOLS, Feed
from candlewick.functions import json_values as jv

# Extra per-frame columns: name -> function of (parsed root variant, JSON path of the payload).
Extra = dict[str, Callable[[Column, str], Column]]


def _wire_value(field_type: str, value: Column) -> Column:
    if field_type == "string":
        return jv.text(value, "$")
    if field_type == "bigint":
        return jv.integer_or_text(value, "$")
    return jv.boolean(value, "$")


def parse_frames(frames: DataFrame, feed: Feed, keep: tuple[str, ...] = ("received_at", "frame"),
                 extra: Extra | None = None) -> DataFrame:
    """Add ``reason`` (NULL for a valid frame) and the feed's wire fields to each frame row.

    Wire fields are NULL on invalid rows. Text fields keep a JSON string as is and give a JSON
    number as its text; integer fields accept JSON integers and quoted digit strings; the closed
    flag must be a JSON boolean. The frame is parsed once per row, and the payload's members are
    fetched in one lookup; the checks that name a reason run only for invalid frames.
    """
    parsed = jv.with_json_root(frames, F.col("frame"), [F.col(c) for c in keep])
    root = F.col("_root")
    payload = jv.doc_path(*feed.payload_path)
    keys = feed.keys
    step = parsed.select(*[F.col(c) for c in keep], root, jv.members(root, payload, keys).alias("_m"))
    step = step.select(F.inline(F.array(F.struct(*[F.col(c) for c in step.columns]))))
    m = F.col("_m")
    member = {k: m.getField(f"_{i}") for i, k in enumerate(keys)}
    valid = m.isNotNull()
    for k in keys:
        valid = valid & member[k].isNotNull()
    reason = F.when(valid, F.lit(None).cast("string")).when(root.isNull(), "not_json")
    reason = reason.when(~jv.is_object(root, jv.doc_path()), "not_object")
    reason = reason.when(~jv.is_object(root, jv.doc_path("data")), "no_data")
    if len(feed.payload_path) > 1:
        reason = reason.when(~jv.is_object(root, payload), "no_payload")
    reason = reason.otherwise("missing_key")
    wire = [F.when(valid, _wire_value(f.wire_type, member[f.key])).alias(f.wire) for f in feed.wire_fields]
    extras = [fn(root, payload).alias(name) for name, fn in (extra or {}).items()]
    return step.select(*[F.col(c) for c in keep], reason.alias("reason"), *wire, *extras)


def normalize(frames: DataFrame, feed: Feed) -> DataFrame:
    """Wire records of the valid frames, in wire field order; repeats kept, nothing filtered."""
    return parse_frames(frames, feed, keep=()).where(F.col("reason").isNull()).select(*feed.wire_order)


def rejects(frames: DataFrame, feed: Feed) -> DataFrame:
    """Invalid frames with ``received_at``, the frame text unchanged and the first failing reason."""
    return (parse_frames(frames, feed).where(F.col("reason").isNotNull())
            .select("received_at", "frame", "reason"))


def split_frames(frames: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """(wire records of valid frames, rejected frames with a reason) from one parse plan."""
    parsed = parse_frames(frames, feed)
    valid = parsed.where(F.col("reason").isNull()).select(*feed.wire_order)
    bad = parsed.where(F.col("reason").isNotNull()).select("received_at", "frame", "reason")
    return valid, bad


def is_subscribed(symbol: Column) -> Column:
    """Symbol lower-cased (no trimming) is one of the subscribed ten; NULL symbols never match."""
    return F.coalesce(F.lower(symbol).isin(*SUBSCRIBED_SYMBOLS), F.lit(False))


def subscribe(wire: DataFrame, feed: Feed) -> DataFrame:
    """Keep records of the subscribed symbols (and, for candles, the one-minute channel).

    Rows pass unchanged; the symbol's case never decides whether a row passes.
    """
    cond = is_subscribed(F.col("symbol"))
    if feed.interval is not None:
        cond = cond & F.coalesce(F.col("interval") == feed.interval, F.lit(False))
    return wire.where(cond)

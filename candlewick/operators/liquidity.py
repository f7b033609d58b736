"""Quantiles of the money standing at the best prices, from hourly summaries that never need the quotes again.

Each symbol and hour is summarised by a KLL sketch: a few kilobytes, however many quotes it stands for. Sketches merge,
so days and totals come from the stored hours alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.timecols import MICROS, floor_time

#: Size of a sketch. Ranks are off by about 0.2 % of the quotes.
SKETCH_SIZE = 2000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def hourly_summaries(quotes: DataFrame) -> DataFrame:
    """``(symbol, hour, n, sketch)`` from distinct quotes; those without a time or a finite depth are left out."""
    columns = ["bestbidprice", "bestbidqty", "bestaskprice", "bestaskqty"]
    bid, bid_qty, ask, ask_qty = (F.col(c).cast("double") for c in columns)
    usable = F.col("eventtime").isNotNull()
    for c in columns:
        usable = usable & (F.abs(c) < float("inf"))
    hour = floor_time(F.col("eventtime"), MICROS["hour"]).alias("hour")
    deep = quotes.where(usable).select("symbol", hour, (bid * bid_qty + ask * ask_qty).alias("depth"))
    return deep.groupBy("symbol", "hour").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("depth", SKETCH_SIZE).alias("sketch"))


def profile(summaries: DataFrame) -> DataFrame:
    """``(symbol, span, span_start, n, p05, p50, p95)`` for every hour and day of a symbol and in total."""
    spans = {"hour": F.col("hour"), "day": floor_time(F.col("hour"), MICROS["day"]), "total": F.lit(None).cast("timestamp")}
    every = summaries.withColumn("s", F.explode(F.array(*[F.struct(F.lit(k).alias("span"), t.alias("start")) for k, t in spans.items()])))
    merged = every.groupBy("symbol", "s.span", "s.start").agg(F.sum("n").alias("n"), F.min("hour").alias("first"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    values = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("symbol", "span", F.coalesce("start", "first").alias("span_start"), "n", *values)

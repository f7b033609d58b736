"""Analytics over stored best bid/ask quotes (table ``order_book_data``).

Restarts replayed whole stretches of the topic, so ``dedup`` first reduces the table to one row per
(upper-cased symbol, update id). Per-symbol ordered work (previous or next quote, running maxima,
as-of lookups) goes through ``candlewick.operators.series`` with minute buckets, so the busiest
symbol is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.timecols import MICROS, floor_time, utc_date
from candlewick.operators import series
from candlewick.operators.common import largest_clean

QUOTE_COLUMNS = ["bestbidprice", "bestbidqty", "bestaskprice", "bestaskqty", "eventtime", "transactiontime"]
FLOATS = ["bestbidprice", "bestbidqty", "bestaskprice", "bestaskqty"]


def dedup(rows: DataFrame) -> DataFrame:
    """One row per (upper-cased symbol, update_id); replays that differ take, per column, the
    largest non-null, non-NaN value (NaN if only NaN, NULL if none)."""
    base = rows.where(F.col("symbol").isNotNull() & F.col("update_id").isNotNull())
    aggs = [(largest_clean(F.col(c)) if c in FLOATS else F.max(c)).alias(c) for c in QUOTE_COLUMNS]
    return (base.groupBy(F.upper("symbol").alias("symbol"), "update_id").agg(*aggs)
            .select("symbol", "update_id", *QUOTE_COLUMNS))


def _usable(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def spread_mid(quotes: DataFrame) -> DataFrame:
    """mid, spread (negative when crossed) and spread in basis points per quote with usable prices."""
    q = quotes.where(_usable("bestbidprice") & _usable("bestaskprice"))
    bid, ask = F.col("bestbidprice").cast("double"), F.col("bestaskprice").cast("double")
    mid = (bid + ask) / 2
    return q.select("symbol", "update_id", "eventtime", mid.alias("mid"), (ask - bid).alias("spread"),
                    F.when(mid > 0, (ask - bid) / mid * 10000).alias("spread_bps"))


def latest_per_symbol(quotes: DataFrame) -> DataFrame:
    """The quote in force per symbol: latest eventtime, then highest update_id. One partial
    aggregation; no per-symbol partition is ever built."""
    q = quotes.where(F.col("eventtime").isNotNull())
    best = F.max(F.struct("eventtime", "update_id", "bestbidprice", "bestbidqty", "bestaskprice", "bestaskqty"))
    return q.groupBy("symbol").agg(best.alias("_q")).select(
        "symbol", "_q.update_id", "_q.eventtime", "_q.bestbidprice", "_q.bestbidqty", "_q.bestaskprice", "_q.bestaskqty")


def rate_per_minute(quotes: DataFrame) -> DataFrame:
    q = quotes.where(F.col("eventtime").isNotNull())
    return (q.groupBy("symbol", floor_time(F.col("eventtime"), MICROS["minute"]).alias("minute"))
            .agg(F.count(F.lit(1)).alias("quotes")))


def delay_ms(quotes: DataFrame) -> DataFrame:
    q = quotes.where(F.col("eventtime").isNotNull() & F.col("transactiontime").isNotNull())
    d = F.floor((F.unix_micros("eventtime") - F.unix_micros("transactiontime")) / 1000).cast("bigint")
    return q.select("symbol", "eventtime", d.alias("delay_ms"))


def latency_stats(quotes: DataFrame) -> DataFrame:
    return delay_ms(quotes).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.min("delay_ms").alias("min_ms"), F.max("delay_ms").alias("max_ms"),
        F.avg(F.col("delay_ms").cast("double")).alias("avg_ms"))


def latency_percentiles(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile delays per symbol (rank error at most n/accuracy)."""
    g = delay_ms(quotes).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy).alias("_p"))
    return g.select("symbol", "n", F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p90_ms"),
                    F.col("_p")[2].alias("p99_ms"))


def spread_quantiles(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    s = spread_mid(quotes).where(F.col("spread_bps").isNotNull() & F.col("eventtime").isNotNull())
    g = s.groupBy("symbol", utc_date(F.col("eventtime")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("spread_bps", [0.5, 0.95], accuracy).alias("_p"))
    return g.select("symbol", "day", "n", F.col("_p")[0].alias("p50_bps"), F.col("_p")[1].alias("p95_bps"))


def crossed(quotes: DataFrame) -> DataFrame:
    q = quotes.where(_usable("bestbidprice") & _usable("bestaskprice") & (F.col("bestbidprice") >= F.col("bestaskprice")))
    return q.select("symbol", "update_id", "eventtime", "bestbidprice", "bestaskprice")


def sequence_regressions(quotes: DataFrame) -> DataFrame:
    """Quotes whose update_id is below the largest update_id of the same symbol's strictly earlier
    quotes (by eventtime)."""
    q = quotes.where(F.col("eventtime").isNotNull()).select("symbol", "update_id", "eventtime",
                                                          F.unix_micros("eventtime").alias("_t"))
    m = series.with_prior_max(q, ["symbol"], "_t", "update_id", MICROS["minute"], name="max_prior_update_id")
    return m.where(F.col("update_id") < F.col("max_prior_update_id")).select(
        "symbol", "update_id", "eventtime", "max_prior_update_id")


def imbalance_per_minute(quotes: DataFrame) -> DataFrame:
    q = quotes.where(F.col("eventtime").isNotNull() & _usable("bestbidqty") & _usable("bestaskqty")
                     & ((F.col("bestbidqty") + F.col("bestaskqty")) > 0))
    b, a = F.col("bestbidqty").cast("double"), F.col("bestaskqty").cast("double")
    return (q.groupBy("symbol", floor_time(F.col("eventtime"), MICROS["minute"]).alias("minute"))
            .agg(F.count(F.lit(1)).alias("quotes"), F.avg((b - a) / (b + a)).alias("avg_imbalance")))


def time_weighted_spread(quotes: DataFrame) -> DataFrame:
    """Per symbol and minute, the spread weighted by how long each quote stayed in force.

    A quote is in force from its eventtime to the next quote's; its span is split over the minutes
    it covers. Split rows are bounded by the minutes in the covered time span.
    """
    q = quotes.where(F.col("eventtime").isNotNull() & _usable("bestbidprice") & _usable("bestaskprice"))
    q = q.select("symbol", "update_id", F.unix_micros("eventtime").alias("_t"),
                 (F.col("bestaskprice").cast("double") - F.col("bestbidprice").cast("double")).alias("spread"))
    n = series.with_neighbor(q, ["symbol"], ["_t", "update_id"], F.floor(F.col("_t") / MICROS["minute"]),
                             [], direction="next", name="_next")
    n = n.where(F.col("_next").isNotNull()).withColumn("_end", F.col("_next._t"))
    m = MICROS["minute"]
    first_minute = F.col("_t") - F.pmod(F.col("_t"), F.lit(m))
    last_minute = (F.col("_end") - 1) - F.pmod(F.col("_end") - 1, F.lit(m))
    spans = n.where(F.col("_end") > F.col("_t")).select(
        "symbol", "spread", "_t", "_end",
        F.explode(F.sequence(first_minute, last_minute, F.lit(m))).alias("_m"))
    overlap = F.least(F.col("_end"), F.col("_m") + m) - F.greatest(F.col("_t"), F.col("_m"))
    parts = spans.select("symbol", "_m", "spread", overlap.alias("_us"))
    g = parts.groupBy("symbol", "_m").agg(F.sum("_us").alias("_cov"), F.sum(F.col("spread") * F.col("_us")).alias("_w"))
    return g.where(F.col("_cov") > 0).select(
        "symbol", F.timestamp_micros("_m").alias("minute"), F.floor(F.col("_cov") / 1000).cast("bigint").alias("covered_ms"),
        (F.col("_w") / F.col("_cov")).alias("tw_spread"))


def staleness(quotes: DataFrame) -> DataFrame:
    """Per symbol and hour: quotes, and the longest gap before a quote of that hour."""
    q = quotes.where(F.col("eventtime").isNotNull()).select("symbol", "update_id", F.unix_micros("eventtime").alias("_t"))
    p = series.with_neighbor(q, ["symbol"], ["_t", "update_id"], F.floor(F.col("_t") / MICROS["minute"]),
                             [], direction="prev", name="_prev")
    gap = F.floor((F.col("_t") - F.col("_prev._t")) / 1000).cast("bigint")
    hour = F.col("_t") - F.pmod(F.col("_t"), F.lit(MICROS["hour"]))
    return (p.groupBy("symbol", F.timestamp_micros(hour).alias("hour"))
            .agg(F.count(F.lit(1)).alias("quotes"), F.max(gap).alias("max_gap_ms")))


def mid_candles(quotes: DataFrame) -> DataFrame:
    """One-minute candles of the mid price per symbol, quotes ordered by eventtime then update_id."""
    q = quotes.where(F.col("eventtime").isNotNull() & _usable("bestbidprice") & _usable("bestaskprice"))
    mid = (F.col("bestbidprice").cast("double") + F.col("bestaskprice").cast("double")) / 2
    q = q.select("symbol", "eventtime", "update_id", mid.alias("mid"))
    order = F.struct("eventtime", "update_id")
    return (q.groupBy("symbol", floor_time(F.col("eventtime"), MICROS["minute"]).alias("minute"))
            .agg(F.min_by("mid", order).alias("open_mid"), F.max("mid").alias("high_mid"),
                 F.min("mid").alias("low_mid"), F.max_by("mid", order).alias("close_mid"),
                 F.count(F.lit(1)).alias("quotes")))


def quote_at_close(candles: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each closed candle with the same symbol's quote in force at its close time (latest eventtime
    at or before it, ties to the highest update_id) and the gap between close and quote mid."""
    c = candles.select("symbol", "starttime", "close", F.unix_micros("closetime").alias("_ct"))
    q = quotes.where(F.col("eventtime").isNotNull()).select(
        "symbol", "update_id", "eventtime", "bestbidprice", "bestaskprice", F.unix_micros("eventtime").alias("_qt"))
    m = series.asof_match(c, q, ["symbol"], "_ct", "_qt", "update_id",
                          ["update_id", "eventtime", "bestbidprice", "bestaskprice"], MICROS["minute"], name="_q")
    bid, ask = F.col("_q.bestbidprice"), F.col("_q.bestaskprice")
    mid = F.when(bid.isNotNull() & ~F.isnan(bid) & ask.isNotNull() & ~F.isnan(ask),
                 (bid.cast("double") + ask.cast("double")) / 2)
    close = F.col("close").cast("double")
    dev = F.when(close.isNotNull() & ~F.isnan(close) & (mid > 0), (close - mid) / mid * 10000)
    return m.select("symbol", "starttime", "close", F.col("_q.update_id").alias("quote_update_id"),
                    F.col("_q.eventtime").alias("quote_time"), bid.alias("bestbidprice"), ask.alias("bestaskprice"),
                    mid.alias("mid"), dev.alias("deviation_bps"))


def market_minutes(candles: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per symbol and minute, the closed one-minute candle beside a summary of the minute's quotes:
    their number, the latest bid and ask, and the mean spread in basis points of the mid price.

    ``quotes`` holds each quote once. A minute with only one of the two is kept.
    """
    bid, ask = F.col("bestbidprice").cast("double"), F.col("bestaskprice").cast("double")
    finite = (F.abs(bid) < float("inf")) & (F.abs(ask) < float("inf"))
    mid = (bid + ask) / 2
    per_minute = quotes.where(F.col("eventtime").isNotNull()).groupBy(
        "symbol", floor_time(F.col("eventtime"), MICROS["minute"]).alias("minute")).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.max(F.struct("eventtime", "update_id", "bestbidprice", "bestaskprice")).alias("last"),
        F.avg(F.when(finite & (mid > 0), (ask - bid) / mid * 10000)).alias("avg_spread_bps"))
    whole = candles.where(F.unix_micros("starttime") % MICROS["minute"] == 0).withColumnRenamed("starttime", "minute")
    return whole.join(per_minute, ["symbol", "minute"], "full").select(
        "symbol", "minute", "open", "high", "low", "close", "volume", "num_trades", F.coalesce("quotes", F.lit(0)).alias("quotes"),
        F.col("last.bestbidprice").alias("last_bid"), F.col("last.bestaskprice").alias("last_ask"), "avg_spread_bps")


def fill_seconds(quotes: DataFrame) -> DataFrame:
    """Per symbol, the quote in force at every whole second from its first quote to its last.

    Quotes without both prices are left out. Only the last quote before each second counts, so quotes are
    first reduced to one per second. A quote is then carried on to the next one's second, hour by hour,
    so that a long silence never builds one large array.
    """
    second, hour = MICROS["second"], MICROS["hour"]
    q = quotes.where(F.col("eventtime").isNotNull() & _usable("bestbidprice") & _usable("bestaskprice"))
    us = F.unix_micros("eventtime")
    last = F.max(F.struct(F.col("eventtime").alias("quote_time"), "update_id", "bestbidprice", "bestaskprice")).alias("_q")
    held = q.groupBy("symbol", (us + F.pmod(-us, F.lit(second))).alias("_from")).agg(last)
    held = series.with_neighbor(held, ["symbol"], ["_from"], F.floor(F.col("_from") / hour), [], direction="next", name="_next")
    held = held.withColumn("_to", F.coalesce(F.col("_next._from") - second, "_from"))
    start_of_hour = lambda t: t - F.pmod(t, F.lit(hour))
    hours = held.withColumn("_hour", F.explode(F.sequence(start_of_hour(F.col("_from")), start_of_hour(F.col("_to")), F.lit(hour))))
    seconds = F.sequence(F.greatest("_from", "_hour"), F.least(F.col("_to"), F.col("_hour") + hour - second), F.lit(second))
    return hours.select("symbol", F.explode(seconds).alias("_s"), "_q").select(
        "symbol", F.timestamp_micros("_s").alias("second"), "_q.update_id", "_q.quote_time", "_q.bestbidprice", "_q.bestaskprice")


def _median(ordered: Column) -> Column:
    """Median of a sorted array; of an even number of values the mean of the middle two."""
    n = F.size(ordered)
    return (F.element_at(ordered, F.floor((n + 1) / 2).cast("int")) + F.element_at(ordered, F.floor(n / 2).cast("int") + 1)) / 2


def outliers(mids: DataFrame, around: int = 10, times: float = 5.0, chunk_rows: int = 4096) -> DataFrame:
    """Bad ticks: quotes whose mid lies more than ``times`` median deviations off the median of their surroundings.

    A quote's surroundings are itself and up to ``around`` quotes before and after it. ``mids``: ``spread_mid`` rows.
    """
    q = mids.where(F.col("eventtime").isNotNull() & (F.abs("mid") < float("inf"))).select("symbol", "eventtime", "update_id", "mid")
    q = series.with_row_index(q, ["symbol"], ["eventtime", "update_id"], floor_time(F.col("eventtime"), MICROS["minute"]))
    q = series.chunks_with_history(q, "_idx", chunk_rows, around, around)
    near = Window.partitionBy("symbol", "_chunk").orderBy("_idx").rowsBetween(-around, around)
    q = q.withColumn("near", F.sort_array(F.collect_list("mid").over(near))).where("_own").withColumn("median", _median(F.col("near")))
    q = q.withColumn("off", F.sort_array(F.transform("near", lambda x: F.abs(x - F.col("median"))))).withColumn("mad", _median(F.col("off")))
    return q.where(F.abs(F.col("mid") - F.col("median")) > times * F.col("mad")).select("symbol", "update_id", "eventtime", "mid", "median", "mad")


def replay_log(candles: DataFrame, quotes: DataFrame) -> DataFrame:
    """Closed candles and distinct quotes as one series of events, numbered by time from 1 without gaps.

    A candle happens at its close time. Candles come before quotes of the same time.
    """
    c = candles.where(F.col("closetime").isNotNull()).select(F.col("closetime").alias("event_time"), F.lit("candle").alias("kind"), "symbol", "interval", "starttime",
                                                             "open", "high", "low", "close", "volume")
    q = quotes.where(F.col("eventtime").isNotNull()).select(F.col("eventtime").alias("event_time"), F.lit("quote").alias("kind"), "symbol", "update_id", *FLOATS)
    events = c.unionByName(q, allowMissingColumns=True)
    order = ["event_time", "kind", "symbol", "interval", "starttime", "update_id"]
    numbered = series.with_row_index(events, [], order, floor_time(F.col("event_time"), MICROS["minute"]), "_at")
    return numbered.select((F.col("_at") + 1).alias("seq"), *order[:5], "open", "high", "low", "close", "volume", "update_id", *FLOATS)

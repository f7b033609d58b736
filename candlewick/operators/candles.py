"""Analytics over stored candle updates (table ``kline_1m_data``).

The table holds one row per *update* of a candle: open and closed updates sit side by side, and
restarts replayed whole stretches. ``latest_state`` reduces it to one row per candle; everything
else starts from there. Symbols are compared upper-cased so the case never splits a candle.

Aggregations take a single shuffle behind map-side partial aggregation, so a symbol holding a large
share of rows does not load one task. ``latest_state`` sorts the rows of a task to do so, since the
updates it compares are whole records; finished candles are therefore filtered before it. Ordered
per-symbol work goes through ``candlewick.operators.series``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.feeds import KLINE
from candlewick.functions import json_values as jv
from candlewick.functions.numbers import epoch_ms_to_timestamp
from candlewick.functions.timecols import MICROS, floor_time, utc_date
from candlewick.operators import series
from candlewick.operators.common import nan_to_null
from candlewick.operators.frames import parse_frames

CANDLE_KEY = ["symbol", "interval", "starttime"]
VALUE_COLUMNS = ["closetime", "open", "high", "low", "close", "volume", "num_trades", "isKlineClosed"]
FLOAT_COLUMNS = ["open", "high", "low", "close", "volume"]


def _rank(sign: int = 1) -> Column:
    """Order of updates within a candle: closed before open before unknown, then more trades (NULL
    fewest). ``sign=-1`` reverses it, so that ``min`` over it picks the same best rows as ``max``."""
    closed = F.when(F.col("isKlineClosed"), 2).when(~F.col("isKlineClosed"), 1).otherwise(0)
    return F.struct((closed * sign).alias("c"), (F.col("num_trades").isNotNull().cast("int") * sign).alias("p"),
                    (F.coalesce(F.col("num_trades"), F.lit(0)) * sign).alias("n"))


def latest_state(rows: DataFrame) -> DataFrame:
    """One row per candle (upper-cased symbol, interval, starttime) from its latest update.

    Latest: closed before open before unknown, then the highest ``num_trades`` (NULL lowest). When
    several different rows tie, each column takes the largest non-null, non-NaN value among them
    (NULL if none). Exact repeated rows change nothing. One aggregation: the max and min over
    (rank, row) pairs give the best-ranked rows and tell whether they all agree.
    """
    base = rows.where(F.col("symbol").isNotNull() & F.col("interval").isNotNull() & F.col("starttime").isNotNull())
    base = base.withColumn("symbol", F.upper("symbol"))
    row = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    aggs = [F.max(F.struct(_rank().alias("r"), row.alias("v"))).alias("_hi"),
            F.min(F.struct(_rank(-1).alias("r"), row.alias("v"))).alias("_lo")]
    for c in VALUE_COLUMNS:
        v = nan_to_null(F.col(c)) if c in FLOAT_COLUMNS else F.col(c)
        aggs.append(F.max(F.struct(_rank().alias("r"), v.alias("v"))).alias(f"_m_{c}"))
    g = base.groupBy(*CANDLE_KEY).agg(*aggs)
    same = F.col("_hi.v").eqNullSafe(F.col("_lo.v"))
    cols = [F.when(same, F.col(f"_hi.v.{c}")).otherwise(F.col(f"_m_{c}.v")).alias(c) for c in VALUE_COLUMNS]
    return g.select(*CANDLE_KEY, *cols)


def closed_candles(rows: DataFrame) -> DataFrame:
    """Finished candles: those whose latest update is closed, one row each.

    Closed updates rank first, so open ones, most of a feed, are left out by the scan already.
    """
    return (latest_state(rows.where(F.col("isKlineClosed")))
            .select("symbol", "interval", "starttime", "closetime", "open", "high", "low", "close", "volume", "num_trades"))


def lost_states(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Candle states that ``stored`` rows lack, taken from the typed topic ``records``.

    A candle is ``missing`` when no stored row has it, and ``outdated`` when its best record ranks above
    all its stored rows. Of equally ranked records the one with the latest broker position counts.
    ``records`` also carry ``timestamp``, ``partition`` and ``offset``. Both sides meet in one aggregation, so
    no join is needed and copies cost nothing after the first task.
    """
    columns = [f.column for f in KLINE.table_fields]
    position = F.struct("timestamp", "partition", "offset")
    best = F.struct(_rank().alias("rank"), position.alias("position"), F.struct(*columns).alias("row"))
    key = [F.upper("symbol").alias("symbol"), "interval", "starttime"]
    sent = records.select(*key, best.alias("_sent"), F.lit(None).alias("_kept"))
    kept = stored.select(*key, F.lit(None).alias("_sent"), _rank().alias("_kept"))
    both = sent.unionByName(kept).where(F.col("symbol").isNotNull() & F.col("interval").isNotNull() & F.col("starttime").isNotNull())
    found = both.groupBy(*CANDLE_KEY).agg(F.max("_sent").alias("_sent"), F.max("_kept").alias("_kept"))
    reason = F.when(F.col("_kept").isNull(), "missing").when(F.col("_sent.rank") > F.col("_kept"), "outdated")
    found = found.where(F.col("_sent").isNotNull()).withColumn("reason", reason).where(F.col("reason").isNotNull())
    return found.select("reason", *[F.col("symbol") if c == "symbol" else F.col(f"_sent.row.{c}") for c in columns])


def resample(candles: DataFrame, bucket_micros: int, full: int) -> DataFrame:
    """Roll closed candles up into buckets of ``bucket_micros`` aligned to UTC; ``complete`` when a
    bucket holds ``full`` candles. open/close come from the earliest/latest candle as they are."""
    b = candles.withColumn("bucket_start", floor_time(F.col("starttime"), bucket_micros))
    g = b.groupBy("symbol", "bucket_start").agg(
        F.min_by("open", "starttime").alias("open"),
        F.max(nan_to_null(F.col("high"))).alias("high"),
        F.min(nan_to_null(F.col("low"))).alias("low"),
        F.max_by("close", "starttime").alias("close"),
        F.sum(nan_to_null(F.col("volume")).cast("double")).alias("volume"),
        F.sum("num_trades").alias("num_trades"),
        F.count(F.lit(1)).alias("candles"))
    return g.withColumn("complete", F.col("candles") == F.lit(full))


def change_pct(close: Column, open_: Column) -> Column:
    """Percentage change in double precision; NULL when either side is NULL or NaN or open is 0."""
    o, c = open_.cast("double"), close.cast("double")
    ok = o.isNotNull() & c.isNotNull() & ~F.isnan(o) & ~F.isnan(c) & (o != 0)
    return F.when(ok, (c - o) / o * 100)


def daily_summary(candles: DataFrame) -> DataFrame:
    """Per symbol and UTC day: open, high, low, close, volume, trades, candles and change_pct."""
    d = candles.withColumn("day", utc_date(F.col("starttime")))
    g = d.groupBy("symbol", "day").agg(
        F.min_by("open", "starttime").alias("open"),
        F.max(nan_to_null(F.col("high"))).alias("high"),
        F.min(nan_to_null(F.col("low"))).alias("low"),
        F.max_by("close", "starttime").alias("close"),
        F.sum(nan_to_null(F.col("volume")).cast("double")).alias("volume"),
        F.sum("num_trades").alias("trades"),
        F.count(F.lit(1)).alias("candles"))
    return g.withColumn("change_pct", change_pct(F.col("close"), F.col("open")))


def top_movers(daily: DataFrame, k: int = 5) -> DataFrame:
    """Per day the ``k`` symbols with the largest absolute change_pct (ties by symbol). A day's
    window holds one row per symbol, so it stays small whatever the row count."""
    d = daily.where(F.col("change_pct").isNotNull() & ~F.isnan("change_pct"))
    w = Window.partitionBy("day").orderBy(F.abs("change_pct").desc(), F.col("symbol").asc())
    return (d.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("day", "rank", "symbol", "change_pct"))


def gaps(rows: DataFrame) -> DataFrame:
    """Runs of minutes with no update at all, strictly between a symbol's first and last minute."""
    minutes = (rows.where(F.col("symbol").isNotNull() & F.col("starttime").isNotNull() & (F.col("interval") == "1m"))
               .select(F.upper("symbol").alias("symbol"), floor_time(F.col("starttime"), MICROS["minute"]).alias("minute"))
               .distinct())
    nxt = series.with_neighbor(minutes, ["symbol"], ["minute"], floor_time(F.col("minute"), MICROS["day"]),
                               [], direction="next", name="_next")
    gap_us = F.unix_micros(F.col("_next.minute")) - F.unix_micros(F.col("minute"))
    g = nxt.where(gap_us > MICROS["minute"])
    return g.select("symbol",
                    F.timestamp_micros(F.unix_micros("minute") + MICROS["minute"]).alias("gap_start"),
                    F.timestamp_micros(F.unix_micros("_next.minute") - MICROS["minute"]).alias("gap_end"),
                    (gap_us / MICROS["minute"] - 1).cast("bigint").alias("missing_minutes"))


def usable_closes(candles: DataFrame) -> DataFrame:
    return candles.where(F.col("close").isNotNull() & ~F.isnan("close") & (F.col("close") > 0))


def returns(candles: DataFrame) -> DataFrame:
    """One-minute log returns: ln(close / close of the same symbol's usable candle one minute
    earlier), NULL when that candle is missing. An equi-join on (symbol, start) needs no ordering."""
    c = usable_closes(candles).select("symbol", "starttime", "close")
    prev = c.select(F.col("symbol"), F.timestamp_micros(F.unix_micros("starttime") + MICROS["minute"]).alias("starttime"),
                    F.col("close").alias("_prev"))
    j = c.join(prev, on=["symbol", "starttime"], how="left")
    return j.select("symbol", "starttime", "close",
                    F.ln(F.col("close").cast("double") / F.col("_prev").cast("double")).alias("log_return"))


def rolling_volatility(rets: DataFrame, window_micros: int = MICROS["hour"]) -> DataFrame:
    """Count and sample standard deviation of non-null log returns over (t - window, t].

    Rows are bucketed by time and each bucket also receives the rows of the preceding window, so a
    range window inside (symbol, bucket) sees everything it needs.
    """
    r = rets.withColumn("_t", F.unix_micros("starttime"))
    h = series.with_time_history(r, "_t", window_micros, window_micros)
    w = Window.partitionBy("symbol", "_bucket").orderBy("_t").rangeBetween(-(window_micros - 1), 0)
    out = h.select("symbol", "starttime", "_own",
                   F.count("log_return").over(w).alias("n_returns"),
                   F.stddev_samp("log_return").over(w).alias("_sd"))
    return (out.where("_own").select("symbol", "starttime", "n_returns",
                                     F.when(F.col("n_returns") >= 2, F.col("_sd")).alias("volatility")))


def _clean_closes(candles: DataFrame) -> DataFrame:
    return candles.where(F.col("close").isNotNull() & ~F.isnan("close")).select("symbol", "starttime", "close")


def moving_average(candles: DataFrame, n: int = 20, chunk_rows: int = 4096) -> DataFrame:
    """Mean of the last ``n`` closes (the candle and up to n-1 before it), ignoring time gaps."""
    c = series.with_row_index(_clean_closes(candles), ["symbol"], ["starttime"], utc_date(F.col("starttime")))
    h = series.chunks_with_history(c, "_idx", chunk_rows, n - 1)
    w = Window.partitionBy("symbol", "_chunk").orderBy("_idx").rowsBetween(-(n - 1), 0)
    out = h.select("symbol", "starttime", "_own", F.count("close").over(w).cast("int").alias("n"),
                   F.avg(F.col("close").cast("double")).over(w).alias("sma_20"))
    return out.where("_own").select("symbol", "starttime", "n", "sma_20")


def ema(candles: DataFrame, span: int = 20, chunk_rows: int = 1024) -> DataFrame:
    """Exponential moving average e_0 = x_0, e_k = a x_k + (1 - a) e_(k-1), a = 2 / (span + 1).

    The recursion is linear, so within a partition e_k = (1-a)^k (x_0 + a * sum_{j=1..k} (1-a)^-j x_j),
    a running sum. Each chunk of rows is preceded by enough history that the weight of anything
    older, (1-a)^history, is below double precision; a chunk whose history reaches the start of the
    series starts exactly at x_0. Infinite closes never fade, so the first of either sign is looked up
    per symbol: from there on the average is infinite, and undefined after both.
    """
    a = 2.0 / (span + 1)
    decay = 1.0 - a
    history = int(math.ceil(math.log(2.0 ** -60) / math.log(decay)))
    c = series.with_row_index(_clean_closes(candles), ["symbol"], ["starttime"], utc_date(F.col("starttime")))
    h = series.chunks_with_history(c, "_idx", chunk_rows, history)
    w = Window.partitionBy("symbol", "_chunk").orderBy("_idx")
    h = h.withColumn("_j", F.row_number().over(w) - 1).withColumn("_x", F.col("close").cast("double"))
    first = F.first("_x").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    weighted = F.when(F.col("_j") > 0, F.col("_x") * F.pow(F.lit(decay), -F.col("_j"))).otherwise(F.lit(0.0))
    running = F.sum(weighted).over(w.rowsBetween(Window.unboundedPreceding, 0))
    value = F.pow(F.lit(decay), F.col("_j")) * (first + F.lit(a) * running)
    out = h.select("symbol", "starttime", "_own", value.alias("ema_20")).where("_own")
    infinite = _clean_closes(candles).where(F.abs("close") == float("inf")).groupBy("symbol").agg(
        F.min(F.when(F.col("close") > 0, F.col("starttime"))).alias("_up"),
        F.min(F.when(F.col("close") < 0, F.col("starttime"))).alias("_down"))
    up, down = (F.coalesce(F.col("starttime") >= F.col(c), F.lit(False)) for c in ("_up", "_down"))
    kept = (F.when(up & down, float("nan")).when(up, float("inf")).when(down, float("-inf")).otherwise(F.col("ema_20")))
    return out.join(infinite, "symbol", "left").select("symbol", "starttime", kept.alias("ema_20"))


def vwap(frames: DataFrame) -> DataFrame:
    """Volume-weighted average price of every closed candle, from raw candle frames.

    A candle takes the closed frame with the most trades, then the last received one. The price is
    NULL unless both volumes are finite and the base volume is above 0.
    """
    volume = {"_base": lambda root, payload: jv.text(root, jv.doc_path("data", "k", "v")).try_cast("double")}
    closed = parse_frames(frames, KLINE, extra=volume).where(
        F.col("reason").isNull() & F.col("klineClosed") & F.col("symbol").isNotNull() & F.col("interval").isNotNull() & F.col("startTime").isNotNull())
    best = F.max(F.struct("numTrades", "received_at", "frame", "_base", F.col("volume").try_cast("double").alias("_quote"))).alias("_best")
    rows = closed.groupBy(F.upper("symbol").alias("symbol"), "interval", epoch_ms_to_timestamp(F.col("startTime")).alias("starttime")).agg(best)
    base, quote = F.col("_best._base"), F.col("_best._quote")
    finite = (F.abs(base) < float("inf")) & (F.abs(quote) < float("inf")) & (base > 0)
    return rows.select("symbol", "interval", "starttime", base.alias("base_volume"), quote.alias("quote_volume"),
                       F.when(finite, quote / base).alias("vwap"))


def ticker_24h(candles: DataFrame) -> DataFrame:
    """Per symbol, the rolling 24 hours ending at its latest closed candle.

    The latest candle per symbol is a one-row-per-symbol table; joining it back lets adaptive
    execution broadcast it after measuring it, or split a skewed symbol in a sort-merge join.
    """
    latest = candles.groupBy("symbol").agg(F.max(F.struct("starttime", "closetime", "close")).alias("_l"))
    j = candles.join(latest, on="symbol")
    lo = F.unix_micros(F.col("_l.starttime")) - MICROS["day"]
    in_window = (F.unix_micros("starttime") > lo) & (F.col("starttime") <= F.col("_l.starttime"))
    g = j.where(in_window).groupBy("symbol").agg(
        F.first("_l").alias("_l"),
        F.min_by("open", "starttime").alias("open_price"),
        F.max(nan_to_null(F.col("high"))).alias("high"),
        F.min(nan_to_null(F.col("low"))).alias("low"),
        F.sum(nan_to_null(F.col("volume")).cast("double")).alias("volume"),
        F.sum("num_trades").alias("trades"),
        F.count(F.lit(1)).alias("candles"))
    return g.select("symbol", F.col("_l.closetime").alias("as_of"), F.col("_l.close").alias("last_price"),
                    "open_price", "high", "low", "volume", "trades", "candles",
                    change_pct(F.col("_l.close"), F.col("open_price")).alias("change_pct"))


def return_correlation(rets: DataFrame) -> DataFrame:
    """Pearson correlation of one-minute log returns for each pair of symbols over shared minutes.

    The pair rows are built by an equi-join on the minute, which spreads evenly over minutes; each
    minute contributes one row per pair of symbols that traded in it, aggregated map-side.
    """
    r = rets.where(F.col("log_return").isNotNull()).select("symbol", "starttime", "log_return")
    a = r.select(F.col("symbol").alias("sym_a"), "starttime", F.col("log_return").alias("x"))
    b = r.select(F.col("symbol").alias("sym_b"), "starttime", F.col("log_return").alias("y"))
    p = a.join(b, on="starttime").where(F.col("sym_a") < F.col("sym_b"))
    g = p.groupBy("sym_a", "sym_b").agg(F.count(F.lit(1)).alias("n"), F.corr("x", "y").alias("_c"),
                                        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"))
    ok = (F.col("n") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return g.select("sym_a", "sym_b", "n", F.when(ok, F.col("_c")).alias("corr"))


def consistency_violations(rows: DataFrame) -> DataFrame:
    """One row per stored row and broken rule, stored values unchanged."""
    cols = ["close", "high", "low", "open", "volume", "symbol", "interval", "num_trades",
            "isKlineClosed", "closetime", "starttime"]

    def ok(*names: str) -> Column:
        cond = F.lit(True)
        for n in names:
            cond = cond & F.col(n).isNotNull()
            if n in FLOAT_COLUMNS:
                cond = cond & ~F.isnan(n)
        return cond

    def lt(x: str, y: str) -> Column:
        return ok(x, y) & (F.col(x) < F.col(y))

    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    any_nan = F.lit(False)
    for c in FLOAT_COLUMNS:
        any_nan = any_nan | F.coalesce(F.isnan(c), F.lit(False))
    nonpos = F.lit(False)
    for c in ["open", "high", "low", "close"]:
        nonpos = nonpos | (ok(c) & (F.col(c) <= 0))
    expected_close = F.unix_micros("starttime") + F.lit(59_999_000)
    rules = [
        ("null_value", any_null),
        ("nan_value", any_nan),
        ("nonpositive_price", nonpos),
        ("high_below_low", lt("high", "low")),
        ("high_below_body", lt("high", "open") | lt("high", "close")),
        ("low_above_body", lt("open", "low") | lt("close", "low")),
        ("bad_closetime", ok("closetime", "starttime") & (F.unix_micros("closetime") != expected_close)),
        ("bad_trades", ok("num_trades") & (F.col("num_trades") < 1)),
    ]
    flags = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return rows.select(*cols, F.explode(flags).alias("rule"))


def max_drawdown(candles: DataFrame) -> DataFrame:
    """Per symbol, the largest fall of the close from an earlier peak, with both times.

    Of equal falls the earliest counts, and of equal peaks the first. Closes that are not finite and
    above 0 are left out. ``candles``: closed one-minute candles.
    """
    priced = candles.where((F.col("close") > 0) & (F.col("close") < float("inf"))).select(
        "symbol", "starttime", "close", F.unix_micros("starttime").alias("_us"))
    ranked = series.with_prior_max(priced, ["symbol"], "_us", "close", MICROS["day"])
    peak = F.greatest("close", "_prior_max")
    fall = (peak.cast("double") - F.col("close").cast("double")) / peak.cast("double") * 100
    worst = ranked.groupBy("symbol").agg(
        F.max(F.struct(fall.alias("fall"), (-F.col("_us")).alias("early"), F.col("starttime"), F.col("close"), peak.alias("peak"))).alias("w"))
    worst = worst.select("symbol", F.col("w.fall").alias("drawdown_pct"), F.col("w.peak").alias("peak_close"),
                         F.col("w.starttime").alias("trough_time"), F.col("w.close").alias("trough_close"))
    peaks = priced.select("symbol", "starttime", F.col("close").alias("peak_close")).join(worst, ["symbol", "peak_close"])
    return (peaks.groupBy("symbol", "drawdown_pct", "peak_close", "trough_time", "trough_close")
            .agg(F.min("starttime").alias("peak_time"))
            .select("symbol", "drawdown_pct", "peak_time", "peak_close", "trough_time", "trough_close"))


def trend_trades(candles: DataFrame, n: int = 20, chunk_rows: int = 4096) -> DataFrame:
    """Trades of a simple trend rule: hold a symbol while its close is above the mean of its last ``n`` closes.

    ``(symbol, entry_time, entry_price, exit_time, exit_price, return_pct)``; the last three are NULL for a trade that
    never ended. Gaps between candles are ignored. ``candles``: closed candles of one interval.
    """
    priced = candles.where((F.col("close") > 0) & (F.col("close") < float("inf"))).select("symbol", "starttime", "close")
    placed = series.with_row_index(priced, ["symbol"], ["starttime"], utc_date(F.col("starttime")))
    rows = series.chunks_with_history(placed, "_idx", chunk_rows, n)  # one more, so that the rule is known before the first own row
    order = Window.partitionBy("symbol", "_chunk").orderBy("_idx")
    close, last = F.col("close").cast("double"), order.rowsBetween(-(n - 1), 0)
    rows = rows.withColumn("on", (F.col("_idx") >= n - 1) & (close > F.avg(close).over(last)))
    turns = rows.withColumn("was_on", F.coalesce(F.lag("on").over(order), F.lit(False))).where("_own and on != was_on")
    trades = series.with_neighbor(turns.select("symbol", "starttime", "close", "on"), ["symbol"], ["starttime"], utc_date(F.col("starttime")), ["close"], direction="next", name="end")
    gain = (F.col("end.close").cast("double") - close) / close * 100
    return trades.where("on").select("symbol", F.col("starttime").alias("entry_time"), F.col("close").alias("entry_price"),
                                     F.col("end.starttime").alias("exit_time"), F.col("end.close").alias("exit_price"), gain.alias("return_pct"))

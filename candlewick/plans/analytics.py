"""Jobs over the stored candle and quote tables, and data-quality reports over all inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.feeds import BOOK, KLINE
from candlewick.functions.timecols import MICROS, floor_time
from candlewick.operators import candles as cd
from candlewick.operators import frames as fr
from candlewick.operators import liquidity as lq
from candlewick.operators import messages as msg
from candlewick.operators import quality as qa
from candlewick.operators import quotes as qt
from candlewick.sources.frames import read_frames
from candlewick.sources.tables import read_parquet, read_table, spread_rows
from candlewick.workspace import materialize, new_run_folder


def _klines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, KLINE.table)


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BOOK.table)


def _closed(spark: SparkSession, root: str) -> DataFrame:
    return cd.closed_candles(_klines(spark, root))


def _dedup(spark: SparkSession, root: str) -> DataFrame:
    return qt.dedup(_quotes(spark, root))


# Candles -----------------------------------------------------------------------------------------

def candle_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """The latest state of every candle, replays and superseded updates removed."""
    return cd.latest_state(_klines(spark, root)).select(
        "symbol", "interval", "starttime", "closetime", "open", "high", "low", "close", "volume",
        "num_trades", "isKlineClosed")


def closed_candles(spark: SparkSession, root: str) -> DataFrame:
    """Each finished one-minute candle once, from its final closed update."""
    return _closed(spark, root)


def candle_resample_5m(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute candles per symbol rolled up from closed one-minute candles."""
    return cd.resample(_closed(spark, root), 5 * MICROS["minute"], 5)


def candle_resample_1h(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles per symbol rolled up from closed one-minute candles."""
    return cd.resample(_closed(spark, root), MICROS["hour"], 60)


def daily_symbol_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and UTC day: open, high, low, close, volume, trades, candles, percentage change."""
    return cd.daily_summary(_closed(spark, root))


def top_movers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, the five symbols with the largest absolute percentage move."""
    return cd.top_movers(cd.daily_summary(_closed(spark, root)))


def candle_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of minutes without any candle update, per symbol."""
    return cd.gaps(_klines(spark, root))


def _closed_once(spark: SparkSession, root: str) -> DataFrame:
    """Closed candles computed once and written, for jobs that use them in several branches."""
    return materialize(_closed(spark, root))


def candle_returns(spark: SparkSession, root: str) -> DataFrame:
    """One-minute log returns of each symbol's close."""
    return cd.returns(_closed_once(spark, root))


def rolling_volatility_1h(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of one-minute log returns over the trailing hour."""
    return cd.rolling_volatility(cd.returns(_closed_once(spark, root)))


def moving_average_close(spark: SparkSession, root: str) -> DataFrame:
    """Simple moving average of the last twenty closes."""
    return cd.moving_average(_closed(spark, root), 20)


def ema_close(spark: SparkSession, root: str) -> DataFrame:
    """Exponential moving average of closes, span twenty."""
    return cd.ema(_closed(spark, root), 20)


def ticker_24h(spark: SparkSession, root: str) -> DataFrame:
    """Rolling 24-hour ticker per symbol as of its latest closed candle."""
    return cd.ticker_24h(_closed_once(spark, root))


def return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of one-minute log returns between every pair of symbols."""
    return cd.return_correlation(materialize(cd.returns(_closed_once(spark, root))))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's largest fall from a previous peak over its whole history."""
    return cd.max_drawdown(_closed_once(spark, root).where("interval = '1m'"))


def trend_rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Trades of holding each symbol while its price is above its twenty-candle average."""
    return cd.trend_trades(_closed(spark, root).where("interval = '1m'"))


def candle_consistency_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every stored candle row with each rule it breaks."""
    return cd.consistency_violations(_klines(spark, root))


def distinct_candles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: exact row count and an estimate (HyperLogLog++, 1% error) of distinct candles."""
    k = _klines(spark, root).where(F.col("symbol").isNotNull() & F.col("starttime").isNotNull())
    return k.groupBy(F.upper("symbol").alias("symbol")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("starttime", 0.01).alias("candles_est"))


# Quotes ------------------------------------------------------------------------------------------

def quote_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per symbol and update id; replays removed."""
    return _dedup(spark, root)


def quote_spread_mid(spark: SparkSession, root: str) -> DataFrame:
    """Mid price, spread and spread in basis points of every distinct quote."""
    return qt.spread_mid(_dedup(spark, root))


def latest_quote_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """The quote in force for each symbol."""
    return qt.latest_per_symbol(_dedup(spark, root))


def quote_rate_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Distinct quotes per symbol and minute."""
    return qt.rate_per_minute(_dedup(spark, root))


def feed_latency_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, max and mean delay from transaction to event time per symbol."""
    return qt.latency_stats(_dedup(spark, root))


def latency_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per symbol."""
    return qt.latency_percentiles(_dedup(spark, root))


def spread_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile spread in basis points per symbol and day."""
    return qt.spread_quantiles(_dedup(spark, root))


def crossed_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct quotes whose bid is at or above the ask."""
    return qt.crossed(_dedup(spark, root))


def quote_sequence_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Quotes arriving with a lower update id than an earlier quote of the same symbol."""
    return qt.sequence_regressions(_dedup(spark, root))


def book_imbalance_minute(spark: SparkSession, root: str) -> DataFrame:
    """Mean top-of-book quantity imbalance per symbol and minute."""
    return qt.imbalance_per_minute(_dedup(spark, root))


def time_weighted_spread(spark: SparkSession, root: str) -> DataFrame:
    """Time-weighted average spread per symbol and minute."""
    return qt.time_weighted_spread(_dedup(spark, root))


def quote_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Longest silence between consecutive quotes per symbol and hour."""
    return qt.staleness(_dedup(spark, root))


def candles_from_quotes(spark: SparkSession, root: str) -> DataFrame:
    """One-minute candles of the mid price from distinct quotes."""
    return qt.mid_candles(_dedup(spark, root))


def quote_at_candle_close(spark: SparkSession, root: str) -> DataFrame:
    """Each closed candle with the quote in force at its close."""
    return qt.quote_at_close(_closed(spark, root), _dedup(spark, root))


def quote_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's quotes as a series of whole seconds, the last quote carried on."""
    return qt.fill_seconds(_dedup(spark, root))


def market_replay_log(spark: SparkSession, root: str) -> DataFrame:
    """Finished candles and quotes as one numbered log in time order, written so that it reads back in that order."""
    log = new_run_folder(spark, "replay_log")
    qt.replay_log(_closed(spark, root), _dedup(spark, root)).repartitionByRange("seq").sortWithinPartitions("seq").write.parquet(log)
    return spark.read.parquet(log)


def quote_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Quotes whose mid price lies far off the quotes around them."""
    return qt.outliers(quote_spread_mid(spark, root))


def liquidity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """How much money stands at the best prices, per symbol by hour, day and in total, from stored hourly summaries."""
    table = new_run_folder(spark, "hourly_depth")
    lq.hourly_summaries(_dedup(spark, root)).write.parquet(table)
    return lq.profile(spark.read.parquet(table))


# Data quality ------------------------------------------------------------------------------------

def feed_coverage_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and UTC hour, both feeds side by side: stored candle updates, distinct closed
    candles and distinct quotes, zero where a feed has nothing. An hour where one feed is silent
    while the other runs points at a lost batch or a stalled feed rather than a quiet market.

    Each side is one partial aggregation to one row per symbol and hour, so the outer join that
    puts them side by side is on small tables.
    """
    hour = MICROS["hour"]
    k = _klines(spark, root).where(F.col("symbol").isNotNull() & F.col("starttime").isNotNull())
    updates = k.groupBy(F.upper("symbol").alias("symbol"), floor_time(F.col("starttime"), hour).alias("hour")).agg(
        F.count(F.lit(1)).alias("candle_updates"))
    closed = _closed(spark, root).groupBy("symbol", floor_time(F.col("starttime"), hour).alias("hour")).agg(
        F.count(F.lit(1)).alias("closed_candles"))
    quotes = _dedup(spark, root).where(F.col("eventtime").isNotNull()).groupBy(
        "symbol", floor_time(F.col("eventtime"), hour).alias("hour")).agg(F.count(F.lit(1)).alias("quotes"))
    out = updates.join(closed, ["symbol", "hour"], "full_outer").join(quotes, ["symbol", "hour"], "full_outer")
    return out.select("symbol", "hour", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                          for c in ("candle_updates", "closed_candles", "quotes")])


def market_minute_table(spark: SparkSession, root: str) -> DataFrame:
    """Finished candles and quotes side by side per minute, written as the table behind a dashboard."""
    table = new_run_folder(spark, "market_minutes")
    qt.market_minutes(_closed(spark, root).where("interval = '1m'"), _dedup(spark, root)).write.parquet(table)
    return spark.read.parquet(table)


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per stored table and symbol."""
    return qa.duplicate_rows(_klines(spark, root), KLINE.table).unionByName(
        qa.duplicate_rows(_quotes(spark, root), BOOK.table))


def frame_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Frames received more than once, per feed and symbol."""
    return qa.frame_duplicates(spread_rows(read_frames(spark, root, "kline")), KLINE).unionByName(
        qa.frame_duplicates(spread_rows(read_frames(spark, root, "book")), BOOK))


def frame_channel_census(spark: SparkSession, root: str) -> DataFrame:
    """Landed frames per feed, channel and event type, with valid frames and symbols."""
    return qa.channel_census(spread_rows(read_frames(spark, root, "kline")), KLINE).unionByName(
        qa.channel_census(spread_rows(read_frames(spark, root, "book")), BOOK))


def late_kline_frames(spark: SparkSession, root: str) -> DataFrame:
    """Candle frames received more than a minute after their event time."""
    return qa.late_frames(spread_rows(read_frames(spark, root, "kline")), KLINE)


def candle_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted average price of every closed candle, from the landed candle frames."""
    return cd.vwap(spread_rows(read_frames(spark, root, "kline")))


def top_symbols_approx(spark: SparkSession, root: str) -> DataFrame:
    """The twenty busiest symbols of each frame feed."""
    return qa.busiest_symbols(spread_rows(read_frames(spark, root, "kline")), KLINE).unionByName(
        qa.busiest_symbols(spread_rows(read_frames(spark, root, "book")), BOOK))


def wire_conformance_report(spark: SparkSession, root: str) -> DataFrame:
    """Topic records per first problem against the declared wire schemas."""
    return qa.wire_conformance(spread_rows(read_table(spark, root, "kline_messages")), KLINE).unionByName(
        qa.wire_conformance(spread_rows(read_table(spark, root, "book_messages")), BOOK))


def repeated_messages(spark: SparkSession, root: str) -> DataFrame:
    """Message values that make up more than one in two thousand records of their topic."""
    return qa.repeated_values(read_table(spark, root, "kline_messages").unionByName(read_table(spark, root, "book_messages")))


def candle_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Where candles were lost on their way from frames over the topic to the table, by symbol and hour."""
    frames = fr.normalize(spread_rows(read_frames(spark, root, "kline")), KLINE)
    messages = msg.decode_messages(spread_rows(read_table(spark, root, "kline_messages")), KLINE)
    return qa.delivery_audit({"frames": msg.to_typed(frames, KLINE), "topic": msg.to_typed(messages, KLINE), "table": _klines(spark, root)})


def candle_table_repair(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Append to a candle table what a failed batch left out, taken from the topic; return the appended rows, each with
    the reason. A second run on the same table finds nothing to repair.

    ``table``: the folder of Parquet files to repair. By default it is a copy of the stored table, so that the repair
    can be reviewed before it replaces the original.
    """
    if table is None:
        table = f"{new_run_folder(spark, 'candle_repair')}/{KLINE.table}"
        _klines(spark, root).write.parquet(table)
    stored = read_parquet(spark, table, KLINE.table_ddl())
    messages = spread_rows(read_table(spark, root, "kline_messages"))
    position = ("timestamp", "partition", "offset")
    records = msg.to_typed(msg.decode_messages(messages, KLINE, keep=position), KLINE, keep=position)
    lost = materialize(cd.lost_states(records, stored))
    lost.drop("reason").write.mode("append").parquet(table)
    return lost

"""Studies of market behaviour over the stored tables: ``(spark, root) -> DataFrame``.

Unlike the other table jobs, these work on whole stretches of a series at a time, in numpy inside Spark's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import lead_lag, patterns, regimes
from candlewick.plans import analytics


def _minute_candles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.closed_candles(spark, root).where("interval = '1m'")


def price_lead_lag(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of the quote moves of every pair of symbols, at shifts of up to five minutes."""
    return lead_lag.lead_lag(analytics.quote_spread_mid(spark, root))


def volatility_regimes(spark: SparkSession, root: str) -> DataFrame:
    """Calm and turbulent stretches of each symbol's price history."""
    return regimes.regimes(_minute_candles(spark, root))


def price_pattern_matches(spark: SparkSession, root: str) -> DataFrame:
    """For every thirty candles of a symbol, the thirty others that their prices resemble most."""
    return patterns.closest_stretches(_minute_candles(spark, root))

"""Market-data ingestion and analytics on Spark.

Two exchange feeds are handled: one-minute candle updates ("klines") and best bid/ask quotes
("book"). Raw JSON frames are normalised into flat wire records, published to and consumed from
message topics, typed and appended to SQL or file tables, and analysed as candles and quotes.
Every transform is a plain ``DataFrame -> DataFrame`` function that works on batch and streaming
inputs alike; reading and writing stay at the edges (``sources`` and ``streaming``).
"""

from candlewick.feeds import BOOK, KLINE, SUBSCRIBED_SYMBOLS, feed_by_name

__all__ = ["BOOK", "KLINE", "SUBSCRIBED_SYMBOLS", "feed_by_name"]

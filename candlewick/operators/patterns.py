"""Recurring price patterns: for every stretch of a series, the most similar other stretch of the same series.

Similarity is the correlation of two stretches' prices. With each stretch shifted to mean 0 and scaled to length
1, it is their inner product, so similar stretches are neighbours on a sphere.

A series is stored in chunks, each a run of prices from which its stretches are cut. Every chunk asks all chunks of
its series, which stream past it, its own first; only the best match of each stretch is kept. Within a chunk,
stretches are ordered by a word that tells their rough shape, and runs of neighbours form groups with a centre
and a radius. No member of a group can be closer to a stretch than the centre less the radius, so groups that cannot
hold a better match than the best so far are skipped, and the rest is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.timecols import utc_date
from candlewick.operators import series
from candlewick.workspace import materialize

#: Stretches in a group, and parts of a stretch and levels that make up its word.
GROUP_ROWS, WORD_PARTS, WORD_LEVELS = 32, 5, 4
#: In how many lanes the chunks of a series pass a chunk.
LANES = 16
CHUNK = "symbol string, chunk long, positions binary, times binary, prices binary"
MATCH = "symbol string, start long, similarity double, match long"


class Stretches:
    """All stretches of ``length`` consecutive prices in a chunk whose prices are not all equal, grouped by shape."""

    def __init__(self, row: dict, length: int):
        self.key = (row["symbol"], row["asks"], row["lane"])
        prices = np.frombuffer(row["prices"], dtype=np.float64)
        windows = np.lib.stride_tricks.sliding_window_view(prices, length) if len(prices) >= length else np.empty((0, length))
        some = np.flatnonzero(windows.max(axis=1, initial=-np.inf) > windows.min(axis=1, initial=np.inf))
        level = windows[some] - windows[some].mean(axis=1, keepdims=True)
        level /= np.abs(level).max(axis=1, keepdims=True, initial=1e-300)  # squares of tiny changes must not vanish
        shape = level / np.sqrt((level**2).sum(axis=1, keepdims=True))
        parts = np.add.reduceat(shape, np.arange(WORD_PARTS) * length // WORD_PARTS, axis=1)
        letters = np.clip(np.floor((parts / np.sqrt(length / WORD_PARTS) + 0.5) * WORD_LEVELS), 0, WORD_LEVELS - 1)
        order = np.lexsort(letters.T[::-1])
        self.shape, some = shape[order], some[order]
        self.position = np.frombuffer(row["positions"], dtype=np.int64)[some]
        self.start = np.frombuffer(row["times"], dtype=np.int64)[some]

    def groups(self) -> Iterator[tuple[slice, np.ndarray, float]]:
        """Runs of stretches with their centre and the largest angle to it."""
        for a in range(0, len(self.start), GROUP_ROWS):
            rows = self.shape[a:a + GROUP_ROWS]
            centre = rows.sum(axis=0)
            size = np.sqrt(centre @ centre)
            centre = centre / size if size > 1e-9 else rows[0]
            yield slice(a, a + GROUP_ROWS), centre, float(np.arccos(np.clip(rows @ centre, -1, 1)).max())


class Matches:
    """The best match so far of every stretch of a chunk."""

    def __init__(self, asks: Stretches, length: int):
        self.asks, self.length = asks, length
        self.best, self.match = np.full(len(asks.start), -np.inf), np.zeros(len(asks.start), dtype=np.int64)

    def meet(self, others: Stretches) -> None:
        asks = self.asks
        for rows, centre, radius in others.groups():
            angle = np.maximum(np.arccos(np.clip(asks.shape @ centre, -1, 1)) - radius, 0)
            due = np.flatnonzero(np.cos(angle) + 1e-9 >= self.best)
            scores = asks.shape[due] @ others.shape[rows].T
            scores[np.abs(asks.position[due, None] - others.position[rows]) < self.length] = -np.inf  # they share a candle
            at = scores.argmax(axis=1)
            found = scores[np.arange(len(due)), at]
            better = found > self.best[due]
            self.best[due[better]], self.match[due[better]] = found[better], others.start[rows][at[better]]

    def results(self) -> pa.RecordBatch:
        some = np.flatnonzero(self.best > -np.inf)
        symbol = pa.array([self.asks.key[0]] * len(some), pa.string())
        return pa.RecordBatch.from_arrays([symbol, pa.array(self.asks.start[some]), pa.array(self.best[some]), pa.array(self.match[some])], names=["symbol", "start", "similarity", "match"])


def _chunks(candles: DataFrame, length: int, chunk_rows: int) -> DataFrame:
    """One row for each chunk: the prices of ``chunk_rows`` candles and of the ``length - 1`` before them."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        data = [table[n].to_numpy().astype(kind).tobytes() for n, kind in (("position", np.int64), ("us", np.int64), ("close", np.float64))]
        values = [table["symbol"][0].as_py(), table["_chunk"][0].as_py(), *data]
        kinds = [pa.string(), pa.int64(), *[pa.binary()] * 3]
        return pa.table([pa.array([v], t) for v, t in zip(values, kinds, strict=True)], names=["symbol", "chunk", "positions", "times", "prices"])

    usable = candles.where((F.col("close") > 0) & (F.col("close") < float("inf"))).select("symbol", "starttime", "close")
    placed = series.with_row_index(usable, ["symbol"], ["starttime"], utc_date(F.col("starttime")), "position")
    rows = series.chunks_with_history(placed, "position", chunk_rows, length - 1)
    owned = F.max("_own").over(Window.partitionBy("symbol", "_chunk"))  # history alone makes no chunk
    rows = rows.withColumn("_owned", owned).where("_owned")
    return rows.select("symbol", "_chunk", "position", F.unix_micros("starttime").alias("us"), "close").groupBy("symbol", "_chunk").applyInArrow(pack, CHUNK)


def closest_stretches(candles: DataFrame, length: int = 30, chunk_rows: int = 4096) -> DataFrame:
    """``(symbol, start_time, match_time, similarity)`` for every stretch that has another one without a common candle.

    ``candles``: closed candles of one interval. Gaps between them are ignored, and so are stretches of equal prices.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = None
        for batch in batches:
            for row in batch.to_pylist():
                stretches = Stretches(row, length)
                if row["chunk"] == row["asks"] and row["first"]:
                    if matches:
                        yield matches.results()
                    matches = Matches(stretches, length)
                else:
                    matches.meet(stretches)
        if matches:
            yield matches.results()

    chunks = materialize(_chunks(candles, length, chunk_rows))
    count = chunks.groupBy("symbol").agg(F.count("*").alias("n"))
    chunks = chunks.join(count, "symbol").withColumn("lanes", F.least("n", F.lit(LANES)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    data = ["chunk", "positions", "times", "prices"]
    asking = chunks.select("symbol", F.col("chunk").alias("asks"), every("lanes").alias("lane"), F.lit(True).alias("first"), *data)
    passing = chunks.select("symbol", every("n").alias("asks"), F.pmod("chunk", "lanes").alias("lane"), F.lit(False).alias("first"), *data)
    key = ["symbol", "asks", "lane"]
    # few bytes but much work, so they are dealt to as many tasks as there are
    tasks = int(candles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = asking.unionAll(passing).repartition(tasks, *key).sortWithinPartitions(*key, F.desc("first"), F.abs(F.col("chunk") - F.col("asks")))
    best = met.mapInArrow(run, MATCH).groupBy("symbol", "start").agg(F.max(F.struct("similarity", "match")).alias("best"))
    return best.select("symbol", F.timestamp_micros("start").alias("start_time"), F.timestamp_micros("best.match").alias("match_time"), F.col("best.similarity").alias("similarity"))

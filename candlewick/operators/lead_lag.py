"""Which symbols' prices move first: covariance of quote moves that happen at the same time, at several shifts.

Quotes of two symbols never come at the same instants. Instead of forcing them onto a common clock, every two moves
whose intervals overlap count (the Hayashi-Yoshida estimator). Of two overlapping moves the later one starts while
the other is under way, so each pair is found once by looking up, at the start of every move, the other symbol's
move then under way. No two moves of a symbol are ever joined, and the work grows with the quotes, not their square.

Moves are dealt by time, so that a busy symbol is spread over all tasks. A move that lasts longer than a bucket is
also handed to the later buckets it covers. The bucket width follows from how dense the moves are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.timecols import MICROS
from candlewick.operators import series
from candlewick.workspace import materialize

#: Moves that a bucket holds on average.
BUCKET_MOVES = 100_000
MET = "sym_a string, sym_b string, lag_s int, overlaps long, product double"


def moves(mids: DataFrame) -> DataFrame:
    """``(symbol, start, end, r)``: log price change between consecutive quotes, times in microseconds.

    ``mids``: ``spread_mid`` rows. Of quotes at the same time the one with the highest update id counts.
    """
    priced = mids.where(F.col("eventtime").isNotNull() & (F.col("mid") > 0) & (F.col("mid") < float("inf")))
    last = priced.groupBy("symbol", F.unix_micros("eventtime").alias("start")).agg(F.max_by("mid", "update_id").alias("mid"))
    last = series.with_neighbor(last, ["symbol"], ["start"], F.floor(F.col("start") / MICROS["minute"]), ["mid"], direction="next", name="next")
    return last.where(F.col("next").isNotNull()).select("symbol", "start", F.col("next.start").alias("end"), F.ln(F.col("next.mid") / F.col("mid")).alias("r"))


def _under_way(times: np.ndarray, other: dict, side: str) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``times`` fall into a move of ``other``, and which move that is."""
    at = np.searchsorted(other["start"], times, side=side) - 1
    hit = np.flatnonzero((at >= 0) & (times < other["end"][at]))
    return hit, at[hit]


def _overlaps(a: dict, b: dict) -> tuple[int, float]:
    """Number of overlapping pairs of moves, each found at the later start, and the sum of their products."""
    n, total = 0, 0.0
    for own, other, side in ((a, b, "right"), (b, a, "left")):  # of two moves that start together, a's counts as the later
        new = own["new"]
        hit, at = _under_way(own["start"][new], other, side)
        n, total = n + len(hit), total + float(own["r"][new][hit] @ other["r"][at])
    return n, total


def _meet(table: pa.Table) -> pa.Table:
    """All pairs of symbols within a bucket. Rows without a lag are the first symbol of a pair."""
    table = table.sort_by("start")
    columns = {n: table[n].to_numpy() for n in ("start", "end", "r", "new")}
    symbols, lags = np.array(table["symbol"].to_pylist(), dtype=object), table["lag_s"].to_pandas().to_numpy(dtype=float)
    names, code = np.unique(symbols, return_inverse=True)

    def split(rows: np.ndarray) -> dict[int, dict]:
        by_symbol = rows[np.argsort(code[rows], kind="stable")]
        parts = np.split(by_symbol, np.flatnonzero(np.diff(code[by_symbol])) + 1)
        return {code[p[0]]: {n: v[p] for n, v in columns.items()} for p in parts if len(p)}

    first, out = split(np.flatnonzero(np.isnan(lags))), []
    for lag in np.unique(lags[~np.isnan(lags)]):
        for j, b in split(np.flatnonzero(lags == lag)).items():
            out += [(names[i], names[j], int(lag), *_overlaps(a, b)) for i, a in first.items() if names[i].encode() < names[j].encode()]
    found = [list(c) for c in zip(*out, strict=True)] or [[]] * 5
    kinds = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.float64()]
    return pa.table([pa.array(v, t) for v, t in zip(found, kinds, strict=True)], names=["sym_a", "sym_b", "lag_s", "overlaps", "product"])


def _pairs(totals: DataFrame, lags: Column) -> DataFrame:
    """Every pair of symbols at every lag, with both sums of squares. One row of ``totals`` for each listed symbol."""
    every = totals.agg(F.collect_list(F.struct("symbol", "squares")).alias("all")).select("all", F.explode("all").alias("a"))
    both = every.select("a", F.explode(F.filter("all", lambda x: x["symbol"] > F.col("a.symbol"))).alias("b"))
    return both.select(F.col("a.symbol").alias("sym_a"), F.col("b.symbol").alias("sym_b"), F.explode(lags).alias("lag_s"),
                       F.sqrt(F.col("a.squares") * F.col("b.squares")).alias("scale"))


def lead_lag(mids: DataFrame, lags_s: Sequence[int] = (-300, -60, 0, 60, 300), bucket_moves: int = BUCKET_MOVES) -> DataFrame:
    """``(sym_a, sym_b, lag_s, overlaps, corr)`` for every pair of symbols with moves.

    The second symbol's moves are shifted back by the lag, so a peak at lags above 0 means that the first one leads.
    ``corr`` is NULL if a symbol's price never changed. It may leave [-1, 1], since one move can overlap many others.
    """
    found = materialize(moves(mids))
    n, first, last = found.agg(F.count("*"), F.min("start"), F.max("end")).first()
    width = max(MICROS["second"], math.ceil((last - first) * bucket_moves / n)) if n else MICROS["second"]
    shifts = F.array(F.lit(None).cast("int"), *map(F.lit, lags_s))
    back = F.coalesce("lag_s", F.lit(0)) * MICROS["second"]
    dealt = found.withColumn("lag_s", F.explode(shifts)).withColumn("start", F.col("start") - back).withColumn("end", F.col("end") - back)
    bucket = lambda t: F.floor(t / F.lit(width))
    dealt = dealt.withColumn("bucket", F.explode(F.sequence(bucket(F.col("start")), bucket(F.col("end") - 1))))
    met = dealt.withColumn("new", F.col("bucket") == bucket(F.col("start"))).groupBy("bucket").applyInArrow(_meet, MET)
    sums = met.groupBy("sym_a", "sym_b", "lag_s").agg(F.sum("overlaps").alias("overlaps"), F.sum("product").alias("product"))
    pairs = _pairs(found.groupBy("symbol").agg(F.sum(F.col("r") * F.col("r")).alias("squares")), F.array(*map(F.lit, lags_s)))
    corr = F.when(F.col("scale") > 0, F.coalesce("product", F.lit(0.0)) / F.col("scale"))
    return pairs.join(sums, ["sym_a", "sym_b", "lag_s"], "left").select("sym_a", "sym_b", "lag_s", F.coalesce("overlaps", F.lit(0)).alias("overlaps"), corr.alias("corr"))

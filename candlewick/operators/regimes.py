"""Calm and turbulent stretches of a price series, cut where its volatility changes (CUSUM).

Two running sums follow the moves of a series and restart at 0 whenever one of them passes its limit, so each value
depends on all before it. Still no series is put into one task: every time bucket runs on its own, first as if both
sums began at 0. Buckets whose predecessor ended with other sums then run again from those. As sums restart often,
a wrong start is mostly forgotten within the bucket, and few buckets run a third time. Once every bucket has
started where its predecessor ended, the result is that of one run over the whole series.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.timecols import MICROS
from candlewick.operators import series
from candlewick.workspace import materialize

STATE = ("up", "down")
PIECES = "array<struct<from_time: timestamp, to_time: timestamp, moves: bigint, total: double, ended_by: string>>"
RUN = f"symbol string, bucket long, up double, down double, up_after double, down_after double, pieces {PIECES}"


def moves(candles: DataFrame) -> DataFrame:
    """``(symbol, starttime, move)``: size of the log change from one usable close to the next, gaps ignored."""
    usable = candles.where((F.col("close") > 0) & (F.col("close") < float("inf"))).select("symbol", "starttime", F.col("close").cast("double").alias("close"))
    before = series.with_neighbor(usable, ["symbol"], ["starttime"], F.floor(F.unix_micros("starttime") / MICROS["day"]), ["close"], name="before")
    return before.where(F.col("before").isNotNull()).select("symbol", "starttime", F.abs(F.ln(F.col("close") / F.col("before.close"))).alias("move"))


def _follow(slack: float, limit: float):
    """Run the sums over one bucket from given values; a piece ends where a sum passes ``limit``."""
    high, low = 1 + slack, 1 - slack

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("starttime")
        move, x = table["move"].to_numpy(), table["x"].to_numpy().tolist()
        up, down = start = table["up"][0].as_py(), table["down"][0].as_py()
        ends = []
        for i, value in enumerate(x):
            up, down = max(0.0, up + value - high), max(0.0, down + low - value)
            if up > limit or down > limit:
                ends.append((i + 1, "up" if up > limit else "down"))
                up = down = 0.0
        if not ends or ends[-1][0] < len(x):
            ends.append((len(x), None))
        times, first, pieces = table["starttime"], 0, []
        for end, kind in ends:
            pieces.append({"from_time": times[first].as_py(), "to_time": times[end - 1].as_py(), "moves": end - first, "total": float(np.sum(move[first:end])), "ended_by": kind})
            first = end
        zone = pa.timestamp("us", tz="UTC")
        piece = pa.struct([("from_time", zone), ("to_time", zone), ("moves", pa.int64()), ("total", pa.float64()), ("ended_by", pa.string())])
        values = [[table["symbol"][0].as_py()], [table["bucket"][0].as_py()], [start[0]], [start[1]], [up], [down]]
        kinds = [pa.string(), pa.int64(), *[pa.float64()] * 4]
        return pa.table([*[pa.array(v, t) for v, t in zip(values, kinds, strict=True)], pa.array([pieces], pa.list_(piece))],
                        names=["symbol", "bucket", "up", "down", "up_after", "down_after", "pieces"])

    return run


def regimes(candles: DataFrame, slack: float = 0.25, limit: float = 5.0, bucket_us: int = MICROS["day"]) -> DataFrame:
    """``(symbol, regime, from_time, to_time, moves, mean_move, ended_by)``, one row per stretch.

    Moves are taken relative to the symbol's mean move. ``up`` ends a stretch when moves were larger than the mean by
    more than ``slack`` for long or strongly enough, ``down`` when they were smaller. The last stretch of a symbol
    may be open. ``candles``: closed candles of one interval.
    """
    found = materialize(moves(candles))
    mean = found.groupBy("symbol").agg(F.avg("move").alias("mean"))
    x = F.when(F.col("mean") > 0, F.col("move") / F.col("mean")).otherwise(1.0)
    found = materialize(found.join(mean, "symbol").select("symbol", "starttime", "move", x.alias("x"), F.floor(F.unix_micros("starttime") / bucket_us).alias("bucket")))
    follow, key = _follow(slack, limit), ["symbol", "bucket"]
    done = materialize(found.withColumns({c: F.lit(0.0) for c in STATE}).groupBy(*key).applyInArrow(follow, RUN))
    order = Window.partitionBy("symbol").orderBy("bucket")  # one row per bucket
    while True:
        due = done.select("*", *[F.coalesce(F.lag(f"{c}_after").over(order), F.lit(0.0)).alias(f"{c}_due") for c in STATE])
        wrong = materialize(due.where("up != up_due or down != down_due").select(*key, *[F.col(f"{c}_due").alias(c) for c in STATE]))
        if wrong.isEmpty():
            break
        again = found.join(wrong, key).groupBy(*key).applyInArrow(follow, RUN)
        done = materialize(done.join(wrong, key, "left_anti").unionAll(again))
    pieces = done.select("symbol", F.explode("pieces").alias("p")).select("symbol", "p.*")
    earlier = Window.partitionBy("symbol").orderBy("from_time").rowsBetween(Window.unboundedPreceding, -1)
    numbered = pieces.withColumn("regime", F.count("ended_by").over(earlier) + 1)
    whole = numbered.groupBy("symbol", "regime").agg(
        F.min("from_time").alias("from_time"), F.max("to_time").alias("to_time"), F.sum("moves").alias("moves"), F.sum("total").alias("total"), F.max("ended_by").alias("ended_by"))
    return whole.select("symbol", "regime", "from_time", "to_time", "moves", (F.col("total") / F.col("moves")).alias("mean_move"), "ended_by")

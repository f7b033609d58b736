"""Mixing sources to target weights by temperature.

The weight of a source is its token share raised to an exponent between 0 (all sources equal) and 1
(as they come), normalised. The exponent is bisected until the weights have a wanted entropy, or until
the most repeated source is repeated as often as allowed. The weights are then realised within a token
budget: a source gives whole passes over its documents, and for the rest of its quota a permutation of
its documents in blocks, of which as many are taken as the quota holds.

Blocks are made by a hash of the row's id, so the documents of a source with a third of all rows are
spread over many tasks, and only the block in which the quota ends is ordered document by document.
Everything runs on DataFrame operations. Null sources form a source of their own. Null and empty texts
have no tokens; a source without any token is taken once. Rows that share an id are ordered by tokens.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.workspace import materialize

BLOCKS = 4096
#: Each job tries 15 exponents, which halves the interval four times.
TRIES, JOBS = 15, 7


def words(text: Column) -> Column:
    """Number of words between ASCII white space, null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def bisect_exponent(sources: DataFrame, budget: float | None, entropy: float | None, repetition: float | None) -> tuple[float, float, float]:
    """``(exponent, normaliser, budget)`` for ``sources(share)``, whose shares add up to 1.

    Entropy is in nats and is met as nearly as the sources allow. For a repetition limit the result is
    the smallest exponent that respects it. ``budget`` is in multiples of all tokens; without one it is the
    smallest that takes every document at least once.
    """

    low, high = 0.0, 1.0

    def measure(exponents: list[float]) -> list[tuple[float, float, float]]:
        powers = [F.pow("share", F.lit(a)) for a in exponents]
        row = sources.agg(F.min("share"), F.max("share"), *[F.sum(p) for p in powers], *[F.sum(p * F.ln("share")) for p in powers]).first()
        out = []
        for a, z, s in zip(exponents, row[2 : 2 + len(powers)], row[2 + len(powers) :], strict=True):
            total = budget or row[1] ** (1 - a) * z
            out.append((z, math.log(z) - a * s / z, total))
            passes.append(total * row[0] ** (a - 1) / z)
        return out

    passes: list[float] = []
    for _ in range(JOBS):
        step = (high - low) / (TRIES + 1)
        tried = [low + step * (i + 1) for i in range(TRIES)]
        passes.clear()
        found = measure(tried)
        # both the entropy and the repetitions fall as the exponent rises
        above = [h > entropy if entropy is not None else n > repetition for (_, h, _), n in zip(found, passes, strict=True)]
        edge = above.index(False) if False in above else TRIES
        low, high = ([low, *tried])[edge], ([*tried, high])[edge]
    z, _, total = measure([high])[0]
    return high, z, total


def plan_mix(
    df: DataFrame,
    budget: float | None = None,
    entropy: float | None = None,
    repetition: float | None = None,
    tokens: Column | None = None,
    source: str = "source",
    row_id: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """``(row_id, source, n_tokens, weight, copies, place)`` for every row of ``df``.

    ``copies`` is how often the mix holds the row, and ``place`` orders the mix at random. Give either
    the target ``entropy`` (nats) or the ``repetition`` limit (passes over the most repeated source).
    ``tokens`` defaults to the words of the column ``text``.
    """
    if (entropy is None) == (repetition is None):
        raise ValueError("give either entropy or repetition")
    size = words(F.col("text")) if tokens is None else tokens
    place = F.xxhash64(F.lit(seed), F.col(row_id))
    # a null source must equal itself in the joins
    rows = df.select(F.col(row_id).alias("id"), F.col(source).alias("source"), F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("name"), size.alias("n_tokens"), place.alias("place"))
    rows = materialize(rows.withColumn("block", F.pmod(F.xxhash64(F.lit(seed + 1), "place"), F.lit(BLOCKS))))
    blocks = materialize(rows.groupBy("name", "block").agg(F.sum("n_tokens").alias("held")))
    held = blocks.groupBy("name").agg(F.sum("held").alias("tokens")).where("tokens > 0")
    total = held.agg(F.sum("tokens")).first()[0]
    if total is None:  # no token anywhere: every row once
        return rows.select(F.col("id").alias(row_id), "source", "n_tokens", F.lit(None).cast("double").alias("weight"), F.lit(1).cast("long").alias("copies"), "place")
    held = held.withColumn("share", F.col("tokens") / F.lit(total))
    exponent, z, size_of_mix = bisect_exponent(materialize(held), budget, entropy, repetition)
    weight = F.pow("share", F.lit(exponent)) / F.lit(z)
    quotas = held.select("name", weight.alias("weight"), (weight * F.lit(size_of_mix) / F.col("share")).alias("passes"), "tokens")
    # rounding must not take a whole pass away from the source that is to be taken exactly once
    whole = F.floor(F.col("passes") + F.lit(1e-6))
    quotas = quotas.select("name", "weight", whole.alias("whole"), (F.greatest(F.col("passes") - whole, F.lit(0.0)) * F.col("tokens")).alias("rest"))
    order = Window.partitionBy("name").orderBy("block")
    dealt = blocks.join(quotas, "name").withColumn("before", F.sum("held").over(order) - F.col("held"))
    dealt = dealt.select("name", "block", "weight", "whole", (F.col("rest") - F.col("before")).alias("room"), "held")
    rows = rows.join(dealt, ["name", "block"], "left")
    ends_here = (F.col("room") > 0) & (F.col("room") < F.col("held"))
    within = F.sum("n_tokens").over(Window.partitionBy("name", "block").orderBy("place", "n_tokens").rowsBetween(Window.unboundedPreceding, 0))
    columns = [F.col("id").alias(row_id), "source", "n_tokens", "weight"]
    clear = rows.where(~F.coalesce(ends_here, F.lit(False))).select(*columns, F.coalesce(F.col("whole") + (F.col("room") > 0).cast("long"), F.lit(1)).alias("copies"), "place")
    cut = rows.where(ends_here).withColumn("within", within).select(*columns, (F.col("whole") + (F.col("within") - F.col("n_tokens") / 2 <= F.col("room")).cast("long")).alias("copies"), "place")
    return clear.unionAll(cut)


def mix(df: DataFrame, row_id: str = "doc_id", **target) -> DataFrame:
    """The rows of ``df``, each as often as the plan for ``target`` (see ``plan_mix``) holds it.

    Rows that share an id are repeated alike. Rows with a null id are taken once.
    """
    copies = plan_mix(df, row_id=row_id, **target).groupBy(row_id).agg(F.max("copies").alias("_copies"))
    times = F.coalesce("_copies", F.lit(1)).cast("int")
    return df.join(copies, row_id, "left").where(times > 0).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).select(*df.columns)

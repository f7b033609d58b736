"""Near-duplicate documents by SimHash, with candidates from a grid over segment bit counts.

Fingerprints: each shingle of words is hashed (XXH64), and a bit of the 64-bit fingerprint is set if
it is set in over half of the hashes. Two fingerprints are linked if they differ in at most two bits.

Finding links: a fingerprint is cut into 32 segments of 2 bits, and its bit counts per segment are a
point on a grid. The Manhattan distance of two points is never above the number of differing bits.
Two points at distance 2 or less have a common grid point within 1 step of each, so each distinct
fingerprint visits its own point and the next ones, and only fingerprints that meet another there
are candidates. These are then verified exactly and without forming pairs: two fingerprints differ in
at most two bits exactly when some 64-bit value lies within one bit of both. Sharing such a value
links them, whatever the number of fingerprints around it.

Null and empty texts have fingerprint zero and are linked like any other. Repeated rows and copies
share a fingerprint, so they cost one row of the search. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from candlewick.llm.components import connected_components
from candlewick.llm.frames import add_text_columns, drop_rows
from candlewick.workspace import materialize

HASH_SEED = 42
#: Every eighth bit of a 64-bit word: eight counters of one byte each.
LANES = np.uint64(0x0101010101010101)
SEGMENTS, SEGMENT_BITS = 32, 2
#: The largest supported distance: two steps of one bit each.
MAX_BITS = 2


def fingerprint(text: str, words: int) -> int:
    """SimHash over shingles of ``words`` words, as a signed 64-bit integer."""
    tokens = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    stops = np.cumsum([len(t) + 1 for t in tokens])
    starts, stops = np.r_[0, stops[:-1]], stops - 1
    n = max(1, len(tokens) - words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), stops[-n:].tolist(), strict=True)], dtype=np.uint64)
    blocks, ones = np.arange(0, n, 255), np.empty((8, 8), dtype=np.int64)
    for bit in range(8):  # sums of up to 255 ones fit in a lane
        sums = np.add.reduceat(hashes >> np.uint64(bit) & LANES, blocks)
        ones[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits((ones * 2 > n).ravel(), bitorder="little").view("<i8")[0])


def add_fingerprints(df: DataFrame, words: int = 3, text: str = "text") -> DataFrame:
    """Replace the text column by ``fingerprint`` (signed 64-bit)."""
    field = StructField("fingerprint", LongType())
    return add_text_columns(df, text, [field], lambda texts: [[fingerprint(t, words) for t in texts]], drop_text=True)


def _signed(value: int) -> int:
    """The signed 64-bit integer with the bits of an unsigned one."""
    return value - (1 << 64) if value >> 63 else value


def _grid_point(fingerprint):
    """Bit counts of the segments (0 to 2), side by side in 2 bits each."""
    low = F.lit(0x5555555555555555)
    first, second = fingerprint.bitwiseAND(low), F.shiftrightunsigned(fingerprint, 1).bitwiseAND(low)
    return F.shiftleft(first.bitwiseAND(second), 1).bitwiseOR(first.bitwiseXOR(second))


def grid_candidates(distinct: DataFrame) -> DataFrame:
    """Those of distinct fingerprints that have another one within Manhattan distance 2 on the grid.

    A step flips one or both bits of a count: 0 and 1 are joined by 01, 1 and 2 by 11. The two steps that
    leave the range of counts, from 0 and from 2, meet each other, which are at distance 2 anyway.
    """
    steps = [0] + [_signed(flip << SEGMENT_BITS * s) for s in range(SEGMENTS) for flip in (1, 3)]
    around = lambda point: F.explode(F.transform(F.array(*map(F.lit, steps)), lambda step: step.bitwiseXOR(point)))
    # few bytes become many rows, so they are spread first
    spread = distinct.repartition(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    visits = spread.select("fingerprint", around(_grid_point(F.col("fingerprint"))).alias("point"))
    met = visits.groupBy("point").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low < high")
    # steps lead back as well: those who met at a point stand within a step of it
    stand = met.select(around(F.col("point")).alias("point")).distinct()
    return distinct.withColumn("point", _grid_point(F.col("fingerprint"))).join(stand, "point", "left_semi").select("fingerprint")


def links(candidates: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``(a, b)`` that connect exactly the fingerprints reachable by steps of at most ``max_bits`` bits."""
    flips = [0] + [_signed(1 << b) for b in range(64)]
    near = F.transform(F.array(*map(F.lit, flips)), lambda flip: flip.bitwiseXOR(F.col("fingerprint")))
    around = candidates.select("fingerprint", F.explode(near).alias("value"))
    met = around.groupBy("value").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"), F.max(F.expr("value = fingerprint")).alias("own")).where("low < high")
    if max_bits == 1:  # two fingerprints one bit from a value differ in two, unless the value is one of them
        met = met.where("own").withColumn("low", F.col("value"))
    return around.join(met, "value").where("fingerprint != low").select(F.col("fingerprint").alias("a"), F.col("low").alias("b"))


def near_duplicates(df: DataFrame, words: int = 3, max_bits: int = 2, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """``(row_id, fingerprint, component_id)`` for every row.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits`` (0, 1 or 2) bits.
    Rows with a null id get a component like any other, but name none.
    """
    if max_bits not in range(MAX_BITS + 1):
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    prints = materialize(add_fingerprints(df.select(F.col(row_id), F.col(text).alias("_text")), words, "_text"))
    groups = prints.groupBy("fingerprint").agg(F.min(row_id).alias("first"))
    if max_bits:
        distinct = groups.select("fingerprint")
        joined = connected_components(links(grid_candidates(distinct), max_bits)).withColumnRenamed("node", "fingerprint")
        groups = groups.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
        named = groups.groupBy("component").agg(F.min("first").alias("component_id"))
        groups = groups.join(named, "component")
    else:
        groups = groups.withColumnRenamed("first", "component_id")
    hex_digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return prints.join(groups.select("fingerprint", "component_id"), "fingerprint").select(row_id, hex_digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(df: DataFrame, words: int = 3, max_bits: int = 2, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """``df`` with one row of each group of near duplicates: the one with the smallest id.

    Ids may be null or occur with several texts.
    """
    # a null id comes last, and texts of equal id are told apart
    key = F.struct(F.col(row_id).isNull().alias("unnamed"), F.col(row_id).alias("id"), F.xxhash64(text).alias("digest"))
    found = near_duplicates(df.select(key.alias("key"), F.col(text).alias("text")), words, max_bits, "text", "key")
    return drop_rows(df, key, found.where("key != component_id").select("key"), found.where("key = component_id").select("key"))

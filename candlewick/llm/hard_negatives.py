"""Hard negatives for contrastive training, scored exactly with packed products.

An anchor's positives are the rows of its own label with the highest inner products. Its hard negatives are
rows of other labels that score a little below a positive: high enough to teach something, and not so high
that they are probably mislabelled.

Vectors are whole numbers. The components of several candidates are shifted to be at least zero and put side
by side into the fields of one wide integer, with room in each field for the largest possible score. One
multiplication per anchor component then adds to the scores of all of them, and shifts and masks take the
exact scores apart again. The wide integers stay below 2 ** 53, where doubles are exact, so that the product
of whole blocks is one matrix product.

Rows are packed into blocks of bounded size. Every block of anchors meets every block of rows; a task keeps
only the best results of its anchors while the blocks of rows stream past, so memory and results stay bounded.

Rows with a null id or label, and vectors that are null, empty, hold null or non-finite components or reach
2 ** 25 steps take no part. Vectors are compared with those of their own length. Ties go to the smaller id,
and rows that share an id count once. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.ball_tree import whole_steps
from candlewick.workspace import materialize

#: Vector components in a block, and in how many lanes the blocks of rows pass a block of anchors.
BLOCK_VALUES, LANES = 1 << 20, 64
#: Scores worked out at a time.
SCORES_AT_ONCE = 1 << 22
EXACT_BITS = 53
LARGEST_STEP = 1 << 25
PACKED = "width int, part int, ids binary, labels binary, positives binary, levels binary, vectors binary"
HITS = "anchor_id long, positive_id long, positive_score long, id long, score long"


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all ``anchors`` with all ``rows``, both matrices of whole numbers."""
    shift_a, shift_r = -int(anchors.min(initial=0)), -int(rows.min(initial=0))
    a, r = anchors.astype(np.int64) + shift_a, rows.astype(np.int64) + shift_r
    width = anchors.shape[1]
    bits = max(1, (width * int(a.max(initial=0)) * int(r.max(initial=0))).bit_length())
    fields = max(1, EXACT_BITS // bits)
    per_field = -(-len(r) // fields)
    wide = np.zeros((per_field, width), dtype=np.int64)
    for field in range(fields):
        part = r[field * per_field:(field + 1) * per_field]
        wide[:len(part)] += part << field * bits
    kind = np.float64 if bits <= EXACT_BITS else np.int64
    product = (a.astype(kind) @ wide.T.astype(kind)).astype(np.int64)
    mask = (1 << bits) - 1
    scores = np.concatenate([product >> field * bits & mask for field in range(fields)], axis=1)[:, :len(r)]
    return scores - shift_a * r.sum(axis=1) - shift_r * (a.sum(axis=1) - width * shift_a)[:, None]


def first_k(ask: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first k results of each ask: highest scores first, ties by smaller id."""
    order = np.lexsort((ids, -scores, ask))
    asks = ask[order]
    return order[np.arange(len(order)) - np.searchsorted(asks, asks) < k]


class Block:
    """Rows unpacked from one line of a packed table."""

    def __init__(self, row: dict):
        self.key = (row["width"], row["block"], row["lane"])
        read = lambda name, kind: np.frombuffer(row[name] or b"", dtype=kind)
        self.ids, self.labels = read("ids", np.int64), read("labels", np.int64)
        self.positives, self.levels = read("positives", np.int64), read("levels", np.int64)
        self.vectors = read("vectors", np.int32).reshape(-1, row["width"])


class Search:
    """The best results so far for a block of asks."""

    def __init__(self, asks: Block, k: int, window: tuple[int, int] | None):
        self.asks, self.k, self.window = asks, k, window
        self.ask, self.ids, self.scores = (np.empty(0, np.int64) for _ in range(3))

    def meet(self, rows: Block) -> None:
        found = [(self.ask, self.ids, self.scores)]
        step = max(1, SCORES_AT_ONCE // max(1, len(rows.ids)))
        for start in range(0, len(self.asks.ids), step):
            part = slice(start, start + step)
            scores = packed_scores(self.asks.vectors[part], rows.vectors)
            same = self.asks.labels[part, None] == rows.labels
            if self.window is None:
                fits = same & (self.asks.ids[part, None] != rows.ids)
            else:
                level = self.asks.levels[part, None]
                fits = ~same & (self.window[0] * level <= 100 * scores) & (100 * scores <= self.window[1] * level)
            scores = np.where(fits, scores, np.iinfo(np.int64).min)
            least = np.partition(scores, -self.k, axis=1)[:, -self.k] if scores.shape[1] > self.k else scores.min(axis=1, initial=0)
            ask, row = np.nonzero(fits & (scores >= least[:, None]))
            found.append((ask + start, rows.ids[row], scores[ask, row]))
        ask, ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        best = first_k(ask, ids, scores, self.k)
        self.ask, self.ids, self.scores = ask[best], ids[best], scores[best]

    def results(self) -> pa.RecordBatch:
        a = self.asks
        positives, levels = (x if len(x) else np.zeros(len(a.ids), np.int64) for x in (a.positives, a.levels))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (a.ids[self.ask], positives[self.ask], levels[self.ask], self.ids, self.scores)],
                                          names=["anchor_id", "positive_id", "positive_score", "id", "score"])


def _parts(rows: DataFrame) -> int:
    return max(1, math.ceil((rows.agg(F.sum(F.size("vector"))).first()[0] or 0) / BLOCK_VALUES))


def _packed(rows: DataFrame, parts: int, asks: bool) -> DataFrame:
    """``rows(id, label, vector)`` in blocks dealt by a hash of the id; asks also have ``positive_id, positive_score``."""

    def pack(table: pa.Table) -> pa.Table:
        width, part = table["width"][0].as_py(), table["part"][0].as_py()
        read = lambda name: table[name].to_numpy().astype(np.int64)
        ids, labels = read("id"), read("label")
        vectors = np.array(table["vector"].combine_chunks().flatten()).reshape(-1, width).astype(np.int32)
        extra = [read("positive_id"), read("positive_score")] if asks else []
        keep = np.arange(len(ids))
        if not asks and len(np.unique(ids)) < len(ids):  # of rows that share an id, the smallest label and vector stay
            keep = np.lexsort((*vectors.T[::-1], labels, ids))
            keep = keep[np.r_[True, np.diff(ids[keep]) != 0]]
        data = [x[keep].tobytes() for x in (ids, labels, *extra)] + [None] * (2 - len(extra)) + [vectors[keep].tobytes()]
        names = ["ids", "labels", "positives", "levels", "vectors"]
        return pa.table({"width": pa.array([width], pa.int32()), "part": pa.array([part], pa.int32())} | {n: pa.array([x], pa.binary()) for n, x in zip(names, data, strict=True)})

    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    return rows.withColumn("width", F.size("vector")).withColumn("part", part).groupBy("width", "part").applyInArrow(pack, PACKED)


def _search(asks: DataFrame, rows: DataFrame, parts: int, k: int, window: tuple[int, int] | None) -> DataFrame:
    """The best k rows for every ask, from all packed ``rows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row)
                if row["asks"]:
                    if search:
                        yield search.results()
                    search = Search(block, k, window)
                elif search and search.asks.key == block.key:
                    search.meet(block)
        if search:
            yield search.results()

    blocks, lanes = _parts(asks), min(parts, LANES)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = ["ids", "labels", "positives", "levels", "vectors"]
    asking = _packed(asks, blocks, True).select("width", F.col("part").alias("block"), every(lanes).alias("lane"), F.lit(True).alias("asks"), *data)
    passing = rows.select("width", every(blocks).alias("block"), (F.col("part") % lanes).alias("lane"), F.lit(False).alias("asks"), *data)
    key = ["width", "block", "lane"]
    met = asking.unionAll(passing).repartition(blocks * lanes, *key).sortWithinPartitions(*key, F.desc("asks"))
    hits = met.mapInArrow(run, HITS)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(df: DataFrame, anchors, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256,
         vector: str = "embedding", label: str = "label", row_id: str = "vec_id") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``anchors`` is a condition on ``df`` that picks the anchors. For each anchor and each of its best ``positives``
    the first ``negatives`` rows of other labels are returned whose score lies within ``window``, in percent of the
    positive's score. Scores are inner products of components in whole steps of ``1 / scale``.
    """
    rows = df.select(F.col(row_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                     whole_steps(F.col(vector), scale).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    small = F.forall("vector", lambda x: (x > -LARGEST_STEP) & (x < LARGEST_STEP))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & small)
    parts = _parts(rows)
    packed = materialize(_packed(rows.drop("asks"), parts, False))
    asks = rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    none = F.lit(0).cast("long")
    close = _search(asks.select("*", none.alias("positive_id"), none.alias("positive_score")), packed, parts, positives, None)
    close = materialize(close.select(F.col("anchor_id").alias("id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    found = _search(asks.join(close, "id"), packed, parts, negatives, window)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

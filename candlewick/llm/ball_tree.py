"""Exact top-k search by inner product, with ball trees and branch and bound.

Vectors are dealt into shards of bounded size. Each shard becomes one ball tree: its vectors are halved
again and again along their widest direction, and every node has a centre and a radius. No vector of a
node can have a higher inner product with a query than ``query . centre + |query| * radius``.

Trees are built once and stored. Queries are handled in blocks, which pass by the trees. A block first searches one pilot
shard, which gives each query a score that its k-th best result must reach; that score goes along to all other
shards. Within a tree a query first visits the leaf with its highest bound. The other leaves follow by the highest
bound that any query of the block has for them, and a query skips every node whose bound is below its k-th score.

Vectors that are null, empty or hold null or non-finite components take no part. Vectors are compared
with those of their own length. Ties go to the smaller id. Rows that share an id count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.workspace import materialize

SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 8192, 1024, 128
PACKED = "width int, part int, ids binary, vectors binary, centres binary, radii binary"
HITS = "width int, part int, query_id long, vec_id long, score long"


def whole_steps(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for vectors that take no part."""
    usable = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


class BallTree:
    """A full binary tree over vectors: the nodes of a level are equal runs of the sorted rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, nodes: list[tuple[np.ndarray, np.ndarray]]):
        self.ids, self.vectors, self.nodes, self.levels = ids, vectors, nodes, len(nodes) - 1

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> BallTree:
        levels = max(0, math.ceil(math.log2(max(1, len(ids)) / LEAF_ROWS)))
        order = np.arange(len(ids))
        for level in range(levels):
            for a, b in cls.runs(len(ids), level):
                rows = order[a:b]
                spread = vectors[rows] - vectors[rows].mean(axis=0)
                far = spread[np.argmax((spread**2).sum(axis=1))]
                order[a:b] = rows[np.argsort(spread @ far, kind="stable")]
        ids, vectors, nodes = ids[order], vectors[order], []
        for level in range(levels + 1):
            runs = cls.runs(len(ids), level)
            centres = np.array([vectors[a:b].mean(axis=0) for a, b in runs])
            radii = np.array([np.sqrt(((vectors[a:b] - c) ** 2).sum(axis=1).max()) for (a, b), c in zip(runs, centres, strict=True)])
            nodes.append((centres, radii))
        return cls(ids, vectors, nodes)

    def pack(self) -> dict[str, bytes]:
        return {"ids": self.ids.tobytes(), "vectors": self.vectors.astype(np.int64).tobytes(),
                "centres": np.concatenate([c for c, _ in self.nodes]).tobytes(), "radii": np.concatenate([r for _, r in self.nodes]).tobytes()}

    @classmethod
    def unpack(cls, row: dict) -> BallTree:
        centres, radii = np.frombuffer(row["centres"]).reshape(-1, row["width"]), np.frombuffer(row["radii"])
        starts = [(1 << level) - 1 for level in range((len(radii) + 1).bit_length())]
        nodes = [(centres[a:b], radii[a:b]) for a, b in zip(starts, starts[1:])]
        return cls(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], np.int64).reshape(-1, row["width"]).astype(np.float64), nodes)

    @staticmethod
    def runs(n: int, level: int) -> list[tuple[int, int]]:
        cuts = [n * i >> level for i in range((1 << level) + 1)]
        return list(zip(cuts, cuts[1:]))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best k of the tree for each query, as far as they reach its ``floor``.

        Unfilled places have the score -inf.
        """
        best = np.full((len(queries), k), -np.inf)
        names = np.full((len(queries), k), np.iinfo(np.int64).max)
        norms = np.sqrt((queries**2).sum(axis=1))
        alive = np.ones((len(queries), 1), dtype=bool)
        for level, (centres, radii) in enumerate(self.nodes):
            bound = queries @ centres.T + norms[:, None] * radii
            bound += 1e-9 * np.abs(bound) + 1e-6  # rounding must not hide a tie
            alive = (np.repeat(alive, 2, axis=1) if level else alive) & (bound >= floor[:, None])
        runs = self.runs(len(self.ids), self.levels)

        def visit(leaf: int, rows: np.ndarray) -> None:
            a, b = runs[leaf]
            rows = rows[bound[rows, leaf] >= np.maximum(floor[rows], best[rows, -1])]
            scores = queries[rows] @ self.vectors[a:b].T
            scores[query_ids[rows, None] == self.ids[None, a:b]] = -np.inf
            scores[scores < floor[rows, None]] = -np.inf
            some = (scores >= np.maximum(best[rows, -1], -1e300)[:, None]).any(axis=1)
            rows, scores = rows[some], scores[some]
            both = np.concatenate([best[rows], scores], axis=1)
            who = np.concatenate([names[rows], np.broadcast_to(self.ids[a:b], scores.shape)], axis=1)
            order = np.lexsort((who, -both), axis=-1)[:, :k]
            best[rows], names[rows] = np.take_along_axis(both, order, axis=1), np.take_along_axis(who, order, axis=1)

        first = np.where(alive, bound, -np.inf).argmax(axis=1)
        for leaf in np.unique(first):
            visit(leaf, np.flatnonzero((first == leaf) & alive[:, leaf]))
        for leaf in np.argsort(-np.where(alive, bound, -np.inf).max(axis=0, initial=-np.inf)):
            visit(leaf, np.flatnonzero((first != leaf) & alive[:, leaf]))
        return names, best


def _packed(rows: DataFrame, parts: int, trees: bool) -> DataFrame:
    """One row for each part of ``rows(id, vector)``, dealt by a hash of the id, as a tree if asked for."""

    def pack(table: pa.Table) -> pa.Table:
        width, part = table["width"][0].as_py(), table["part"][0].as_py()
        ids, first = np.unique(table["id"].to_numpy(), return_index=True)
        vectors = np.array(table["vector"].combine_chunks().flatten()).reshape(-1, width)[first]
        data = BallTree.build(ids, vectors.astype(np.float64)).pack() if trees else {"ids": ids.tobytes(), "vectors": vectors.astype(np.int64).tobytes(), "centres": None, "radii": None}
        return pa.table({"width": pa.array([width], pa.int32()), "part": pa.array([part], pa.int32())} | {n: pa.array([v], pa.binary()) for n, v in data.items()})

    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    return rows.select("id", "vector", F.size("vector").alias("width"), part.alias("part")).groupBy("width", "part").applyInArrow(pack, PACKED)


def _search(asking: DataFrame, trees: DataFrame, shards: int, k: int) -> DataFrame:
    """Hits of query blocks ``(width, block, query_ids, queries, floor, part)`` in the tree of their ``part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, key = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["centres"] is not None:
                    tree, key = BallTree.unpack(row), (row["width"], row["part"])
                elif key == (row["width"], row["part"]):
                    yield search(tree, row)

    def search(tree: BallTree, row: dict) -> pa.RecordBatch:
        query_ids = np.frombuffer(row["ids"], dtype=np.int64)
        queries = np.frombuffer(row["vectors"], dtype=np.int64).reshape(-1, row["width"]).astype(np.float64)
        floor = np.frombuffer(row["floor"], dtype=np.float64) if row["floor"] else np.full(len(query_ids), -np.inf)
        names, best = tree.search(query_ids, queries, k, floor)
        i, j = np.nonzero(best > -np.inf)
        columns = [np.full(len(i), row["width"], np.int32), np.full(len(i), row["block"], np.int32), query_ids[i], names[i, j], best[i, j].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["width", "part", "query_id", "vec_id", "score"])

    none = F.lit(None).cast("binary")
    passing = asking.select("width", "part", "block", F.col("query_ids").alias("ids"), F.col("queries").alias("vectors"), none.alias("centres"), none.alias("radii"), "floor")
    standing = trees.select("width", "part", F.lit(-1).alias("block"), "ids", "vectors", "centres", "radii", none.alias("floor"))
    return standing.unionAll(passing).repartition(shards, "width", "part").sortWithinPartitions("width", "part", "block").mapInArrow(run, HITS)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 64, vector: str = "embedding", row_id: str = "vec_id") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k highest inner products of each query with other rows.

    Components are first turned into whole steps of ``1 / scale``, so scores are exact integers (below
    2 ** 53). ``queries`` has the same columns as ``vectors``; a query never finds the row with its own id.
    """

    def prepared(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(row_id).cast("long").alias("id"), whole_steps(F.col(vector), scale).alias("vector"))
        return rows.where("id is not null and vector is not null")

    rows, asked = prepared(vectors), prepared(queries)
    shards = max(1, math.ceil(rows.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(asked.count() / QUERY_ROWS))
    trees = materialize(_packed(rows, shards, True))
    asking = materialize(_packed(asked, blocks, False).select("width", F.col("part").alias("block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")))
    pilot = F.pmod("block", F.lit(shards)).cast("int")
    first = materialize(_search(asking.select("*", pilot.alias("part"), F.lit(None).cast("binary").alias("floor")), trees, shards, k))

    def reached(table: pa.Table) -> pa.Table:
        """The k-th score of each query of a block in its pilot shard, in the order of the block's queries."""
        own, hits = table.filter(pa.compute.is_valid(table["query_ids"])), table.filter(pa.compute.is_valid(table["query_id"]))
        ids = np.frombuffer(own["query_ids"][0].as_py(), dtype=np.int64)
        at, floor = np.searchsorted(ids, hits["query_id"].to_numpy()), np.full(len(ids), np.inf)
        np.minimum.at(floor, at, hits["score"].to_numpy().astype(np.float64))
        floor[np.bincount(at, minlength=len(ids)) < k] = -np.inf
        return pa.table({"width": own["width"], "block": own["block"], "floor": [floor.tobytes()]})

    empty = F.lit(None)
    told = asking.select("width", "block", "query_ids", empty.cast("long").alias("query_id"), empty.cast("long").alias("score"))
    told = told.unionAll(first.select("width", F.col("part").alias("block"), empty.cast("binary").alias("query_ids"), "query_id", "score"))
    floors = told.groupBy("width", "block").applyInArrow(reached, "width int, block int, floor binary")
    others = asking.join(floors, ["width", "block"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("part") != pilot)
    hits = first.unionAll(_search(others, trees, shards, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Near-duplicate vectors, found through an inverted multi-index.

Index: vectors have length one and are cut into two halves. Each half has a codebook of its own, and the pairs of
codes form a grid of cells. A vector lies in the cell of its nearest codes. To find its near duplicates it visits
the cells around it by ascending distance, walking along both sorted lists of codes, until enough cells are visited
for the target recall. How far that is, is learned: vectors of a sample are moved, in random directions, to the
lowest similarity that still counts, and the search must reach the cells where they land. A pair is looked for
from its higher cell only, so it is met once. All pairs met are then verified in double precision.

Large groups: equal vectors are searched as one. Dense balls, found in the sample, hold vectors of which any two
are similar enough by the triangle inequality; these are counted and never compared with each other. Full cells
are cut into blocks, and every block of visitors meets every block of residents. Tasks return how many links a
vector has and one connection to its group, never pairs.

The sample holds at most ``SAMPLE_VALUES`` components, whatever the size of the table. Every vector is indexed.

Vectors that are null, empty or zero, or hold null or non-finite components, and rows without an id have no links.
Vectors of different length are never similar. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components
from candlewick.workspace import materialize

SAMPLE_VALUES = 1 << 20
#: Vectors that a cell should hold, and codes of a codebook at most.
CELL_ROWS, MOST_CODES = 64, 256
#: Rows on each side of a comparison.
BLOCK_ROWS = 2048
#: Sampled vectors compared with each other to find dense balls, and how many make one.
DENSE_SAMPLE, DENSE_ROWS = 4096, 16
NO_BALL = -1


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; large components are scaled down first, so that squares stay finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _distances(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.maximum((rows**2).sum(axis=1)[:, None] - 2 * rows @ codes.T + (codes**2).sum(axis=1), 0)


def _codebook(rows: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """K-means centres of ``rows``."""
    codes = rows[rng.choice(len(rows), size, replace=False)]
    for _ in range(10):
        nearest = _distances(rows, codes).argmin(axis=1)
        counts, sums = np.bincount(nearest, minlength=size), np.zeros_like(codes)
        np.add.at(sums, nearest, rows)
        codes = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], codes)
    return codes


@dataclass
class MultiIndex:
    """``codes``: a codebook for each half; ``balls``: centres of dense balls; ``reach``: how much farther than
    its own cell a vector looks; ``closeness``: similarity to a centre that puts a vector into its ball."""

    width: int
    codes: tuple[np.ndarray, np.ndarray]
    balls: np.ndarray
    reach: float
    closeness: float

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.width // 2
        return _distances(vectors[:, :half], self.codes[0]), _distances(vectors[:, half:], self.codes[1])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.distances(vectors)
        return first.argmin(axis=1) * len(self.codes[1]) + second.argmin(axis=1)

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, cell)`` for every cell that a row visits: its own and lower ones within reach."""
        first, second = self.distances(vectors)
        own, n = self.cells(vectors), len(self.codes[1])
        order1, order2 = first.argsort(axis=1), second.argsort(axis=1)
        first, second = (np.take_along_axis(d - d.min(axis=1, keepdims=True), o, axis=1) for d, o in ((first, order1), (second, order2)))
        found = [(np.arange(len(vectors)), own)]
        for i in range(first.shape[1]):
            for j in range(second.shape[1]):
                rows = np.flatnonzero(first[:, i] + second[:, j] <= self.reach)
                if len(rows) == 0:
                    break
                cells = order1[rows, i] * n + order2[rows, j]
                lower = cells < own[rows]
                found.append((rows[lower], cells[lower]))
            if j == 0 and len(rows) == 0:
                break
        rows, cells = (np.concatenate(x) for x in zip(*found, strict=True))
        return rows, cells

    def ball(self, vectors: np.ndarray) -> np.ndarray:
        if len(self.balls) == 0:
            return np.full(len(vectors), NO_BALL)
        close = vectors @ self.balls.T
        return np.where(close.max(axis=1) >= self.closeness, close.argmax(axis=1), NO_BALL)


def _dense_balls(sample: np.ndarray, similarity: float) -> np.ndarray:
    """Centres of groups of similar vectors in the sample, the largest first."""
    left, centres = sample[:DENSE_SAMPLE], []
    linked = (left @ left.T) >= similarity
    while True:
        degree = linked.sum(axis=1)
        if len(left) == 0 or degree.max() < DENSE_ROWS:
            return np.array(centres).reshape(-1, sample.shape[1])
        group = linked[degree.argmax()]
        centres.append(unit(left[group].mean(axis=0, keepdims=True))[0])
        left, linked = left[~group], linked[~group][:, ~group]


def fit(sample: np.ndarray, rows: int, similarity: float, recall: float) -> MultiIndex:
    """An index for ``rows`` vectors from a sample of them, all of length one."""
    rng, width = np.random.default_rng(7), sample.shape[1]
    size = min(MOST_CODES, len(sample), max(1, round(math.sqrt(rows / CELL_ROWS))))
    half = width // 2
    closeness = math.cos(math.acos(similarity) / 2) + 1e-9
    index = MultiIndex(width, (_codebook(sample[:, :half], size, rng), _codebook(sample[:, half:], size, rng)), _dense_balls(sample, similarity), 0.0, closeness)
    start = sample[rng.choice(len(sample), 1 << 14)]
    aside = rng.normal(size=start.shape)
    aside -= (aside * start).sum(axis=1, keepdims=True) * start
    moved = similarity * start + math.sqrt(1 - similarity**2) * aside / np.maximum(np.sqrt((aside**2).sum(axis=1, keepdims=True)), 1e-300)
    first, second = index.distances(start)
    to, at = index.cells(moved), np.arange(len(start))
    farther = first[at, to // size] + second[at, to % size] - first.min(axis=1) - second.min(axis=1)
    index.reach = float(np.quantile(farther, recall)) + 1e-12
    return index


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors of length one, filled up with zeros to ``width``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes, flat = pa.compute.list_value_length(column).to_numpy(), column.flatten().to_numpy().astype(np.float64)
    if (sizes == width).all():
        return unit(flat.reshape(-1, width))
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return unit(out)


def _place(distinct: DataFrame, index: MultiIndex) -> DataFrame:
    """Add each vector's cell, ball and visited cells."""

    def run(batches):
        for batch in batches:
            vectors = _matrix(batch["vector"], index.width)
            rows, cells = index.visits(vectors)
            visits = np.split(cells[np.argsort(rows, kind="stable")], np.cumsum(np.bincount(rows, minlength=len(vectors)))[:-1]) if len(vectors) else []
            full = pa.compute.list_value_length(batch["vector"]).to_numpy() == index.width  # as long as the balls
            new = [pa.array(index.cells(vectors), pa.int32()), pa.array(np.where(full, index.ball(vectors), NO_BALL), pa.int32()), pa.array(visits, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(batch.columns + new, names=[*batch.schema.names, "home", "ball", "visits"])

    kind = distinct.schema["vector"].dataType.simpleString()
    return distinct.mapInArrow(run, f"vector {kind}, id long, copies long, digest long, home int, ball int, visits array<int>")


def _groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the two sides of a link matrix, a number shared by all that are connected."""
    rows, columns = linked.shape
    none = rows + columns
    a, b = np.arange(rows), np.full(columns, none)
    while True:
        b_new = np.minimum(b, np.where(linked, a[:, None], none).min(axis=0, initial=none))
        a_new = np.minimum(a, np.where(linked, b_new, none).min(axis=1, initial=none))
        if (a_new == a).all() and (b_new == b).all():
            return a, b
        a, b = a_new, b_new


def _compare(met: DataFrame, similarity: float) -> DataFrame:
    """Links of the visitors of a block with its residents: their number by vector, and one connection each."""

    def run(table: pa.Table) -> pa.Table:
        width, cell = table["width"][0].as_py(), table["cell"][0].as_py()
        visiting = table["visiting"].to_numpy()
        sides = [{n: table[n].to_numpy()[side] for n in ("id", "digest", "copies", "home", "name_id", "name_digest")} for side in (visiting, ~visiting)]
        vectors = _matrix(table["vector"], width)
        a, b = sides
        linked = vectors[visiting] @ vectors[~visiting].T >= similarity
        # two residents of the cell visit each other; the higher one counts
        later = (a["id"][:, None] > b["id"]) | ((a["id"][:, None] == b["id"]) & (a["digest"][:, None] > b["digest"]))
        linked &= (a["home"] != cell)[:, None] | later
        groups = _groups(linked)
        out = []
        for side, other, links, group in ((a, b, linked, groups[0]), (b, a, linked.T, groups[1])):
            some = np.flatnonzero(links.any(axis=1))
            root = group[some]  # a visitor
            out.append([side["id"][some], side["digest"][some], links[some] @ other["copies"], side["name_id"][some], side["name_digest"][some], a["name_id"][root], a["name_digest"][root]])
        return pa.table([np.concatenate(x).astype(np.int64) for x in zip(*out, strict=True)], names=["id", "digest", "links", "name_id", "name_digest", "to_id", "to_digest"])

    return met.groupBy("width", "cell", "part", "block", "chunk").applyInArrow(run, "id long, digest long, links long, name_id long, name_digest long, to_id long, to_digest long")


def _meetings(placed: DataFrame) -> DataFrame:
    """Visitors and residents side by side, by cell, ball of the residents, and blocks of both."""
    asking = placed.withColumn("cell", F.explode("visits"))
    residents = placed.groupBy("width", F.col("home").alias("cell"), F.col("ball").alias("part")).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    layout = residents.join(asking.groupBy("width", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("chunks")), ["width", "cell"])
    layout = materialize(layout)  # at most one row for each cell and ball
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    dealt = lambda n: F.pmod(F.col("digest"), F.col(n))
    columns = ["width", "cell", "part", "id", "digest", "copies", "home", "name_id", "name_digest", "vector"]
    visitors = asking.join(layout, ["width", "cell"]).where((F.col("part") == NO_BALL) | (F.col("part") != F.col("ball")))
    visitors = visitors.select(*columns, every("blocks").alias("block"), dealt("chunks").alias("chunk"), F.lit(True).alias("visiting"))
    hosts = placed.withColumn("cell", F.col("home")).withColumn("part", F.col("ball")).join(layout, ["width", "cell", "part"])
    return visitors.unionAll(hosts.select(*columns, dealt("blocks").alias("block"), every("chunks").alias("chunk"), F.lit(False).alias("visiting")))


def near_duplicates(df: DataFrame, similarity: float = 0.95, recall: float = 0.99, vector: str = "embedding", row_id: str = "vec_id") -> DataFrame:
    """``(row_id, n_links, component_id, kept)`` for every row of ``df``.

    ``n_links`` counts the other rows whose cosine with the row is at least ``similarity``; ``component_id`` is the
    smallest id reachable over such links, and ``kept`` tells whether that is the row itself. At least the share
    ``recall`` of all links is expected to be found; no link below ``similarity`` is.
    """
    rows = df.select(F.col(row_id).cast("long").alias("id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = rows.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = materialize(distinct.withColumn("digest", F.xxhash64("vector")))
    n, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    defaults = [F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")]
    if not n:
        return rows.select(F.col("id").alias(row_id), *defaults)
    sample = distinct.select("vector", "digest").orderBy("digest", "vector").limit(max(2, SAMPLE_VALUES // width)).select("vector").toArrow()
    index = fit(_matrix(sample["vector"], width), n, similarity, recall)
    placed = materialize(_place(distinct, index).withColumn("width", F.size("vector")))
    balls = placed.where(F.col("ball") != NO_BALL).groupBy("ball").agg(F.sum("copies").alias("held"), F.min(F.struct("id", "digest")).alias("first"))
    own = F.struct("id", "digest")
    # one row for each ball, at most DENSE_SAMPLE / DENSE_ROWS
    named = placed.join(F.broadcast(balls), "ball", "left").withColumn("name", F.coalesce("first", own)).withColumn("alike", F.coalesce("held", "copies") - 1)
    named = named.select("*", F.col("name.id").alias("name_id"), F.col("name.digest").alias("name_digest"))
    links = materialize(_compare(_meetings(named), similarity))
    edges = links.select(F.struct(F.col("name_id").alias("id"), F.col("name_digest").alias("digest")).alias("a"), F.struct(F.col("to_id").alias("id"), F.col("to_digest").alias("digest")).alias("b"))
    joined = connected_components(edges).withColumnRenamed("node", "name")
    counts = links.groupBy("id", "digest").agg(F.sum("links").alias("links"))
    found = named.select("vector", "id", "digest", "name", "alike").join(counts, ["id", "digest"], "left").join(joined, "name", "left")
    found = found.select("vector", (F.col("alike") + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "name")["id"].alias("component"))
    out = rows.withColumn("key", F.when(usable, F.col("vector"))).join(found.withColumnRenamed("vector", "key"), "key", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(row_id), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))

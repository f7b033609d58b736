"""Ranked lexical search that groups documents by which terms of a query they hold.

For each query item, every document gets a mask with one bit for each of the item's terms that it holds. All
documents with the same mask share an upper bound of their score: for each of its terms, the highest value that
any document reaches. Masks are worked off by descending bound, and a search is over as soon as no further mask
can reach the k-th best score. Only documents of the masks worked off are scored.

Terms are runs of ASCII letters and digits and of any non-ASCII characters; only A-Z are lower-cased. A term's
weight follows from how few documents hold it, and its repetitions in a document count ever less, the more so
in long documents. All scores are whole numbers.

Documents are read once for each block of items, to keep the item terms that each of them holds; ranking works on
those. Items are taken in blocks of bounded size, so any number of them can be asked. What a task returns
is the best k of each item, whatever the number of its documents.

Null and empty documents hold no term and are never found. Each row counts as a document of its own; rows without
an id count for the weights but are not returned. Each row of the items is ranked for itself, and items without
terms find nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.workspace import materialize

#: Terms and what parts them, in lower-cased UTF-8, where all bytes of non-ASCII characters are above 0x7f.
TERM, GAP = re.compile(rb"[0-9a-z\x80-\xff]+"), re.compile(rb"[^0-9A-Za-z\x80-\xff]")
#: Bytes of a text that are taken apart at a time.
BYTES_AT_ONCE = 1 << 20
#: Different terms of the items that are ranked together.
TERMS_AT_ONCE = 1_000_000
#: Item terms held by the documents that a task ranks at a time.
POSTINGS_AT_ONCE = 1 << 21
#: Documents scored before the bound is looked at again; doubled each time.
FIRST_SCORED = 64
SCALE, LENGTH_SHARE = 1_000_000_000, 75
INDEX = "id long, n_terms long, terms array<int>, counts array<int>"


def terms_of(text: bytes | None) -> Counter:
    """How often a text in UTF-8 holds each of its terms."""
    text, found, start = text or b"", Counter(), 0
    while start < len(text):
        gap = GAP.search(text, start + BYTES_AT_ONCE)
        stop = gap.start() if gap else len(text)
        found.update(TERM.findall(text[start:stop].lower()))
        start = stop
    return found


def weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _index(documents: DataFrame, numbers: dict[bytes, int], text: str, row_id: str) -> DataFrame:
    """For each document with terms, how many it has and which of ``numbers`` it holds how often."""
    schema = pa.schema([("id", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row_id, value in zip(batch.column(0), batch.column(1), strict=True):
                words = terms_of(value.as_py())
                if words:
                    held = sorted((numbers[w], n) for w, n in words.items() if w in numbers)
                    rows.append({"id": row_id.as_py(), "n_terms": words.total(), "terms": [t for t, _ in held], "counts": [n for _, n in held]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return documents.select(F.col(row_id).cast("long"), F.col(text).cast("binary")).mapInArrow(run, INDEX)


class Ranking:
    """The best k documents so far for each of a block of items.

    ``items``: for each item its term numbers and how often it has each. ``weights``: by term number.
    """

    def __init__(self, items: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, k: int):
        self.items, self.weights, self.k = items, weights, k
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]

    def add(self, ids: np.ndarray, lengths: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Rank more documents. Document ``i`` holds ``terms[starts[i]:starts[i + 1]]``."""
        owner = np.repeat(np.arange(len(ids)), np.diff(starts))
        values = SCALE * counts // (1000 * counts + 8 * lengths[owner])
        by_term = np.argsort(terms, kind="stable")
        ordered, holders, reached = terms[by_term], owner[by_term], values[by_term]
        present, first = np.unique(ordered, return_index=True)
        ends = np.r_[first[1:], len(ordered)]
        highest = np.maximum.reduceat(reached, first) if len(first) else first
        for i, (wanted, times) in enumerate(self.items):
            at = np.searchsorted(present, wanted)
            held = np.flatnonzero((at < len(present)) & (present[np.minimum(at, len(present) - 1)] == wanted)) if len(present) else []
            if len(held) == 0:
                continue
            factor = times[held] * self.weights[wanted[held]]
            runs = [slice(first[a], ends[a]) for a in at[held]]
            self._rank(i, ids, runs, factor, highest[at[held]], holders, reached)

    def _rank(self, item: int, ids: np.ndarray, runs: list[slice], factor: np.ndarray, highest: np.ndarray, holders: np.ndarray, reached: np.ndarray) -> None:
        masks = np.zeros((len(ids), -(-len(runs) // 8)), dtype=np.uint8)
        for bit, run in enumerate(runs):
            masks[holders[run], bit // 8] |= np.uint8(1 << bit % 8)
        found = np.flatnonzero(masks.any(axis=1))
        wide = np.zeros((len(found), -(-masks.shape[1] // 8) * 8), dtype=np.uint8)
        wide[:, :masks.shape[1]] = masks[found]
        words = wide.view(np.uint64)
        keys = words[:, 0] if words.shape[1] == 1 else wide.view(f"V{wide.shape[1]}")[:, 0]
        _, sample, group = np.unique(keys, return_index=True, return_inverse=True)
        bits = np.unpackbits(wide[sample], axis=1, bitorder="little", count=len(runs))
        bound = (bits @ (factor * highest).astype(np.float64))[group]  # sums of whole numbers below 2 ** 53
        order = np.argsort(-bound, kind="stable")
        start, size = 0, max(FIRST_SCORED, self.k)
        names, scores = self.best[item]
        while start < len(order) and (len(scores) < self.k or bound[order[start]] >= scores[-1]):
            some = found[order[start:start + size]]
            place = np.full(len(ids), -1)
            place[some] = np.arange(len(some))
            total = np.zeros(len(some), dtype=np.int64)
            for run, f in zip(runs, factor, strict=True):
                to = place[holders[run]]
                hit = to >= 0
                total[to[hit]] += f * reached[run][hit]
            names, scores = np.r_[names, ids[some]], np.r_[scores, total]
            top = np.lexsort((names, -scores))[:self.k]
            names, scores = names[top], scores[top]
            start, size = start + size, size * 2
        above = scores > 0
        self.best[item] = names[above], scores[above]


def _rank_block(documents: DataFrame, items: list[tuple[object, Counter]], item_type: str, k: int, text: str, row_id: str) -> DataFrame:
    numbers = {t: n for n, t in enumerate(sorted(set().union(*(c for _, c in items))))}
    index = materialize(_index(documents, numbers, text, row_id))
    holding = np.zeros(len(numbers), dtype=np.int64)
    for term, n in index.select(F.explode("terms").alias("t")).groupBy("t").count().toLocalIterator():  # at most TERMS_AT_ONCE rows
        holding[term] = n
    total, all_terms = index.agg(F.count("*"), F.sum("n_terms")).first()
    weights = np.array([weight(total, int(n)) for n in holding], dtype=np.int64)
    asked = [(np.array(sorted(numbers[t] for t in c), dtype=np.int64), np.array([c[t] for t in sorted(c)], dtype=np.int64)) for _, c in items]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(asked, weights, k)
        for batch in batches:
            batch = batch.filter(pa.compute.is_valid(batch["id"]))
            starts = np.r_[0, np.cumsum(pa.compute.list_value_length(batch["terms"]).to_numpy(zero_copy_only=False))].astype(np.int64)
            ids, terms, counts = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (batch["id"], batch["terms"].flatten(), batch["counts"].flatten()))
            lengths = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * total // all_terms for n in batch["n_terms"].to_pylist()], dtype=np.int64)
            a = 0
            while a < len(ids):
                b = max(a + 1, int(np.searchsorted(starts, starts[a] + POSTINGS_AT_ONCE, side="right")) - 1)
                held = slice(starts[a], starts[b])
                ranking.add(ids[a:b], lengths[a:b], starts[a:b + 1] - starts[a], terms[held], counts[held])
                a = b
        found = [(i, *x) for i, best in enumerate(ranking.best) for x in zip(*best, strict=True)]
        item, names, scores = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(names, pa.int64()), pa.array(scores, pa.int64())], names=["item", "doc_id", "score"])

    hits = index.where(F.size("terms") > 0).mapInArrow(run, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = documents.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], f"item int, item_id {item_type}")
    return best.join(names, "item").select("item_id", "rank", "doc_id", "score")


def rank(documents: DataFrame, items: DataFrame, k: int = 10, text: str = "text", row_id: str = "doc_id", item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the k best documents for each item, ties by smaller id."""
    item_type = items.schema[item_id].dataType.simpleString()
    results, block, held = [], [], 0

    def close_block() -> None:
        results.append(_rank_block(documents, block, item_type, k, text, row_id))

    for item, words in items.select(item_id, F.col(item_text).cast("binary")).toLocalIterator():
        terms = terms_of(words)
        if block and held + len(terms) > TERMS_AT_ONCE:
            close_block()
            block, held = [], 0
        block, held = [*block, (item, terms)], held + len(terms)
    if block:
        close_block()
    if not results:
        return documents.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    out = results[0]
    for more in results[1:]:
        out = out.unionAll(more)
    return out

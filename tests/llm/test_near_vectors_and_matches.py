"""Near-duplicate vectors, hard negatives and ranked matches against plain versions. All rows are made up."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import hard_negatives, mask_search, multi_index

from .samples import prose


def plain_links(vectors, similarity):
    """``{id: (links, smallest id reachable)}`` by comparing all pairs."""
    ids = list(vectors)
    unit = np.array([np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in ids])
    linked = unit @ unit.T >= similarity
    component = {i: i for i in ids}
    for _ in ids:
        before = dict(component)
        for i, row in zip(ids, linked, strict=True):
            component[i] = min(component[ids[j]] for j in np.flatnonzero(row))
        if component == before:
            break
    return {i: (int(row.sum()) - 1, component[i]) for i, row in zip(ids, linked, strict=True)}


def grouped_vectors(rng, width=16):
    rows = list(rng.normal(size=(300, width)))
    for centre, size, noise in ((0, 150, 0.02), (1, 60, 0.05), (2, 5, 0.05), (3, 2, 0.05)):  # a dense ball, a loose group, small groups
        rows += [rows[centre] + noise * rng.normal(size=width) * np.linalg.norm(rows[centre]) for _ in range(size)]
    rows += [rows[5]] * 40  # equal vectors
    step = rng.normal(size=width)
    rows += [rows[6] + 0.1 * i * step for i in range(12)]  # a chain: its ends are linked only through others
    return {int(i): r.tolist() for i, r in zip(rng.permutation(len(rows)), rows, strict=True)}


@pytest.mark.parametrize("block_rows", [2048, 16])
def test_links_and_components_match_a_comparison_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(multi_index, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(multi_index, "CELL_ROWS", 4)
    vectors = grouped_vectors(np.random.default_rng(4))
    expected = plain_links(vectors, 0.95)
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").withColumn("N_Links", F.lit("x"))
    found = {r.vec_id: (r.n_links, r.component_id) for r in multi_index.near_duplicates(df, 0.95, recall=1.0).collect()}
    assert found.keys() == expected.keys()
    links = sum(n for n, _ in expected.values())
    assert all(found[i][0] <= expected[i][0] for i in expected) and sum(n for n, _ in found.values()) > 0.99 * links
    assert sum(found[i][1] == expected[i][1] for i in expected) > 0.99 * len(expected)


def test_odd_vectors_have_no_links(spark):
    odd = [(1, None), (2, []), (3, [None, 1.0]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (6, [0.0, -0.0]), (None, [1.0, 1.0]), (7, [1.0, 1.0, 0.0])]
    near = [(9, [1e200, 1e200]), (8, [1.0, 1.0]), (8, [1.0, 1.0]), (10, [1.0, 1.01])]
    df = spark.createDataFrame(odd + near, "vec_id long, embedding array<double>")
    found = multi_index.near_duplicates(df, 0.95).collect()
    assert len(found) == 12
    assert all(r.n_links == 0 and r.component_id == r.vec_id and r.kept for r in found if r.vec_id not in (8, 9, 10))
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in found if r.vec_id in (8, 9, 10)) == [(8, 3, 8, True)] * 2 + [(9, 3, 8, False), (10, 3, 8, False)]
    assert multi_index.near_duplicates(df.limit(0), 0.95).count() == 0


@pytest.mark.parametrize("largest", [3, 300, 1 << 20, 1 << 24])
def test_packed_scores_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, b = rng.integers(-largest, largest, (7, 33)), rng.integers(-largest, largest, (11, 33))
    assert (hard_negatives.packed_scores(a, b) == a @ b.T).all()
    assert hard_negatives.packed_scores(a, b[:0]).shape == (7, 0)


def plain_negatives(rows, is_anchor, positives, negatives):
    out = []
    for a, (label, vector) in rows.items():
        if is_anchor(a):
            ranked = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, other) for i, (other, v) in rows.items() if len(v) == len(vector))
            for p, positive, _ in [x for x in ranked if x[2] == label and x[1] != a][:positives]:
                fit = [(i, -s) for s, i, other in ranked if other != label and -30 * p <= -100 * s <= -90 * p][:negatives]
                out += [(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fit, 1)]
    return sorted(out)


def test_negatives_match_brute_force_over_many_blocks(spark, monkeypatch):
    for name, value in (("BLOCK_VALUES", 600), ("LANES", 3), ("SCORES_AT_ONCE", 500)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(5)
    rows = {i: (int(rng.integers(3)), v.tolist()) for i, v in enumerate(rng.normal(size=(400, 6)))}
    rows |= {i: (i % 3, [0.5] * 6) for i in range(400, 440)}  # many ties
    odd = [(500, None, [1.0] * 6), (501, 1, None), (502, 1, []), (503, 1, [None] * 6), (504, 1, [math.nan] * 6), (505, 1, [1e300] * 6), (None, 1, [1.0] * 6),
           (510, 1, [1.0, 2.0]), (520, 1, [2.0, 2.0]), (530, 2, [1.0, 0.5]), (20, *rows[20])]
    df = spark.createDataFrame([(i, *r) for i, r in rows.items()] + odd, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("x"))
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in rows.items()}
    whole |= {510: (1, [256, 512]), 520: (1, [512, 512]), 530: (2, [256, 128])}
    found = hard_negatives.mine(df, F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    assert sorted(map(tuple, found)) == plain_negatives(whole, lambda i: i % 10 == 0, 3, 4)
    assert hard_negatives.mine(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def plain_ranking(documents, items, k):
    cut = lambda text: Counter(re.findall("[0-9A-Za-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    held = [(i, cut(text)) for i, text in documents if cut(text)]
    n, every = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in held:
            m = 25 + 75 * c.total() * n // every
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, times in cut(text).items() if c[t])
            scored += [(-score, doc)] if score > 0 and doc is not None else []
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("terms_at_once", [1_000_000, 30])
def test_matches_equal_a_plain_ranking(spark, monkeypatch, terms_at_once):
    for name, value in (("TERMS_AT_ONCE", terms_at_once), ("POSTINGS_AT_ONCE", 300), ("BYTES_AT_ONCE", 50), ("FIRST_SCORED", 2)):
        monkeypatch.setattr(mask_search, name, value)
    documents = [(i, prose(i, 3 + i * 7 % 60)) for i in range(300)] + [(i, "same words here") for i in range(300, 340)]
    documents += [(400, None), (401, ""), (402, " .,"), (None, "river stone"), (403, "É é ñandú RIVER river\x00stone"), (404, "stone " * 5000), (5, "twice"), (5, "twice")]
    items = [(1, prose(1, 30)), (2, "same same Words"), (3, None), (4, "nowhere"), (5, "é É ñandú river twice"), (6, " ".join(prose(s, 60) for s in range(8))), (7, "stone")]
    df = spark.createDataFrame(documents, "doc_id long, text string").withColumn("score", F.lit("x"))
    asked = spark.createDataFrame(items, "item_id int, text string").withColumn("doc_id", F.lit("x"))
    assert sorted(map(tuple, mask_search.rank(df, asked, 7).collect())) == plain_ranking(documents, items, 7)
    assert mask_search.rank(df.limit(0), asked, 7).count() == 0 and mask_search.rank(df, asked.limit(0), 7).count() == 0

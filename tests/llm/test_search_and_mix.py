import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import ball_tree, source_mix

from .samples import prose


def plain_top_k(rows, asked, k):
    out = []
    for q, a in asked.items():
        scores = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in rows.items() if i != q and len(a) == len(b))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_search_matches_brute_force_over_several_shards(spark, monkeypatch):
    for name, value in (("SHARD_ROWS", 150), ("QUERY_ROWS", 20), ("LEAF_ROWS", 16)):
        monkeypatch.setattr(ball_tree, name, value)
    rng = np.random.default_rng(2)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(600, 8)))}
    vectors |= {i: [0.5] * 8 for i in range(600, 660)}  # many equal vectors, so many ties
    odd = [(700, None), (701, []), (702, [None] * 8), (703, [math.nan] * 8), (704, [math.inf] * 8), (None, [1.0] * 8), (705, [1.0, 2.0]), (706, [3.0, 1.0]), (3, vectors[3])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()} | {705: [64, 128], 706: [192, 64]}
    asked = {i: v for i, v in whole.items() if i % 15 == 0}
    found = ball_tree.top_k(df, df.where("vec_id % 15 = 0"), 7).collect()
    assert sorted(map(tuple, found)) == plain_top_k(whole, asked, 7)
    assert ball_tree.top_k(df.limit(0), df.limit(0), 7).count() == 0


def test_each_tree_is_built_once(spark, monkeypatch, tmp_path):
    for name, value in (("SHARD_ROWS", 100), ("QUERY_ROWS", 10), ("LEAF_ROWS", 16)):
        monkeypatch.setattr(ball_tree, name, value)
    build = ball_tree.BallTree.build.__func__

    def noted(cls, ids, vectors):
        tempfile.mkstemp(dir=tmp_path)
        return build(cls, ids, vectors)

    monkeypatch.setattr(ball_tree.BallTree, "build", classmethod(noted))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.random.default_rng(3).normal(size=(500, 4)))], "vec_id long, embedding array<double>")
    assert ball_tree.top_k(df, df.where("vec_id % 5 = 0"), 3).count() == 300
    assert len(list(tmp_path.iterdir())) == 5  # 500 vectors in shards of 100, asked by ten blocks


def corpus(spark):
    sizes = {"big": 600, "mid": 150, "small": 60}
    rows = [(i, prose(i, 20 + i % 9), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copies", F.lit("x"))


def shares(plan):
    rows = plan.groupBy("source").agg(F.sum(F.col("n_tokens") * F.col("copies")).alias("n"), F.first("weight").alias("w"), F.max("copies").alias("most"), F.min("copies").alias("least")).collect()
    total = sum(r.n for r in rows)
    return {r.source: (r.n / total, r.w, r.most, r.least) for r in rows}


def test_a_repetition_limit_keeps_every_document(spark):
    found = shares(source_mix.plan_mix(corpus(spark), repetition=3.0))
    assert all(abs(share - weight) < 0.01 for share, weight, _, _ in found.values())
    assert found["small"][2:] == (3, 3) or found["small"][2:] == (3, 2)
    assert found["big"][2:] == (1, 1) and sum(w for _, w, _, _ in found.values()) == pytest.approx(1)


def test_a_target_entropy_within_a_budget(spark):
    found = shares(source_mix.plan_mix(corpus(spark), budget=0.5, entropy=1.0))
    assert -sum(w * math.log(w) for _, w, _, _ in found.values()) == pytest.approx(1.0, abs=1e-4)
    assert all(abs(share - weight) < 0.03 for share, weight, _, _ in found.values()) and found["big"][3] == 0


def test_odd_mixes(spark):
    df = spark.createDataFrame([(1, None, None), (2, "", "a"), (None, "b c", None), (4, "b c", None), (4, "b c", None)], "doc_id long, text string, source string")
    assert source_mix.plan_mix(df, repetition=2.0).count() == 5
    assert source_mix.mix(df, repetition=2.0).columns == df.columns and source_mix.mix(df, repetition=2.0).count() >= 5
    assert source_mix.plan_mix(df.limit(0), repetition=2.0).count() == 0 and source_mix.mix(df.limit(2), repetition=2.0).count() == 2
    with pytest.raises(ValueError):
        source_mix.plan_mix(df)

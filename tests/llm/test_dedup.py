import hashlib
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from candlewick.llm import exact_dedup, jobs, simhash
from candlewick.llm.components import connected_components

from .samples import documents, prose

UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_copies_match_a_dictionary_of_texts(spark, sf001):
    groups = defaultdict(list)
    for doc_id, text, _, _ in documents(sf001):
        groups[(text or "").translate(UPPER_TO_LOWER)].append(doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in jobs.document_copies(spark, sf001).collect()} == expected


def test_odd_copies(spark):
    long_text = prose(1, 30_000)
    rows = [(1, None), (2, ""), (3, "A É"), (4, "a É"), (5, "a é"), (6, long_text), (7, long_text.upper()), (8, "A É"), (8, "A É"), (None, "lone"), (None, "a É")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string")
    found = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_dedup.find_copies(df, bucket_keys=1).collect())
    assert found == [(0, 0, 1, True), (0, 8, 5, False), (1, 2, 2, False), (2, 2, 2, True), (3, 8, 5, False), (4, 8, 5, False), (5, 5, 1, True),
                     (6, 7, 2, False), (7, 7, 2, True), (8, 8, 5, True), (8, 8, 5, True)]
    assert exact_dedup.find_copies(df.limit(0)).count() == 0
    kept = exact_dedup.drop_copies(df.where("doc_id < 8"))
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 7]


def test_copies_with_shared_or_null_ids_go_alone(spark):
    rows = [(1, "a b c"), (2, "a b c"), (1, "only here"), (None, "a b c"), (None, "no id"), (None, "no id"), (3, "twice"), (3, "twice"), (None, "also only here")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    once = {(1, "only here"), (None, "no id"), (3, "twice"), (None, "also only here")}
    for part in (df, df.where("text not in ('no id', 'twice')")):
        texts = {r.text for r in part.collect()}
        for drop, stays in ((exact_dedup.drop_copies, 2), (simhash.drop_near_duplicates, 1)):
            kept = [tuple(r) for r in drop(part).collect()]
            assert len(kept) == len(texts) and set(kept) == {r for r in once if r[1] in texts} | {(stays, "a b c")}


@pytest.mark.parametrize("count,limit", [(4000, 300), (40_000, 2)])
def test_no_bucket_is_overfull(spark, count, limit):
    keys = spark.range(count).selectExpr("xxhash64(id) as key")
    sizes = [r["count"] for r in exact_dedup.add_bucket(keys, exact_dedup.directory(keys, limit)).groupBy("bucket").count().collect()]
    assert sum(sizes) == count and max(sizes) <= limit and len(sizes) < 3 * count / limit


def test_buckets_lie_whole_with_their_owner(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "new_run_folder", lambda spark, label: f"{tmp_path}/{label}")
    rows = [(i, f"Text {i % 700}") for i in range(1000)] + [(i, "very common") for i in range(1000, 2000)]
    found = exact_dedup.find_copies(spark.createDataFrame(rows, "doc_id long, text string"), bucket_keys=5).collect()
    assert sorted({(r.keep_id, r.group_size) for r in found}) == sorted([(i + 700 if i < 300 else i, 2 if i < 300 else 1) for i in range(700)] + [(1999, 1000)])
    index = spark.read.parquet(f"{tmp_path}/copy-index").selectExpr("*", "input_file_name() as file")
    buckets = index.groupBy("bucket").agg(F.count("*").alias("n"), F.count_distinct("file").alias("files")).collect()
    assert all(r.n <= 5 and r.files == 1 for r in buckets) and sum(r.n for r in buckets) == 701


def plain_fingerprint(text, words=3):
    tokens = (text or "").translate(UPPER_TO_LOWER).encode().split()
    shingles = [b" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    names = {}
    for start in sorted(prints):
        if start not in names:
            reached, todo = {start}, [start]
            while todo:
                a = todo.pop()
                new = {b for b in prints if b not in reached and (prints[a] ^ prints[b]).bit_count() <= 2}
                reached |= new
                todo += new
            names |= dict.fromkeys(reached, start)
    return names


def test_near_duplicates_match_all_pairs(spark, sf001):
    prints = {doc_id: plain_fingerprint(text) for doc_id, text, _, _ in documents(sf001)}
    names = plain_components(prints)
    found = {tuple(r) for r in jobs.document_near_duplicates(spark, sf001).collect()}
    assert found == {(i, f"{p:016x}", names[i]) for i, p in prints.items()}


def test_links_match_all_pairs_at_every_distance(spark):
    base = [0, (1 << 63) - 1, 0x0F0F1234DEADBEEF, -1]
    flips = [0, 1, 1 << 63, 3, 1 << 4 | 1 << 60, 7, 15, 1 << 20 | 1 << 21 | 1 << 40]
    values = sorted({(b ^ f) & (1 << 64) - 1 for b in base for f in flips})
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    df = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    for bits in (1, 2):
        joined = {r.node: r.component for r in connected_components(simhash.links(simhash.grid_candidates(df), bits)).collect()}
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= bits and a != b:
                    assert joined[signed[a]] == joined[signed[b]]
        groups = {joined.get(v, v) for v in signed.values()}
        names, count = dict.fromkeys(values), 0
        for v in values:
            if names[v] is None:
                todo, count = [v], count + 1
                while todo:
                    a = todo.pop()
                    names[a] = count
                    todo += [b for b in values if names[b] is None and (a ^ b).bit_count() <= bits]
        assert len(groups) == count


def test_odd_near_duplicates(spark):
    text = prose(5, 400)
    rows = [(5, None), (4, " \t "), (3, text), (9, text + " end"), (3, text), (None, text), (7, "two words"), (8, prose(6, 300))]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(df).collect()}
    assert found[5] == found[4] == ("0" * 16, 4) and found[None] == found[3] and found[7][1] == 7 and found[8][1] == 8
    assert simhash.near_duplicates(df.limit(0)).count() == 0
    for bits in (0, 1, 2):
        assert simhash.drop_near_duplicates(df, max_bits=bits).columns == df.columns


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).selectExpr("id * 11 % 301 as a", "(id + 1) * 11 % 301 as b")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(301)}

"""The corpus pipeline, stage by stage, on a small corpus made up for this test."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from candlewick.llm.jobs import WORD_VOCABULARY

from .samples import prose
from .test_dedup import plain_components, plain_fingerprint

GERMAN = dict(zip("the of and river stone cloud paper light green table".split(), "der von und Fluß Stein Wolke Papier Licht grün Tisch".split(), strict=True))


def german(seed, n):
    return " ".join(GERMAN.get(w, "nicht") for w in prose(seed, n).split())


def corpus():
    """``(rows, ids by what should become of them)``"""
    rows = [(i, prose(i, 80), "en", "web") for i in range(60)] + [(i, german(i, 80), "de", "web") for i in range(60, 100)]
    rows += [(i, prose(i, 80), None, "books") for i in range(100, 110)]
    junk = [(200, None, "en", "web"), (201, "", "en", "web"), (202, "12 34 %% 56", "de", "web")]
    copies = [(300, prose(3, 80).upper(), "en", "web"), (301, prose(3, 80), "en", "web"), (302, german(61, 80), "de", None)]
    long = prose(400, 4000).split()
    near = [(400 + k, " ".join(long[:50 * k] + ["changed"] + long[50 * k:]), "en", "web") for k in range(4)]
    return rows, junk, copies, near


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    df = spark.createDataFrame([r for part in corpus() for r in part], "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text"))
    df.write.parquet(f"{folder}/documents.parquet")
    docs, results = spark.read.parquet(f"{folder}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        results.append(docs)
    return folder, results


def test_stages_keep_the_columns_of_documents(stages):
    assert all(r.columns == ["doc_id", "text", "lang", "source", "n_chars"] for r in stages[1][:-1])


def test_only_documents_without_a_language_go(stages):
    rows, junk, copies, near = corpus()
    found = {r.doc_id: r.lang for r in stages[1][0].collect()}
    assert found == {i: lang or "en" for i, _, lang, _ in rows + copies + near}


def test_one_of_equal_texts_stays(stages):
    rows, _, _, near = corpus()
    assert sorted(r.doc_id for r in stages[1][1].collect()) == sorted(({i for i, *_ in rows + near} - {3, 61}) | {301, 302})


def test_one_of_near_copies_stays(stages):
    texts = {r.doc_id: r.text for r in stages[1][1].collect()}
    groups = plain_components({i: plain_fingerprint(t) for i, t in texts.items()})
    assert groups[401] == groups[402] == groups[403] == 400
    assert {r.doc_id for r in stages[1][2].collect()} == set(groups.values())


def test_small_sources_are_repeated_and_no_document_is_lost(stages):
    before = {r.doc_id: r.source for r in stages[1][2].collect()}
    after = Counter(r.doc_id for r in stages[1][3].collect())
    assert after.keys() == before.keys() and set(after.values()) == {1, 2}
    copies = {s: np.mean([after[i] for i, source in before.items() if source == s]) for s in (None, "books", "web")}
    assert copies[None] == 2 and 2 > copies["books"] > copies["web"] >= 1  # by size, the smallest source first


def test_tokens_are_those_of_the_tokenizers_library(spark, stages):
    folder, results = stages
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    texts = {r.doc_id: r.text for r in results[3].collect()}
    rows = results[4].collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in results[3].collect())
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_the_whole_run_gives_the_same_corpus(spark, stages, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "new_run_folder", lambda spark, label: f"{tmp_path}/{label}")
    whole = corpus_pipeline.run(spark, stages[0])
    columns = ["doc_id", "lang", "n_tokens", "decoded_sha256"]
    assert Counter(map(tuple, whole.select(columns).collect())) == Counter(map(tuple, stages[1][4].select(columns).collect()))
    assert [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == ["corpus-4"]

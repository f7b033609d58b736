import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from candlewick.llm import jobs, language_id, ngram_lm

from .samples import documents, prose


def test_languages_of_held_out_documents(spark, sf01):
    labels = {doc_id: lang for doc_id, _, lang, _ in documents(sf01)}
    rows = jobs.document_languages(spark, sf01).collect()
    assert {r.doc_id for r in rows} == set(labels)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.held_out and labels[r.doc_id]]
    assert sum(r.lang_pred == labels[r.doc_id] for r in held_out) > 0.97 * len(held_out)


def test_odd_languages(spark):
    rows = [(1, "the river and the stone", "en"), (2, "der Fluss und der Stein", "de"), (3, None, "en"), (4, "12 %% 3", "de"), (5, "und der", None), (5, "und der", None), (6, "川" * 3000 + "the", "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("Score", F.lit("x"))
    model = language_id.train(df)
    found = {r.doc_id: r for r in language_id.identify(df, model).collect()}
    assert found[3].lang_pred == found[4].lang_pred == "und" and found[4].score == 0
    assert found[5].lang_pred == "de" and found[1].lang_pred == "en" and found[6].lang_pred == "en"
    untaught = language_id.identify(df, language_id.train(df.limit(0))).collect()
    assert {r.lang_pred for r in untaught} == {"und"} and language_id.identify(df.limit(0), model).count() == 0


def test_word_keys_split_at_ascii_white_space_only():
    texts = ["One one two\n", "", "\t", "one \x0b\x0c\r one", "É é"]
    keys, sizes = ngram_lm.word_keys(texts)
    assert sizes.tolist() == [3, 1, 1, 3, 3]
    assert keys[0] == keys[5] == keys[6] and keys[1] != keys[0] and keys[8] != keys[9]
    assert all(keys[np.cumsum(sizes) - 1] == ngram_lm.END)


def test_scores_match_a_plain_model(spark, sf001):
    texts = {doc_id: (text or "").encode().lower().split() + [None] for doc_id, text, _, _ in documents(sf001)}
    learned = {i: zlib.crc32(str(i).encode()) % 10 != 0 for i in texts}
    single, pairs = Counter(), Counter()
    for i, words in texts.items():
        if learned[i]:
            single.update(words)
            pairs.update(zip([None, *words], words))
    n, scale = single.total(), single.total() + 0.1 * (len(single) + 1)
    rows = {r.doc_id: r for r in jobs.document_scores(spark, sf001).collect()}
    for i, words in texts.items():
        r = rows[i]
        base = sum(math.log10((single[w] + 0.1) / scale) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (not learned[i], len(words), sum(single[w] > 0 for w in words), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held_out = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_single_word_probabilities_add_up_to_one(spark):
    """Texts of one word each, over all words learned, an unknown one and none (only the end)."""
    train = [(i, prose(i, 60), True) for i in range(40)]
    words = sorted({w for _, t, _ in train for w in t.split()})
    asked = [(100 + i, w, False) for i, w in enumerate([*words, "unseen", ""])]
    df = spark.createDataFrame([*train, *asked], "doc_id long, text string, learn boolean")
    scores = {r.doc_id: r.base_score for r in ngram_lm.score_texts(df, F.col("learn")).collect() if r.doc_id >= 100}
    end = scores.pop(100 + len(words) + 1)
    assert math.isclose(10**end + sum(10 ** (s - end) for s in scores.values()), 1, rel_tol=1e-9)


def test_mixture_weights_recover_a_known_mixture():
    """Held-out events of two kinds: the pair estimate is 64 times as good, or says zero."""
    place = ngram_lm.BINS_EACH - 1 + int(ngram_lm.BINS * np.log2(4 / 16))
    cells = np.array([3 * ngram_lm.BINS_EACH + place, 3 * ngram_lm.BINS_EACH])
    weights = ngram_lm.mixture_weights(cells, np.array([70.0, 30.0]), scale=1000.0)
    assert abs(weights[3] - 0.7) < 0.01 and weights[0] == 0


def test_odd_scores(spark):
    df = spark.createDataFrame([(1, None), (1, ""), (None, "a b"), (4, prose(2, 20_000))], "doc_id long, text string").withColumn("score", F.lit("x"))
    rows = ngram_lm.score_texts(df, F.col("doc_id") > 0).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 1, 3, 20_001]
    assert ngram_lm.score_texts(df.limit(0), F.lit(True)).count() == 0
    assert all(math.isfinite(r.score) for r in ngram_lm.score_texts(df, F.lit(False)).collect())

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from candlewick.llm import bpe as module
from candlewick.llm import frames, jobs
from candlewick.llm.bpe import WordBpe, encode_texts

from .samples import documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_VOCABULARY)


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(PATH)


def test_ids_and_decoded_text_match_the_tokenizers_library(reference):
    rng = random.Random(3)
    letters = [chr(c) for c in [*range(0x20, 0x180), *range(0x391, 0x3CA), 0x2028, 0x3000, 0x85, 0x301, 0x4E00, 0xAC00, 0x1F600]]
    texts = ["", " ", "aaaa aaa aa!!!!!!!", "ΑΣ ΣΑΣ", "don't I'LL ''s", "<|endoftext|>a<|startoftext|>", "é<|endoftext|>", "!" * 5000, "ab" * 3000]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(3000)]
    bpe = WordBpe.from_file(PATH)
    ids = bpe.encode(texts)
    for text, mine, decoded, theirs in zip(texts, ids, bpe.decode(ids), reference.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(mine, "<u4").tolist() == theirs.ids, text
        assert decoded == reference.decode(theirs.ids, skip_special_tokens=False), text


def test_odd_rows_and_clashing_columns(spark):
    df = spark.createDataFrame([(1, None, "x", "y"), (1, "", "x", "y"), (None, "Stone stone", None, "y"), (2, "Stone stone", None, None)], "doc_id long, text string, IDS string, n_tokens string")
    rows = encode_texts(df, PATH).orderBy("n_tokens").collect()
    assert [(r.doc_id, r.n_tokens) for r in rows[:2]] == [(1, 0), (1, 0)]
    assert rows[2].ids == rows[3].ids and rows[2].n_tokens == 2 and rows[2].decoded == "stone</w> stone</w>"
    assert encode_texts(df.limit(0), PATH).count() == 0


def test_job_digests(spark, sf001, reference):
    found = {r.doc_id: r for r in jobs.document_tokens(spark, sf001).collect()}
    for doc_id, text, _, _ in documents(sf001):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert found[doc_id].n_tokens == len(ids)
        assert found[doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[doc_id].decoded_sha256 == hashlib.sha256(reference.decode(ids, skip_special_tokens=False).encode()).hexdigest()


@pytest.mark.parametrize("letters", ["acgt", "etaoinshrdlucmfwypvbgk", "a", "的一是不了人我在有他这"])
def test_very_long_words_match_the_tokenizers_library(reference, letters):
    rng = random.Random(5)
    bpe = WordBpe.from_file(PATH)
    for n in [513, 5000, 1_000_000 if letters == "acgt" else 50_000]:
        text = "".join(rng.choices(letters, k=n)) + " end"
        assert np.frombuffer(bpe.encode([text])[0], "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_encoded_pieces_are_forgotten_in_time(monkeypatch):
    monkeypatch.setattr(module, "BYTES_KEPT", 10_000)
    bpe = WordBpe.from_file(PATH)
    for i in range(50):
        ids = bpe.encode([f"word{i} " * 3 + "x" * 1000 + str(i)])
        assert bpe.kept < 20_000 and len(bpe.pieces) < 60 and ids


def test_texts_are_handled_in_parts_of_bounded_size():
    long = "x" * 1_000_000
    batch = pa.RecordBatch.from_arrays([pa.array(range(400)), pa.array([long, None] * 32 + ["", "a"] * 168)], names=["id", "text"])
    parts = list(frames.text_parts(batch, 1))
    assert [i for p in parts for i in p.column(0).to_pylist()] == list(range(400))
    assert all(p.num_rows <= frames.TEXTS_AT_ONCE and sum(len(t or "") for t in p.column(1).to_pylist()) <= frames.BYTES_AT_ONCE for p in parts)
    one = pa.RecordBatch.from_arrays([pa.array(["a", long * 5, "b"])], names=["text"])
    assert [p.num_rows for p in frames.text_parts(one)] == [1, 1, 1] and not list(frames.text_parts(one.slice(0, 0)))

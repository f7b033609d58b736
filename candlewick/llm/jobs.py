"""The training-data operators applied to the tables of a folder: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import (
    ball_tree,
    bpe,
    exact_dedup,
    language_id,
    mask_search,
    multi_index,
    ngram_lm,
    page_text,
    pii_crf,
    secret_scan,
    simhash,
    source_mix,
)
from candlewick.llm.frames import read_table
from candlewick.llm.spans import count_kind, written

WORD_VOCABULARY = "word_bpe_49k.json"


def fold(row_id: str, parts: int):
    """Which of ``parts`` folds a row is in, by a checksum of its id."""
    return F.crc32(F.col(row_id).cast("string").cast("binary")) % parts


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again.

    ``tokenizers``: folder of the vocabulary files, by default the one named by ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    done = bpe.encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), path)
    return done.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds; the rest is held out."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = language_id.train(documents.where(~held_out))
    return language_id.identify(documents.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one that stays of all with an equal text."""
    return exact_dedup.find_copies(read_table(spark, root, "documents"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), words=3, max_bits=2)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often a training mix holds each document, small sources being repeated up to twice."""
    return source_mix.plan_mix(read_table(spark, root, "documents"), repetition=2.0)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document, learned from nine of ten folds."""
    return ngram_lm.score_texts(read_table(spark, root, "documents"), learn=F.coalesce(fold("doc_id", 10) != 0, F.lit(True)))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most similar other vectors for every twentieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return ball_tree.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by known form, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents"))
    counts = [count_kind(F.col("known"), i).alias(f"n_{kind}") for i, kind in enumerate(secret_scan.KINDS[:3])]
    digest = F.sha2(written(F.col("known"), secret_scan.KINDS), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), written(F.col("found"), secret_scan.KINDS).alias("spans"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    found = page_text.main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by known form, and all spans."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = pii_crf.find_personal_data(documents, pii_crf.train(documents))
    counts = [count_kind(F.col("known"), i).alias(f"n_{kind}") for i, kind in enumerate(pii_crf.KINDS)]
    digest = F.sha2(written(F.col("known"), pii_crf.KINDS), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), written(F.col("found"), pii_crf.KINDS).alias("spans"))


def vector_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every vector, and with how many others it is linked."""
    return multi_index.near_duplicates(read_table(spark, root, "embeddings"), similarity=0.95)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return mask_search.rank(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=10)

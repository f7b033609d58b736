"""From raw documents to a tokenised training corpus, in five stages.

``STAGES`` names the stages in order. Each takes ``(spark, docs, root)``; its result is written as
Parquet and read again as the next one's ``docs``. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import bpe, exact_dedup, language_id, simhash, source_mix
from candlewick.llm.frames import read_table
from candlewick.llm.jobs import WORD_VOCABULARY
from candlewick.workspace import new_run_folder

#: Posterior probability below which a language counts as not identified.
LEAST_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no identifiable language, and fill in missing language labels."""
    model = language_id.train(docs)
    found = language_id.identify(docs.withColumn("_lang", F.col("lang")), model)
    kept = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
    return kept.withColumn("lang", F.coalesce("_lang", "lang_pred")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of all with an equal text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat the documents of small sources, up to twice; every document stays at least once."""
    return source_mix.mix(docs, repetition=2.0)


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, packed, with a digest of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    done = bpe.encode_texts(docs.select("doc_id", "source", "lang", "text"), path)
    return done.select("doc_id", "source", "lang", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the table ``documents`` in the folder ``root``.

    The result of a stage is removed once that of the next one is complete.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    docs, last = read_table(spark, root, "documents"), None
    for number, (_, stage) in enumerate(STAGES):
        folder = new_run_folder(spark, f"corpus-{number}")
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
        if last:
            last.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(last, True)
        last = path(folder)
    return docs

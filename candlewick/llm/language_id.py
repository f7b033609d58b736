"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the 1- to 3-grams of lower-cased letters per language into a fixed number of hash
buckets. The counts are summed by Spark and give a small log-probability matrix (languages x
buckets), which every task uses to score whole texts in numpy.

The languages are the non-null values of the label column, a small closed set. Texts that are null
or have no letter get the language ``und`` and score 0, as does every text when nothing was learned.
Ties between languages go to the first in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from candlewick.llm.frames import add_text_columns, text_parts

UNDETERMINED = "und"
BUCKET_BITS = 15
NO_GRAM = 1 << BUCKET_BITS
ORDERS = (1, 2, 3)
SMOOTHING = 0.5
#: The code points of the common alphabets: each is itself if it is a letter, else a space.
COMMON_LETTERS = np.array([c if chr(c).isalpha() else 32 for c in range(0x2000)], dtype=np.uint64)
#: Odd 64-bit multipliers, one for each position of a gram.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def letters_only(codes: np.ndarray) -> np.ndarray:
    """Code points with all but letters turned into spaces."""
    seen = np.unique(codes[codes >= len(COMMON_LETTERS)])
    out = COMMON_LETTERS[np.minimum(codes, len(COMMON_LETTERS) - 1)]
    for c in seen:  # few texts have letters beyond the common blocks
        out[codes == c] = c if chr(c).isalpha() else 32
    return out


def gram_buckets(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """The bucket of the gram that starts at each character, for each order, and where each text starts.

    Each text is framed by spaces. Grams without a letter, or that leave their text, get ``NO_GRAM``.
    """
    framed = [f" {t.lower()} " for t in texts]
    starts = np.cumsum([0, *map(len, framed)])
    codes = letters_only(np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), dtype=np.uint32))
    letter, ends = codes != 32, starts[1:]
    key, known, out = np.zeros(len(codes), dtype=np.uint64), np.zeros(len(codes), dtype=bool), []
    for n in ORDERS:
        shift = n - 1
        key[: len(codes) - shift] += codes[shift:] * MIX[shift]
        known[: len(codes) - shift] |= letter[shift:]
        bucket = ((key ^ (key >> np.uint64(29))) * MIX[0] >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        bucket[~known] = NO_GRAM
        for back in range(1, n):
            bucket[ends - back] = NO_GRAM
        out.append(bucket)
    return out, starts[:-1]


class LanguageModel:
    """Log probabilities of every bucket in every language."""

    def __init__(self, languages: list[str], counts: np.ndarray, documents: np.ndarray):
        self.languages = languages
        share = counts + SMOOTHING
        self.log_probability = np.zeros((len(languages), NO_GRAM + 1))
        self.log_probability[:, :NO_GRAM] = np.log(share / share.sum(axis=1, keepdims=True))
        self.log_prior = np.log(documents / documents.sum())

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        buckets, starts = gram_buckets(texts)
        found = np.add.reduceat(buckets[0] != NO_GRAM, starts, dtype=np.int64) > 0
        total = np.array([p + sum(np.add.reduceat(row[b], starts) for b in buckets) for row, p in zip(self.log_probability, self.log_prior, strict=True)])
        best = total.argmax(axis=0)
        score = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
        return (
            [self.languages[i] if f else UNDETERMINED for i, f in zip(best, found, strict=True)],
            np.where(found, score, 0.0).tolist(),
        )


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row of ``labelled`` whose language is not null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_parts(batch):
                by_lang: dict[str, list[str]] = {}
                for t, name in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    by_lang.setdefault(name, []).append(t or "")
                for name, texts in by_lang.items():
                    row = counts.setdefault(name, np.zeros(NO_GRAM + 1, dtype=np.int64))
                    for b in gram_buckets(texts)[0]:
                        row[:NO_GRAM] += np.bincount(b, minlength=NO_GRAM + 1)[:NO_GRAM]
                    row[NO_GRAM] += len(texts)  # documents, for the prior
        for name, row in counts.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used)), pa.array(used), pa.array(row[used])], names=["lang", "bucket", "n"])

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(F.col("lang").isNotNull())
    # languages x buckets rows at most, whatever the size of the corpus
    total = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(total["lang"].unique())
    counts = np.zeros((len(languages), NO_GRAM + 1), dtype=np.int64)
    counts[np.searchsorted(languages, total["lang"]) if languages else [], total["bucket"].astype(int)] = total["n"]
    return LanguageModel(languages, counts[:, :NO_GRAM], counts[:, NO_GRAM])


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior probability of that language."""
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return add_text_columns(df, text, fields, model.predict)

"""Scoring texts with a word-bigram language model smoothed by deleted interpolation.

The probability of a word is a mixture of its maximum-likelihood estimate after the word before it and
its smoothed share of all words. The mixture weight depends on how often the context was seen, by
powers of two. The weights are learned by expectation-maximisation on held-out counts: each training
document in turn is taken out of the counts and predicted from the rest.

Counts grow with the corpus, so no task holds them all. Tasks cut their documents into blocks of a few
million words and send the sorted keys of a block, with its counts, to the tasks that own ranges of
keys. These add up the counts and send the totals back to every block that asked. A block then knows
all counts that its documents need, so scoring takes no join per word.

Words are runs of anything but ASCII white space, with A-Z in lower case. Every text ends in one end
token, which is also the context of the first word. Null and empty texts consist of that token.
Words and pairs are told apart by 56-bit hashes. Every row is scored by itself, repeated rows alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from candlewick.llm.frames import text_parts
from candlewick.workspace import materialize

#: Words in a block at which it is sent off.
BLOCK_WORDS = 2_500_000
#: Added to every count of a single word.
ADDED = 0.1
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Odd factors of the word hash (and the inverse of the first, modulo 2**64) and of the final mixing.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Keys keep the first 56 bits of a hash, which compress better than all 64; the last bit marks pairs.
KEPT, PAIR = np.uint64(0xFFFFFFFFFFFFFF00), np.uint64(1)
END = np.uint64(1 << 8)
#: Log-ratio bins per factor of two, and the bins of one context bucket.
BINS, BINS_EACH, NEVER = 8, 1024, 0
N_WORDS, N_DISTINCT = -1, -2


def pack(values: np.ndarray) -> bytes:
    """Compress an integer array, byte by byte of equal weight."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    raw = pa.decompress(data[8:], decompressed_size=n * size, codec="zstd", asbytes=True)
    return np.frombuffer(raw, dtype=np.uint8).reshape(size, n).T.copy().view(kind).ravel()


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(30)) * MIX_1
    h = (h ^ h >> np.uint64(27)) * MIX_2
    return h ^ h >> np.uint64(31)


def word_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash keys of all words and end tokens of the texts, in order, and the number in each text."""
    parts = [t.encode("utf-8", "surrogatepass").lower() + b"\n" for t in texts]
    raw = np.frombuffer(b"".join(parts), dtype=np.uint8)
    white = WHITE[raw]
    edge = np.flatnonzero(np.diff(white, prepend=True))  # every text ends in white space
    starts, ends = edge[::2], edge[1::2]
    powers = np.full(len(raw), FACTOR, dtype=np.uint64).cumprod()
    sums = np.r_[np.uint64(0), (BYTE_VALUES[raw] * powers).cumsum()]
    inverse = np.full(len(raw), INVERSE, dtype=np.uint64).cumprod()
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts]) & KEPT
    stops = np.cumsum([len(p) for p in parts])
    text = np.searchsorted(stops, starts, side="right")
    sizes = np.bincount(text, minlength=len(texts)) + 1
    keys = np.full(sizes.sum(), END)
    keys[np.arange(len(starts)) + text] = hashes
    return keys, sizes


def pair_keys(words: np.ndarray) -> np.ndarray:
    """Key of each word with the one before it. An end token comes before the first word of a text."""
    return mixed(np.r_[END, words[:-1]] * MIX_2 + words) & KEPT | PAIR


def _row(schema: StructType, **values) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array([values.get(f.name)], type=f.type) for f in arrow], schema=arrow)


def _blocks(ranges: int, schema: StructType):
    """Turn batches of (id, text, learn) into blocks: one row for each range of keys, and one of words."""
    first = np.array([(r << 64) // ranges for r in range(ranges)], dtype=np.uint64)

    def send(block: int, words: np.ndarray, sizes: np.ndarray, ids: list, learn: list) -> Iterator[pa.RecordBatch]:
        single, word = np.unique(words, return_inverse=True)
        counted = np.repeat(learn, sizes)
        pairs, pair = np.unique(pair_keys(words), return_inverse=True)
        keys = np.concatenate([single, pairs])
        counts = np.concatenate([np.bincount(word[counted], minlength=len(single)), np.bincount(pair[counted], minlength=len(pairs))])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(np.uint32)
        cuts = [*np.searchsorted(keys, first).tolist(), len(keys)]
        for r, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                yield _row(schema, slot=r, block=block, keys=pack(np.diff(keys[a:b], prepend=np.uint64(0))), counts=pack(counts[a:b]))
        yield _row(schema, slot=-1 - block, block=block, keys=pack(np.diff(single, prepend=np.uint64(0))), words=pack(word.astype(np.uint32)), sizes=pack(sizes), ids=ids, learn=learn)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, n = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for part in text_parts(batch, 1):
                ids, texts, learn = (c.to_pylist() for c in part.columns)
                held.append((*word_keys([t or "" for t in texts]), ids, learn))
                n += len(held[-1][0])
                if n >= BLOCK_WORDS:
                    yield from send(block, *_joined(held))
                    block, held, n = block + 1, [], 0
        if held:
            yield from send(block, *_joined(held))

    return run


def _joined(held: list) -> tuple:
    words, sizes, ids, learn = zip(*held, strict=True)
    return np.concatenate(words), np.concatenate(sizes), sum(ids, []), sum(learn, [])


def _add_up(table: pa.Table) -> pa.Table:
    """Total counts of one range of keys, for each block that sent some. Rows of words pass through."""
    if table["slot"][0].as_py() < 0:
        return table
    keys = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in table["keys"].to_pylist()]
    counts = np.concatenate([unpack(c, np.uint32) for c in table["counts"].to_pylist()])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, weights=counts).astype(np.int64)
    stops = np.cumsum([len(k) for k in keys])
    back = [pack(total[at[a:b]]) for a, b in zip([0, *stops], stops)]
    known = total[(distinct & PAIR == 0) & (total > 0)]
    slot = table["slot"][0].as_py()
    sums = {"slot": slot, "block": -1 - slot, "keys": pack(np.array([N_WORDS, N_DISTINCT])), "counts": pack(np.array([known.sum(), len(known)]))}
    replies = [{"slot": slot, "block": b, "counts": c} for b, c in zip(table["block"].to_pylist(), back, strict=True)]
    return pa.Table.from_pylist([*replies, sums], schema=table.schema)


def own_counts(text: np.ndarray, item: np.ndarray) -> np.ndarray:
    """For each position, how often its item occurs in its own text."""
    _, at, n = np.unique(text * (int(item.max()) + 1) + item, return_inverse=True, return_counts=True)
    return n[at]


def context_bucket(counts: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else one more than the logarithm to base 2 of its count, rounded down."""
    return np.frexp(counts.astype(np.float64))[1]


def _look_up(table: pa.Table) -> pa.Table:
    """Join the words of one block with the total counts that came back for it."""
    if table["block"][0].as_py() < 0:
        return table
    rows = sorted(table.to_pylist(), key=lambda r: r["slot"])
    own, replies = rows[0], rows[1:]
    single = np.cumsum(unpack(own["keys"], np.uint64), dtype=np.uint64)
    word, sizes = unpack(own["words"], np.uint32).astype(np.int64), unpack(own["sizes"], np.int64)
    pairs, pair = np.unique(pair_keys(single[word]), return_inverse=True)
    counts = np.concatenate([unpack(r["counts"], np.int64) for r in replies])
    keys = np.sort(np.concatenate([single, pairs]))
    n_word, n_pair = counts[np.searchsorted(keys, single)][word], counts[np.searchsorted(keys, pairs)][pair]
    text = np.repeat(np.arange(len(sizes)), sizes)
    rest_word, rest_pair = n_word - own_counts(text, word), n_pair - own_counts(text, pair)
    end = counts[np.searchsorted(keys, END)]
    rest_context = np.r_[end - 1, rest_word[:-1]]
    rest_context[np.cumsum(sizes)[:-1]] = end - 1
    told = np.repeat(own["learn"], sizes) & (rest_context > 0)
    ratio = rest_pair[told] / rest_context[told] / (rest_word[told] + ADDED)
    with np.errstate(divide="ignore"):
        place = np.where(ratio > 0, BINS_EACH - 1 + np.floor(BINS * np.log2(ratio / 16)), NEVER)
    cell, n = np.unique(context_bucket(rest_context[told]) * BINS_EACH + np.clip(place, NEVER, BINS_EACH - 1).astype(np.int64), return_counts=True)
    scored = {"slot": 0, "block": own["block"], "words": pack(n_word), "counts": pack(n_pair), "sizes": own["sizes"], "ids": own["ids"], "learn": own["learn"]}
    events = {"slot": 0, "block": -(1 << 62) + own["block"], "keys": pack(cell), "counts": pack(n)}
    return pa.Table.from_pylist([scored, events], schema=table.schema)


def mixture_weights(cells: np.ndarray, n: np.ndarray, scale: float, rounds: int = 60) -> np.ndarray:
    """Weight of the pair estimate for each context bucket, by expectation-maximisation.

    A cell is a context bucket and the binned ratio of the pair estimate to the word estimate, the
    latter times ``scale``; ``n`` held-out words fell into it.
    """
    bucket, place = cells // BINS_EACH, cells % BINS_EACH
    ratio = np.where(place == NEVER, 0.0, 16 * 2.0 ** ((place - BINS_EACH + 1.5) / BINS)) * scale
    weights, all_n = np.full(65, 0.5), np.bincount(bucket, weights=n, minlength=65)
    for _ in range(rounds):
        share = weights[bucket] * ratio / (weights[bucket] * ratio + 1 - weights[bucket])
        weights = np.clip(np.bincount(bucket, weights=n * share, minlength=65) / np.maximum(all_n, 1), 0, 1 - 1e-6)
    weights[0] = 0.0
    return weights


def score_texts(df: DataFrame, learn: Column, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Score every text with a model of the rows for which ``learn`` holds.

    Returns ``(row_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``. Both scores are
    log10 probabilities of the whole text: ``base_score`` by single words only, ``score`` by the mixture.
    """
    id_type = df.schema[row_id].dataType
    kinds = {"slot": LongType(), "block": LongType(), "keys": BinaryType(), "counts": BinaryType(), "words": BinaryType(), "sizes": BinaryType(), "ids": ArrayType(id_type), "learn": ArrayType(BooleanType())}
    schema = StructType([StructField(k, v) for k, v in kinds.items()])
    # a range must fit in a task, as a shuffle partition must: hence a multiple of the setting for those
    ranges = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(F.col(row_id), F.col(text), F.coalesce(learn, F.lit(False)))
    sent = rows.mapInArrow(_blocks(ranges, schema), schema)
    totals = sent.groupBy("slot").applyInArrow(_add_up, schema)
    known = materialize(totals.groupBy("block").applyInArrow(_look_up, schema))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(unpack(k, np.int64)), pa.array(unpack(n, np.int64))], names=["cell", "n"])

    # one row for each bucket and bin, however large the corpus is
    events = known.where("block < 0").select("keys", "counts").mapInArrow(cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    n = dict(zip(events["cell"], events["n"], strict=True))
    n_words = int(n.pop(N_WORDS, 0))
    scale = n_words + ADDED * (int(n.pop(N_DISTINCT, 0)) + 1)
    weights = mixture_weights(np.array(list(n), dtype=np.int64), np.array(list(n.values()), dtype=np.float64), scale)
    out = StructType([StructField(row_id, id_type), *StructType.fromDDL("held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double").fields])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                n_word, n_pair, sizes = (unpack(batch.column(c)[i].as_py(), np.int64) for c in (0, 1, 2))
                starts = np.cumsum(sizes) - sizes
                context = np.r_[0, n_word[:-1]]
                context[starts] = n_word[starts + sizes - 1]  # the count of the end token
                base = (n_word + ADDED) / scale
                weight = weights[context_bucket(context)]
                full = weight * n_pair / np.maximum(context, 1) + (1 - weight) * base
                known_words = np.add.reduceat((n_word > 0).astype(np.int64), starts)
                learned = batch.column(4)[i].values
                yield pa.RecordBatch.from_arrays(
                    [batch.column(3)[i].values, pa.array([not x for x in learned.to_pylist()]), pa.array(sizes), pa.array(known_words), pa.array(np.full(len(sizes), n_words)),
                     pa.array(np.add.reduceat(np.log10(base), starts)), pa.array(np.add.reduceat(np.log10(full), starts))],
                    names=out.names)

    return known.where("block >= 0").select("words", "counts", "sizes", "ids", "learn").mapInArrow(score, out)

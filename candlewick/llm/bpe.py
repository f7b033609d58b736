"""Byte-pair encoding and decoding of whole texts, many words at a time.

A word-level BPE vocabulary (a ``tokenizers`` JSON file whose words end in a suffix such as
``</w>``) becomes a few sorted arrays. The symbols of all words that a task has not met yet lie in
one flat array. In each round every word merges its lowest-ranked adjacent pair, found by binary
search over the sorted pair keys, until no word has a pair left to merge. Very long words, such as a gene sequence or a
text without spaces, would need as many rounds as letters; they look up only the pairs next to a merge, and
all places that wait for the same merge take it in one round. The words that a task has met are kept, up to a bound
in bytes, so a frequent word is encoded once.

Null texts count as empty and have no tokens. Rows are independent of one another: ties, repeated
rows and empty tables need no special case.
"""

from __future__ import annotations

import heapq
import json
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField

from candlewick.llm.frames import add_text_columns

NO_PAIR = np.iinfo(np.int64).max
#: Bytes of encoded pieces of text that one task keeps for reuse, and what each takes besides its letters and ids.
BYTES_KEPT, PIECE_BYTES = 1 << 27, 200
#: Letters from which a word counts as very long.
LONG_WORD = 512


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it prints, else the next free one from U+0100."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in prints else chr(next(free)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file. Small (a few MB) and picklable."""

    def __init__(self, vocabulary: dict):
        model = vocabulary["model"]
        ids: dict[str, int] = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        self.special = special
        self.tokens = [""] * (1 + max([*ids.values(), *special.values()]))
        for token, i in [*ids.items(), *special.items()]:
            self.tokens[i] = token
        characters = byte_characters()
        self.inner = np.array([ids[c] for c in characters], dtype=np.int64)
        self.final = np.array([ids[c + suffix] for c in characters], dtype=np.int64)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
        keys, ranks = np.unique(keys, return_index=True)  # the first of equal merges counts
        self.pair_keys, self.pair_ranks = keys, ranks
        self.merged = np.array([ids["".join(merges[r])] for r in ranks], dtype=np.int64)
        self.word = next(p["pattern"]["Regex"] for p in vocabulary["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces: dict[str, bytes] = {}
        self.kept = 0

    @classmethod
    def from_file(cls, path: str) -> WordBpe:
        with open(path, encoding="utf-8") as f:
            return cls(json.load(f))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"pieces": {}, "kept": 0}

    def _merges(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For pairs of symbols, the rank of their merge (``NO_PAIR``: none) and its place."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_PAIR), at

    def encode_long(self, word: bytes) -> bytes:
        """Token ids of one very long word, in a time that follows its length."""
        raw = np.frombuffer(word, dtype=np.uint8)
        n = len(raw)
        symbols = np.r_[self.inner[raw[:-1]], self.final[raw[-1:]]]
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)  # neighbours among the symbols left
        rank, merge = np.full(n, NO_PAIR), np.zeros(n, dtype=np.int64)
        waiting: dict[int, list[np.ndarray]] = {}
        due: list[int] = []

        def look_up(places: np.ndarray) -> None:
            places = places[(places >= 0) & (after[np.maximum(places, 0)] < n)]
            rank[places], merge[places] = self._merges(symbols[places], symbols[after[places]])
            places = places[rank[places] != NO_PAIR]
            places = places[np.argsort(rank[places], kind="stable")]
            ranks = rank[places]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for r, same in zip(ranks[np.r_[0, cuts]].tolist() if len(ranks) else [], np.split(places, cuts)):
                if r not in waiting:
                    waiting[r] = []
                    heapq.heappush(due, r)
                waiting[r].append(same)

        look_up(np.arange(n))
        while due:
            r = heapq.heappop(due)
            places = np.unique(np.concatenate(waiting.pop(r)))
            places = places[rank[places] == r]  # others have changed meanwhile
            if len(places) == 0:
                continue
            # in a run such as "aaa" the pairs overlap: every other one merges, from the left
            first = np.r_[True, after[places[:-1]] != places[1:]]
            run = np.flatnonzero(first)[np.cumsum(first) - 1]
            places = places[(np.arange(len(places)) - run) % 2 == 0]
            gone = after[places]
            symbols[places], rank[places], rank[gone], symbols[gone] = self.merged[merge[places]], NO_PAIR, NO_PAIR, -1
            after[places] = after[gone]
            inside = after[places] < n
            before[after[places[inside]]] = places[inside]
            rank[before[places][before[places] >= 0]] = NO_PAIR
            look_up(np.unique(np.r_[places, before[places]]))
        return symbols[symbols >= 0].astype("<u4").tobytes()

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each non-empty word, as little-endian unsigned 32-bit integers."""
        short = iter(self._encode_short([w for w in words if len(w) < LONG_WORD]))
        return [next(short) if len(w) < LONG_WORD else self.encode_long(w) for w in words]

    def _encode_short(self, words: list[bytes]) -> list[bytes]:
        if not words:
            return []
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        raw = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols, ends = self.inner[raw], np.cumsum(sizes) - 1
        symbols[ends] = self.final[raw[ends]]
        word = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_words = [], []
        while len(symbols):
            ranks, at = self._merges(symbols[:-1], symbols[1:])
            ranks = np.r_[np.where(word[:-1] == word[1:], ranks, NO_PAIR), NO_PAIR]
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.r_[starts, len(word)]))
            finished = lowest == NO_PAIR
            done_symbols.append(symbols[finished])
            done_words.append(word[finished])
            hits = np.flatnonzero((ranks == lowest) & ~finished)
            if len(hits):  # in a run such as "aaa" the pairs overlap: every other one merges, from the left
                first = np.r_[True, np.diff(hits) != 1]
                run = hits[np.flatnonzero(first)[np.cumsum(first) - 1]]
                hits = hits[(hits - run) % 2 == 0]
                symbols[hits] = self.merged[at[hits]]
            keep = ~finished
            keep[hits + 1] = False
            symbols, word = symbols[keep], word[keep]
        order = np.argsort(owner := np.concatenate(done_words), kind="stable")
        ids = np.concatenate(done_symbols)[order].astype("<u4").tobytes()
        stops = (np.cumsum(np.bincount(owner, minlength=len(words))) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces of normalised text and keep their ids."""
        find = regex.compile(self.word).findall
        found = {p: [w.encode("utf-8", "surrogatepass") for w in find(p)] for p in pieces}
        words = list({w for ws in found.values() for w in ws})
        ids = dict(zip(words, self.encode_words(words), strict=True))
        new = {p: b"".join([ids[w] for w in ws]) for p, ws in found.items()}
        self.pieces.update(new)
        self.kept += sum(4 * len(p) + len(x) + PIECE_BYTES for p, x in new.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, packed. Special tokens written out in a text become their ids."""
        split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else lambda t: [t]
        parts = [[p if i % 2 else normalise(p).split(" ") for i, p in enumerate(split(t))] for t in texts]
        if self.kept > BYTES_KEPT:
            self.pieces.clear()
            self.kept = 0
        self._learn({x for ps in parts for p in ps if isinstance(p, list) for x in p} - self.pieces.keys())
        special = {t: np.array([i], dtype="<u4").tobytes() for t, i in self.special.items()}
        get = self.pieces.__getitem__
        return [b"".join([special[p] if isinstance(p, str) else b"".join(map(get, p)) for p in ps]) for ps in parts]

    def decode(self, ids: list[bytes]) -> list[str]:
        """The tokens of each packed id list, joined by spaces (these vocabularies name no other decoder)."""
        get = self.tokens.__getitem__
        return [" ".join(map(get, np.frombuffer(x, dtype="<u4").tolist())) for x in ids]


def normalise(text: str) -> str:
    """NFC, then lower case letter by letter (a final sigma is like any other)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def encode_texts(df: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (packed little-endian unsigned 32-bit token ids), ``n_tokens`` and ``decoded``.

    ``decoded`` is made from ``ids`` alone. Columns of ``df`` with these names are replaced.
    """
    bpe = WordBpe.from_file(vocabulary_path)
    fields = [StructField("n_tokens", LongType()), StructField("ids", BinaryType()), StructField("decoded", StringType())]

    def compute(texts: list[str]) -> tuple[list, ...]:
        ids = bpe.encode(texts)
        return [len(x) // 4 for x in ids], ids, bpe.decode(ids)

    return add_text_columns(df, text, fields, compute)

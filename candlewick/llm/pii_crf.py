"""Personal data in texts: known forms by pattern, and further mentions by a skip-chain random field.

E-mail addresses, IP addresses, card and phone numbers of known form are found by pattern. They and all
other words with a digit or an ``@`` are the nodes of a conditional random field over the document. Each
node has a label: none, or one of the kinds. Nodes of known form are observed. A node is linked to the
next one in the text, and by skip edges to mentions with the same characters, the same last digits or the
same mailbox name, however far away: to the one before it and to one of known form. Linked mentions share
a potential that favours equal labels, and loopy message passing carries it through the document. So a phone number that is repeated
without its country code is found, while an order number that resembles nothing stays. Digit groups with
spaces or punctuation between them are one mention where together they repeat a known number. Names without
digits, such as ``jane.doe``, are mentions where they repeat the mailbox of a known address and hold a dot or underscore: a
single word, such as ``support``, cannot be told from ordinary text and stays.

The potentials are estimated piece by piece from counts over a sample of documents: which forms of word
are which kind, which kinds follow one another, and how often linked mentions agree.

Null and empty texts have no personal data. Every row is scanned by itself, repeated rows alike.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from candlewick.llm.frames import add_text_columns, text_parts

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
LABELS = NONE + 1
#: Most documents that the potentials are learned from.
SAMPLE = 20_000
#: Assumed share of personal data that has no known form, and the rounds of message passing.
MISSED, ROUNDS = 0.05, 12
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a number is tried from its first digit only: from a later one it could not match either
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MENTION = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*")
DIGIT = re.compile("[0-9]")
GROUPS = re.compile(r"[0-9]+(?:[\s().-]{1,4}[0-9]+)*")
GROUP = re.compile("[0-9]+")
#: Words joined as mailbox names are, by themselves and not part of an address, a domain or a path.
JOINED = re.compile(r"(?<![\w.%+@/-])[A-Za-z]++(?:[._][A-Za-z]++)++(?![\w@%+/-]|\.\w)")
#: Digits at the end of a number that tell it from others, and the most that a repeated number has.
TAIL, LONGEST = 7, 20
SPANS = ArrayType(StructType([StructField(name, IntegerType()) for name in ("start", "kind", "stop")]))


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, stop)`` of all personal data of known form, sorted."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in MAILBOX:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, 0, done))
        at = text.find("@", max(done, at + 1))
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-9:]) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


class Node(NamedTuple):
    start: int
    stop: int
    label: int
    form: str
    keys: list[tuple[str, str]]


def _node(text: str, start: int, stop: int, label: int) -> Node:
    value = text[start:stop].lower()
    digits = "".join(DIGIT.findall(value))
    letters = sum(c.isalpha() for c in value)
    form = f"{min(len(digits), 20)} {min(letters, 3)} {'@' in value:d} {min(value.count('.'), 4)} {'-' in value:d}"
    core = "".join(c for c in value if c.isalnum())
    keys = [("same", core)] if len(core) >= 5 else []
    if len(digits) >= TAIL and not letters:
        keys.append(("tail", digits[-TAIL:]))
    mailbox, at, _ = value.partition("@")
    if at and len(mailbox) >= 5 or letters and len(value) >= 5 and (digits or not at and ("." in value or "_" in value)):
        keys.append(("mailbox", mailbox))
    return Node(start, stop, label, form, keys)


def repeated_numbers(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``(start, NONE, stop)`` of digit groups that together are the end of a known card or phone number.

    Zeros may come before it, as they do in place of a country code.
    """
    numbers = defaultdict(set)
    for start, kind, stop in known:
        if KINDS[kind] in ("card", "phone"):
            digits = "".join(GROUP.findall(text[start:stop]))
            numbers[digits[-TAIL:]].add(digits)
    if not numbers:
        return []
    found, at = [], 0
    for left, right in [*((start, stop) for start, _, stop in known), (len(text), len(text))]:
        for run in GROUPS.finditer(text, at, max(at, left)):
            groups = [m.span() for m in GROUP.finditer(text, *run.span())]
            first = 0
            for last in range(len(groups)):
                digits, best = "", None
                for i in range(last, first - 1, -1):
                    digits = text[slice(*groups[i])] + digits
                    if len(digits) > LONGEST:
                        break
                    if any(n.endswith(digits.lstrip("0")) for n in numbers.get(digits[-TAIL:], ())):
                        best = i
                if best is None:
                    continue
                start, stop = groups[best][0], groups[last][1]
                if text[start - 1 : start].isalnum() or text[stop : stop + 1].isalnum():
                    continue
                if text[start - 1 : start] == "(" and ")" in text[start:stop]:
                    start -= 1
                found.append((start, NONE, stop))
                first = last + 1
        at = max(at, right)
    return found


def repeated_names(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``(start, NONE, stop)`` of joined words that are the mailbox name of a known address, in any letter case."""
    names = {text[start:stop].partition("@")[0].lower() for start, kind, stop in known if KINDS[kind] == "email"}
    if not any("." in n or "_" in n for n in names):
        return []
    return [(m.start(), NONE, m.end()) for m in JOINED.finditer(text) if m[0].lower() in names]


def graph(text: str, known: list[tuple[int, int, int]]) -> tuple[list[Node], list[tuple[int, int, str]]]:
    """Nodes in text order, and edges ``(node, node, why)``."""
    known = sorted(known + repeated_numbers(text, known) + repeated_names(text, known))
    nodes = [_node(text, start, stop, kind) for start, kind, stop in known]
    at = 0
    for m in MENTION.finditer(text):
        start, stop = m.span()
        while start < stop and not text[start].isalnum():
            start += 1
        while start < stop and not text[stop - 1].isalnum():
            stop -= 1
        while at < len(known) and known[at][2] <= start:
            at += 1
        if start < stop and not any(a < stop and start < b for a, _, b in known[max(0, at - 1) : at + 3]):
            nodes.append(_node(text, start, stop, NONE))
    nodes.sort(key=lambda n: n.start)
    edges, last = [(i, i + 1, "next") for i in range(len(nodes) - 1)], {}
    # the known mention of each key: the last one so far, or else the first one to come
    sure = {key: i for i in range(len(nodes) - 1, -1, -1) if nodes[i].label != NONE for key in nodes[i].keys}
    for i, node in enumerate(nodes):
        linked = set()
        for key in node.keys:
            # not all pairs of mentions, whose number would grow with the square
            for other in (last.get(key), sure.get(key) if node.label == NONE else None):
                if other is not None and other not in linked:
                    edges.append((other, i, key[0]))
                    linked.add(other)
            last[key] = i
            if node.label != NONE:
                sure[key] = i
    return nodes, edges


class SkipChainField:
    """Potentials, from counts ``(what, n)`` that ``learn_from`` gave."""

    def __init__(self, counts: dict[str, int]):
        forms, pairs, agree = defaultdict(lambda: np.zeros(LABELS)), np.ones((LABELS, LABELS)), {k: np.array([200.0, 1.0]) for k in ("same", "tail", "mailbox")}
        for what, n in counts.items():
            group, name, label = what.split("|")
            if group == "form":
                forms[name][int(label)] += n
            elif group == "next":
                pairs[int(name), int(label)] += n
            else:
                agree[name][int(label)] += n
        self.forms = {}
        for name, seen in forms.items():
            # unlabelled mentions may be what is looked for, so their number says nothing against a kind
            share = (seen[:NONE] + 1) / (seen[:NONE].sum() + NONE)
            self.forms[name] = np.log(np.r_[MISSED * share, 1 - MISSED])
        self.unseen = np.log(np.r_[np.full(NONE, MISSED / NONE), 1 - MISSED])
        both = pairs / pairs.sum()
        # neighbours say little: each makes a label at most twice as likely against another, so that two cannot undo a skip edge
        self.pair = {"next": np.clip(np.log(both / np.outer(both.sum(axis=1), both.sum(axis=0))), -math.log(2) / 2, math.log(2) / 2)}
        for name, (same, other) in agree.items():
            self.pair[name] = np.full((LABELS, LABELS), math.log(other / (same + other) / NONE))
            np.fill_diagonal(self.pair[name], math.log(same / (same + other)))

    def further(self, text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Spans that message passing labels, besides the known ones."""
        if not known:  # without an observed node every label stays at its prior, none
            return []
        nodes, edges = graph(text, known)
        if len(nodes) == len(known):
            return []
        # nothing that any number of mentions say may change an observed label
        own = np.array([self.forms.get(n.form, self.unseen) if n.label == NONE else np.where(np.arange(LABELS) == n.label, 0.0, -1e9) for n in nodes])
        a, b = np.array([e[:2] for e in edges]).T
        pair = np.array([self.pair[e[2]] for e in edges])
        source, target = np.r_[a, b], np.r_[b, a]
        pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
        back = np.r_[np.arange(len(a)) + len(a), np.arange(len(a))]
        messages = np.zeros((len(source), LABELS))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = belief[source] - messages[back]
            new = np.logaddexp.reduce(sent[:, :, None] + pair, axis=1)
            messages = (messages + new - new.max(axis=1, keepdims=True)) / 2
        belief = own.copy()
        np.add.at(belief, target, messages)
        best = belief.argmax(axis=1)
        return [(n.start, int(k), n.stop) for n, k in zip(nodes, best, strict=True) if n.label == NONE and k != NONE]


def learn_from(text: str) -> Counter:
    """What one document adds to the counts behind the potentials."""
    known, counts = known_forms(text), Counter()
    nodes, edges = graph(text, known)
    counts.update(f"form|{n.form}|{n.label}" for n in nodes)
    for i, j, why in edges:
        a, b = nodes[i].label, nodes[j].label
        counts[f"next|{a}|{b}" if why == "next" else f"skip|{why}|{int(a != b)}"] += NONE not in (a, b) or why == "next"
    return counts


def train(df: DataFrame, text: str = "text", row_id: str = "doc_id", sample: int = SAMPLE) -> SkipChainField:
    """Learn the potentials from about ``sample`` documents, chosen by a hash of their id, or all if fewer."""
    part = max(1, math.ceil(df.count() / sample))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for part in text_parts(batch):
                for t in part.column(0).to_pylist():
                    total.update(learn_from(t))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], names=["what", "n"])

    rows = df.where((F.pmod(F.xxhash64(row_id), F.lit(part)) == 0) & F.col(text).rlike("[0-9@]")).select(text)
    # forms, labels and link types make a few thousand different rows at most
    counts = rows.mapInArrow(count, "what string, n long").groupBy("what").agg(F.sum("n").alias("n")).toPandas()
    return SkipChainField(dict(zip(counts["what"], counts["n"].tolist(), strict=True)))


def find_personal_data(df: DataFrame, field: SkipChainField, text: str = "text") -> DataFrame:
    """Replace the text column by ``known`` and ``found``: arrays of ``(start, kind, stop)`` in code points.

    ``found`` holds the known spans and those that the random field adds. ``kind`` is a position in ``KINDS``.
    """

    def compute(texts: list[str]) -> tuple[list, list]:
        known = [known_forms(t) for t in texts]
        found = [sorted(k + field.further(t, k)) for t, k in zip(texts, known, strict=True)]
        as_rows = lambda lists: [[dict(zip(("start", "kind", "stop"), s, strict=True)) for s in spans] for spans in lists]
        return as_rows(known), as_rows(found)

    return add_text_columns(df, text, [StructField("known", SPANS), StructField("found", SPANS)], compute, drop_text=True)

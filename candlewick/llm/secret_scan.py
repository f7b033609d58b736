"""Secrets in texts: known forms by pattern, and unknown ones by tests of randomness.

Passwords and tokens that are assigned, access keys and long hexadecimal strings are found by pattern.
Any other run of 20 or more letters, digits and ``+/_-`` with a digit in it is a candidate. The encoding
that its characters suggest (hexadecimal, base 32, 36, 62 or 64) says how a random string would look,
and three tests compare the candidate with that:

- chi-squared: digits, vowels, capitals and other letters as frequent as in the alphabet;
- runs: as many changes between the two halves of the alphabet as chance gives;
- serial correlation: no link between the positions of neighbouring characters in the alphabet, apart
  from what the runs tell already.

Their p-values are combined by Fisher's method. Over all candidates of the corpus, a candidate is
dismissed as ordinary text by the Benjamini-Hochberg procedure, so that among the dismissed at most a set
share are random after all. Tests tell more about long strings, so p-values are weighted by length, with
weights of mean 1. A weight never dismisses what its own p-value would not, so a random string of any
length is dismissed with at most the chance of that share. What is not dismissed is reported as kind
``random``.

Null and empty texts have no secrets. Known forms are found in every row by itself, repeated rows alike; what counts as
ordinary text depends on all rows. Time follows the length of a text, however many matches it has. Everything runs
on DataFrame operations.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.spans import apart_from, count_kind, find_spans, written
from candlewick.workspace import materialize

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}"
#: Share of random strings allowed among the candidates that are dismissed.
FALSE_SHARE = 0.05
#: Length from which the weight stays the same, so that a few huge strings do not take it from all others.
FULL_WEIGHT = 128
#: Alphabets by encoding: hexadecimal, base 32, base 36, base 62, base 64.
DIGITS, SMALL = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = (DIGITS + "abcdef", SMALL + "234567", DIGITS + SMALL, SMALL.upper() + SMALL + DIGITS, SMALL.upper() + SMALL + DIGITS + "+/")
#: Characters of each alphabet that are digits, vowels, capital consonants (only told apart in base 62 and 64) and others.
CELLS = ((10, 2, 0, 4), (6, 5, 0, 21), (10, 5, 0, 21), (10, 10, 21, 21), (10, 10, 21, 23))
P_BINS = 40
#: How closely the runs test follows the serial one: the squared correlation of a place in the alphabet and its half.
SHARED = 0.75


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal variable exceeds ``z`` (Abramowitz and Stegun 26.2.17)."""
    x = F.abs(z)
    t = 1 / (1 + 0.2316419 * x)
    series = reduce(lambda total, c: t * (F.lit(c) + total), (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530), F.lit(0.0))
    tail = series * F.exp(-x * x / 2) / math.sqrt(2 * math.pi)
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _then(items: Column, **fields) -> Column:
    """Add fields to each struct of an array; every field is a function of the struct so far."""
    return F.transform(items, lambda s: reduce(lambda out, f: out.withField(f[0], f[1](s)), fields.items(), s))


def test_battery(candidates: Column) -> Column:
    """Add ``p`` to each candidate: how likely a random string of its encoding looks at least as ordered."""
    pick = lambda s, values: F.element_at(F.array(*map(F.lit, values)), s["code"] + 1)
    left = lambda s, other: F.char_length(F.regexp_replace(s["value"], other, "")).cast("double")
    code = lambda s: F.when(s["value"].rlike("^([0-9a-f]+|[0-9A-F]+)$"), 0).when(s["value"].rlike("^([a-z2-7]+|[A-Z2-7]+)$"), 1).when(s["value"].rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 2).when(s["value"].rlike("^[0-9A-Za-z]+$"), 3).otherwise(4)
    c = _then(candidates, code=code, n=lambda s: F.char_length(s["value"]).cast("double"))
    # one alphabet for either case and either pair of symbols
    c = _then(c, plain=lambda s: F.translate(F.when(s["code"] < 3, F.lower(s["value"])).otherwise(s["value"]), "-_", "+/"), alphabet=lambda s: pick(s, ALPHABETS))
    c = _then(
        c,
        digits=lambda s: left(s, "[^0-9]"),
        vowels=lambda s: left(s, "[^aeiouAEIOU]"),
        capitals=lambda s: F.when(s["code"] >= 3, left(s, "[^B-DF-HJ-NP-TV-Z]")).otherwise(0.0),
        places=lambda s: F.transform(F.filter(F.split(s["plain"], ""), lambda x: x != ""), lambda x: F.instr(s["alphabet"], x).cast("double")),
    )

    def chi_squared(s: Column) -> Column:
        seen = (s["digits"], s["vowels"], s["capitals"], s["n"] - s["digits"] - s["vowels"] - s["capitals"])
        terms = []
        for i, count in enumerate(seen):
            expected = s["n"] * pick(s, [cells[i] / sum(cells) for cells in CELLS])
            terms.append(F.when(expected > 0, F.pow(count - expected, F.lit(2)) / expected).otherwise(0.0))
        return sum(terms, start=F.lit(0.0))

    c = _then(
        c,
        chi=chi_squared,
        mean=lambda s: F.aggregate(s["places"], F.lit(0.0), lambda a, x: a + x) / s["n"],
        high=lambda s: F.transform(s["places"], lambda x: (x > F.char_length(s["alphabet"]) / 2).cast("int")),
    )
    pairs = lambda s, name, f: F.zip_with(F.slice(s[name], F.lit(1), F.size(s[name]) - 1), F.slice(s[name], F.lit(2), F.size(s[name]) - 1), f)
    add = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    c = _then(
        c,
        runs=lambda s: 1 + add(pairs(s, "high", lambda a, b: (a != b).cast("double"))),
        ones=lambda s: add(F.transform(s["high"], lambda x: x.cast("double"))),
        spread=lambda s: add(F.transform(s["places"], lambda x: F.pow(x - s["mean"], F.lit(2)))),
        together=lambda s: add(pairs(s, "places", lambda a, b: (a - s["mean"]) * (b - s["mean"]))),
    )

    def runs_z(s: Column) -> Column:
        m = 2 * s["ones"] * (s["n"] - s["ones"])
        spread = m * (m - s["n"]) / (s["n"] * s["n"] * (s["n"] - 1))
        return F.when(spread > 0, (s["runs"] - m / s["n"] - 1) / F.sqrt(spread)).otherwise(10.0)

    freedom = lambda s: F.when(s["code"] >= 3, 3.0).otherwise(2.0)
    cube = lambda s: 2 / (9 * freedom(s))
    c = _then(
        c,
        z_chi=lambda s: (F.pow(s["chi"] / freedom(s), F.lit(1 / 3)) - 1 + cube(s)) / F.sqrt(cube(s)),
        z_runs=runs_z,
        z_serial=lambda s: F.when(s["spread"] > 0, s["together"] / s["spread"] * F.sqrt(s["n"])).otherwise(10.0),
    )
    # Fisher's method needs independent tests
    c = _then(c, z_serial=lambda s: (s["z_serial"] + SHARED * s["z_runs"]) / math.sqrt(1 - SHARED**2))
    least = F.lit(1e-300)
    c = _then(
        c,
        half_x=lambda s: -F.ln(F.greatest(upper_tail(s["z_chi"]), least)) - F.ln(F.greatest(2 * upper_tail(F.abs(s["z_runs"])), least)) - F.ln(F.greatest(2 * upper_tail(F.abs(s["z_serial"])), least)),
    )
    p = lambda s: F.exp(-s["half_x"]) * (1 + s["half_x"] + s["half_x"] * s["half_x"] / 2)
    return F.transform(c, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop"), s["value"].alias("value"), F.least(p(s), F.lit(1.0)).alias("p")))


def weight(candidate: Column) -> Column:
    """Weight of a candidate by its length, before all are scaled to a mean of 1."""
    return F.least(F.char_length(candidate["value"]), F.lit(FULL_WEIGHT)).cast("double")


def dismissal_level(p_values: DataFrame, false_share: float = FALSE_SHARE) -> float:
    """The largest of ``p_values(p)`` to dismiss, by Benjamini-Hochberg over logarithmic bins."""
    bins = p_values.groupBy(F.least(F.floor(-4 * F.log10(F.greatest("p", F.lit(1e-300)))), F.lit(4 * P_BINS)).alias("bin")).agg(F.count("*").alias("n"))
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("bin"))  # 161 rows at most
    ranked = bins.select("bin", F.sum("n").over(order).alias("rank"), F.sum("n").over(Window.partitionBy(F.lit(0))).alias("all"))
    edge = F.pow(F.lit(10.0), -F.col("bin") / 4)
    return ranked.where(edge <= F.lit(false_share) * F.col("rank") / F.col("all")).agg(F.max(edge)).first()[0] or 0.0


def find_secrets(df: DataFrame, text: str = "text", row_id: str = "doc_id", false_share: float = FALSE_SHARE) -> DataFrame:
    """``(row_id, known, found)``: arrays of spans ``(start, kind, stop, value)`` in code points.

    ``known`` holds those of known form, ``found`` these and the random strings apart from them. ``kind``
    is a position in ``KINDS``.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    assigned = content.contains("=") | content.contains(":")
    known = F.concat(
        find_spans(content, ASSIGN, 0, value_group=2, least=6, when=assigned),
        find_spans(content, ACCESS, 1, when=content.contains("AKIA")),
        find_spans(content, HEX, 2),
    )
    rows = df.select(F.col(row_id), known.alias("known"), find_spans(content, CANDIDATE, 3).alias("other"))
    rows = materialize(rows.select(row_id, "known", test_battery(apart_from(F.col("known"), F.col("other"), 3)).alias("other")))
    usual = rows.select(F.explode("other").alias("c")).agg(F.avg(weight(F.col("c")))).first()[0] or 1.0
    weighted = lambda c: F.when(c["p"] <= false_share, F.least(c["p"] * usual / weight(c), F.lit(1.0))).otherwise(1.0)
    level = dismissal_level(rows.select(F.explode(F.transform("other", weighted)).alias("p")), false_share)
    random = F.transform(F.filter("other", lambda c: weighted(c) > level), lambda c: c.dropFields("p"))
    return rows.select(row_id, "known", F.concat("known", random).alias("found"))

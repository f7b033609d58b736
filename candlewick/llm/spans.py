"""Where patterns match in texts, with DataFrame functions, and how lists of spans are written."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,kind:int,stop:int,value:string>>"
#: Items of a list that are worked through before their spans are put aside.
BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def scan(items: Column, carry: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Work through an array in order; a struct of the last ``carry`` and the spans ``out``.

    ``step`` takes the carried struct and an item, and returns the next one and an array of spans. Spans are gathered
    in blocks, so that the time follows the number of items and not its square.
    """
    none = F.array().cast(SPAN)

    def block(start: Column, part: Column) -> Column:
        def add(state: Column, item: Column) -> Column:
            after, spans = step(state["carry"], item)
            return F.struct(after.alias("carry"), F.concat(state["out"], spans).alias("out"))

        return F.aggregate(part, F.struct(start.alias("carry"), none.alias("out")), add)

    def whole(every: Column) -> Column:
        last = F.floor((F.greatest(F.size(every), F.lit(1)) - 1) / BLOCK).cast("int")
        parts = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(every, i * BLOCK + 1, F.lit(BLOCK)))
        put = lambda state, part: let(block(state["carry"], part), lambda done: F.struct(done["carry"].alias("carry"), F.concat(state["out"], F.array(done["out"])).alias("out")))
        return F.aggregate(parts, F.struct(carry.alias("carry"), F.array().cast(f"array<{SPAN}>").alias("out")), put, lambda s: F.struct(s["carry"].alias("carry"), F.flatten(s["out"]).alias("out")))

    return let(items, whole)


def find_spans(text: Column, pattern: str, kind: int, value_group: int = 0, least: int = 0, when: Column | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, as ``SPAN`` in code points, end exclusive.

    ``value`` is the text of ``value_group``; a match is dropped if that is shorter than ``least``. The
    pattern is only tried where ``when`` holds.
    """
    # the texts between the matches give their positions
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.char_length).alias("size"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
    )
    none = F.array().cast(SPAN)

    def step(carry: Column, part: Column) -> tuple[Column, Column]:
        start = carry["at"] + part["gap"]
        stop = start + F.coalesce(part["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), part["value"].alias("value"))
        return F.struct(stop.alias("at")), F.array(span)

    # the last part is the text after the last match, and has no value
    found = F.filter(scan(parts, F.struct(F.lit(0).alias("at")), step)["out"], lambda x: F.char_length(x["value"]) >= least)
    return F.when(when if when is not None else text.rlike(pattern), found).otherwise(none)


def apart_from(known: Column, others: Column, kind: int) -> Column:
    """Those of ``others``, all of ``kind`` and none overlapping another, that overlap no ``known`` span."""
    none = F.array().cast(SPAN)

    def step(carry: Column, span: Column) -> tuple[Column, Column]:
        """``held``: the last of the others, as long as no known span has met it; ``reach``: where known ones end."""
        other = span["kind"] == kind
        held = F.when(~other, F.filter(carry["held"], lambda o: o["stop"] <= span["start"])).when(carry["reach"] <= span["start"], F.array(span)).otherwise(none)
        reach = F.when(other, carry["reach"]).otherwise(F.greatest(carry["reach"], span["stop"]))
        return F.struct(reach.alias("reach"), held.alias("held")), F.when(other, carry["held"]).otherwise(none)

    done = scan(F.array_sort(F.concat(known, others)), F.struct(F.lit(0).alias("reach"), none.alias("held")), step)
    return let(done, lambda s: F.concat(s["out"], s["carry"]["held"]))


def written(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    one = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))
    return F.array_join(F.transform(F.array_sort(spans), one), ",")


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

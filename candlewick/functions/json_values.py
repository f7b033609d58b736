"""Strict JSON values as Spark VARIANTs.

A text is parsed once into a VARIANT; members are then looked up by exact, case-sensitive JSON path
from that root, so keys that differ only by case (``t``/``T``, ``b``/``B``) stay apart and no
intermediate object is copied. The parser behind ``try_parse_json`` ignores text after the first
complete value, so the text becomes the first element of an array whose second is an end mark. Text
that holds more or less than one value (``{"a":1} xyz``, ``{"a":1}] xyz``, blank text) moves or loses
that mark and is rejected. So is an object that repeats a key: which value counts would be a guess.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


#: Follows the text in its array; no feed sends it.
_END_MARK = "end of document 5f0c2b9e"


def wrap_json(text: Column) -> Column:
    """VARIANT array of the JSON value of ``text`` and the end mark; NULL when that is not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]')))


def with_json_root(df: DataFrame, text: Column, keep: list[Column], name: str = "_root") -> DataFrame:
    """``keep`` columns plus the parsed document of ``text`` in ``name``, evaluated once per row.

    The document is the wrapped array itself (NULL unless the text holds exactly one
    JSON value); address it with ``doc_path``. Reading members through ``$[0]`` avoids copying the
    value out of the array. Generators are never inlined into later projections or filters, so
    the parse runs once.
    """
    step = df.select(F.inline(F.array(F.struct(*keep, wrap_json(text).alias("_wrapped")))))
    names = [c for c in step.columns if c != "_wrapped"]
    w = F.col("_wrapped")
    one = F.try_variant_get(w, "$[1]", "string") == _END_MARK
    return step.select(*[F.col(c) for c in names], F.when(one, w).alias(name))


def doc_path(*keys: str) -> str:
    """JSON path of a member of a document made by ``with_json_root``: ``doc_path("data", "k")``
    is ``$[0].data.k``; ``doc_path()`` is the document's value itself."""
    return "$[0]" + path(*keys)[1:]


def path(*keys: str) -> str:
    """JSON path of nested members, e.g. ``path("data", "k", "T") == "$.data.k.T"``."""
    return "$" + "".join(f".{k}" if k.isidentifier() else f"['{k}']" for k in keys)


def at(root: Column, p: str) -> Column:
    """Member at path ``p`` (a variant null when present with JSON null); SQL NULL when absent."""
    return F.variant_get(root, p, "variant")


def is_present(root: Column, p: str) -> Column:
    """True when the member exists, whether or not its value is JSON null."""
    return at(root, p).isNotNull()


def is_object(root: Column, p: str = "$") -> Column:
    """True when the value at ``p`` is a JSON object; false for other values or when absent."""
    return F.coalesce(F.try_variant_get(root, p, "struct<>").isNotNull(), F.lit(False))


def kind(root: Column, p: str = "$") -> Column:
    """Type name of a scalar member: BIGINT, STRING, BOOLEAN, DOUBLE, DECIMAL(p,s), VOID, ..."""
    return F.schema_of_variant(at(root, p))


def text(root: Column, p: str) -> Column:
    """Text of a JSON string, the literal text of a number; NULL for any other JSON type or absent."""
    return F.when(~kind(root, p).rlike("^(BOOLEAN|OBJECT|ARRAY)"), F.try_variant_get(root, p, "string"))


def integer(root: Column, p: str) -> Column:
    """A JSON integer that fits a BIGINT; NULL for any other JSON type."""
    return F.when(kind(root, p).isin(*_INTEGER_KINDS), F.variant_get(root, p, "bigint"))


def integer_or_text(root: Column, p: str) -> Column:
    """A JSON integer, or a JSON string holding only an optionally signed run of ASCII digits."""
    k = kind(root, p)
    t = F.try_variant_get(root, p, "string")
    return (F.when(k.isin(*_INTEGER_KINDS), F.variant_get(root, p, "bigint"))
            .when((k == "STRING") & t.rlike(r"^-?[0-9]+\z"), t.try_cast("bigint")))


def boolean(root: Column, p: str) -> Column:
    """A JSON boolean; NULL for any other JSON type."""
    return F.when(kind(root, p) == "BOOLEAN", F.variant_get(root, p, "boolean"))


def is_integer(root: Column, p: str) -> Column:
    return kind(root, p).isin(*_INTEGER_KINDS)



def members(root: Column, p: str, keys: tuple[str, ...] | list[str]) -> Column:
    """Struct ``_0 .. _n`` holding the members ``keys`` of the object at ``p`` as VARIANTs, looked
    up in one pass by exact, case-sensitive key; SQL NULL when the value at ``p`` is not an object.

    A member present with JSON null is a variant null (not SQL NULL); a missing member is SQL NULL.
    Fields are renamed by position, since keys such as ``t`` and ``T`` cannot be told apart by a
    case-insensitive column resolver.
    """
    by_key = ", ".join(f"`{k}`: variant" for k in keys)
    by_pos = ", ".join(f"_{i}: variant" for i in range(len(keys)))
    return F.try_variant_get(root, p, f"struct<{by_key}>").cast(f"struct<{by_pos}>")

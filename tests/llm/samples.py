"""Rows that the tests of the training-data operators share. All texts are made up."""

from __future__ import annotations

import os

import duckdb

WORDS = "the of and river stone cloud paper light green table seven music winter garden letter copper".split()


def prose(seed: int, n: int) -> str:
    """``n`` words in an order that depends on ``seed``."""
    out, state = [], seed * 7919 + 13
    for _ in range(n):
        state = (state * 1103515245 + 12345) % (1 << 31)
        out.append(WORDS[(state >> 16) % len(WORDS)] + ("" if state % 5 else str(state % 97)))
    return " ".join(out)


def documents(folder: str) -> list[tuple]:
    path = os.path.join(folder, "documents.parquet")
    return duckdb.sql(f"select doc_id, text, lang, source from '{path}'").fetchall()

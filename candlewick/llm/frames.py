"""Helpers shared by the training-data operators: reading tables, and text columns in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Texts, and bytes of text, handled at a time inside a task, so that memory follows neither an Arrow batch nor
#: how long texts are. A text longer than that is handled by itself.
TEXTS_AT_ONCE, BYTES_AT_ONCE = 256, 1 << 22


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other letter stays as it is."""
    plain = F.octet_length(text) == F.char_length(text)  # ASCII only, where lower() does the same, but faster
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` without the columns called ``names``, in any letter case."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def drop_rows(df: DataFrame, key: Column, dropped: DataFrame, kept: DataFrame) -> DataFrame:
    """``df`` without the rows whose ``key`` is in ``dropped(key)``, and with one row for each key in ``kept(key)``.

    ``kept`` has a row for each row of ``df`` that may have others of its key. The key is a struct, so that
    nulls in it equal each other.
    """
    repeated = kept.groupBy("key").count().where("count > 1").select("key")
    if repeated.isEmpty():  # as a rule, and it saves reading the texts twice
        return df.join(dropped, key == dropped["key"], "left_anti")
    alone = dropped.unionAll(repeated)
    once = df.join(repeated, key == repeated["key"], "left_semi").withColumn("_key", key).dropDuplicates(["_key"]).drop("_key")
    return df.join(alone, key == alone["key"], "left_anti").unionAll(once)


def text_parts(batch: pa.RecordBatch, column: int = 0) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of bounded size, by the texts in ``column``."""
    ends = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, before = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, min(start + TEXTS_AT_ONCE, int(np.searchsorted(ends, before + BYTES_AT_ONCE, side="right"))))
        yield batch.slice(start, stop - start)
        start, before = stop, int(ends[min(stop, batch.num_rows) - 1])


def add_text_columns(
    df: DataFrame,
    text: str,
    fields: Sequence[StructField],
    compute: Callable[[list[str]], Sequence[list]],
    drop_text: bool = False,
) -> DataFrame:
    """Add columns computed from a text column, a few texts at a time.

    ``compute`` takes a list of texts (null: empty) and returns one list of values for each of
    ``fields``. Columns of ``df`` that have the name of a new one are replaced.
    """
    kept = without(df, [f.name for f in fields if f.name.lower() != text.lower()])
    position = [c.lower() for c in kept.columns].index(text.lower())
    out = StructType([f for i, f in enumerate(kept.schema) if not (drop_text and i == position)] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields]
        for batch in batches:
            for part in text_parts(batch, position):
                values = compute([t or "" for t in part.column(position).to_pylist()])
                old = [c for i, c in enumerate(part.columns) if not (drop_text and i == position)]
                new = [pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays(old + new, names=out.names)

    return kept.mapInArrow(run, out)

"""Ordered operations on per-symbol series that never put a whole series into one task.

A series (all rows of one symbol, say) can hold a large share of the data and grows with the time
span covered. Every helper here windows rows within (series key, time bucket) partitions instead,
and carries what crosses a bucket boundary through a per-bucket summary: a table with one row per
non-empty bucket, whose size grows with the time span and the number of series, not with the
number of rows. Aggregations into the summary are partial (map-side) aggregations.

The bucket width is a trade-off. The largest window partition is one series' rows in one
bucket; the carry table holds at most one row per series and non-empty bucket, its size the covered
span divided by the width. Minute buckets keep both small for quote streams. A burst putting a large
share of all rows into one symbol-minute would need finer buckets.

Ordering columns must give a total order within a series so that results are deterministic when a
lost task is recomputed. The windowed rows are materialised once (``workspace.materialize``): the
per-row results and the summary both read them, partitioned by (key, bucket), so the summary needs
no further shuffle of the rows and the input is computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.workspace import materialize


def _struct(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def with_neighbor(df: DataFrame, keys: list[str], order: list[str], bucket: Column, fields: list[str],
                  direction: str = "prev", name: str = "_nb") -> DataFrame:
    """Add ``name``: a struct of ``order + fields`` of the previous (``prev``) or next (``next``)
    row in the series ``keys`` ordered by ``order``, or NULL for the first (last) row.

    Rows are windowed within (keys, bucket). The first (last) row of a bucket takes its neighbour
    from the nearest earlier (later) non-empty bucket, looked up in the per-bucket summary.
    """
    cols = order + [f for f in fields if f not in order]
    d = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    local = (F.lag if direction == "prev" else F.lead)(_struct(cols)).over(w)
    d = materialize(d.withColumn("_local_nb", local))
    edge = F.max(_struct(cols)) if direction == "prev" else F.min(_struct(cols))
    summary = d.groupBy(*keys, "_bucket").agg(edge.alias("_edge"))
    ws = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(*keys, "_bucket",
                             (F.lag if direction == "prev" else F.lead)("_edge").over(ws).alias("_bucket_nb"))
    out = d.join(summary, on=[*keys, "_bucket"], how="left")
    return out.withColumn(name, F.coalesce("_local_nb", "_bucket_nb")).drop("_local_nb", "_bucket_nb", "_bucket")


def with_prior_max(df: DataFrame, keys: list[str], time_us: str, value: str, bucket_us: int,
                   name: str = "_prior_max") -> DataFrame:
    """Add ``name``: the largest ``value`` among rows of the same series with ``time_us`` strictly
    earlier than the row's (rows at an equal time are never compared). ``time_us`` is a BIGINT."""
    d = df.withColumn("_bucket", F.floor(F.col(time_us) / F.lit(bucket_us)).cast("bigint"))
    w = (Window.partitionBy(*keys, "_bucket").orderBy(F.col(time_us))
         .rangeBetween(Window.unboundedPreceding, -1))
    d = materialize(d.withColumn("_local", F.max(value).over(w)))
    summary = d.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bmax"))
    ws = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_bucket", F.max("_bmax").over(ws).alias("_carry"))
    out = d.join(summary, on=[*keys, "_bucket"], how="left")
    return out.withColumn(name, F.greatest("_local", "_carry")).drop("_local", "_carry", "_bucket")


def with_row_index(df: DataFrame, keys: list[str], order: list[str], bucket: Column, name: str = "_idx") -> DataFrame:
    """Add ``name``: the 0-based position of each row in its series ordered by ``order``.

    Positions are local row numbers within (keys, bucket) plus the row count of all earlier buckets,
    a prefix sum over the per-bucket counts.
    """
    d = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    d = materialize(d.withColumn("_local_rn", F.row_number().over(w) - 1))
    counts = d.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    ws = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_before"))
    out = d.join(counts, on=[*keys, "_bucket"], how="left")
    return out.withColumn(name, (F.col("_before") + F.col("_local_rn")).cast("bigint")).drop("_before", "_local_rn", "_bucket")


def chunks_with_history(df: DataFrame, idx: str, chunk_rows: int, history_rows: int, following_rows: int = 0) -> DataFrame:
    """Assign rows to chunks of ``chunk_rows`` consecutive positions and copy into each chunk the
    ``history_rows`` rows that precede it and the ``following_rows`` after it, marked ``_own = false``.

    A row-based window over at most as many preceding and following rows, evaluated within
    (keys, ``_chunk``), then gives every own row the same result as over the whole series.
    """
    if max(history_rows, following_rows) > chunk_rows * 64:
        raise ValueError("history longer than 64 chunks; use larger chunks")
    chunk = F.floor(F.col(idx) / F.lit(chunk_rows)).cast("bigint")
    reach = -(-history_rows // chunk_rows)  # chunks ahead that a row serves as history
    ahead = -(-following_rows // chunk_rows)
    targets = F.array(*[F.lit(i) for i in range(-ahead, reach + 1)])
    out = df.withColumn("_c0", chunk).withColumn("_step", F.explode(targets))
    out = out.withColumn("_chunk", F.col("_c0") + F.col("_step"))
    # A copy is kept only when the row lies within the history of the target chunk's first row.
    first = F.col("_chunk") * F.lit(chunk_rows)
    near = (F.col(idx) >= first - F.lit(history_rows)) & (F.col(idx) < first + F.lit(chunk_rows + following_rows))
    return out.where((F.col("_step") == 0) | ((first >= 0) & near)).withColumn("_own", F.col("_step") == 0).drop("_c0", "_step")


def with_time_history(df: DataFrame, time_us: str, bucket_us: int, history_us: int) -> DataFrame:
    """Assign rows to time buckets of ``bucket_us`` and copy each row into the later buckets whose
    range windows of ``history_us`` can reach it, marked ``_own = false``; own rows in ``_bucket``."""
    reach = -(-history_us // bucket_us)
    b0 = F.floor(F.col(time_us) / F.lit(bucket_us)).cast("bigint")
    out = df.withColumn("_b0", b0).withColumn("_step", F.explode(F.array(*[F.lit(i) for i in range(reach + 1)])))
    out = out.withColumn("_bucket", F.col("_b0") + F.col("_step"))
    keep = (F.col("_step") == 0) | (F.col(time_us) > F.col("_bucket") * F.lit(bucket_us) - F.lit(history_us))
    return out.where(keep).withColumn("_own", F.col("_step") == 0).drop("_b0", "_step")


def asof_match(left: DataFrame, right: DataFrame, keys: list[str], left_time_us: str, right_time_us: str,
               right_tiebreak: str, payload: list[str], bucket_us: int, name: str = "_match") -> DataFrame:
    """As-of join: add ``name``, the struct of ``payload`` of the right row of the same key with the
    latest ``right_time_us`` at or before the left row's ``left_time_us`` (ties: highest
    ``right_tiebreak``), or NULL when there is none. Left rows are kept one for one.

    Both sides are bucketed by time. Within a (key, bucket) partition a running ``last`` finds
    matches; a left row whose bucket holds no earlier right row takes the last right row of the
    nearest earlier non-empty bucket, from a per-bucket summary of the right side.
    """
    pay = F.struct(F.col(right_time_us).alias("_t"), F.col(right_tiebreak).alias("_tb"),
                   *[F.col(c) for c in payload])
    lcols = [c for c in left.columns]
    l = left.select(*[F.col(c) for c in keys], F.col(left_time_us).alias("_t"), F.lit(1).alias("_kind"),
                    F.lit(None).cast("bigint").alias("_tb"), F.struct(*[F.col(c) for c in lcols]).alias("_left"),
                    F.lit(None).cast(right.select(pay.alias("p")).schema["p"].dataType).alias("_pay"))
    r = right.select(*[F.col(c) for c in keys], F.col(right_time_us).alias("_t"), F.lit(0).alias("_kind"),
                     F.col(right_tiebreak).cast("bigint").alias("_tb"),
                     F.lit(None).cast(l.schema["_left"].dataType).alias("_left"), pay.alias("_pay"))
    u = l.unionByName(r).withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_us)).cast("bigint"))
    w = (Window.partitionBy(*keys, "_bucket").orderBy("_t", "_kind", "_tb")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = materialize(u.withColumn("_local", F.last("_pay", ignorenulls=True).over(w)))
    matched = u.where(F.col("_kind") == 1)
    # Carry: the last right row of the nearest earlier bucket, for each bucket holding left rows.
    rs = u.where(F.col("_kind") == 0)
    summary = rs.groupBy(*keys, "_bucket").agg(F.max(F.struct("_t", "_tb", "_pay")).alias("_last"))
    summary = summary.select(*keys, "_bucket", F.col("_last._pay").alias("_pay"), F.lit(1).alias("_kind"))
    lb = matched.select(*keys, "_bucket").distinct().select(
        *keys, "_bucket", F.lit(None).cast(summary.schema["_pay"].dataType).alias("_pay"), F.lit(0).alias("_kind"))
    ws = Window.partitionBy(*keys).orderBy("_bucket", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = (lb.unionByName(summary).withColumn("_carry", F.last("_pay", ignorenulls=True).over(ws))
             .where(F.col("_kind") == 0).select(*keys, "_bucket", "_carry"))
    out = matched.join(carry, on=[*keys, "_bucket"], how="left")
    return out.select(F.col("_left.*"), F.coalesce("_local", "_carry").alias(name))

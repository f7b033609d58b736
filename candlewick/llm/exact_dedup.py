"""Exact duplicates, through an extendible-hash index on shared files.

The 64-bit hash of a normalised text is its key in the index. A directory maps leading key bits to buckets: a bucket
that holds too many keys is split by one more bit, again and again, without an end to the bits. So every bucket is a range
of keys of bounded size.

Texts are sent to the task that owns their range of keys. There, texts with the same key form a chain in which they
are told apart by their bytes, so a hash collision never merges two texts. The owner writes one entry for each
different text into the index, bucket by bucket, and every document finds in the index which copy stays.

The most frequent texts are combined before they leave the task that read them, so a text that makes up a third of all
rows costs its owner one row per task. Null and empty texts are equal. Rows that share an id and a text are kept
or dropped together. Everything runs on DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.frames import ascii_lower, drop_rows
from candlewick.workspace import materialize, new_run_folder

#: Keys in a bucket before it is split.
BUCKET_KEYS = 200_000
#: Ranges of keys that each shuffle partition owns on average, so that none owns much more than another.
OWNED_RANGES = 16
#: Bits that the directory grows by at a time, and the most that a bucket may have.
LEVEL_BITS, MOST_BITS = 6, 62
#: A key is frequent if it has more than this part of all rows, so fewer keys than this are.
FREQUENT_PART = 1 << 16


def _leading(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS, first_bits: int = 2) -> list[tuple[int, DataFrame]]:
    """The buckets of the distinct ``keys(key)``, as levels ``(bits, cells(cell, bucket))``.

    A key's cell is its leading ``bits``. Cells that hold too many keys have no bucket; their keys are found at the
    next level, which looks at more bits. A bucket is named by its bits behind a leading one.
    """
    levels, split = [], first_bits
    while True:
        bits = min(split + LEVEL_BITS, MOST_BITS)
        cells, bucket = keys.groupBy(_leading(F.col("key"), bits).alias("cell")).agg(F.count("*").alias("n")), F.lit(None).cast("long")
        for b in range(split, bits + 1):
            prefix = F.shiftright("cell", bits - b)
            held = F.sum("n").over(Window.partitionBy(prefix))  # a few cells each
            fits = held <= bucket_keys if b < MOST_BITS else F.lit(True)
            cells = cells.withColumn(f"_{b}", F.when(fits, prefix + F.lit(1 << b)))
            bucket = F.coalesce(bucket, F.col(f"_{b}"))
        cells = materialize(cells.select("cell", bucket.alias("bucket")))
        levels.append((bits, cells))
        overfull = cells.where("bucket is null").select("cell")
        if overfull.isEmpty():
            return levels
        keys, split = keys.join(overfull, _leading(F.col("key"), bits) == F.col("cell"), "left_semi"), bits + 1


def add_bucket(df: DataFrame, levels: list[tuple[int, DataFrame]]) -> DataFrame:
    """Add the ``bucket`` of each row's ``key``."""
    df = df.withColumn("bucket", F.lit(None).cast("long"))
    for bits, cells in levels:
        found = cells.withColumnRenamed("bucket", "_found")
        df = df.withColumn("cell", _leading(F.col("key"), bits)).join(found, "cell", "left").withColumn("bucket", F.coalesce("bucket", "_found")).drop("cell", "_found")
    return df


def find_copies(df: DataFrame, text: str = "text", row_id: str = "doc_id", bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """``(row_id, keep_id, group_size, kept, text_sha256)`` for every row of ``df``.

    Texts are equal when they are identical after lower-casing A-Z. Of equal texts the row with the
    largest id stays. ``group_size`` counts the rows of equal text.
    """
    spark = df.sparkSession
    rows = df.select(F.col(row_id).alias("id"), ascii_lower(F.coalesce(F.col(text), F.lit(""))).alias("content"))
    rows = rows.withColumn("key", F.xxhash64("content"))
    entries = materialize(rows.select("id", "key", F.sha2("content", 256).alias("digest")))
    sizes = entries.groupBy("key").agg(F.count("*").alias("n"))
    frequent = F.broadcast(materialize(sizes.where((F.col("n") > 1) & (F.col("n") > entries.count() / FREQUENT_PART)).select("key")))  # below FREQUENT_PART rows

    owner_bits = (OWNED_RANGES * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    owned = rows.withColumn("owner", _leading(F.col("key"), owner_bits))
    chain = ["owner", "key", "content"]
    combined = owned.join(frequent, "key", "left_semi").groupBy(*chain).agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    others = owned.join(frequent, "key", "left_anti").select(*chain, F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    # rows already lie with their owner, so grouping by the text compares bytes there and moves nothing
    chains = others.unionByName(combined).repartition("owner").groupBy(*chain).agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    texts = materialize(chains.select("key", F.sha2("content", 256).alias("digest"), "keep_id", "group_size"))

    folder = new_run_folder(spark, "copy-index")
    levels = directory(texts.select("key").distinct(), bucket_keys, owner_bits)
    add_bucket(texts, levels).repartition("bucket").sortWithinPartitions("bucket", "key").write.parquet(folder)
    index = spark.read.parquet(folder).drop("bucket")
    alike = ["key", "digest"]
    found = entries.join(frequent, "key", "left_anti").join(index, alike).unionByName(entries.join(F.broadcast(index.join(frequent, "key", "left_semi")), alike))
    kept = F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull())
    return found.select(F.col("id").alias(row_id), "keep_id", "group_size", kept.alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(df: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """One row of ``df`` for each different text: the one with the largest id.

    Ids may be null or occur with several texts.
    """
    found = find_copies(df, text, row_id).where("group_size > 1").select(F.struct(F.col(row_id).alias("id"), F.col("text_sha256").alias("digest")).alias("key"), "kept")
    digest = F.sha2(ascii_lower(F.coalesce(F.col(text), F.lit(""))), 256)
    return drop_rows(df, F.struct(F.col(row_id).alias("id"), digest.alias("digest")), found.where("not kept").select("key"), found.where("kept").select("key"))

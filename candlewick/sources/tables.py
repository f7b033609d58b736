"""Parquet tables of a data folder, read with declared schemas (never inferred).

A table ``name`` lives at ``<root>/<name>.parquet``, either one file or a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.feeds import BOOK, KLINE

FRAME_SCHEMA = "received_at TIMESTAMP, frame STRING"
# The columns a Kafka source delivers.
MESSAGE_SCHEMA = ("key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
                  "`timestamp` TIMESTAMP, timestampType INT")

SCHEMAS = {
    "kline_frames": FRAME_SCHEMA,
    "book_frames": FRAME_SCHEMA,
    "kline_messages": MESSAGE_SCHEMA,
    "book_messages": MESSAGE_SCHEMA,
    KLINE.table: KLINE.table_ddl(),
    BOOK.table: BOOK.table_ddl(),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_parquet(spark: SparkSession, path: str, schema: str, streaming: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Batch or streaming read of a Parquet file or folder with a declared schema.

    A streaming read of a single file watches its folder with a glob filter on the file name,
    since a file stream source needs a folder.
    """
    if not streaming:
        return spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def spread_rows(df: DataFrame, least: int | None = None) -> DataFrame:
    """Give a batch input at least ``least`` partitions, for per-row parsing that is CPU-bound.

    A Parquet file with one row group is scanned by one task however large it is. ``least`` defaults to
    ``spark.sql.files.minPartitionNum``, the setting by which Spark splits files, or else to the cluster's
    cores; 1 leaves every input as it is scanned.
    """
    session = df.sparkSession
    wanted = least or int(session.conf.get("spark.sql.files.minPartitionNum", None) or session.sparkContext.defaultParallelism)
    return df if df.rdd.getNumPartitions() >= wanted else df.repartition(wanted)


def read_table(spark: SparkSession, root: str, name: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Batch or streaming DataFrame of a stored table with its declared schema."""
    return read_parquet(spark, table_path(root, name), SCHEMAS[name], streaming, max_files_per_trigger)

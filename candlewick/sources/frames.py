"""Landed raw frames: ``received_at TIMESTAMP, frame STRING``.

The collector lands frames in Parquet (one row per text frame) or as plain text (one frame per
line, where the landing time is the file's modification time). Text is kept exactly as stored: no
trimming, no normalisation, empty frames kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.sources.tables import FRAME_SCHEMA, read_table


def read_frames(spark: SparkSession, root: str, feed_name: str, streaming: bool = False,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Frames of ``<feed>_frames`` under ``root`` as a batch or a stream, schema declared."""
    return read_table(spark, root, f"{feed_name}_frames", streaming, max_files_per_trigger)


def read_text_frames(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Frames landed as text lines; ``received_at`` is the landing file's modification time."""
    reader = spark.readStream if streaming else spark.read
    df = reader.format("text").option("lineSep", "\n").load(path)
    return df.select(F.col("_metadata.file_modification_time").alias("received_at"), F.col("value").alias("frame"))


__all__ = ["FRAME_SCHEMA", "read_frames", "read_text_frames"]

"""Streaming sources: tables that grow by files, and the landing directory itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving at `path`: a folder, or a pattern that matches files or folders."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def landing_file_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Documents arriving in a landing directory tree, as (path, modified_at, length, content).

    Spark's file sources never yield zero-byte files, so a listing stream is needed where
    empty submissions must get a verdict too.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(root, wholetext=True)
    path = F.try_url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return raw.select(
        path.alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("_metadata.file_size").alias("length"),
        F.col("value").alias("content"),
    )


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop; restartable from `checkpoint`."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

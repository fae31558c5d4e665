"""The staging zone: resources as Parquet, one partition directory per source file.

Restaging a file replaces only its own partition (dynamic partition overwrite). Rows are
spread over writer tasks by (file_name, position chunk), so one huge file is written by many
tasks in parallel instead of a single one, and Spark divides what is still large for one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fhirline.schemas import ORGANIZATION_RESOURCE, RESOURCE_FIELDS
from fhirline.sources import hadoopfs
from fhirline.sources.filecopy import list_zone

# Column order of the staging zone.
STAGED_COLUMNS = ["file_name", "position", *RESOURCE_FIELDS, "abs_file_name"]
STAGED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("position", T.LongType())]
    + list(ORGANIZATION_RESOURCE.fields)
    + [T.StructField("abs_file_name", T.StringType())]
)

ROWS_PER_WRITER = 500_000


def write_staging(resources: DataFrame, root: str, rows_per_writer: int = ROWS_PER_WRITER) -> None:
    """Stage resources (STAGED_COLUMNS) under `root`, replacing the partitions of their files."""
    chunk = F.floor(F.col("position") / F.lit(rows_per_writer))
    (
        resources.select(*STAGED_COLUMNS, chunk.alias("_chunk"))
        .hint("rebalance", F.col("file_name"), F.col("_chunk"))
        .select(*STAGED_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", rows_per_writer)
        .partitionBy("file_name")
        .parquet(root)
    )


def read_staging(spark: SparkSession, root: str, files: DataFrame | None = None) -> DataFrame:
    """Staged rows, optionally only those of the files in `files` (a file_name column).

    The files are first matched with the partition folders that exist, and only those folders are listed
    and read, however many files there are. Their paths pass through the driver, as those of any table do.
    """
    if not hadoopfs.exists(spark, root):
        return spark.createDataFrame([], STAGED_SCHEMA)
    folders = [root]
    if files is not None:
        there = list_zone(spark, root, folders=True).select("target", partition_file(F.col("name")).alias("file_name"))
        folders = [r.target for r in there.join(files.select("file_name").distinct(), "file_name", "left_semi").toLocalIterator()]
        if not folders:
            return spark.createDataFrame([], STAGED_SCHEMA)
    return spark.read.schema(STAGED_SCHEMA).option("basePath", root).parquet(*folders).select(*STAGED_COLUMNS)


def partition_file(folder: Column) -> Column:
    """The file_name that a partition folder's name ('file_name=...') stands for."""
    written = F.replace(F.regexp_extract(folder, r"^file_name=(.*)$", 1), F.lit("+"), F.lit("%2B"))
    return F.try_url_decode(written)


def partition_dirs(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Partition directories that exist for `files`, as a `dir` column, from a listing of the files alone."""
    if not hadoopfs.exists(spark, root):
        return spark.createDataFrame([], "dir string")
    parts = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    dirs = parts.select(F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("dir")).distinct()
    named = dirs.withColumn("file_name", partition_file(F.regexp_extract("dir", r"([^/]*)$", 1)))
    return named.join(files.select("file_name").distinct(), "file_name", "left_semi").select("dir")

"""Reading the flow's stored tables from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "process_registry", "upload_requests", "landed_files", "staged_resources", "file_ledger",
    "status_updates", "organization", "organization_qualification", "load_batches",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, `{data_dir}/{name}.parquet`, with its own schema."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over the cluster's cores when the scan yields fewer partitions.

    A table written as one large Parquet row group is read by a single task; rows that carry
    heavy per-row work (a whole document each) are then spread before that work. A scan that
    already has enough splits, as any large table does, is left alone (no shuffle).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df

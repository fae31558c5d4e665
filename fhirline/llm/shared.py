"""Intermediate tables and files in the shared folder that the session names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fhirline.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for this run, under spark.checkpoint.dir; nothing is created yet."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def unused(df: DataFrame, name: str) -> str:
    """`name`, or a longer one if `df` has such a column, in whatever case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet in the shared folder and read back.

    This cuts the lineage, so a lost executor repeats no earlier step, and steps that read the
    table more than once compute it once.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

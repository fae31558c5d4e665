"""Consecutive pairs inside ordered groups, without putting a whole group in one task.

Rows are range-partitioned by (group, order...), so Spark splits even a group holding a large
share of all rows across several partitions. Pairs inside each partition come from a window
over that partition alone; pairs that straddle two neighbouring partitions come from a small
table of each partition's first and last row (two rows per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fhirline.session import ensure_checkpoint_dir


def consecutive_pairs(df: DataFrame, group: str, order: list[str], value: str,
                      partitions: int | None = None) -> DataFrame:
    """(group, prev_value, next_value) for each two consecutive rows of a group, by `order`."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from sampling, so the partition ids are written once (a reliable
    # checkpoint) before both branches below use them.
    ensure_checkpoint_dir(spark)
    ranged = df.select(group, *order, value).repartitionByRange(n, group, *order) \
        .withColumn("_pid", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_pid").orderBy(group, *order)
    numbered = ranged.select(
        "_pid", group, F.col(value).alias("_v"),
        F.lag(group).over(within).alias("_prev_group"), F.lag(value).over(within).alias("_prev_v"),
        F.row_number().over(within).alias("_n"),
        F.count(F.lit(1)).over(Window.partitionBy("_pid")).alias("_size"),
    )
    inner = numbered.where((F.col("_n") > 1) & (F.col("_prev_group") == F.col(group))).select(
        group, F.col("_prev_v").alias("prev_value"), F.col("_v").alias("next_value")
    )
    edges = numbered.where((F.col("_n") == 1) | (F.col("_n") == F.col("_size"))).select(
        "_pid", group, "_v", (F.col("_n") == 1).alias("_first"), (F.col("_n") == F.col("_size")).alias("_last")
    )
    # Partitions in order, so each partition's first row meets the last row of the one before.
    lasts = edges.where("_last").select(
        F.col("_pid").alias("_lp"), F.col(group).alias("_lg"), F.col("_v").alias("_lv")
    )
    firsts = edges.where("_first")
    by_pid = Window.orderBy("_pid")
    firsts = firsts.withColumn("_prev_pid", F.lag("_pid").over(by_pid))
    boundary = firsts.join(lasts, firsts["_prev_pid"] == lasts["_lp"]).where(F.col(group) == F.col("_lg")).select(
        group, F.col("_lv").alias("prev_value"), F.col("_v").alias("next_value")
    )
    return inner.unionByName(boundary)


def sequence_numbers(df: DataFrame, group: str, order: list[str], name: str = "seq",
                     partitions: int | None = None) -> DataFrame:
    """Add `name`: the 1-based position of each row in its group, by `order`.

    Each range partition numbers its own rows; a group spread over several partitions adds the
    row counts of its earlier partitions, taken from a table of one count per (partition, group).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(n, group, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", group).orderBy(*order))
    )
    counts = ranged.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", group, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    numbered = local.join(offsets, ["_pid", group])
    return numbered.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")) \
        .drop("_pid", "_local", "_offset")

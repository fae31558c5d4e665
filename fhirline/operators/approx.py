"""Estimates that stay cheap at any scale: sketches merged across partitions.

Distinct counts use HyperLogLog++ (`approx_count_distinct`), quantiles the Greenwald-Khanna
summary behind `percentile_approx`; both aggregate partially on every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of HyperLogLog++; well inside a 5% error budget.
DISTINCT_RSD = 0.01
# Rank accuracy of percentile_approx: 1/accuracy of the number of files.
QUANTILE_ACCURACY = 10_000


def approx_distinct_identifiers(staged: DataFrame) -> DataFrame:
    """Estimated distinct identifier values per identifier system (null system its own group)."""
    identifiers = staged.select(F.explode("identifier").alias("i"))
    return identifiers.groupBy(F.col("i")["system"].alias("system")).agg(
        F.approx_count_distinct(F.col("i")["value"], DISTINCT_RSD).alias("distinct_values")
    )


def approx_file_size_quantiles(staged: DataFrame) -> DataFrame:
    """Number of files and estimated p50, p90, p99 of staged rows per file."""
    per_file = staged.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return per_file.agg(F.count(F.lit(1)).alias("files"), q.alias("q")).select(
        "files", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_top_org_names(staged: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent names (exact counts, combined map-side; ties by name)."""
    counts = staged.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.col("rows").desc(), F.col("name").asc()).limit(k)

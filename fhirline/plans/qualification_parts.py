"""The qualification table in parts, so that a load run rewrites only the parts that it changes.

A row lies in the part that a hash of its id names, and remembers the resource that wrote it. A run
replaces all rows of the child ids it brings, unless the same or a later run wrote them: runs may be
applied again, or in any order, and give the same table. Spark's dynamic partition overwrite puts the
new parts in place once all are written. It replaces them one after another, so keep a copy of the
table where a stop in that last step must lose nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fhirline.functions.jsontext import json_text
from fhirline.operators.merge import latest_per_key, period_dates
from fhirline.operators.normalize import child_id, qualification_rows
from fhirline.plans.workspace import QUALIFICATION_SCHEMA
from fhirline.session import ensure_checkpoint_dir

#: Parts of a new table. One part should be a small share of the table, yet hold at least some 100 MB.
PARTS = 64

_WRITTEN_BY = [T.StructField("batch_id", T.LongType()), T.StructField("file_name", T.StringType()), T.StructField("position", T.LongType())]
TRACKED_SCHEMA = T.StructType([*QUALIFICATION_SCHEMA.fields, *_WRITTEN_BY])
_COLUMNS = TRACKED_SCHEMA.fieldNames()


def counting_resources(batches: DataFrame) -> DataFrame:
    """Per run and organization, the resources of the greatest (file_name, position); those without id never count."""
    named, place = batches.where("id is not null"), F.struct("file_name", "position")
    last = named.groupBy("batch_id", "id").agg(F.max(place).alias("_last"))
    return named.join(last, ["batch_id", "id"]).where(place == F.col("_last")).drop("_last")


def run_children(batches: DataFrame) -> DataFrame:
    """The qualifications that runs bring, as rows of the table with q_position, their place in the resource."""
    q = F.col("q")
    return qualification_rows(counting_resources(batches), ["batch_id", "file_name", "position"]).select(
        child_id(q, F.col("organization_id"), F.col("q_position")).alias("id"), q["identifier"].alias("identifier"),
        q["code"].alias("code"), period_dates(q["period"]).alias("period"), "organization_id", "batch_id", "file_name", "position", "q_position")


class QualificationParts:
    """The table under `root`, with one folder for each part. `parts` must stay the same for its lifetime."""

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.spark, self.root, self.parts = spark, root, parts

    def _part(self) -> Column:
        # Rows without an id are never replaced, so they may lie anywhere, and many must not share one part.
        return F.pmod(F.xxhash64(F.coalesce("id", "organization_id")), F.lit(self.parts)).cast("int")

    def _read(self) -> DataFrame:
        schema = T.StructType([*TRACKED_SCHEMA.fields, T.StructField("part", T.IntegerType())])
        return self.spark.read.schema(schema).parquet(self.root)

    def _write(self, rows: DataFrame, mode: str) -> None:
        rows.withColumn("part", self._part()).hint("rebalance", "part").write.mode(mode) \
            .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self.root)

    def read(self) -> DataFrame:
        return self._read().select(*_COLUMNS)

    def create(self, stored: DataFrame) -> None:
        """Begin with `stored`, rows that no known run wrote; fails if the table exists."""
        unknown = {f.name: F.lit(None).cast(f.dataType) for f in _WRITTEN_BY}
        self._write(stored.select(*QUALIFICATION_SCHEMA.fieldNames()).withColumns(unknown), "error")

    def apply(self, batches: DataFrame) -> list[int]:
        """Merge the runs in `batches`; the numbers of the parts rewritten, none if the table holds the runs already."""
        ensure_checkpoint_dir(self.spark)
        order = [*map(F.col, ["batch_id", "file_name", "position", "q_position", "organization_id"]), json_text(F.struct("identifier", "code", "period"))]
        brought = latest_per_key(run_children(batches), "id", order, _COLUMNS)
        known = self._read().where("batch_id is not null").select(F.col("id").alias("_id"), F.col("batch_id").alias("_batch"))
        new = brought.join(known, (F.col("id") == F.col("_id")) & (F.col("_batch") >= F.col("batch_id")), "left_anti").checkpoint()
        changed = sorted(r.part for r in new.select(self._part().alias("part")).distinct().collect())  # at most `parts` numbers
        if changed:
            kept = self._read().where(F.col("part").isin(changed)).select(*_COLUMNS).join(new.select("id"), "id", "left_anti")
            self._write(kept.unionByName(new), "overwrite")
        return changed


def with_listing(table: DataFrame, batches: DataFrame) -> DataFrame:
    """`table` with `listed`: whether the last run that held a row's organization still brought the row's id.

    Null if no run held the organization.
    """
    last = batches.where("id is not null").groupBy(F.col("id").alias("organization_id")).agg(F.max("batch_id").alias("_last"))
    now = run_children(batches).select("organization_id", "id", F.col("batch_id").alias("_last")).join(last, ["organization_id", "_last"]) \
        .select("organization_id", "id").distinct().withColumn("_listed", F.lit(True))
    return table.join(last, "organization_id", "left").join(now, ["organization_id", "id"], "left").withColumn(
        "listed", F.when(F.col("_last").isNotNull(), F.coalesce("_listed", F.lit(False)))).drop("_last", "_listed")

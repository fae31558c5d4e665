"""What each load run changed in the target tables, told from the resources it merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fhirline.operators.normalize import child_id


def load_batch_report(batches: DataFrame, organization: DataFrame, qualification: DataFrame) -> DataFrame:
    """(batch_id, inserted, updated, children_written, children_moved) of every run.

    `organization` and `qualification` are the tables before the first run; runs follow in batch_id
    order. Per run the last resource of an id counts, and the last qualification of a child id. A
    child moves when it was stored before the run, but not under the parent that now has it.
    """
    named = batches.where("id is not null")
    place = F.struct("file_name", "position")
    parents = named.groupBy("batch_id", "id").agg(F.max(place).alias("last"))
    inserted = parents.groupBy("id").agg(F.min("batch_id").alias("batch_id")) \
        .join(organization.select("id"), "id", "left_anti")

    # Only a qualification's own id travels, not its nested values.
    children = named.select("batch_id", "id", place.alias("place"), F.posexplode("qualification").alias("index", "q")) \
        .where("q is not null").select("batch_id", "id", "place", "index", child_id(F.col("q"), F.col("id"), F.col("index")).alias("child"))
    written = children.join(parents, ["batch_id", "id"]).where(F.col("place").eqNullSafe(F.col("last"))) \
        .groupBy("batch_id", "child").agg(F.max(F.struct("place", "index", "id"))["id"].alias("parent"))

    # Runs of one child, at most one row each; the first meets what the table held before.
    held_by = F.lag("parent").over(Window.partitionBy("child").orderBy("batch_id"))
    stored = qualification.where("id is not null").select(F.col("id").alias("child"), F.col("organization_id").alias("parent"))
    moves = written.withColumn("held_by", held_by) \
        .join(stored.select("child").distinct().withColumn("stored", F.lit(True)), "child", "left") \
        .join(stored.distinct().withColumn("same", F.lit(True)), ["child", "parent"], "left") \
        .select("batch_id", F.coalesce(F.col("held_by") != F.col("parent"), F.col("stored") & F.col("same").isNull(), F.lit(False)).alias("moved"))

    names = ["parents", "inserted", "children_written", "children_moved"]

    def counts(rows: DataFrame, **values) -> DataFrame:
        return rows.select("batch_id", *(values.get(n, F.lit(0)).cast("bigint").alias(n) for n in names))

    one = F.lit(1)
    return counts(batches.select("batch_id")).unionByName(counts(parents, parents=one)).unionByName(counts(inserted, inserted=one)) \
        .unionByName(counts(moves, children_written=one, children_moved=F.col("moved"))) \
        .groupBy("batch_id").agg(*(F.sum(n).alias(n) for n in names)).select(
        "batch_id", "inserted", (F.col("parents") - F.col("inserted")).alias("updated"), "children_written", "children_moved")

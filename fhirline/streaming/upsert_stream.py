"""Upserting staged resources into the organization table as they stream in.

The table keeps, per id, the place (file and position) of the staged row it holds and that row's
qualifications, so its JSON text can be told again. A micro-batch first picks its own winner per id,
then replaces a stored row only when its winner is later than the stored row's source, so rows can
arrive in any order or again without an older row ever winning. Each batch publishes a complete new
table version.

JSON text only settles ties within a batch or with the table: it is made anew there and not stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fhirline.functions.jsontext import json_text
from fhirline.operators.merge import STAGED_ORDER
from fhirline.plans.workspace import Workspace
from fhirline.schemas import ORGANIZATION_RESOURCE, PARENT_COLUMNS, RESOURCE_FIELDS
from fhirline.streaming.sources import run_to_end

# What the table keeps of each row's source besides the parent columns, with types.
SOURCE_COLUMNS = {
    "_src_place": "struct<file_name:string,position:bigint>",
    "_src_qualification": ORGANIZATION_RESOURCE["qualification"].dataType.simpleString(),
}
STORED_COLUMNS = [*PARENT_COLUMNS, *SOURCE_COLUMNS]


def source_text(prefix: str = "") -> Column:
    """The JSON text of the staged row behind a row of STORED_COLUMNS, which decides between tied rows."""
    return json_text(F.struct(*(
        F.col(prefix + ("_src_qualification" if c == "qualification" else c)).alias(c) for c in RESOURCE_FIELDS)))


def batch_winners(batch: DataFrame) -> DataFrame:
    """Per non-null id, the row (STORED_COLUMNS) of the greatest file, position and JSON text.

    The result stays grouped by id, so a join by id need not shuffle it again.
    """
    placed = batch.where("id is not null").select(
        *PARENT_COLUMNS, F.struct(*STAGED_ORDER).cast(SOURCE_COLUMNS["_src_place"]).alias("_src_place"),
        F.col("qualification").alias("_src_qualification"))
    others = F.struct(*(c for c in STORED_COLUMNS if c != "id"))
    return placed.groupBy("id").agg(F.max_by(others, F.struct("_src_place", source_text())).alias("_w")).select("id", "_w.*")


class OrganizationUpserter:
    def __init__(self, ws: Workspace):
        self.ws = ws
        self.store = ws.table("organization_stream")

    def start_from(self, organization: DataFrame) -> None:
        """Take `organization` as the rows before the first batch, without copying it."""
        none = [F.lit(None).cast(kind).alias(name) for name, kind in SOURCE_COLUMNS.items()]
        self.store.start_from(organization.select(*PARENT_COLUMNS, *none))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        stored = self.store.read()
        b = batch_winners(batch).select(*[F.col(c).alias(f"b_{c}") for c in STORED_COLUMNS])
        joined = stored.join(b, stored["id"] == b["b_id"], "full_outer")
        place, b_place = F.col("_src_place"), F.col("b__src_place")
        later = (b_place > place) | ((b_place == place) & (source_text("b_") > source_text()))
        newer = F.col("id").isNull() | (F.col("b_id").isNotNull() & (place.isNull() | later))
        chosen = joined.withColumn("_newer", newer)
        self.store.publish(chosen.select(*(F.when(F.col("_newer"), F.col(f"b_{c}")).otherwise(F.col(c)).alias(c) for c in STORED_COLUMNS)))

    def table(self) -> DataFrame:
        return self.store.read().select(*PARENT_COLUMNS)


def stream_upsert_organizations(ws: Workspace, staged: DataFrame, organization: DataFrame | None = None) -> DataFrame:
    """Upsert a stream of staged rows into the workspace's organization table; returns the table."""
    upserter = OrganizationUpserter(ws)
    if organization is not None and upserter.store.latest_version() is None:
        upserter.start_from(organization)
    run_to_end(staged.writeStream.foreachBatch(upserter.apply_batch), f"{ws.checkpoints}/organization_stream")
    return upserter.table()

"""Merging stored organizations that are known under shared identifiers.

Organizations linked by an identifier, directly or through others, become one master record under their
least id, and their qualifications move to it. A table from every old id to its master tells other systems
where a record went.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fhirline.operators.clusters import connected_components
from fhirline.plans.workspace import Workspace
from fhirline.schemas import PARENT_COLUMNS


def master_ids(organization: DataFrame) -> DataFrame:
    """(id, master) for every stored id; organizations share an identifier when system and value are equal."""
    held = organization.select("id", F.explode("identifier").alias("i")) \
        .where("i.system is not null and i.value != ''").select("id", F.struct("i.system", "i.value").alias("link"))
    linked = connected_components(held).select("id", "label")
    return organization.select("id").distinct().join(linked, "id", "left").select("id", F.coalesce("label", "id").alias("master"))


def merged_organizations(organization: DataFrame, masters: DataFrame) -> DataFrame:
    """One row for each master: the parent columns, and `members`.

    Every column takes the first value that is not null, by ascending id; `identifier` holds the different
    identifiers of all members, so the master is found under each of them.
    """
    rows = organization.join(masters, "id")

    def first(column: str) -> Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("id"))).alias(column)

    plain = [c for c in PARENT_COLUMNS if c not in ("id", "identifier")]
    single = rows.groupBy("master").agg(*map(first, plain), F.count_distinct("id").alias("members"))
    # Repeats go before the shuffle that brings a master's identifiers together.
    different = rows.select("master", F.explode("identifier").alias("i")).where("i is not null").distinct()
    identifiers = different.groupBy("master").agg(F.array_sort(F.collect_list("i")).alias("identifier"))
    return single.join(identifiers, "master", "left").withColumnRenamed("master", "id").select(*PARENT_COLUMNS, "members")


def moved_qualifications(qualification: DataFrame, masters: DataFrame) -> DataFrame:
    """The qualifications under their masters; those of null or unknown organizations stay as they are."""
    old = masters.withColumnRenamed("id", "organization_id")
    return qualification.join(old, "organization_id", "left").withColumn("known", F.col("master").isNotNull()) \
        .withColumn("organization_id", F.coalesce("master", "organization_id")).select(*qualification.columns, "known")


def merge_duplicates(ws: Workspace) -> DataFrame:
    """(id, members, name, active, description, identifiers, qualifications) for each master record.

    Publishes the id table as `organization_master`, then new versions of both target tables. Run again
    after a stop it gives the same tables: masters stay under the same ids.
    """
    organization, qualification = ws.organization.read(), ws.qualification.read()
    masters = ws.record_outcome("organization_master", master_ids(organization))
    merged = ws.record_outcome("merged_organizations", merged_organizations(organization, masters))
    moved = ws.record_outcome("moved_qualifications", moved_qualifications(qualification, masters))
    ws.organization.publish(merged.select(*PARENT_COLUMNS))
    ws.qualification.publish(moved.select(*qualification.columns))
    children = moved.where("known").groupBy(F.col("organization_id").alias("id")).agg(F.count(F.lit(1)).alias("qualifications"))
    pairs = F.size(F.array_distinct(F.transform("identifier", lambda i: F.struct(i["system"], i["value"]))))
    return merged.join(children, "id", "left").select(
        "id", "members", "name", "active", "description",
        F.when(F.col("identifier").isNull(), 0).otherwise(pairs).cast("bigint").alias("identifiers"),
        F.coalesce("qualifications", F.lit(0)).cast("bigint").alias("qualifications"))

"""Stored organizations as FHIR JSON resources, with their qualifications nested back in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fhirline.functions.filled import filled
from fhirline.plans.workspace import ORGANIZATION_SCHEMA, QUALIFICATION_SCHEMA, Workspace

# Keys of a resource that come before its qualifications, in FHIR's order.
RESOURCE_KEYS = ["resourceType", "id", "identifier", "active", "type", "name", "alias", "description", "contact"]
QUALIFICATION_KEYS = ["identifier", "code", "period"]


def qualification_objects(qualification: DataFrame) -> DataFrame:
    """(organization_id, objects, count): the JSON of each organization's qualifications, in order of their text."""
    value = F.struct(*(filled(F.col(c), QUALIFICATION_SCHEMA[c].dataType).alias(c) for c in QUALIFICATION_KEYS))
    objects = qualification.select("organization_id", F.to_json(value).alias("object")).where("object != '{}'")
    return objects.groupBy("organization_id").agg(F.array_sort(F.collect_list("object")).alias("objects")) \
        .select("organization_id", F.array_join("objects", ",").alias("objects"), F.size("objects").cast("bigint").alias("count"))


def fhir_resources(organization: DataFrame, qualification: DataFrame) -> DataFrame:
    """(id, resource, qualifications) for each organization: its JSON, and how many qualifications it holds.

    Nothing is written empty. A qualification belongs to the organization whose id it names exactly.
    """
    parents = organization.withColumn("resourceType", F.coalesce("resourceType", F.lit("Organization")))
    value = F.struct(*(filled(F.col(c), ORGANIZATION_SCHEMA[c].dataType).alias(c) for c in RESOURCE_KEYS))
    rows = parents.select("id", F.to_json(value).alias("own"))
    children = qualification_objects(qualification)
    body = F.substring("own", F.lit(2), F.length("own") - 2)
    nested = F.concat(F.lit('"qualification":['), F.col("objects"), F.lit("]"))
    parts = F.filter(F.array(body, nested), lambda part: part != "")  # nulls and empty texts go
    return rows.join(children, F.col("id") == F.col("organization_id"), "left").select(
        "id", F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}")).alias("resource"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("qualifications"))


def export_fhir_resources(ws: Workspace) -> DataFrame:
    """The resources, also written as newline-delimited JSON in the workspace's folder `fhir`.

    Qualifications that belong to no stored organization become the table `orphaned_qualifications`.
    """
    organization, qualification = ws.organization.read(), ws.qualification.read()
    resources = ws.record_outcome("fhir_resources", fhir_resources(organization, qualification))
    resources.select("resource").write.mode("overwrite").text(f"{ws.root}/fhir")
    known = organization.select(F.col("id").alias("organization_id"))
    ws.record_outcome("orphaned_qualifications", qualification.join(known, "organization_id", "left_anti"))
    return resources

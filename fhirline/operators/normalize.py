"""Shaping staged resources into the target tables' rows.

Parents keep their nested columns; children are one row per qualification, keyed by the
qualification's first identifier value. Nested values leave as compact JSON text where a
report or a database edge needs them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fhirline.functions.dates import fhir_date, invalid_date_text
from fhirline.functions.jsontext import json_text

# Nested resource columns and the names of their JSON text in reports.
RESOURCE_JSON = {
    "identifier": "identifier_json", "type": "type_json",
    "contact": "contact_json", "qualification": "qualification_json",
}


def resource_row_columns(with_qualification: bool = True, with_source: bool = False) -> list[Column]:
    """Report columns of a staged resource: lineage, parent fields, nested values as JSON."""
    cols = [
        F.col("file_name"), F.col("position"), F.col("id"), F.col("resourceType").alias("resource_type"),
        json_text("identifier").alias("identifier_json"), F.col("active"),
        json_text("type").alias("type_json"), F.col("name"), F.col("alias"), F.col("description"),
        json_text("contact").alias("contact_json"),
    ]
    if with_qualification:
        cols.append(json_text("qualification").alias("qualification_json"))
    if with_source:
        cols.append(F.col("abs_file_name"))
    return cols


def parent_row_columns() -> list[Column]:
    """The nine parent columns of a stored organization, nested values as JSON."""
    return [
        F.col("id"), F.col("resourceType").alias("resource_type"),
        json_text("identifier").alias("identifier_json"), F.col("active"),
        json_text("type").alias("type_json"), F.col("name"), F.col("alias"), F.col("description"),
        json_text("contact").alias("contact_json"),
    ]


def project_organization(staged: DataFrame) -> DataFrame:
    """One parent row per staged row with its lineage; qualification and source path dropped."""
    return staged.select(*resource_row_columns(with_qualification=False))


def qualification_rows(staged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per non-null qualification element: lineage, q_position, organization_id, q."""
    keep = keep or ["file_name", "position"]
    exploded = staged.select(
        *keep, F.col("id").alias("organization_id"),
        F.posexplode("qualification").alias("q_position", "q"),
    )
    return exploded.where(F.col("q").isNotNull())


def child_id(q: Column, organization_id: Column, q_position: Column) -> Column:
    """First non-null identifier value, else '{organization_id}#{index}'."""
    first_value = F.try_element_at(
        F.array_compact(F.transform(q["identifier"], lambda i: i["value"])), F.lit(1)
    )
    return F.coalesce(first_value, F.concat(organization_id, F.lit("#"), q_position.cast("string")))


def explode_qualifications(staged: DataFrame) -> DataFrame:
    """Child rows: lineage, q_position, child id, nested values as JSON, period texts, parent id."""
    q = F.col("q")
    return qualification_rows(staged).select(
        "file_name", "position", F.col("q_position").cast("int").alias("q_position"),
        child_id(q, F.col("organization_id"), F.col("q_position")).alias("id"),
        json_text(q["identifier"]).alias("identifier_json"), json_text(q["code"]).alias("code_json"),
        q["period"]["start"].alias("period_start"), q["period"]["end"].alias("period_end"),
        "organization_id",
    )


def cast_typed_columns(staged: DataFrame) -> DataFrame:
    """Qualification period texts as dates; valid is false when present text is no date."""
    start = F.col("q")["period"]["start"]
    end = F.col("q")["period"]["end"]
    return qualification_rows(staged).select(
        "file_name", "position", F.col("q_position").cast("int").alias("q_position"),
        start.alias("start"), end.alias("end"),
        fhir_date(start).alias("start_date"), fhir_date(end).alias("end_date"),
        (~(invalid_date_text(start) | invalid_date_text(end))).alias("valid"),
    )


def encode_json_columns(organization: DataFrame) -> DataFrame:
    """id with identifier, type and contact as JSON text, for a database edge."""
    return organization.select(
        "id", json_text("identifier").alias("identifier_json"), json_text("type").alias("type_json"),
        json_text("contact").alias("contact_json"),
    )


def stored_qualification_columns() -> list[Column]:
    """Report columns of a stored qualification row."""
    return [
        F.col("id"), json_text("identifier").alias("identifier_json"), json_text("code").alias("code_json"),
        F.col("period")["start"].alias("period_start"), F.col("period")["end"].alias("period_end"),
        F.col("organization_id"),
    ]

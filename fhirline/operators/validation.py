"""Validation of Organization resources and the per-file verdict.

The file is the unit of acceptance: one resource breaking a rule rejects its whole file, and
the file gets one message, chosen by rule priority across the file (org-1, then telecom, then
address). Per-file counts are one grouped aggregate with map-side partial counts, so a file
holding a large share of all rows costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fhirline.functions.rules import has_identifier_or_name, no_home_address, no_home_telecom
from fhirline.schemas import MSG_ADDRESS, MSG_EMPTY, MSG_MALFORMED, MSG_ORG1, MSG_TELECOM, MSG_VALID
from fhirline.sources.landing import DOC_EMPTY, DOC_OK


def rule_name_or_identifier(resources: DataFrame) -> DataFrame:
    """(file_name, position, ok) for rule org-1, one row per resource row."""
    return resources.select(
        "file_name", "position", has_identifier_or_name(F.col("identifier"), F.col("name")).alias("ok")
    )


def rule_no_home_telecom(resources: DataFrame) -> DataFrame:
    """(file_name, position, ok): no contact telecom has use exactly 'home'."""
    return resources.select("file_name", "position", no_home_telecom(F.col("contact")).alias("ok"))


def rule_no_home_address(resources: DataFrame) -> DataFrame:
    """(file_name, position, ok): no contact address has use exactly 'home'."""
    return resources.select("file_name", "position", no_home_address(F.col("contact")).alias("ok"))


def violations_per_file(resources: DataFrame) -> DataFrame:
    """Per file: its resource rows and how many break org-1, the telecom and the address rule."""
    return resources.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("resources"),
        F.count_if(~has_identifier_or_name(F.col("identifier"), F.col("name"))).alias("org1"),
        F.count_if(~no_home_telecom(F.col("contact"))).alias("telecom"),
        F.count_if(~no_home_address(F.col("contact"))).alias("address"),
    )


def verdict_description(org1: Column, telecom: Column, address: Column) -> Column:
    """The file's one message from its violation counts (or flags), by rule priority."""
    return (
        F.when(org1 > 0, F.lit(MSG_ORG1))
        .when(telecom > 0, F.lit(MSG_TELECOM))
        .when(address > 0, F.lit(MSG_ADDRESS))
        .otherwise(F.lit(MSG_VALID))
    )


def file_verdict(resources: DataFrame) -> DataFrame:
    """(file_name, validated, description) for every file with resource rows."""
    counts = violations_per_file(resources)
    description = verdict_description(F.col("org1"), F.col("telecom"), F.col("address"))
    return counts.select(
        "file_name", (description == MSG_VALID).alias("validated"), description.alias("description")
    )


def resources_verdict(resources: Column) -> Column:
    """Verdict message of one file from its array of resource structs, inside the row."""
    def any_breaks(rule) -> Column:
        return F.coalesce(F.exists(resources, lambda r: ~rule(r)), F.lit(False)).cast("int")

    return verdict_description(
        any_breaks(lambda r: has_identifier_or_name(r["identifier"], r["name"])),
        any_breaks(lambda r: no_home_telecom(r["contact"])),
        any_breaks(lambda r: no_home_address(r["contact"])),
    )


def document_verdict() -> Column:
    """Verdict message of each parsed landed document (see `parse_documents`)."""
    status = F.col("doc_status")
    return (
        F.when(status == DOC_EMPTY, F.lit(MSG_EMPTY))
        .when(status != DOC_OK, F.lit(MSG_MALFORMED))
        .when(F.size("elements") == 0, F.lit(MSG_EMPTY))
        .otherwise(resources_verdict(F.col("resources")))
    )

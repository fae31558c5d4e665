"""Both target tables as files that a Postgres database loads in bulk.

The files hold COPY's text format, one folder of part files for each table, with a psql script beside them
that loads parents before children. Rows that the tables would refuse are set aside beforehand, since one
of them would stop the whole load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fhirline.functions.jsontext import json_text
from fhirline.functions.pgtext import array_text, boolean_text, concept_text, copy_line, period_text
from fhirline.operators.constraints import CODING_FIELDS, too_long
from fhirline.plans.workspace import Workspace
from fhirline.schemas import PARENT_COLUMNS
from fhirline.sources.filecopy import write_files

PARENTS, CHILDREN = "organization", "organization_qualification"
REASON_TOO_LONG, REASON_NO_PARENT = "text over 500 characters", "no accepted organization"

# Run with psql in the folder that holds it. Organizations already there are updated, and their qualifications replaced.
LOAD_SCRIPT = r"""\set ON_ERROR_STOP on
SET client_encoding = 'UTF8';
BEGIN;
CREATE TEMP TABLE incoming (LIKE organization) ON COMMIT DROP;
CREATE TEMP TABLE incoming_qualification (LIKE organization_qualification) ON COMMIT DROP;
\copy incoming FROM PROGRAM 'cat organization/part-*'
\copy incoming_qualification FROM PROGRAM 'cat organization_qualification/part-*'
INSERT INTO organization SELECT DISTINCT ON (id) * FROM incoming
ON CONFLICT (id) DO UPDATE SET
    "resourceType" = excluded."resourceType", identifier = excluded.identifier, active = excluded.active,
    type = excluded.type, name = excluded.name, alias = excluded.alias, description = excluded.description,
    contact = excluded.contact;
DELETE FROM organization_qualification WHERE organization_id IN (SELECT id FROM incoming)
    OR organization_id IS NULL AND id IN (SELECT id FROM incoming_qualification);
INSERT INTO organization_qualification SELECT * FROM incoming_qualification;
COMMIT;
"""


def _code_too_long(code: Column) -> Column:
    codings = F.exists(code["coding"], lambda c: F.exists(F.array(*(c[f] for f in CODING_FIELDS)), too_long))
    return too_long(code["text"]) | F.coalesce(codings, F.lit(False))


def parent_lines(organization: DataFrame) -> DataFrame:
    """(table_name, id, organization_id, line, reason) of each organization; reason is null if it is accepted."""
    long = F.exists(F.array("id", "resourceType", "name", "description"), too_long)
    line = copy_line(F.col("id"), F.col("resourceType"), json_text("identifier"), boolean_text(F.col("active")), json_text("type"),
                     F.col("name"), array_text(F.col("alias")), F.col("description"), json_text("contact"))
    return organization.select(F.lit(PARENTS).alias("table_name"), "id", F.lit(None).cast("string").alias("organization_id"),
                               line.alias("line"), F.when(long, REASON_TOO_LONG).alias("reason"))


def child_lines(qualification: DataFrame, parents: DataFrame) -> DataFrame:
    """The same of each qualification; `parents` holds the ids of accepted organizations."""
    long = F.exists(F.array("id", "organization_id"), too_long) | _code_too_long(F.col("code"))
    line = copy_line(F.col("id"), json_text("identifier"), concept_text(F.col("code")), period_text(F.col("period")), F.col("organization_id"))
    known = parents.select(F.col("id").alias("_parent")).distinct()
    reason = F.when(long, REASON_TOO_LONG).when(F.col("organization_id").isNotNull() & F.col("_parent").isNull(), REASON_NO_PARENT)
    return qualification.join(known, F.col("organization_id") == F.col("_parent"), "left").select(
        F.lit(CHILDREN).alias("table_name"), "id", "organization_id", line.alias("line"), reason.alias("reason"))


def export_postgres_files(ws: Workspace) -> DataFrame:
    """(table_name, line) of every accepted row; writes the files, the load script and the refused rows.

    The workspace's `postgres` folder receives a folder for each table and load.sql. Refused rows, with the
    reason, become its table `refused_rows`.
    """
    parents = ws.record_outcome("postgres_parents", parent_lines(ws.organization.read().select(*PARENT_COLUMNS)))
    accepted = parents.where("reason is null").select("id")
    children = ws.record_outcome("postgres_children", child_lines(ws.qualification.read(), accepted))
    rows = parents.unionByName(children)
    folder = f"{ws.root}/postgres"
    for name, lines in ((PARENTS, parents), (CHILDREN, children)):
        lines.where("reason is null").select("line").write.mode("overwrite").text(f"{folder}/{name}")
    script = ws.spark.createDataFrame([(f"{folder}/load.sql", LOAD_SCRIPT)], "target string, content string")
    ws.record_outcome("postgres_script", write_files(script, "target", "content"))
    ws.record_outcome("refused_rows", rows.where("reason is not null"))
    return rows.where("reason is null").select("table_name", "line")

"""The three Spark stages of the flow: validate, ingest, load.

Each stage reads its batch from the ledger (files holding the previous stage's success),
does its work as one Spark plan, records one outcome row per file, publishes a new ledger
version, and only then removes inputs it has consumed. Replaying a stage after a crash
repeats the same work and reaches the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fhirline.functions.dates import invalid_date_text
from fhirline.functions.filenames import base_name
from fhirline.operators.constraints import too_long
from fhirline.operators.ledger import pending_files, upsert_statuses
from fhirline.operators.merge import (
    STAGED_ORDER, latest_per_key, staged_order, upsert_organizations, upsert_qualifications,
)
from fhirline.operators.validation import document_verdict
from fhirline.plans.workspace import Workspace, clock
from fhirline.schemas import MSG_INGESTED, MSG_LOADED, MSG_MALFORMED, MSG_VALID, RESOURCE_FIELDS
from fhirline.sources.fhir_xml import parse_xml_documents
from fhirline.sources.filecopy import remove_paths
from fhirline.sources.landing import (
    DOC_EMPTY, DOC_OK, explode_resources, is_organization_file, latest_of_each_name, on_organization_route,
    parse_documents,
)
from fhirline.sources.staging import partition_dirs, read_staging, write_staging

# The stage whose failure status a retry run of each action admits again.
ACTION_STAGE = {"validation": "VALIDATION", "ingestion": "INGESTION", "load": "LOAD"}


def ready_files(ledger: DataFrame, action: str, retry: bool = False) -> DataFrame:
    """Files ready for `action`; with `retry`, also the files this stage itself failed."""
    ready = pending_files(ledger, action).select("file_name")
    if retry:
        failed = f"{ACTION_STAGE[action]}_FAILED"
        ready = ready.unionByName(ledger.where(F.col("status") == failed).select("file_name"))
    return ready


def _batch_documents(landed: DataFrame, ledger: DataFrame, action: str, retry: bool = False) -> DataFrame:
    """Landed Organization documents whose ledger status makes them ready for `action`.

    The ledger alone decides: names that look hidden are read too.
    """
    files = landed.where(on_organization_route(F.col("path"))).withColumn("file_name", base_name(F.col("path")))
    return latest_of_each_name(files.join(ready_files(ledger, action, retry), "file_name", "left_semi"))


def _remove_consumed(ws: Workspace, paths: DataFrame, zone: str) -> None:
    """Remove consumed inputs, only inside a zone of a workspace this run created."""
    if not ws.owned:
        return
    mine = paths.where(F.regexp_replace("target", "^file:/+", "file:/").startswith(zone + "/"))
    ws.record_outcome(f"removed_{zone.rsplit('/', 1)[-1]}", remove_paths(mine, "target"))


def validate_stage(ws: Workspace, landed: DataFrame, now: dt.datetime | None = None,
                   retry: bool = False) -> DataFrame:
    """One verdict per landed file awaiting validation; recorded in the ledger.

    The whole document is parsed and checked inside its own row, so this stage has no shuffle
    beyond the join that picks the batch.
    """
    now = clock(now)
    ledger = ws.ledger.read()
    docs = parse_documents(_batch_documents(landed, ledger, "validation", retry))
    description = document_verdict()
    verdicts = docs.select("file_name", description.alias("description")).select(
        "file_name",
        F.when(F.col("description") == MSG_VALID, F.lit("VALIDATION_SUCCESS"))
        .otherwise(F.lit("VALIDATION_FAILED")).alias("status"),
        "description",
    )
    recorded = ws.record_outcome("validation", verdicts)
    ws.ledger.publish(upsert_statuses(ledger, recorded, now))
    return recorded


def _stage_resources(ws: Workspace, parsed: DataFrame) -> None:
    """Each file's resources replace its staging partition; a file without any loses it."""
    resources = explode_resources(parsed.withColumn("abs_file_name", F.col("path")), ["file_name", "abs_file_name"])
    write_staging(resources, ws.staging)
    emptied = parsed.where(F.coalesce(F.size("resources"), F.lit(0)) == 0).select("file_name")
    _remove_consumed(ws, partition_dirs(ws.spark, ws.staging, emptied).withColumnRenamed("dir", "target"), ws.staging)


def ingest_stage(ws: Workspace, landed: DataFrame, now: dt.datetime | None = None,
                 retry: bool = False) -> DataFrame:
    """Stage every validated file, or none: one common outcome for the batch.

    If any batch document is malformed nothing is written and every batch file fails; else
    each file's resources replace its staging partition (a file without any loses it) and its
    landed file is consumed.
    """
    now = clock(now)
    ledger = ws.ledger.read()
    # Cached without the raw text: the check, the staging write and the outcome reuse one parse.
    parsed = parse_documents(_batch_documents(landed, ledger, "ingestion", retry)) \
        .select("path", "file_name", "doc_status", "resources").persist(StorageLevel.MEMORY_AND_DISK)
    bad = parsed.where(~F.col("doc_status").isin(DOC_OK, DOC_EMPTY)).select("file_name")
    bad_count = bad.count()
    if bad_count == 0:
        _stage_resources(ws, parsed)
        outcome = parsed.select(
            "file_name", F.lit("INGESTION_SUCCESS").alias("status"), F.lit(MSG_INGESTED).alias("description"),
            F.coalesce(F.size("resources"), F.lit(0)).cast("bigint").alias("resources"),
        )
    else:
        examples = ", ".join(r.file_name for r in bad.orderBy("file_name").limit(3).collect())
        error = f"{MSG_MALFORMED} in {bad_count} file(s) of the batch, such as {examples}; nothing staged"
        outcome = parsed.select(
            "file_name", F.lit("INGESTION_FAILED").alias("status"), F.lit(error).alias("description"),
            F.lit(0).cast("bigint").alias("resources"),
        )
    recorded = ws.record_outcome("ingestion", outcome)
    ws.ledger.publish(upsert_statuses(ledger, recorded.select("file_name", "status", "description"), now))
    if bad_count == 0:
        consumed = parsed.select(F.col("path").alias("target"))
        _remove_consumed(ws, consumed, ws.landing)
    parsed.unpersist()
    return recorded


def ingest_xml(ws: Workspace, landed: DataFrame) -> DataFrame:
    """Stage the landed XML files like JSON ones; (file_name, path, resources, reason) for each file.

    Every file stands for itself: one that cannot be read gives its reason and no rows, and stops no other.
    """
    files = landed.where(is_organization_file(F.col("path"), file_format="XML"))
    parsed = parse_xml_documents(latest_of_each_name(files)).persist(StorageLevel.MEMORY_AND_DISK)
    _stage_resources(ws, parsed)
    outcome = ws.record_outcome("xml_ingestion", parsed.select(
        "file_name", "path", F.coalesce(F.size("resources"), F.lit(0)).cast("bigint").alias("resources"), "reason"))
    parsed.unpersist()
    return outcome


def load_problems(batch: DataFrame) -> DataFrame:
    """One row of counts of the reasons the tables would refuse the batch."""
    bad_period = F.exists(
        "qualification",
        lambda q: invalid_date_text(q["period"]["start"]) | invalid_date_text(q["period"]["end"]),
    )
    return batch.agg(
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count_if(too_long(F.col("name")) | too_long(F.col("description")) | too_long(F.col("resourceType")))
        .alias("too_long"),
        F.count_if(F.coalesce(bad_period, F.lit(False))).alias("bad_period"),
    )


def load_stage(ws: Workspace, staged: DataFrame | None = None, now: dt.datetime | None = None,
               retry: bool = False) -> DataFrame:
    """Merge the staged rows of all ingested files into both tables, or change nothing.

    Every check runs before any write; parents are published before children, then the
    ledger, then consumed staging partitions are removed.
    """
    now = clock(now)
    spark = ws.spark
    ledger = ws.ledger.read()
    ready = ready_files(ledger, "load", retry)
    rows = read_staging(spark, ws.staging, ready) if staged is None else staged.join(ready, "file_name", "left_semi")
    batch = rows.persist(StorageLevel.MEMORY_AND_DISK)
    problems = load_problems(batch).first()
    per_file = batch.groupBy("file_name").agg(F.count(F.lit(1)).alias("resources"))
    failed = [f"{n} {k.replace('_', ' ')}" for k, n in problems.asDict().items() if n]
    if not failed:
        # Only the winning resource of each id brings its qualifications.
        winners = latest_per_key(batch, "id", staged_order(), STAGED_ORDER + RESOURCE_FIELDS)
        ws.organization.publish(upsert_organizations(batch, ws.organization.read()))
        ws.qualification.publish(upsert_qualifications(winners, ws.qualification.read()))
        outcome = per_file.select("file_name", F.lit("LOAD_SUCCESS").alias("status"),
                                  F.lit(MSG_LOADED).alias("description"), "resources")
    else:
        error = "Integrity check failed: " + ", ".join(failed) + "; tables unchanged"
        outcome = per_file.select("file_name", F.lit("LOAD_FAILED").alias("status"),
                                  F.lit(error).alias("description"), "resources")
    recorded = ws.record_outcome("load", outcome)
    ws.ledger.publish(upsert_statuses(ledger, recorded.select("file_name", "status", "description"), now))
    if not failed and staged is None:
        dirs = partition_dirs(spark, ws.staging, recorded.select("file_name")).select(F.col("dir").alias("target"))
        _remove_consumed(ws, dirs, ws.staging)
    batch.unpersist()
    return recorded.select("file_name", "status", "resources")

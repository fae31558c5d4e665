"""Upload: admit submissions against the registry, name them, copy them into the landing zone.

Admission and naming are one Spark plan over the submissions table. The copies run on the
executors, one status per file; when several admitted requests map to one landing path, the
latest request (by time, then id) is the one copied, so a later copy replaces an earlier one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fhirline.functions import filenames as fn
from fhirline.operators.ledger import upsert_statuses
from fhirline.operators.merge import latest_per_key
from fhirline.operators.routing import admission
from fhirline.plans.workspace import Workspace, clock
from fhirline.schemas import DEFAULT_PREFIX, MSG_UPLOADED
from fhirline.sources.filecopy import copy_files


def name_submissions(requests: DataFrame, registry: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per request: admitted, reject_reason, file_name, landing_path, original_file_name."""
    checked = admission(requests, registry, check_path=True)
    ok = F.col("reject_reason").isNull()
    stem = fn.file_stem(prefix, F.col("process"), F.col("subprocess"), F.col("requested_at"))
    name = fn.canonical_file_name(stem, F.col("source_path"), F.col("file_format"))
    return checked.select(
        "request_id", ok.alias("admitted"), "reject_reason",
        F.when(ok, name).alias("file_name"),
        F.when(ok, F.concat(F.col("file_format"), F.lit("/"), F.col("process"), F.lit("/"),
                            F.col("subprocess"), F.lit("/"), name)).alias("landing_path"),
        F.when(F.col("source_path") != "", fn.base_name(F.col("source_path"))).alias("original_file_name"),
        "source_path", "requested_at",
    )


def land_files(ws: Workspace, named: DataFrame, source_root: str | None = None) -> DataFrame:
    """Copy each admitted submission to its landing path; (file_name, landing_path, ok, error).

    `source_root`, when given, is the folder the submitted paths are relative to.
    """
    admitted = named.where(F.col("admitted"))
    winners = latest_per_key(admitted, "landing_path", ["requested_at", "request_id"])
    source = F.col("source_path") if source_root is None else F.concat(
        F.lit(source_root.rstrip("/") + "/"), F.regexp_replace("source_path", "^/+", "")
    )
    target = F.concat(F.lit(ws.landing + "/"), F.col("landing_path"))
    copies = winners.select("file_name", "landing_path", "original_file_name",
                            source.alias("source"), target.alias("target"))
    copied = copy_files(copies, "source", "target", keep=["file_name", "landing_path", "original_file_name"])
    return ws.record_outcome("upload_copy", copied.drop("target"))


def upload_stage(ws: Workspace, requests: DataFrame, registry: DataFrame, prefix: str = DEFAULT_PREFIX,
                 source_root: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Admit, name and land submissions; record each landed file's upload in the ledger."""
    now = clock(now)
    named = name_submissions(requests, registry, prefix)
    copies = land_files(ws, named, source_root)
    updates = copies.select(
        "file_name", "original_file_name",
        F.when(F.col("ok"), F.lit("UPLOAD_SUCCESS")).otherwise(F.lit("UPLOAD_FAILED")).alias("status"),
        F.when(F.col("ok"), F.lit(MSG_UPLOADED)).otherwise(F.col("error")).alias("description"),
    )
    ws.ledger.publish(upsert_statuses(ws.ledger.read(), updates, now, with_original=True))
    outcome = named.select("request_id", "admitted", "reject_reason", "file_name", "landing_path",
                           "original_file_name")
    return ws.record_outcome("upload", outcome)

"""The whole flow over one workspace: validation, ingestion and load in turn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fhirline.plans.stages import ingest_stage, load_stage, validate_stage
from fhirline.plans.workspace import Workspace
from fhirline.sources.landing import read_landing_zone


def run_all_stages(ws: Workspace, now: dt.datetime | None = None) -> DataFrame:
    """Drive the landing zone through the three stages; (stage, file_name, status, description).

    Each stage reads the ledger version the previous one published, so a file validated in
    this run is ingested and loaded in the same run.
    """
    spark = ws.spark
    validated = validate_stage(ws, read_landing_zone(spark, ws.landing), now)
    ingested = ingest_stage(ws, read_landing_zone(spark, ws.landing), now)
    load_stage(ws, None, now)
    loaded = ws.table("outcomes/load").read()

    def tagged(df: DataFrame, stage: str) -> DataFrame:
        return df.select(F.lit(stage).alias("stage"), "file_name", "status", "description")

    summary = tagged(validated, "validation").unionByName(tagged(ingested, "ingestion")) \
        .unionByName(tagged(loaded, "load"))
    return ws.record_outcome("run_all", summary)

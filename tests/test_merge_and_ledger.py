"""Merges by key and ledger updates on small batches built here."""

import datetime as dt
import json

from pyspark.sql import functions as F

from fhirline.operators.ledger import merge_ledger, quarantine_bad_updates
from fhirline.plans.stages import load_stage
from fhirline.plans.workspace import ORGANIZATION_SCHEMA, Workspace
from fhirline.schemas import LEDGER_SCHEMA
from fhirline.streaming.upsert_stream import OrganizationUpserter
from tests.builders import org, staged


def names(df):
    return {r.id: r.name for r in df.collect()}


def test_ledger_partial_updates(spark):
    t0 = dt.datetime(2024, 1, 1)
    ledger = spark.createDataFrame(
        [("f1", "orig.json", "UPLOAD_SUCCESS", "Uploaded successfully", t0, t0),
         ("f2", "two.json", "VALIDATION_FAILED", "x", t0, t0)], LEDGER_SCHEMA)
    r = [dt.datetime(2024, 2, d) for d in range(1, 6)]
    updates = spark.createDataFrame([
        (1, r[0], r[0], json.dumps({"file_name": "f1", "status": "VALIDATION_SUCCESS", "description": "it's fine"})),
        (2, r[1], r[1], json.dumps({"file_name": "f1", "description": None})),
        (2, r[1], r[3], json.dumps({"file_name": "f1", "description": None})),
        (3, r[2], r[2], json.dumps({"file_name": "new", "status": "UPLOAD_SUCCESS", "original_file_name": "n.json"})),
        (4, r[2], r[2], json.dumps({"file_name": "f2", "status": "DONE"})),
        (5, r[2], r[2], "{not json"),
    ], "update_id bigint, emitted_at timestamp_ntz, received_at timestamp_ntz, payload string")
    now = dt.datetime(2025, 1, 1)
    out = {x.file_name: x for x in merge_ledger(ledger, updates, now).collect()}
    assert (out["f1"].original_file_name, out["f1"].status, out["f1"].description) == ("orig.json", "VALIDATION_SUCCESS", None)
    assert (out["f1"].created, out["f1"].updated) == (t0, now)
    assert out["f2"].status == "VALIDATION_FAILED" and out["f2"].updated == t0
    assert (out["new"].created, out["new"].original_file_name, out["new"].description) == (now, "n.json", None)
    by_receipt = {x.file_name: x for x in merge_ledger(ledger, updates).collect()}
    assert by_receipt["f1"].updated == r[1] and by_receipt["new"].created == r[2]
    quoted = merge_ledger(ledger, updates.where(F.col("update_id") == 1), now).where("file_name = 'f1'").first()
    assert quoted.description == "it's fine"


def test_each_change_message_is_parsed_once(spark):
    schema = "update_id bigint, emitted_at timestamp_ntz, received_at timestamp_ntz, payload string"
    plan = quarantine_bad_updates(spark.createDataFrame([], schema))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_the_stream_neither_copies_the_first_table_nor_stores_texts(spark):
    upserter = OrganizationUpserter(Workspace.create(spark))
    upserter.start_from(spark.createDataFrame([], ORGANIZATION_SCHEMA))
    assert upserter.store.latest_version() is None
    upserter.apply_batch(staged(spark, [("A.JSON", 0, json.dumps(org("a")))]), 0)
    assert "_src_text" not in upserter.store.read().columns

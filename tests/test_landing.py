"""The Spark reader of landed documents against a plain-Python reading of the same text."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from fhirline import jobs
from fhirline.plans.stages import validate_stage
from fhirline.plans.workspace import Workspace
from fhirline.schemas import LEDGER_SCHEMA, ORGANIZATION_RESOURCE
from fhirline.streaming.arrivals import ArrivalValidator
from tests.conftest import data_dir
from tests.docref import classify, json_text, verdict

DATASETS = ["sf0.01", "odd", "sf0.1"]
FIELDS = {f.name: f.dataType for f in ORGANIZATION_RESOURCE.fields}


def landed(folder):
    return pq.read_table(os.path.join(folder, "landed_files.parquet")).to_pylist()


def org_route(path, partial_copies=False):
    parts = path.split("/")
    name = parts[-1]
    on_route = parts[-4:-1] == ["JSON", "administration", "organization"]
    return on_route and (partial_copies or not name.startswith(("_", ".")))


def ledger(folder):
    return pq.read_table(os.path.join(folder, "file_ledger.parquet")).to_pylist()


@pytest.fixture(params=DATASETS)
def folder(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip("tables missing")
    return path


def test_scan_json_resources(spark, folder):
    expected = []
    for f in landed(folder):
        if not org_route(f["path"]):
            continue
        problem, items = classify(f["content"])
        for i, r in enumerate(items if problem is None else []):
            expected.append((
                f["path"].rsplit("/", 1)[-1], i, r.get("id"), r.get("resourceType"),
                json_text(r.get("identifier"), FIELDS["identifier"]), r.get("active"),
                json_text(r.get("type"), FIELDS["type"]), r.get("name"),
                None if r.get("alias") is None else tuple(r["alias"]), r.get("description"),
                json_text(r.get("contact"), FIELDS["contact"]), json_text(r.get("qualification"), FIELDS["qualification"]),
            ))
    actual = [tuple(tuple(v) if isinstance(v, list) else v for v in row)
              for row in jobs.scan_json_resources(spark, folder).collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_malformed_files(spark, folder):
    expected = {}
    for f in landed(folder):
        if org_route(f["path"], partial_copies=True):
            problem, _ = classify(f["content"])
            if problem is not None:
                expected[f["path"]] = problem
    actual = {r.path: r.problem for r in jobs.malformed_files(spark, folder).collect()}
    assert actual == expected


def test_schema_drift_fields(spark, folder):
    expected = {}
    known = set(FIELDS)
    for f in landed(folder):
        if not org_route(f["path"], partial_copies=True):
            continue
        problem, items = classify(f["content"])
        if problem not in (None, "type_mismatch"):
            continue
        if problem == "type_mismatch":
            import json
            doc = json.loads(f["content"])
            items = [doc] if isinstance(doc, dict) else doc
        for r in items:
            for key in set(r) - known:
                k = (f["path"].rsplit("/", 1)[-1], key)
                expected[k] = expected.get(k, 0) + 1
    actual = {(r.file_name, r.field): r.resources for r in jobs.schema_drift_fields(spark, folder).collect()}
    assert actual == expected


def test_validate_landed_files(spark, folder):
    by_name = {}
    for f in landed(folder):
        if f["path"].rsplit("/", 1)[0].endswith("/JSON/administration/organization"):
            by_name.setdefault(f["path"].rsplit("/", 1)[-1], []).append(f["content"])
    expected = []
    for row in ledger(folder):
        if row["status"] == "UPLOAD_SUCCESS":
            for content in by_name.get(row["file_name"], []):
                d = verdict(content)
                expected.append((row["file_name"], "VALIDATION_SUCCESS" if d == "Validated successfully"
                                 else "VALIDATION_FAILED", d))
    actual = [tuple(r) for r in jobs.validate_landed_files(spark, folder).collect()]
    assert sorted(actual) == sorted(expected)


def test_ingest_validated_files(spark, folder):
    by_name = {f["path"].rsplit("/", 1)[-1]: f["content"] for f in landed(folder) if org_route(f["path"])}
    batch = [r["file_name"] for r in ledger(folder)
             if r["status"] == "VALIDATION_SUCCESS" and r["file_name"] in by_name]
    readings = {n: classify(by_name[n]) for n in batch}
    ok = all(p in (None, "empty", "no_resources") for p, _ in readings.values())
    actual = {r.file_name: (r.status, r.resources) for r in jobs.ingest_validated_files(spark, folder).collect()}
    expected = {n: (("INGESTION_SUCCESS", len(items)) if ok else ("INGESTION_FAILED", 0))
                for n, (_, items) in readings.items()}
    assert actual == expected


def test_stream_validate_arrivals(spark, folder):
    expected = {}
    for f in landed(folder):
        if org_route(f["path"]):
            d = verdict(f["content"])
            expected[f["path"].rsplit("/", 1)[-1]] = (d == "Validated successfully", d)
    actual = {r.file_name: (r.validated, r.description) for r in jobs.stream_validate_arrivals(spark, folder).collect()}
    assert actual == expected


def test_ledger_files_are_read_whatever_their_names(spark):
    """Names that look hidden are made up here: a ready ledger entry decides, and streams skip only partial copies."""
    names = ["_a.JSON", ".b.JSON", "c.JSON"]
    rows = [(f"file:/z/JSON/administration/organization/{n}", dt.datetime(2024, 1, 1), 2, "[]") for n in names]
    landed = spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length bigint, content string")
    ws = Workspace.create(spark)
    ws.start_from(ledger=spark.createDataFrame([(n, None, "UPLOAD_SUCCESS", None, None, None) for n in names], LEDGER_SCHEMA))
    assert sorted(r.file_name for r in validate_stage(ws, landed).collect()) == sorted(names)
    assert sorted(r.file_name for r in ArrivalValidator(ws).verdicts_of(landed).collect()) == [".b.JSON", "c.JSON"]

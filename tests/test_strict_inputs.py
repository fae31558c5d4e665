"""Malformed texts, awkward file names, folder tables and session time zones, on made-up inputs."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fhirline import jobs
from fhirline.functions.filenames import stamp_time
from fhirline.functions.payload import parse_updates
from fhirline.functions.times import compact_text, start_of
from fhirline.operators.landing_checks import malformed_files
from fhirline.operators.reports import status_transitions
from fhirline.plans.stages import ingest_stage, load_stage, validate_stage
from fhirline.plans.workspace import Workspace
from fhirline.schemas import LEDGER_SCHEMA
from fhirline.sources.landing import read_landing_zone
from fhirline.sources.staging import read_staging, write_staging
from fhirline.sources.tables import read_table
from tests.builders import org, staged
from tests.conftest import data_dir

T0 = dt.datetime(2024, 1, 1)
ROUTE = "JSON/administration/organization"
UPDATES = "update_id bigint, emitted_at timestamp_ntz, received_at timestamp_ntz, payload string"

# Deliberately malformed documents, with the problem each must be reported for.
DOCUMENTS = {
    '[{"id":"a"}]]': "not_json",
    '[{"id":"a"}] junk': "not_json",
    "{'id':'a'}": "not_json",
    '{"id":NaN}': "not_json",
    '{"id":"a"},{"id":"b"}': "not_json",
    '{"id":"a"}{"id":"b"}': "not_json",
    '{"id":"a"}\n{"id":"b"}': "several_documents",
    '["{\\"id\\":\\"a\\"}"]': "not_resources",
    '[{"id":"a"},null]': "not_resources",
    '"text"': "not_resources",
    "null": "not_resources",
    '{"alias":1}': "type_mismatch",
    " \n": "empty",
    "[]": "no_resources",
    ' {"id":"a"} ': None,
    '[{"id":"a"},{}]': None,
}


def ledger_of(spark, rows):
    return spark.createDataFrame([(n, None, s, None, T0, T0) for n, s in rows], LEDGER_SCHEMA)


def land(spark, ws, docs):
    rows = [(f"file:///x/{ROUTE}/{name}", text) for name, text in docs.items()]
    return ws.land_documents(spark.createDataFrame(rows, "path string, content string"))


def test_only_one_strict_json_document_is_accepted(spark):
    rows = [(f"/x/{ROUTE}/{i}.JSON", text) for i, text in enumerate(DOCUMENTS)]
    found = malformed_files(spark.createDataFrame(rows, "path string, content string")).collect()
    problems = {r.path: r.problem for r in found}
    assert {text: problems.get(path) for path, text in rows} == DOCUMENTS


def test_only_one_json_object_is_a_message(spark):
    texts = ['{"file_name":"a"} junk', '{"file_name":"a"}{"file_name":"b"}', '{"file_name":"a"},1', "", '{"file_name":"a"}']
    rows = spark.createDataFrame([(t,) for t in texts], "payload string")
    assert [r.reason for r in parse_updates(rows).collect()] == ["malformed"] * 4 + [None]


def test_messages_without_a_status_are_no_transition(spark):
    payloads = [{"file_name": "a", "status": "UPLOAD_SUCCESS"}, {"file_name": "a", "description": "d"},
                {"file_name": "a", "status": "LOAD_FAILED"}]
    rows = [(i, T0 + dt.timedelta(hours=i), T0 + dt.timedelta(hours=i), json.dumps(p)) for i, p in enumerate(payloads)]
    got = status_transitions(spark.createDataFrame(rows, UPDATES)).collect()
    assert [tuple(r) for r in got] == [("UPLOAD_SUCCESS", "LOAD_FAILED", 1, 1)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        t = F.col("t").cast("timestamp_ntz")  # an hour that New York's summer time skips
        row = spark.createDataFrame([("2024-03-10 02:30:15.5",)], "t string").select(
            compact_text(t), *[start_of(u, t).cast("string") for u in ("second", "hour", "day")],
            stamp_time(F.lit("20240310023060")), stamp_time(F.lit("20240310023059")).cast("string"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert tuple(row) == ("20240310023015", "2024-03-10 02:30:15", "2024-03-10 02:00:00", "2024-03-10 00:00:00",
                          None, "2024-03-10 02:30:59")


def test_awkward_names_land_stage_and_leave(spark):
    names = ["a b.JSON", "c#d.JSON", "e?f.JSON", "g%20h.JSON", "i+j.JSON", "é.JSON"]
    ws = Workspace.create(spark)
    assert all(r.ok for r in land(spark, ws, {n: json.dumps([org(n)]) for n in names}).collect())
    ws.import_tables(ledger=ledger_of(spark, [(n, "VALIDATION_SUCCESS") for n in names]))
    ingest_stage(ws, read_landing_zone(spark, ws.landing))
    assert read_landing_zone(spark, ws.landing).count() == 0
    assert sorted(r.file_name for r in read_staging(spark, ws.staging).collect()) == sorted(names)
    load_stage(ws)
    assert all(r.ok for r in ws.table("outcomes/removed_staging").read().collect())
    assert read_staging(spark, ws.staging).count() == 0
    assert ws.organization.read().count() == len(names)


def test_a_file_restaged_without_resources_loses_its_rows(spark):
    ws = Workspace.create(spark)
    for text, rows in [(json.dumps([org("a")]), 1), ("[]", 0)]:
        land(spark, ws, {"f.JSON": text, "other.JSON": json.dumps([org("o")])})
        ws.import_tables(ledger=ledger_of(spark, [("f.JSON", "VALIDATION_SUCCESS"), ("other.JSON", "VALIDATION_SUCCESS")]))
        ingest_stage(ws, read_landing_zone(spark, ws.landing))
        assert read_staging(spark, ws.staging).where("file_name = 'f.JSON'").count() == rows
    assert read_staging(spark, ws.staging).count() == 1


def test_one_verdict_for_paths_that_share_a_file_name(spark):
    ws = Workspace.create(spark)
    ws.import_tables(ledger=ledger_of(spark, [("f.JSON", "UPLOAD_SUCCESS")]))
    landed = spark.createDataFrame([(f"/old/{ROUTE}/f.JSON", T0, "{"),
                                    (f"/new/{ROUTE}/f.JSON", T0 + dt.timedelta(1), json.dumps(org("a")))],
                                   "path string, modified_at timestamp_ntz, content string")
    assert [r.status for r in validate_stage(ws, landed).collect()] == ["VALIDATION_SUCCESS"]
    assert [r.status for r in ws.ledger.read().collect()] == ["VALIDATION_SUCCESS"]


def test_only_the_winning_resource_brings_qualifications(spark):
    ws = Workspace.create(spark)
    write_staging(staged(spark, [
        ("f", 0, json.dumps(org("a", qualification=[{"identifier": [{"value": "old"}]}]))),
        ("f", 1, json.dumps(org("a", qualification=[{"identifier": [{"value": "new"}]}]))),
    ]), ws.staging)
    ws.import_tables(ledger=ledger_of(spark, [("f", "INGESTION_SUCCESS")]))
    load_stage(ws)
    assert [r.id for r in ws.qualification.read().collect()] == ["new"]


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    source = data_dir("odd")
    for name in ("status_updates", "landed_files", "file_ledger", "staged_resources", "organization"):
        read_table(spark, source, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.stream_ledger_updates, jobs.stream_validate_arrivals, jobs.stream_status_counts,
                jobs.approx_daily_active_files):
        expected = job(spark, source).drop("created", "updated")
        got = job(spark, str(tmp_path)).drop("created", "updated")
        assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect())), job.__name__
    assert jobs.stream_upsert_organizations(spark, str(tmp_path)).count() \
        == jobs.upsert_organizations(spark, source).count()

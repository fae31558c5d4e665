"""Stage plans, staging, streams and the database edge, on workspaces made by each test."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from fhirline.operators.ledger import merge_ledger
from fhirline.plans import sensor
from fhirline.plans.pipeline import run_all_stages
from fhirline.plans.stages import ingest_stage, load_stage, validate_stage
from fhirline.plans.workspace import Workspace
from fhirline.schemas import LEDGER_SCHEMA
from fhirline.sources import hadoopfs
from fhirline.sources.landing import read_landing_zone
from fhirline.sources.staging import read_staging, write_staging
from fhirline.sources.tables import read_table
from fhirline.streaming.ledger_stream import stream_ledger_updates
from fhirline.streaming.sources import table_stream
from fhirline.streaming.upsert_stream import stream_upsert_organizations
from tests.builders import org, staged
from tests.conftest import data_dir

T0 = dt.datetime(2024, 1, 1)
ROUTE = "JSON/administration/organization"


def ledger_of(spark, rows):
    return spark.createDataFrame([(n, None, s, None, T0, T0) for n, s in rows], LEDGER_SCHEMA)


def test_staging_replaces_only_written_partitions(spark):
    ws = Workspace.create(spark)
    a = staged(spark, [("A.JSON", 0, json.dumps(org("a"))), ("A.JSON", 1, json.dumps(org("a2")))])
    b = staged(spark, [("B.JSON", 0, json.dumps(org("b")))])
    write_staging(a, ws.staging)
    write_staging(b, ws.staging)
    write_staging(a.where("position = 0"), ws.staging)
    rows = sorted((r.file_name, r.position) for r in read_staging(spark, ws.staging).collect())
    assert rows == [("A.JSON", 0), ("B.JSON", 0)]
    only_b = read_staging(spark, ws.staging, spark.createDataFrame([("B.JSON",)], "file_name string"))
    assert [r.id for r in only_b.collect()] == ["b"]


def test_only_folders_of_the_wanted_files_are_read(spark):
    """Names made up with characters that paths and patterns treat specially."""
    names = ["a b#1%20.JSON", "[x]{y}*?=^.JSON", "é+:'\".JSON", "other.JSON"]
    ws = Workspace.create(spark)
    write_staging(staged(spark, [(n, i, json.dumps(org(n))) for i, n in enumerate(names)]), ws.staging)
    wanted = spark.createDataFrame([(n,) for n in [*names[:3], names[0], "never staged.JSON"]], "file_name string")
    rows = read_staging(spark, ws.staging, wanted)
    assert sorted(r.file_name for r in rows.collect()) == sorted(names[:3])
    assert len(rows.inputFiles()) == 3 and "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert read_staging(spark, ws.staging, wanted.where("file_name like 'never%'")).count() == 0


def _land(spark, ws, docs):
    rows = [(f"file:///x/{ROUTE}/{name}", text) for name, text in docs.items()]
    ws.land_documents(spark.createDataFrame(rows, "path string, content string"))


def test_run_all_stages_moves_valid_files_to_tables(spark):
    ws = Workspace.create(spark)
    docs = {
        "good.JSON": json.dumps([org("g1"), org("g2", qualification=[{"identifier": [{"value": "q"}]}])]),
        "home.JSON": json.dumps({"id": "h", "name": "H", "contact": [{"address": {"use": "home"}}]}),
        "empty.JSON": "",
    }
    _land(spark, ws, docs)
    ws.import_tables(ledger=ledger_of(spark, [(n, "UPLOAD_SUCCESS") for n in docs]))
    out = {(r.stage, r.file_name): r.status for r in run_all_stages(ws).collect()}
    assert out[("validation", "good.JSON")] == "VALIDATION_SUCCESS"
    assert out[("validation", "home.JSON")] == "VALIDATION_FAILED"
    assert out[("ingestion", "good.JSON")] == "INGESTION_SUCCESS"
    assert out[("load", "good.JSON")] == "LOAD_SUCCESS"
    assert sorted(r.id for r in ws.organization.read().collect()) == ["g1", "g2"]
    assert [r.id for r in ws.qualification.read().collect()] == ["q"]
    final = {r.file_name: r.status for r in ws.ledger.read().collect()}
    assert final == {"good.JSON": "LOAD_SUCCESS", "home.JSON": "VALIDATION_FAILED", "empty.JSON": "VALIDATION_FAILED"}
    landed = [r.path for r in read_landing_zone(spark, ws.landing).collect()]
    assert not any(p.endswith("good.JSON") for p in landed) and any(p.endswith("home.JSON") for p in landed)
    assert read_staging(spark, ws.staging).count() == 0


def test_malformed_file_fails_the_whole_ingestion_batch(spark):
    ws = Workspace.create(spark)
    _land(spark, ws, {"ok.JSON": json.dumps([org("a")]), "bad.JSON": '[{"id": "b", "alias": 1}]'})
    ws.import_tables(ledger=ledger_of(spark, [("ok.JSON", "VALIDATION_SUCCESS"), ("bad.JSON", "VALIDATION_SUCCESS")]))
    out = {r.file_name: (r.status, r.resources) for r in ingest_stage(ws, read_landing_zone(spark, ws.landing)).collect()}
    assert out == {"ok.JSON": ("INGESTION_FAILED", 0), "bad.JSON": ("INGESTION_FAILED", 0)}
    assert read_staging(spark, ws.staging).count() == 0
    assert read_landing_zone(spark, ws.landing).count() == 2


def test_load_checks_before_any_write_and_replays_cleanly(spark):
    ws = Workspace.create(spark)
    good = staged(spark, [("g.JSON", 0, json.dumps(org("a", qualification=[{"period": {"start": "2020-01"}}])))])
    bad = staged(spark, [("b.JSON", 0, json.dumps(org("x", "n" * 501)))])
    write_staging(good.unionByName(bad), ws.staging)
    ws.import_tables(ledger=ledger_of(spark, [("g.JSON", "INGESTION_SUCCESS"), ("b.JSON", "INGESTION_SUCCESS")]))
    before = ws.organization.latest_version()
    out = {r.file_name: r.status for r in load_stage(ws).collect()}
    assert out == {"g.JSON": "LOAD_FAILED", "b.JSON": "LOAD_FAILED"}
    assert ws.organization.latest_version() == before
    assert read_staging(spark, ws.staging).count() == 2
    ws.import_tables(ledger=ledger_of(spark, [("g.JSON", "INGESTION_SUCCESS"), ("b.JSON", "LOAD_FAILED")]))
    assert {r.status for r in load_stage(ws).collect()} == {"LOAD_SUCCESS"}
    first = sorted(map(tuple, ws.organization.read().collect()))
    ws.import_tables(ledger=ledger_of(spark, [("g.JSON", "INGESTION_SUCCESS")]))
    load_stage(ws, good)
    assert sorted(map(tuple, ws.organization.read().collect())) == first
    assert ws.qualification.read().first().id == "a#0"


def test_validation_verdicts_on_landing_zone(spark):
    ws = Workspace.create(spark)
    docs = {"one.JSON": json.dumps(org("a")), "trunc.JSON": '[{"id": "a"', "two.JSON": '{"id":"a"}\n{"id":"b"}',
            "org1.JSON": json.dumps([{"id": "z", "contact": [{"telecom": [{"use": "home"}]}]}])}
    _land(spark, ws, docs)
    ws.import_tables(ledger=ledger_of(spark, [(n, "UPLOAD_SUCCESS") for n in docs]))
    out = {r.file_name: r.description for r in validate_stage(ws, read_landing_zone(spark, ws.landing)).collect()}
    assert out["one.JSON"] == "Validated successfully"
    assert out["trunc.JSON"] == out["two.JSON"] == "Malformed JSON"
    assert out["org1.JSON"].startswith("org-1")


def test_manifest_file(spark):
    ws = Workspace.create(spark)
    ledger = ledger_of(spark, [("ING_clinical_care_plan_20240101000000.JSON", "UPLOAD_SUCCESS"),
                               ("ING_clinical_care_plan_20240101000001.JSON", "UPLOAD_SUCCESS"),
                               ("not canonical.json", "UPLOAD_SUCCESS")])
    sensor.write_manifest(sensor.sensor_manifest(ledger, "validation"), f"{ws.manifests}/validation")
    text = spark.read.text(f"{ws.manifests}/validation").first().value
    assert json.loads(text) == {"JSON/clinical/care_plan": ["ING_clinical_care_plan_20240101000000.JSON",
                                                            "ING_clinical_care_plan_20240101000001.JSON"]}
    sensor.write_manifest(sensor.sensor_manifest(ledger, "load"), f"{ws.manifests}/validation")
    assert spark.read.text(f"{ws.manifests}/validation").first().value == "{}"


def _split_table(spark, df, folder, parts):
    """Write a table as several files under `folder`, oldest first, to feed a stream."""
    hadoopfs.make_dirs(spark, folder)
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp{i}")
        name = [n for n in hadoopfs.list_children(spark, f"{folder}/tmp{i}") if n.endswith(".parquet")][0]
        os.replace(f"{folder}/tmp{i}/{name}".replace("file:", ""), f"{folder}/part{i}.parquet".replace("file:", ""))


def test_ledger_stream_equals_batch_merge_for_any_split(spark, tmp_path):
    folder = data_dir("odd")
    updates = read_table(spark, folder, "status_updates")
    ledger = read_table(spark, folder, "file_ledger")
    expected = sorted(map(tuple, merge_ledger(ledger, updates).collect()), key=repr)
    feed_dir = str(tmp_path / "feed")
    _split_table(spark, updates.withColumn("_part", F.pmod(F.xxhash64("update_id", "received_at"), F.lit(3))), feed_dir, 3)
    ws = Workspace.create(spark)
    stream = table_stream(spark, feed_dir, updates.schema, max_files_per_trigger=1)
    got = stream_ledger_updates(ws, stream, ledger)
    assert sorted(map(tuple, got.collect()), key=repr) == expected
    again = stream_ledger_updates(ws, table_stream(spark, feed_dir, updates.schema, max_files_per_trigger=2))
    assert sorted(map(tuple, again.collect()), key=repr) == expected


def test_ledger_stream_takes_the_first_receipt_whatever_the_arrival_order(spark, tmp_path):
    # Made-up feed: update 1 is delivered twice with different files named; the copy received
    # first names f2, but it arrives in a later file of the stream.
    t = [dt.datetime(2024, 5, 1, 0, m) for m in range(4)]
    schema = "update_id bigint, emitted_at timestamp_ntz, received_at timestamp_ntz, payload string"
    first_file = spark.createDataFrame([
        (1, t[0], t[2], json.dumps({"file_name": "f1", "status": "UPLOAD_SUCCESS"})),
    ], schema)
    second_file = spark.createDataFrame([
        (1, t[0], t[1], json.dumps({"file_name": "f2", "status": "UPLOAD_SUCCESS"})),
    ], schema)
    feed_dir = str(tmp_path / "feed")
    _split_table(spark, first_file.withColumn("_part", F.lit(0)), feed_dir, 1)
    ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    ws = Workspace.create(spark)
    stream_ledger_updates(ws, table_stream(spark, f"{feed_dir}/part*", first_file.schema), ledger)
    assert [r.file_name for r in ws.ledger.read().collect()] == ["f1"]
    later = str(tmp_path / "later")
    _split_table(spark, second_file.withColumn("_part", F.lit(0)), later, 1)
    os.replace(later + "/part0.parquet", feed_dir + "/part1.parquet")
    restarted = stream_ledger_updates(ws, table_stream(spark, f"{feed_dir}/part*", first_file.schema))
    got = {r.file_name: r.status for r in restarted.collect()}
    expected = {r.file_name: r.status for r in merge_ledger(ledger, first_file.unionByName(second_file)).collect()}
    assert got == expected == {"f2": "UPLOAD_SUCCESS"}


def test_arrivals_restart_neither_skips_nor_repeats(spark):
    from fhirline.streaming.arrivals import stream_validate_arrivals
    from fhirline.streaming.sources import landing_file_stream

    ws = Workspace.create(spark)
    _land(spark, ws, {"a.JSON": json.dumps(org("a")), "b.JSON": '{"id": "b"'})
    ws.import_tables(ledger=ledger_of(spark, []))
    first = stream_validate_arrivals(ws, landing_file_stream(spark, ws.landing, max_files_per_trigger=1))
    assert sorted(r.file_name for r in first.collect()) == ["a.JSON", "b.JSON"]
    _land(spark, ws, {"c.JSON": json.dumps([{"id": "c", "contact": [{"address": {"use": "home"}}], "name": "C"}])})
    again = stream_validate_arrivals(ws, landing_file_stream(spark, ws.landing, max_files_per_trigger=1))
    got = {r.file_name: r.description for r in again.collect()}
    assert got == {"a.JSON": "Validated successfully", "b.JSON": "Malformed JSON",
                   "c.JSON": "The address of an organization can never be of use <home>"}
    verdict_rows = spark.read.parquet(f"{ws.root}/arrival_verdicts").count()
    assert verdict_rows == 3
    assert {r.file_name: r.status for r in ws.ledger.read().collect()} == {
        "a.JSON": "VALIDATION_SUCCESS", "b.JSON": "VALIDATION_FAILED", "c.JSON": "VALIDATION_FAILED"}


def test_windowed_stream_counts_ignore_batching(spark, tmp_path):
    from fhirline.streaming.status_counts import stream_status_counts

    folder = data_dir("odd")
    updates = read_table(spark, folder, "status_updates")
    whole_dir = str(tmp_path / "whole")
    _split_table(spark, updates.withColumn("_part", F.lit(0)), whole_dir, 1)
    expected = sorted(map(tuple, stream_status_counts(Workspace.create(spark),
                                                      table_stream(spark, whole_dir, updates.schema)).collect()))
    feed_dir = str(tmp_path / "feed")
    parts = updates.withColumn("_part", F.pmod(F.xxhash64("received_at", "update_id"), F.lit(4)))
    _split_table(spark, parts, feed_dir, 4)
    ws = Workspace.create(spark)
    split = stream_status_counts(ws, table_stream(spark, feed_dir, updates.schema, max_files_per_trigger=1))
    assert sorted(map(tuple, split.collect())) == expected


def test_staging_the_same_batch_twice_changes_nothing(spark):
    from fhirline import jobs

    folder = data_dir("odd")
    ws = Workspace.create(spark)
    batch = read_table(spark, folder, "staged_resources")
    write_staging(batch, ws.staging)
    once = sorted(map(repr, read_staging(spark, ws.staging).collect()))
    write_staging(batch, ws.staging)
    assert sorted(map(repr, read_staging(spark, ws.staging).collect())) == once
    assert jobs.stage_parquet(spark, folder).count() == batch.count()


def test_inputs_outside_an_owned_workspace_are_never_removed(spark):
    made = Workspace.create(spark)
    _land(spark, made, {"keep.JSON": json.dumps([org("k")])})
    opened = Workspace(spark, made.root, owned=False)
    opened.import_tables(ledger=ledger_of(spark, [("keep.JSON", "VALIDATION_SUCCESS")]))
    out = {r.file_name: r.status for r in ingest_stage(opened, read_landing_zone(spark, opened.landing)).collect()}
    assert out == {"keep.JSON": "INGESTION_SUCCESS"}
    assert [r.path.rsplit("/", 1)[-1] for r in read_landing_zone(spark, opened.landing).collect()] == ["keep.JSON"]


def test_a_large_file_is_staged_by_several_tasks(spark, tmp_path):
    rows = staged(spark, [("A.JSON", i, json.dumps(org(f"{i * 7919 % 10007}", f"name {i * 104729 % 999983}"))) for i in range(3000)])
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    try:
        write_staging(rows.repartition(6), str(tmp_path / "staging"))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(list((tmp_path / "staging").rglob("part-*.parquet"))) > 1
    assert read_staging(spark, str(tmp_path / "staging")).count() == 3000

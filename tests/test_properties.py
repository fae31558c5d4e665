"""Properties of merges, verdicts and plans on generated small batches."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fhirline import jobs
from fhirline.operators.ledger import merge_ledger
from fhirline.operators.validation import file_verdict
from fhirline.plans.stages import validate_stage
from fhirline.plans.workspace import Workspace
from fhirline.schemas import LEDGER_SCHEMA, STATUSES
from tests.builders import staged
from tests.conftest import data_dir

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
USES = st.sampled_from([None, "home", "HOME", " home", "work"])


@st.composite
def resources(draw):
    rows = []
    for i in range(draw(st.integers(1, 12))):
        doc = {"id": draw(st.sampled_from(["a", "b", "c", None]))}
        if draw(st.booleans()):
            doc["name"] = draw(st.sampled_from(["", " ", "N"]))
        if draw(st.booleans()):
            doc["identifier"] = draw(st.sampled_from([[], [None], [{"value": "v"}]]))
        if draw(st.booleans()):
            doc["contact"] = [None, {"telecom": [{"use": draw(USES)}], "address": {"use": draw(USES)}}]
        rows.append((draw(st.sampled_from(["f1", "f2"])), i, json.dumps(doc)))
    return rows


@SETTINGS
@given(rows=resources())
def test_verdicts_ignore_row_order(spark, rows):
    batch = staged(spark, rows)
    forward = sorted(map(tuple, file_verdict(batch).collect()))
    backward = sorted(map(tuple, file_verdict(batch.orderBy(F.rand(7)).repartition(3)).collect()))
    assert forward == backward


@st.composite
def updates(draw):
    out = []
    for i in range(draw(st.integers(1, 10))):
        payload = {"file_name": draw(st.sampled_from(["f1", "f2", "new"]))}
        if draw(st.booleans()):
            payload["status"] = draw(st.sampled_from(STATUSES + ["DONE"]))
        if draw(st.booleans()):
            payload["description"] = draw(st.sampled_from([None, "x", "it's"]))
        t = dt.datetime(2024, 3, 1) + dt.timedelta(minutes=draw(st.integers(0, 100)))
        out.append((draw(st.integers(0, 6)), t, t, json.dumps(payload)))
    return out


@SETTINGS
@given(feed=updates())
def test_ledger_created_never_changes_and_replay_is_stable(spark, feed):
    t0 = dt.datetime(2024, 1, 1)
    ledger = spark.createDataFrame([("f1", "o", "UPLOAD_SUCCESS", "d", t0, t0), ("f2", None, None, None, t0, t0)],
                                   LEDGER_SCHEMA)
    msgs = spark.createDataFrame(feed, "update_id bigint, emitted_at timestamp_ntz, received_at timestamp_ntz, payload string")
    now = dt.datetime(2025, 1, 1)
    once = merge_ledger(ledger, msgs, now)
    rows = {r.file_name: r for r in once.collect()}
    assert rows["f1"].created == t0 and rows["f2"].created == t0
    assert len(rows) == once.count()
    twice = merge_ledger(once, msgs, now)
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, once.collect()))


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_verdict_plans_stay_in_the_jvm(spark):
    folder = data_dir("sf0.01")
    for name in ["file_verdict", "violations_per_file", "scan_json_resources", "check_column_domains"]:
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_registry_join_is_broadcast(spark):
    plan = _plan(jobs.check_registry(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_retry_admits_the_stages_own_failures(spark):
    ws = Workspace.create(spark)
    path = "file:///x/JSON/administration/organization/"
    ws.land_documents(spark.createDataFrame([(path + "f.JSON", json.dumps({"id": "a", "name": "A"}))],
                                            "path string, content string"))
    t0 = dt.datetime(2024, 1, 1)
    ws.import_tables(ledger=spark.createDataFrame([("f.JSON", None, "VALIDATION_FAILED", "x", t0, t0)], LEDGER_SCHEMA))
    from fhirline.sources.landing import read_landing_zone
    assert validate_stage(ws, read_landing_zone(spark, ws.landing)).count() == 0
    again = validate_stage(ws, read_landing_zone(spark, ws.landing), retry=True).collect()
    assert [(r.file_name, r.status) for r in again] == [("f.JSON", "VALIDATION_SUCCESS")]

"""FHIR JSON of stored organizations, against a plain-Python writer; odd values are made up for the tests."""

import datetime as dt
import glob
import json
from collections import defaultdict

import pytest

from fhirline import jobs
from fhirline.plans.fhir_export import QUALIFICATION_KEYS, RESOURCE_KEYS, export_fhir_resources
from fhirline.plans.workspace import ORGANIZATION_SCHEMA, QUALIFICATION_SCHEMA, Workspace
from fhirline.schemas import PARENT_COLUMNS
from fhirline.sources.tables import read_table
from tests.conftest import data_dir


def pruned(value):
    if isinstance(value, dict):
        value = {k: pruned(v) for k, v in value.items()}
        return {k: v for k, v in value.items() if v is not None} or None
    if isinstance(value, list):
        return [v for v in map(pruned, value) if v is not None] or None
    return str(value) if isinstance(value, dt.date) else None if value == "" else value


def compact(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def expected_rows(organizations, qualifications):
    children = defaultdict(list)
    for q in qualifications:
        q = q.asDict(recursive=True)
        value = pruned({k: q[k] for k in QUALIFICATION_KEYS})
        if value:
            children[q["organization_id"]].append(compact(value))
    rows = []
    for o in organizations:
        o = o.asDict(recursive=True)
        o["resourceType"] = "Organization" if o["resourceType"] is None else o["resourceType"]
        mine = sorted(children[o["id"]], key=str.encode) if o["id"] is not None else []
        resource = (pruned({k: o[k] for k in RESOURCE_KEYS}) or {}) | ({"qualification": [json.loads(c) for c in mine]} if mine else {})
        rows.append((o["id"], compact(resource), len(mine)))
    return rows


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stored_organizations(spark, dataset):
    folder = data_dir(dataset)
    expected = expected_rows(read_table(spark, folder, "organization").collect(), read_table(spark, folder, "organization_qualification").collect())
    got = [tuple(r) for r in jobs.export_fhir_resources(spark, folder).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))


def test_nothing_empty_is_written_at_any_depth(spark):
    nothing = {"address": {"line": ["", None], "period": {"start": ""}}, "telecom": [{}, None], "name": []}
    rows = [{"id": "a", "resourceType": None, "active": False, "alias": ["", "é \" \\", None], "contact": [nothing, {"purpose": {"text": " "}}], "type": []},
            {"id": "", "resourceType": "", "name": ""}, {"id": "b", "contact": [nothing, None]}]
    qualifications = [("1", None, (None, "x"), (dt.date(2024, 1, 2), None), "a"), ("2", [], ([], ""), (None, None), "a"),
                      ("1", None, (None, "x"), (dt.date(2024, 1, 2), None), "a"), ("3", None, None, None, "gone"), ("4", None, (None, "y"), None, None)]
    ws = Workspace.create(spark)
    ws.import_tables(organization=spark.createDataFrame([{c: r.get(c) for c in PARENT_COLUMNS} for r in rows], ORGANIZATION_SCHEMA),
                     qualification=spark.createDataFrame(qualifications, QUALIFICATION_SCHEMA))
    got = {r.id: (r.resource, r.qualifications) for r in export_fhir_resources(ws).collect()}
    held = '{"code":{"text":"x"},"period":{"start":"2024-01-02"}}'
    assert got == {"a": ('{"resourceType":"Organization","id":"a","active":false,"alias":["é \\" \\\\"],"contact":[{"purpose":{"text":" "}}],'
                         f'"qualification":[{held},{held}]}}', 2), "": ("{}", 0), "b": ('{"resourceType":"Organization","id":"b"}', 0)}
    lines = [line for part in glob.glob(f"{ws.root.removeprefix('file:')}/fhir/part-*") for line in open(part, encoding="utf-8")]
    assert sorted(json.loads(line).get("id", "") for line in lines) == ["", "a", "b"]
    assert sorted(r.id for r in ws.table("outcomes/orphaned_qualifications").read().collect()) == ["3", "4"]

"""Edge cases of the column functions and rules, on small rows built here."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from fhirline.functions.filenames import base_name, parse_file_name, stamp_time
from fhirline.functions.payload import parse_updates
from fhirline.schemas import CORRUPT_COLUMN, ORGANIZATION_RESOURCE_CHECKED
from fhirline.operators.validation import rule_name_or_identifier, rule_no_home_address, rule_no_home_telecom

RULE_CASES = [
    ('{"name":"A"}', True, True, True),
    ('{"identifier":[{"value":"1"}]}', True, True, True),
    ("{}", False, True, True),
    ('{"name":"","identifier":[]}', False, True, True),
    ('{"name":" "}', True, True, True),
    ('{"identifier":[{}]}', True, True, True),
    ('{"identifier":[null]}', True, True, True),
    ('{"name":"A","contact":[]}', True, True, True),
    ('{"name":"A","contact":[{}]}', True, True, True),
    ('{"name":"A","contact":[null]}', True, True, True),
    ('{"name":"A","contact":[{"telecom":[{}]}]}', True, True, True),
    ('{"name":"A","contact":[{"telecom":[null]}]}', True, True, True),
    ('{"name":"A","contact":[{"telecom":[{"use":"HOME"}]}]}', True, True, True),
    ('{"name":"A","contact":[{"telecom":[{"use":" home"}]}]}', True, True, True),
    ('{"name":"A","contact":[{},{"telecom":[{"use":"work"},{"use":"home"}]}]}', True, False, True),
    ('{"name":"A","contact":[{},{"address":{"use":"home"}}]}', True, True, False),
    ('{"name":"A","contact":[{"telecom":[{"use":"home"}],"address":{"use":"home"}}]}', True, False, False),
    ('{"name":"A","contact":[null,{"telecom":null,"address":{"use":"home"}}]}', True, True, False),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rules_ignore_nulls_in_both_ansi_modes(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = spark.createDataFrame([(f"f{i}", i, text) for i, (text, *_ ) in enumerate(RULE_CASES)],
                                     "file_name string, position bigint, doc string")
        res = rows.select("file_name", "position", F.from_json("doc", ORGANIZATION_RESOURCE_CHECKED).alias("r")) \
            .select("file_name", "position", "r.*")
        org1 = {r.position: r.ok for r in rule_name_or_identifier(res).collect()}
        tel = {r.position: r.ok for r in rule_no_home_telecom(res).collect()}
        addr = {r.position: r.ok for r in rule_no_home_address(res).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    for i, (text, e1, e2, e3) in enumerate(RULE_CASES):
        assert (org1[i], tel[i], addr[i]) == (e1, e2, e3), text


DATE_CASES = [
    ("2020", dt.date(2020, 1, 1)), ("2020-05", dt.date(2020, 5, 1)), ("2020-05-06", dt.date(2020, 5, 6)),
    ("2020-05-06T23:59:00+02:00", dt.date(2020, 5, 6)), ("2020-05-06T01:02", dt.date(2020, 5, 6)),
    ("2020-05-06T01:02:03Z", dt.date(2020, 5, 6)), ("2020-05-06T01:02:03.5Z", None), ("2020-05-06\n", None),
    ("2020-05-06T01:02+99:99", None), ("2020-02-29", dt.date(2020, 2, 29)),
    ("2023-02-29", None), ("2023-02-30", None), ("2021-13-01", None), ("31/12/2022", None), ("", None),
    ("unknown", None), ("2020-05-06 junk", None), ("2020-5-6", None), ("2020-05-06T25:00", None), (None, None),
]


def test_file_names(spark):
    names = [
        "ING_clinical_care_plan_20240101000000.JSON",
        "ING_administration_organization_20240131235959-0123456789abcdef.JSON",
        "ING_diagnostics_observation_20240230000000-0123456789abcdef.XML",
        "DIRECTORY_0_1.json", "ING_x_y_2024.JSON", "weird name.json",
    ]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    p = parse_file_name(F.col("file_name"))
    rows = df.select("file_name", *[v.alias(k) for k, v in p.items()], stamp_time(p["stamp"]).alias("t")).collect()
    by = {r.file_name: r for r in rows}
    assert (by[names[0]].process, by[names[0]].subprocess, by[names[0]].hash) == ("clinical", "care_plan", None)
    assert by[names[0]].t == dt.datetime(2024, 1, 1)
    assert by[names[1]].hash == "0123456789abcdef" and by[names[1]].t == dt.datetime(2024, 1, 31, 23, 59, 59)
    assert by[names[2]].file_format == "XML" and by[names[2]].t is None
    for n in names[3:]:
        assert all(by[n][k] is None for k in ["prefix", "process", "subprocess", "stamp", "hash", "file_format"])
    paths = spark.createDataFrame([("file:///a/b c/d+e é.json",), ("noslash",), ("/x/_COPYING_y",)], "p string")
    assert [r[0] for r in paths.select(base_name(F.col("p"))).collect()] == ["d+e é.json", "noslash", "_COPYING_y"]


PAYLOADS = [
    ('{"file_name": "a", "status": "LOAD_SUCCESS"}', None, "a", True, "LOAD_SUCCESS", False),
    ('{"status": "LOAD_SUCCESS", "file_name": "a", "description": null}', None, "a", True, "LOAD_SUCCESS", True),
    ('{"file_name": "a"}', None, "a", False, None, False),
    ('{"file_name": ""}', "missing_key", None, False, None, False),
    ('{"file_name": 5, "status": "LOAD_SUCCESS"}', "missing_key", None, True, "LOAD_SUCCESS", False),
    ('{"status": "LOAD_SUCCESS"}', "missing_key", None, True, "LOAD_SUCCESS", False),
    ('{"file_name": "a", "status": "load_success"}', "bad_status", "a", True, "load_success", False),
    ('{"file_name": "a", "status": "UPLOAD_SUCCESS "}', "bad_status", "a", True, "UPLOAD_SUCCESS ", False),
    ('{"file_name": "a", "status": null}', "bad_status", "a", True, None, False),
    ('{"file_name": "a", "status": 3}', "bad_status", "a", True, "3", False),
    ('{"file_name": "a", "status": "LOAD_SUCCESS"', "malformed", None, False, None, False),
    ('["a"]', "malformed", None, False, None, False),
    ('"a"', "malformed", None, False, None, False),
    ("", "malformed", None, False, None, False),
]


def test_payloads(spark):
    df = spark.createDataFrame([(i, p) for i, (p, *_ ) in enumerate(PAYLOADS)], "update_id bigint, payload string")
    rows = {r.update_id: r for r in parse_updates(df).collect()}
    for i, (payload, reason, name, has_status, status, has_description) in enumerate(PAYLOADS):
        r = rows[i]
        assert r.reason == reason, payload
        if reason is None:
            assert (r.file_name, r.has_status, r.status, r.has_description) == (name, has_status, status, has_description)
            assert r.description is None


def test_json_reader_flags_mismatches_only_for_schema_kinds(spark):
    cases = {
        '{"alias": 1}': True, '{"active": "true"}': True, '{"contact": [{"address": []}]}': True,
        '{"identifier": {}}': True, '{"contact": [{"telecom": [{"rank": 1}]}]}': False,
        '{"name": 5}': False, '{"name": {"a": 1}}': False, '{"text": {"div": "x"}, "meta": 1}': False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "doc string")
    got = {r.doc: r.bad for r in df.select(
        "doc", F.from_json("doc", ORGANIZATION_RESOURCE_CHECKED, {"columnNameOfCorruptRecord": CORRUPT_COLUMN})
        [CORRUPT_COLUMN].isNotNull().alias("bad")).collect()}
    assert got == cases
    assert json.loads('{"a": 1}') == {"a": 1}

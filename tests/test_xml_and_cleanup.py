"""XML submissions and the sweep of left-over inputs, on files made up for the tests."""

import datetime as dt
import json
from xml.sax.saxutils import quoteattr

from fhirline.functions.jsontext import json_text
from fhirline.plans.stages import ingest_xml
from fhirline.plans.workspace import Workspace
from fhirline.sources.staging import read_staging
from tests.builders import org, staged


FHIR = 'xmlns="http://hl7.org/fhir"'
RICH = org("r1", " Ünit & <Co> \"x\" ", active=True, alias=["b", "a"], type=[{"coding": [{"code": "c", "userSelected": False}], "text": "t"}],
           contact=[{"telecom": [{"use": "home", "rank": "1"}, {"value": "2"}], "name": [{"given": ["G", "H"]}]}],
           qualification=[{"identifier": [{"value": "q"}], "period": {"start": "2020"}}])


def as_xml(name, value):
    """The FHIR XML of a JSON value."""
    if isinstance(value, list):
        return "".join(as_xml(name, v) for v in value)
    if isinstance(value, dict):
        return f"<{name}>{''.join(as_xml(k, v) for k, v in value.items() if k != 'resourceType')}</{name}>"
    return f"<{name} value={quoteattr(str(value).lower() if isinstance(value, bool) else value)}/>"


def landed(spark, files):
    rows = [(f"file:/z/XML/administration/organization/{name}", dt.datetime(2024, 1, 1), text) for name, text in files.items()]
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, content string")


def test_xml_gives_the_rows_of_the_same_json(spark):
    body = as_xml("Organization", RICH)
    single = "<?xml version='1.0'?>\n" + body.replace("<Organization>", f"<Organization {FHIR}>", 1)
    entry = f"<entry><resource>{body}</resource></entry>"
    other = "<entry><resource><Patient><id value='p'/></Patient></resource></entry>"
    prefixed = f'<f:Organization xmlns:f="http://hl7.org/fhir"><f:id value="&#65;&amp;"/><f:extra value="1"/></f:Organization>'
    files = {"one #1%20.XML": single, "bundle.XML": f"<Bundle {FHIR}>{entry}{other}{entry}</Bundle>", "prefix.XML": prefixed,
             "cut.XML": single[:-9], "twice.XML": single + body, "other.XML": f"<Patient {FHIR}/>", "empty.XML": "", "null.XML": None,
             "_COPYING_x.XML": single, ".hidden.XML": single}
    ws = Workspace.create(spark)
    outcome = {r.file_name: (r.resources, r.reason and r.reason.split(":")[0]) for r in ingest_xml(ws, landed(spark, files)).collect()}
    malformed = (0, "Malformed XML")
    assert outcome == {"one #1%20.XML": (1, None), "bundle.XML": (2, None), "prefix.XML": (1, None), "cut.XML": malformed, "twice.XML": malformed,
                       "other.XML": (0, "The root element is neither Organization nor Bundle"), "empty.XML": malformed, "null.XML": malformed}
    columns = ["file_name", "position", *(json_text(c).alias(c) for c in ("identifier", "type", "contact", "qualification")), "id", "name", "active", "alias", "resourceType"]
    expected = staged(spark, [(n, p, json.dumps(RICH)) for n, p in (("one #1%20.XML", 0), ("bundle.XML", 0), ("bundle.XML", 1))]).select(columns)
    got = read_staging(spark, ws.staging).select(columns)
    assert sorted(map(repr, got.where("file_name != 'prefix.XML'").collect())) == sorted(map(repr, expected.collect()))
    assert [(r.id, r.name, r.alias) for r in got.where("file_name = 'prefix.XML'").collect()] == [("A&", None, None)]
    # Staged again, a file's rows are replaced; an unreadable one then has none.
    ingest_xml(ws, landed(spark, {"bundle.XML": single, "prefix.XML": "<"}))
    assert sorted((r.file_name, r.position) for r in read_staging(spark, ws.staging).collect()) == [("bundle.XML", 0), ("one #1%20.XML", 0)]

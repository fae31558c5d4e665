"""Splitting rejected files; compared with a plain-Python reading of the same documents."""

import glob
import json
import os

import pytest

from fhirline import jobs
from fhirline.plans.salvage import split_rejected_files
from fhirline.plans.workspace import Workspace
from fhirline.sources.tables import read_table
from tests.conftest import data_dir
from tests.docref import as_text, classify

HOME = {"telecom": [{"use": "home"}]}


def broken(resource):
    contacts = [c for c in resource.get("contact") or [] if c]
    faults = {
        "address": any((c.get("address") or {}).get("use") == "home" for c in contacts),
        "org-1": not resource.get("identifier") and as_text(resource.get("name")) in (None, ""),
        "telecom": any((t or {}).get("use") == "home" for c in contacts for t in c.get("telecom") or []),
    }
    return [name for name, fault in faults.items() if fault]


def expected_rows(path, content):
    parts = path.split("/")
    if parts[-4:-1] != ["JSON", "administration", "organization"] or parts[-1][0] in "_.":
        return []
    problem, resources = classify(content or "")
    rules = [broken(r) for r in resources]
    if problem or not any(rules):
        return []
    return [(path, i, as_text(r.get("id")), b, not b) for i, (r, b) in enumerate(zip(resources, rules))]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_every_rejected_file_is_split(spark, dataset):
    landed = read_table(spark, data_dir(dataset), "landed_files").select("path", "content").collect()
    expected = [row for r in landed for row in expected_rows(r.path, r.content)]
    got = [tuple(r) for r in jobs.salvage_rejected_files(spark, data_dir(dataset)).collect()]
    assert expected and sorted(map(repr, got)) == sorted(map(repr, expected))


def test_corrected_files_hold_the_kept_resources_as_they_were(spark):
    """Documents made up for the test, with numbers and fields that the schema does not know."""
    good = '{ "id" : "a","name":"\\u00e9 ü", "extra": {"n": [1.10, 1e2, 12345678901234567890123]} , "extra":null}'
    bad = json.dumps({"id": "b", "name": "B", "contact": [HOME]})
    folder = "file:///in/JSON/administration/organization"
    files = {f"{folder}/x #1%20é.JSON": f"[{good} ,{bad}, {good}]", f"{folder}/none.JSON": bad, f"{folder}/fine.JSON": good,
             f"{folder}/cut.JSON": f"[{good},{bad}", f"{folder}/_part.JSON": f"[{bad}]", f"{folder}/null.JSON": None}
    ws = Workspace.create(spark)
    rows = split_rejected_files(ws, spark.createDataFrame(list(files.items()), "path string, content string")).collect()
    assert sorted((r.path.rsplit("/")[-1], r.position, r.id, r.broken, r.kept) for r in rows) == [
        ("none.JSON", 0, "b", ["telecom"], False), ("x #1%20é.JSON", 0, "a", [], True),
        ("x #1%20é.JSON", 1, "b", ["telecom"], False), ("x #1%20é.JSON", 2, "a", [], True)]
    written = glob.glob(f"{ws.root.removeprefix('file:')}/corrected/**/*.JSON", recursive=True)
    assert [os.path.basename(p) for p in written] == ["x #1%20é.JSON"]
    with open(written[0], encoding="utf-8") as file:
        assert file.read() == f"[{good},\n{good}]\n"
    rejected = ws.table("outcomes/rejected_resources").read().collect()
    assert sorted((r.id, r.broken, r.resource) for r in rejected) == [("b", ["telecom"], bad)] * 2

"""Lines for Postgres, read back by the rules of its manual; odd values are made up for the tests."""

import datetime as dt
import glob
import re

from fhirline import jobs
from fhirline.functions.jsontext import json_text
from fhirline.plans.postgres_files import export_postgres_files
from fhirline.plans.workspace import ORGANIZATION_SCHEMA, QUALIFICATION_SCHEMA, Workspace
from fhirline.sources.tables import read_table
from tests.conftest import data_dir

LETTERS = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v", "\\": "\\"}


def fields_of(line):
    return [None if f == r"\N" else re.sub(r"\\(.)", lambda m: LETTERS[m[1]], f) for f in line.split("\t")]


def items(text, missing):
    """The items between the brackets of an array or record; `missing` is how an unquoted null looks."""
    found, at, end = [], 1, len(text) - 1
    while at <= end and text not in ("{}", "()"):
        quoted, item = False, ""
        while at < end and text[at] != ",":
            if text[at] == '"':
                quoted, at = True, at + 1
                while text[at] != '"' or text[at + 1] == '"':
                    at += text[at] == "\\" or text[at] == '"'
                    item, at = item + text[at], at + 1
            else:
                item += text[at]
            at += 1
        found.append(None if not quoted and item == missing else item)
        at += 1
    return found


def concept_of(text):
    if text is None:
        return None
    codings, words = items(text, "")
    return None if codings is None else [c and items(c, "") for c in items(codings, "NULL")], words


def plain(concept):
    if concept is None:
        return None
    flag = {True: "t", False: "f", None: None}
    return None if concept.coding is None else [c and [*c[:4], flag[c.userSelected]] for c in concept.coding], concept.text


def check(ws):
    """Export, and compare every line, those of refused rows included, with the stored row; (lines, refused)."""
    lines = export_postgres_files(ws).collect()
    refused = ws.table("outcomes/refused_rows").read().collect()

    def written(table):
        return [fields_of(r.line) for r in lines + refused if r.table_name == table]

    parents = {r.id: r for r in ws.organization.read().select("*", *(json_text(c).alias(c + "_json") for c in ("identifier", "type", "contact"))).collect()}
    for id_, kind, identifier, active, types, name, alias, description, contact in written("organization"):
        r = parents[id_]
        assert (kind, identifier, types, contact, name, description) == (r.resourceType, r.identifier_json, r.type_json, r.contact_json, r.name, r.description)
        assert active == {True: "t", False: "f", None: None}[r.active]
        assert (None if alias is None else items(alias, "NULL")) == r.alias
    got = [(i, identifier, concept_of(code), period and items(period, ""), o) for i, identifier, code, period, o in written("organization_qualification")]
    stored = ws.qualification.read().select("*", json_text("identifier").alias("json")).collect()
    expected = [(r.id, r.json, plain(r.code), r.period and [d and str(d) for d in r.period], r.organization_id) for r in stored]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    return lines, refused


def test_odd_values_come_back(spark):
    odd = ["", "null", "NULL", "a,b", 'q"q', "b\\s", " ", "{x}", "(x)", "t\tn\nr\r", "\\N", "é医\xa0", None]
    coding = [(odd[i], odd[-i], None, "d", True) for i in range(len(odd))]
    organizations = [("a", None, None, True, None, 'N\t"\\', odd, "\v\f\b", None), ("b\\N", "", [], None, [], "", [], None, []),
                     ("long", None, None, False, None, "é" * 501, None, None, None), ("fits", None, None, False, None, "é" * 500, None, None, None)]
    day = dt.date(2024, 2, 29)
    qualifications = [("1", None, (coding, "c d"), (day, None), "a"), ("2", [], (None, None), (None, None), None), ("2", [], (None, None), (None, None), None),
                      ("3", None, ([], ""), None, "b\\N"), ("4", None, None, None, "long"), ("5", None, None, None, "unknown"),
                      ("6", None, ([("x" * 501, None, None, None, None)], None), None, "a"), (None, None, ([None], None), None, "fits")]
    ws = Workspace.create(spark)
    ws.import_tables(organization=spark.createDataFrame(organizations, ORGANIZATION_SCHEMA), qualification=spark.createDataFrame(qualifications, QUALIFICATION_SCHEMA))
    lines, refused = check(ws)
    assert sorted((r.id, r.reason.split()[0]) for r in refused) == [("4", "no"), ("5", "no"), ("6", "text"), ("long", "text")]
    assert len(lines) == 3 + 5
    folder = ws.root.removeprefix("file:") + "/postgres"
    written = [line for part in glob.glob(f"{folder}/organization*/part-*") for line in open(part, encoding="utf-8", newline="\n").read().splitlines(keepends=False) if line]
    assert sorted(written) == sorted(r.line for r in lines) and "incoming" in open(f"{folder}/load.sql").read()


def test_stored_tables_come_back(spark):
    ws = Workspace.create(spark)
    folder = data_dir("odd")
    ws.start_from(organization=read_table(spark, folder, "organization"), qualification=read_table(spark, folder, "organization_qualification"))
    lines, _ = check(ws)
    assert sorted(lines) == sorted(jobs.export_postgres_files(spark, folder).collect())

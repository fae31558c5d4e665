"""Master records of organizations with shared identifiers, against a plain-Python merge."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fhirline import jobs
from fhirline.plans.deduplicate import merge_duplicates
from fhirline.plans.workspace import ORGANIZATION_SCHEMA, QUALIFICATION_SCHEMA, Workspace
from fhirline.schemas import PARENT_COLUMNS
from fhirline.sources.tables import read_table
from tests.conftest import data_dir


def masters_of(organizations):
    """{id: master id} by union of ids that hold one identifier."""
    parent = {o.id: o.id for o in organizations}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holder = {}
    for o in organizations:
        for i in o.identifier or []:
            if i is not None and i.system is not None and i.value:
                a, b = sorted((root(o.id), root(holder.setdefault((i.system, i.value), o.id))))
                parent[b] = a
    return {x: root(x) for x in parent}


def expected_rows(organizations, qualifications):
    masters = masters_of(organizations)
    children = Counter(masters[q.organization_id] for q in qualifications if q.organization_id in masters)
    members = defaultdict(list)
    for o in sorted(organizations, key=lambda o: o.id):
        members[masters[o.id]].append(o)

    def first(rows, name):
        return next((r[name] for r in rows if r[name] is not None), None)

    return [(m, len({r.id for r in rows}), *(first(rows, c) for c in ("name", "active", "description")),
             len({(i.system, i.value) for r in rows for i in r.identifier or [] if i is not None}), children[m])
            for m, rows in members.items()]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_masters_equal_a_plain_merge(spark, dataset):
    folder = data_dir(dataset)
    expected = expected_rows(read_table(spark, folder, "organization").collect(), read_table(spark, folder, "organization_qualification").collect())
    got = jobs.merge_duplicate_organizations(spark, folder).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_a_chain_becomes_one_record_with_all_children(spark):
    def holding(id_, name, *values):
        return {"id": id_, "name": name, "identifier": [{"system": s, "value": v} for s, v in values] or None}

    rows = [holding("c", "C", ("s", "1")), holding("b", None, ("s", "1"), ("s", "2")), holding("a", None, ("s", "2"), ("t", "1")),
            holding("d", "D", ("t", "2"), (None, "1"), ("s", "")), holding("e", "E", (None, "1"), ("s", "")), holding("f", "F")]
    ws = Workspace.create(spark)
    ws.import_tables(organization=spark.createDataFrame([{c: r.get(c) for c in PARENT_COLUMNS} for r in rows], ORGANIZATION_SCHEMA),
                     qualification=spark.createDataFrame([(f"q{o}", None, None, None, o) for o in ["c", "b", "b", "x", None]], QUALIFICATION_SCHEMA))
    for _ in range(2):  # a second run changes nothing
        merge_duplicates(ws)
        stored = {r.id: r for r in ws.organization.read().collect()}
        assert {i: r.name for i, r in stored.items()} == {"a": "C", "d": "D", "e": "E", "f": "F"}
        assert [(i.system, i.value) for i in stored["a"].identifier] == [("s", "1"), ("s", "2"), ("t", "1")]
        moved = ws.qualification.read().select("id", F.coalesce("organization_id", F.lit("-"))).collect()
        assert sorted(map(tuple, moved)) == [("qNone", "-"), ("qb", "a"), ("qb", "a"), ("qc", "a"), ("qx", "x")]

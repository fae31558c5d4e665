"""A load run rewrites the parts it changes and no others. All rows are made up."""

from pathlib import Path

from fhirline.plans.qualification_parts import QualificationParts
from fhirline.plans.workspace import QUALIFICATION_SCHEMA
from fhirline.schemas import ORGANIZATION_RESOURCE

QUALIFICATION = ORGANIZATION_RESOURCE["qualification"].dataType.simpleString()


def runs(spark, *rows):
    """(batch, file, position, organization, licence numbers) as a table of load runs."""
    schema = f"batch_id long, file_name string, position long, id string, qualification {QUALIFICATION}"
    fields = ORGANIZATION_RESOURCE["qualification"].dataType.elementType.fieldNames()
    inner = ORGANIZATION_RESOURCE["qualification"].dataType.elementType["identifier"].dataType.elementType.fieldNames()
    one = lambda n: tuple([tuple(n if f == "value" else None for f in inner)] if name == "identifier" else None for name in fields)
    return spark.createDataFrame([(*r[:4], [n and one(n) for n in r[4]]) for r in rows], schema)


def files(root):
    return {str(p.relative_to(root)): p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_runs_rewrite_only_changed_parts(spark, tmp_path):
    root = str(tmp_path / "table")
    table = QualificationParts(spark, root)
    stored = [(f"q{i}" if i else None, None, None, None, f"o{i}") for i in range(300)] + [("q1", None, None, None, "o9")]
    table.create(spark.createDataFrame(stored, QUALIFICATION_SCHEMA))
    before = files(root)
    first = runs(spark, (1, "a", 0, "o1", ["q1", None]), (1, "a", 1, "o1", ["q2"]), (1, "b", 0, None, ["q3"]), (1, "b", 1, "o5", ["q2"]))
    second = runs(spark, (2, "a", 7, "o7", ["q2"]))
    changed = table.apply(second)
    assert len(changed) == 1
    after = files(root)
    assert {p.split("/")[0] for p in before.keys() ^ after.keys()} == {f"part={changed[0]}"}
    assert table.apply(first) == [] == table.apply(second) and files(root) == after  # the later run stands
    rows = table.read().collect()
    assert len(rows) == 301 and sorted((r.organization_id, r.batch_id) for r in rows if r.id == "q2") == [("o7", 2)]

    third = runs(spark, (3, "a", 0, "o1", ["q1"]))
    assert len(table.apply(third)) == 1 and [r.organization_id for r in table.read().where("id = 'q1'").collect()] == ["o1"]

"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from fhirline import jobs
from fhirline.plans.upload import upload_stage
from fhirline.plans.workspace import Workspace
from fhirline.reference_sql import reference_sql
from fhirline.sources.tables import read_table
from tests.compare import diff, rows_of, run_duckdb
from tests.conftest import data_dir


def _upload_without_sources(spark, folder):
    # Source files are absent here: every copy fails, which changes the ledger, not the result.
    ws = Workspace.create(spark)
    ws.import_tables(ledger=read_table(spark, folder, "file_ledger"))
    return upload_stage(ws, read_table(spark, folder, "upload_requests"), read_table(spark, folder, "process_registry"))


SPECIAL = {"upload_submissions": _upload_without_sources}
# Run by the checks of entry points, which seed an embedded database first.
ELSEWHERE = {"read_registry_jdbc"}
SQL = reference_sql()
NAMES = sorted(n for n in SQL if n not in ELSEWHERE)


def query(name):
    return SPECIAL.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, dataset):
    folder = data_dir(dataset)
    if not os.path.isdir(folder):
        pytest.skip(f"no {dataset} tables")
    cols, expected_rows = run_duckdb(folder, SQL[name])
    df = query(name)(spark, folder)
    assert df.columns == cols
    actual = rows_of(df.collect())
    expected = rows_of(expected_rows)
    assert actual == expected, diff(expected, actual)

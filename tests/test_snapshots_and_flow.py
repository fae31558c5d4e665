"""Table versions after a stopped writer, and the whole flow over the stored tables."""

import json

from pyspark.sql import functions as F

from fhirline import jobs
from fhirline.plans.snapshot import publish_merged_organizations, read_with_version
from fhirline.plans.workspace import Workspace
from tests.builders import org, staged
from tests.conftest import data_dir


def test_readers_and_merges_pass_over_an_unfinished_version(spark):
    table = Workspace.create(spark).organization
    assert publish_merged_organizations(table, staged(spark, [("f1", 0, json.dumps(org("a", "A")))])) == 1
    # What a writer leaves that stopped before its commit: part files without the mark of success.
    table.read().withColumn("name", F.col("id")).write \
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(table.version_path(2))
    assert [(r.id, r.name, r.version) for r in read_with_version(table).collect()] == [("a", "A", 1)]
    assert publish_merged_organizations(table, staged(spark, [("f2", 0, json.dumps(org("b", "B")))])) == 3
    assert sorted((r.id, r.name, r.version) for r in read_with_version(table).collect()) == [("a", "A", 3), ("b", "B", 3)]
    assert table.read(1).count() == 1


def test_the_whole_flow_takes_validated_files_further(spark):
    folder = data_dir("sf0.01")
    done = {(r.stage, r.file_name): (r.status, r.description) for r in jobs.run_all_stages(spark, folder).collect()}
    validated = {r.file_name: (r.status, r.description) for r in jobs.validate_landed_files(spark, folder).collect()}
    assert validated and validated == {name: state for (stage, name), state in done.items() if stage == "validation"}
    passed = {name for name, (status, _) in validated.items() if status == "VALIDATION_SUCCESS"}
    ingested = {name: status for (stage, name), (status, _) in done.items() if stage == "ingestion"}
    assert passed and passed <= set(ingested)
    assert all((status == "INGESTION_SUCCESS") or ("load", name) not in done for name, status in ingested.items())

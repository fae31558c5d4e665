"""Jobs over a directory of the flow's Parquet tables, one function per report or check.

Each job takes (spark, data_dir), reads the tables it needs from `{data_dir}/{table}.parquet`
and returns a lazy DataFrame; the caller decides whether to collect, count or write it. The
stage jobs that write (ledger, staging, target tables) live in `fhirline.plans`.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirline.operators import (
    approx, clusters, constraints, coverage, history, landing_checks, ledger, load_batches, merge, normalize, reports, routing,
    validation, zones,
)
from fhirline.operators.normalize import parent_row_columns, resource_row_columns, stored_qualification_columns
from fhirline.plans import (
    deduplicate, export, fhir_export, pipeline, postgres_files, salvage, sensor, snapshot, stages,
)
from fhirline.plans.qualification_parts import QualificationParts, with_listing
from fhirline.plans.workspace import Workspace
from fhirline.schemas import DEFAULT_PREFIX, READY_STATUS
from fhirline.sources.jdbc import read_jdbc_table
from fhirline.sources.landing import scan_resources
from fhirline.sources.staging import read_staging, write_staging
from fhirline.sources.tables import read_table, spread, table_path
from fhirline.streaming import arrivals, ledger_stream, status_counts, upsert_stream
from fhirline.streaming.sources import table_stream

# Default clock of reports that need one: the end of the period the tables cover.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1)
DEFAULT_ACTION = "validation"
# Most table files that one micro-batch of a streaming job takes.
MAX_FILES_PER_BATCH = 1000


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_resources")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_ledger")


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    # Each row holds a whole document to parse, so rows are spread over the cores first.
    return spread(read_table(spark, data_dir, "landed_files"))


def _landed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    # For jobs that parse no text: the documents stay where they are, unread.
    return read_table(spark, data_dir, "landed_files")


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_updates")


def _org(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "organization")


def _quals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "organization_qualification")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_requests")


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "process_registry")


# ---- landing zone ---------------------------------------------------------------------------

def scan_json_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources of the landed Organization files, one row each, nested values as JSON."""
    return scan_resources(_landed(spark, data_dir)).select(*resource_row_columns())


def with_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_checks.with_source_file(_landed_paths(spark, data_dir))


def malformed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_checks.malformed_files(_landed(spark, data_dir))


def schema_drift_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_checks.schema_drift_fields(_landed(spark, data_dir))


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.route_files(_landed_paths(spark, data_dir), _registry(spark, data_dir))


# ---- validation rules over staged resources -------------------------------------------------

def rule_name_or_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.rule_name_or_identifier(_staged(spark, data_dir))


def rule_no_home_telecom(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.rule_no_home_telecom(_staged(spark, data_dir))


def rule_no_home_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.rule_no_home_address(_staged(spark, data_dir))


def violations_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.violations_per_file(_staged(spark, data_dir))


def file_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.file_verdict(_staged(spark, data_dir))


# ---- shaping, merging and checking ----------------------------------------------------------

def project_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.project_organization(_staged(spark, data_dir))


def explode_qualifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.explode_qualifications(_staged(spark, data_dir))


def cast_typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.cast_typed_columns(_staged(spark, data_dir))


def encode_json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.encode_json_columns(_org(spark, data_dir))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged(spark, data_dir).drop("abs_file_name")
    winners = merge.latest_per_key(staged, "id", merge.staged_order())
    return winners.select(*resource_row_columns())


def upsert_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = merge.upsert_organizations(_staged(spark, data_dir), _org(spark, data_dir))
    return merged.select(*parent_row_columns())


def upsert_qualifications(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = merge.upsert_qualifications(_staged(spark, data_dir), _quals(spark, data_dir))
    return merged.select(*stored_qualification_columns())


def check_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.check_column_domains(_staged(spark, data_dir), _ledger(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.check_primary_key(_staged(spark, data_dir), _quals(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.check_foreign_key(_quals(spark, data_dir), _org(spark, data_dir))


# ---- ledger and change feed -----------------------------------------------------------------

def pending_files(spark: SparkSession, data_dir: str, action: str = DEFAULT_ACTION) -> DataFrame:
    return ledger.pending_files(_ledger(spark, data_dir), action)


def merge_ledger(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return ledger.merge_ledger(_ledger(spark, data_dir), _updates(spark, data_dir), now)


def dedupe_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.dedupe_status_updates(_updates(spark, data_dir))


def quarantine_bad_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.quarantine_bad_updates(_updates(spark, data_dir))


def parse_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.parse_file_name(_ledger(spark, data_dir))


def ledger_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ledger_status_summary(_ledger(spark, data_dir))


def stage_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stage_failure_reasons(_ledger(spark, data_dir))


def stuck_files(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                hours: float = 24) -> DataFrame:
    return reports.stuck_files(_ledger(spark, data_dir), as_of, hours)


def late_updates_report(spark: SparkSession, data_dir: str, minutes: float = 10) -> DataFrame:
    return reports.late_updates_report(_updates(spark, data_dir), minutes)


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stage_durations(_updates(spark, data_dir))


def file_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every good status change of each file, numbered in emission order, with its duration."""
    return reports.file_history(_updates(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_transitions(_updates(spark, data_dir))


# ---- uploads --------------------------------------------------------------------------------

def check_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.check_registry(_requests(spark, data_dir), _registry(spark, data_dir))


def build_file_name(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    return routing.build_file_name(_requests(spark, data_dir), prefix)


def upload_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.upload_name_collisions(_requests(spark, data_dir), _registry(spark, data_dir))


def hourly_upload_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.hourly_upload_volume(_requests(spark, data_dir), _registry(spark, data_dir))


# ---- zones ----------------------------------------------------------------------------------

def consumed_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.consumed_inputs(_landed_paths(spark, data_dir), _staged(spark, data_dir), _ledger(spark, data_dir))


def reprocess_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.reprocess_failed_files(_ledger(spark, data_dir), _landed_paths(spark, data_dir), _staged(spark, data_dir))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.ledger_reconciliation(_ledger(spark, data_dir), _landed_paths(spark, data_dir), _staged(spark, data_dir))


# ---- staging zone and stored tables ---------------------------------------------------------

def top_files_by_resources(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.top_files_by_resources(_staged(spark, data_dir), k)


def duplicate_ids_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_ids_across_files(_staged(spark, data_dir))


def organization_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.organization_profile(_staged(spark, data_dir))


def invalid_period_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.invalid_period_dates(_staged(spark, data_dir))


def org_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.org_change_summary(_staged(spark, data_dir), _org(spark, data_dir))


def org_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.org_field_changes(_staged(spark, data_dir), _org(spark, data_dir))


def identifier_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.identifier_collisions(_staged(spark, data_dir), _org(spark, data_dir))


def org_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = reports.identifier_pairs(_staged(spark, data_dir), _org(spark, data_dir))
    return clusters.org_duplicate_clusters(pairs)


def organization_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each organization that the staged submissions tell of."""
    return history.organization_history(_staged(spark, data_dir))


def load_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each load run inserted, updated and moved."""
    return load_batches.load_batch_report(read_table(spark, data_dir, "load_batches"), _org(spark, data_dir), _quals(spark, data_dir))


def stage_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stage_backlog(_updates(spark, data_dir))


def qualification_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.qualification_coverage(_quals(spark, data_dir))


def rebuild_qualifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The qualification table after all load runs: who wrote each row, and whether its organization still lists it."""
    batches = read_table(spark, data_dir, "load_batches")
    table = QualificationParts(spark, f"{_workspace(spark).root}/qualification_parts")
    table.create(_quals(spark, data_dir))
    table.apply(batches)
    return with_listing(table.read(), batches).select("id", "organization_id", "batch_id", "file_name", "position", "listed")


def contact_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.contact_points(_org(spark, data_dir))


def contact_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.contact_addresses(_org(spark, data_dir))


def org_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.org_type_counts(_org(spark, data_dir))


def qualification_expiry(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF.date(),
                         days: int = 90) -> DataFrame:
    return reports.qualification_expiry(_quals(spark, data_dir), _org(spark, data_dir), as_of, days)


# ---- estimates ------------------------------------------------------------------------------

def approx_distinct_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_identifiers(_staged(spark, data_dir))


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_file_size_quantiles(_staged(spark, data_dir))


def approx_top_org_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_org_names(_staged(spark, data_dir))



# ---- stage jobs: each runs in a new workspace in the shared folder ----------------------------

def _workspace(spark: SparkSession) -> Workspace:
    return Workspace.create(spark)


def validate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of the landed files awaiting validation, recorded in a new ledger version."""
    ws = _workspace(spark)
    ws.start_from(ledger=_ledger(spark, data_dir))
    return stages.validate_stage(ws, _landed(spark, data_dir))


def ingest_validated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every validated landed file (or none) and record the batch outcome."""
    ws = _workspace(spark)
    ws.start_from(ledger=_ledger(spark, data_dir))
    return stages.ingest_stage(ws, _landed(spark, data_dir))


def ingest_xml_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landed XML Organization files and read their rows back, in the form of those of JSON files."""
    ws = _workspace(spark)
    stages.ingest_xml(ws, _landed(spark, data_dir))
    return read_staging(spark, ws.staging).select(*resource_row_columns())


def salvage_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every landed file that some resources reject into a corrected file and the rejected resources."""
    return salvage.split_rejected_files(_workspace(spark), _landed(spark, data_dir))


def load_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the rows of ingested files, then merge them into both tables after all checks."""
    ws = _workspace(spark)
    files = _ledger(spark, data_dir)
    ws.start_from(ledger=files, organization=_org(spark, data_dir), qualification=_quals(spark, data_dir))
    ready = stages.ready_files(files, "load")
    ws.import_tables(staged=_staged(spark, data_dir).join(ready, "file_name", "left_semi"))
    return stages.load_stage(ws)


def merge_duplicate_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master record for the stored organizations that share identifiers, holding all their qualifications."""
    ws = _workspace(spark)
    ws.start_from(organization=_org(spark, data_dir), qualification=_quals(spark, data_dir))
    return deduplicate.merge_duplicates(ws)


def sensor_manifest(spark: SparkSession, data_dir: str, action: str = DEFAULT_ACTION) -> DataFrame:
    """Files ready for `action` per route, also written as the action's manifest file."""
    ws = _workspace(spark)
    manifest = sensor.sensor_manifest(_ledger(spark, data_dir), action)
    path = f"{ws.manifests}/{action}"
    sensor.write_manifest(manifest, path)
    return manifest


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the listed documents in a new workspace and drive them through all stages."""
    ws = _workspace(spark)
    ws.start_from(ledger=_ledger(spark, data_dir), organization=_org(spark, data_dir),
                  qualification=_quals(spark, data_dir))
    ws.import_tables(staged=_staged(spark, data_dir))
    ws.land_documents(_landed(spark, data_dir))
    return pipeline.run_all_stages(ws)


def stage_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the batch into a new staging zone and read it back."""
    ws = _workspace(spark)
    write_staging(_staged(spark, data_dir), ws.staging)
    return read_staging(spark, ws.staging).select(*resource_row_columns(with_source=True))


def scan_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the files ready for load, read only from their staging partitions."""
    ws = _workspace(spark)
    ws.import_tables(staged=_staged(spark, data_dir))
    ready = ledger.pending_files(_ledger(spark, data_dir), "load")
    return read_staging(spark, ws.staging, ready).select(*resource_row_columns())


def snapshot_organization_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged batch into the organization table and publish it as its next version."""
    ws = _workspace(spark)
    ws.start_from(organization=_org(spark, data_dir))
    snapshot.publish_merged_organizations(ws.organization, _staged(spark, data_dir))
    return snapshot.read_with_version(ws.organization).select(*parent_row_columns(), "version")


# ---- streaming jobs: a table is read as a stream of arriving files ------------------------------

def _table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # A stream's path must be a folder or a pattern; this pattern fits a table of either layout,
    # one file or a folder of part files.
    pattern = table_path(data_dir, name)[:-1] + "[t]"
    return table_stream(spark, pattern, read_table(spark, data_dir, name).schema, MAX_FILES_PER_BATCH)


def stream_ledger_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after applying the change feed, read as a stream, to a copy of file_ledger."""
    ws = _workspace(spark)
    return ledger_stream.stream_ledger_updates(
        ws, _table_stream(spark, data_dir, "status_updates"), _ledger(spark, data_dir)
    )


def stream_validate_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per landed Organization document, given as the listing streams in."""
    ws = _workspace(spark)
    ws.start_from(ledger=_ledger(spark, data_dir))
    return arrivals.stream_validate_arrivals(ws, _table_stream(spark, data_dir, "landed_files"))


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good status changes per emission hour and status, counted from the streamed feed."""
    ws = _workspace(spark)
    return status_counts.stream_status_counts(ws, _table_stream(spark, data_dir, "status_updates"))


def approx_daily_active_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct files and exact good updates per emission day, from the streamed feed."""
    ws = _workspace(spark)
    return status_counts.approx_daily_active_files(ws, _table_stream(spark, data_dir, "status_updates"))


def stream_upsert_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The organization table after upserting the streamed staged rows, last write winning."""
    ws = _workspace(spark)
    table = upsert_stream.stream_upsert_organizations(
        ws, _table_stream(spark, data_dir, "staged_resources"), _org(spark, data_dir)
    )
    return table.select(*parent_row_columns())


# ---- exports as files -------------------------------------------------------------------------

def export_postgres_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of both tables that Postgres loads as they are; rows it would refuse are set aside."""
    ws = _workspace(spark)
    ws.start_from(organization=_org(spark, data_dir), qualification=_quals(spark, data_dir))
    return postgres_files.export_postgres_files(ws)


def export_fhir_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored organization as one FHIR JSON resource with its qualifications."""
    ws = _workspace(spark)
    ws.start_from(organization=_org(spark, data_dir), qualification=_quals(spark, data_dir))
    return fhir_export.export_fhir_resources(ws)


# ---- database edge ----------------------------------------------------------------------------

def embedded_database_url() -> str:
    """A fresh in-process database (embedded Derby, in memory), seen only by this JVM."""
    return f"jdbc:derby:memory:fhirline_{uuid.uuid4().hex[:12]};create=true"


def export_organizations_jdbc(spark: SparkSession, data_dir: str, url: str | None = None,
                              properties: dict | None = None, max_connections: int | None = None) -> DataFrame:
    """Merge the staged batch into the organization table and upsert both tables over JDBC.

    `properties` are the connection's (user, password, driver); `max_connections` caps parallel
    writers. Returns the exported organization table as read back from the database.
    """
    url = url or embedded_database_url()
    staged = _staged(spark, data_dir)
    merged = merge.upsert_organizations(staged, _org(spark, data_dir))
    children = merge.winning_children(staged)
    export.export_tables(merged, children, url, properties, max_connections)
    organization, _ = export.read_exported(spark, url, properties)
    return organization


def read_registry_jdbc(spark: SparkSession, url: str, table: str = "healthcare_process",
                       properties: dict | None = None) -> DataFrame:
    """The route registry from the database: (id, process, subprocess), names lower-cased."""
    registry = read_jdbc_table(spark, url, table, properties)
    return registry.select(F.col("id").cast("bigint").alias("id"), "process", "subprocess")


def read_ledger_jdbc(spark: SparkSession, url: str, table: str = "file_ledger", action: str = DEFAULT_ACTION,
                     properties: dict | None = None) -> DataFrame:
    """The ledger rows ready for `action`, selected by the database; an unknown action selects all.

    Databases may take texts that differ in case or trailing spaces as equal, so the few rows that
    come back are compared once more, byte by byte.
    """
    files = read_jdbc_table(spark, url, table, {"preferTimestampNTZ": "true", **(properties or {})}, key="file_name")
    status = READY_STATUS.get(action)
    if status is None:
        return files
    exactly = F.encode("status", "UTF-8") == F.encode(F.lit(status), "UTF-8")
    return files.where(F.col("status") == status).where(exactly)

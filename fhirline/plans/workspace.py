"""A deployment of the flow: its zones, ledger and target tables under one root folder.

    landing/        submitted documents, {format}/{process}/{subprocess}/{file}
    staging/        resources as Parquet, one partition per source file
    ledger/         the file ledger, as numbered versions
    organization/, organization_qualification/   target tables, as numbered versions
    outcomes/, manifests/, checkpoints/           stage outcomes, sensor output, stream state

A workspace made by `Workspace.create` belongs to the run that made it: only then do stages
remove consumed inputs, and only inside its own zones.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fhirline.functions.filenames import base_name, parent_segments
from fhirline.schemas import LEDGER_SCHEMA, ORGANIZATION_RESOURCE, PARENT_COLUMNS, QUALIFICATION_PERIOD_DATES
from fhirline.session import checkpoint_root
from fhirline.sources import hadoopfs
from fhirline.sources.filecopy import write_files
from fhirline.sources.staging import write_staging
from fhirline.sources.store import VersionedTable

_FIELDS = {f.name: f for f in ORGANIZATION_RESOURCE.fields}
ORGANIZATION_SCHEMA = T.StructType([_FIELDS[c] for c in PARENT_COLUMNS])
QUALIFICATION_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    _FIELDS["qualification"].dataType.elementType["identifier"],
    _FIELDS["qualification"].dataType.elementType["code"],
    T.StructField("period", QUALIFICATION_PERIOD_DATES),
    T.StructField("organization_id", T.StringType()),
])


class Workspace:
    def __init__(self, spark: SparkSession, root: str, owned: bool = False):
        self.spark = spark
        # Named with its store, so that Spark and the executors' own file access mean one place.
        self.root = hadoopfs.qualified(spark, root.rstrip("/"))
        self.owned = owned
        self.landing = f"{self.root}/landing"
        self.staging = f"{self.root}/staging"
        self.ledger = VersionedTable(spark, f"{self.root}/ledger", LEDGER_SCHEMA)
        self.organization = VersionedTable(spark, f"{self.root}/organization", ORGANIZATION_SCHEMA)
        self.qualification = VersionedTable(spark, f"{self.root}/organization_qualification", QUALIFICATION_SCHEMA)
        self.outcomes = f"{self.root}/outcomes"
        self.manifests = f"{self.root}/manifests"
        self.checkpoints = f"{self.root}/checkpoints"

    @classmethod
    def create(cls, spark: SparkSession, base: str | None = None) -> Workspace:
        """A new, empty workspace in the shared folder (spark.checkpoint.dir by default)."""
        root = f"{(base or checkpoint_root(spark)).rstrip('/')}/fhirline-{uuid.uuid4().hex}"
        hadoopfs.make_dirs(spark, root)
        return cls(spark, root, owned=True)

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def record_outcome(self, stage: str, outcome: DataFrame) -> DataFrame:
        """Store a stage's outcome rows as a new version and return them as stored."""
        store = self.table(f"outcomes/{stage}")
        return store.read(store.publish(outcome))

    # ---- filling a new workspace from existing tables ------------------------------------

    def land_documents(self, landed: DataFrame) -> DataFrame:
        """Write listed documents (path, content) into the landing zone under their route.

        Returns one (target, ok, error) row per document, written by the executors.
        """
        fmt, process, subprocess = parent_segments(F.col("path"), 3)
        target = F.concat_ws("/", F.lit(self.landing), fmt, process, subprocess, base_name(F.col("path")))
        result = write_files(landed.select(target.alias("target"), "content"), "target", "content")
        return self.record_outcome("landing_copy", result)

    def start_from(self, ledger: DataFrame | None = None, organization: DataFrame | None = None,
                   qualification: DataFrame | None = None) -> None:
        """Read existing tables as the state before this workspace's first versions (no copy)."""
        if ledger is not None:
            self.ledger.start_from(ledger.select(*LEDGER_SCHEMA.fieldNames()))
        if organization is not None:
            self.organization.start_from(organization.select(*PARENT_COLUMNS))
        if qualification is not None:
            self.qualification.start_from(qualification.select(*QUALIFICATION_SCHEMA.fieldNames()))

    def import_tables(self, ledger: DataFrame | None = None, organization: DataFrame | None = None,
                      qualification: DataFrame | None = None, staged: DataFrame | None = None) -> None:
        """Take existing tables as the workspace's first versions (and staging zone)."""
        if ledger is not None:
            self.ledger.publish(ledger.select(*LEDGER_SCHEMA.fieldNames()))
        if organization is not None:
            self.organization.publish(organization.select(*PARENT_COLUMNS))
        if qualification is not None:
            self.qualification.publish(qualification.select(*QUALIFICATION_SCHEMA.fieldNames()))
        if staged is not None:
            write_staging(staged, self.staging)


def clock(now: dt.datetime | None) -> dt.datetime:
    """The stage clock: the caller's, or the current UTC time without zone."""
    return now if now is not None else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

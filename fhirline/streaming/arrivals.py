"""Validating landed documents as they arrive.

Each micro-batch gives its documents their verdicts in place (the whole file is parsed inside
its row), writes the verdicts under its batch id (a replayed batch overwrites itself), and
upserts the files' statuses into the ledger. The stream checkpoint records which source files were consumed, so a
restart neither skips nor repeats a file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fhirline.functions.filenames import base_name
from fhirline.operators.ledger import upsert_statuses
from fhirline.operators.validation import document_verdict
from fhirline.plans.workspace import Workspace, clock
from fhirline.schemas import MSG_VALID
from fhirline.sources import hadoopfs
from fhirline.sources.landing import is_organization_file, parse_documents
from fhirline.streaming.sources import run_to_end

# Names that begin so belong to copies still under way.
PARTIAL_COPY = ("_",)


class ArrivalValidator:
    def __init__(self, ws: Workspace, now: dt.datetime | None = None):
        self.ws = ws
        self.now = now
        self.verdicts = f"{ws.root}/arrival_verdicts"

    def verdicts_of(self, batch: DataFrame) -> DataFrame:
        docs = parse_documents(batch.where(is_organization_file(F.col("path"), PARTIAL_COPY)))
        description = document_verdict()
        return docs.select(
            base_name(F.col("path")).alias("file_name"), "path", "modified_at",
            (description == MSG_VALID).alias("validated"), description.alias("description"),
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        verdicts = self.verdicts_of(batch)
        target = f"{self.verdicts}/batch_id={batch_id}"
        verdicts.write.mode("overwrite").parquet(target)
        written = self.ws.spark.read.parquet(target)
        latest = F.max_by(F.struct("validated", "description"), F.struct("modified_at", "path"))
        per_file = written.groupBy("file_name").agg(latest.alias("v")).select("file_name", "v.*")
        updates = per_file.select(
            "file_name",
            F.when(F.col("validated"), F.lit("VALIDATION_SUCCESS")).otherwise(F.lit("VALIDATION_FAILED"))
            .alias("status"),
            "description",
        )
        self.ws.ledger.publish(upsert_statuses(self.ws.ledger.read(), updates, clock(self.now)))

    def results(self) -> DataFrame:
        """One verdict per file: the latest arrival of each file name."""
        spark = self.ws.spark
        if not hadoopfs.exists(spark, self.verdicts):
            return spark.createDataFrame([], "file_name string, validated boolean, description string")
        all_verdicts = spark.read.parquet(self.verdicts)
        w = Window.partitionBy("file_name").orderBy(F.col("batch_id").desc(), F.col("modified_at").desc())
        return all_verdicts.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1) \
            .select("file_name", "validated", "description")


def stream_validate_arrivals(ws: Workspace, arrivals: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Validate a stream of (path, modified_at, length, content) documents; returns the verdicts."""
    validator = ArrivalValidator(ws, now)
    run_to_end(arrivals.writeStream.foreachBatch(validator.apply_batch), f"{ws.checkpoints}/arrivals")
    return validator.results()

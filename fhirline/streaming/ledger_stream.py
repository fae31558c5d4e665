"""Applying the ledger change feed as a stream.

Each micro-batch is parsed once and appended to a feed log, written per batch id (a replayed
batch overwrites itself) and partitioned by a hash bucket of the file each message names. The
files a batch touches (those named by any logged copy of its update ids) are then recomputed
from the ledger as it was before the stream plus every logged message for them, in
(received_at, update_id) order with redeliveries counted once at their first receipt. The
result does not depend on how the feed is split into batches or when the query restarts, and a
batch reads full messages only from its files' buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fhirline.functions.payload import parse_updates
from fhirline.operators.ledger import LEDGER_COLUMNS, apply_changes, ledger_changes
from fhirline.plans.workspace import Workspace
from fhirline.schemas import LEDGER_VALUE_COLUMNS
from fhirline.sources import hadoopfs
from fhirline.streaming.sources import run_to_end

FEED_COLUMNS = ["update_id", "emitted_at", "received_at", "payload"]
PARSED_COLUMNS = ["update_id", "emitted_at", "received_at", "file_name", "reason"] + [
    x for c in LEDGER_VALUE_COLUMNS for x in (c, f"has_{c}")
]
# Hash buckets of the feed log; a micro-batch reads full messages only from its files' buckets.
BUCKETS = 64


def _bucket(file_name: Column) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(file_name, F.lit(""))), F.lit(BUCKETS)).cast("int")


class LedgerFeed:
    def __init__(self, ws: Workspace):
        self.ws = ws
        self.log = f"{ws.root}/feed_log"
        self.base = ws.table("ledger_before_feed")
        self.quarantine = f"{ws.root}/quarantine"

    def start_from(self, ledger: DataFrame) -> None:
        """Take `ledger` as the state before the feed (once, before the first batch).

        The base comes second: it marks the start as done, so a stop between the two repeats both.
        """
        self.ws.ledger.publish(ledger.select(*LEDGER_COLUMNS))
        self.base.publish(ledger.select(*LEDGER_COLUMNS))

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_updates(batch.select(*FEED_COLUMNS)).select(*PARSED_COLUMNS)
        parsed.withColumn("bucket", _bucket(F.col("file_name"))).write.mode("overwrite") \
            .partitionBy("bucket").parquet(f"{self.log}/batch_id={batch_id}")

    @staticmethod
    def _first_receipts(copies: DataFrame) -> DataFrame:
        """One message per update id: its earliest received copy, as parsed."""
        first = F.min_by(F.struct(*PARSED_COLUMNS), F.col("received_at"))
        return copies.groupBy("update_id").agg(first.alias("_m")).select(
            *[F.col("_m")[c].alias(c) for c in PARSED_COLUMNS]
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.ws.spark
        self._append(batch, batch_id)
        log = spark.read.parquet(self.log)
        batch_ids = batch.select("update_id").distinct()
        copies = log.join(batch_ids, "update_id", "left_semi")
        bad = self._first_receipts(copies).where(F.col("reason").isNotNull()).select("update_id", "reason")
        bad.write.mode("overwrite").parquet(f"{self.quarantine}/batch_id={batch_id}")
        # Files named by any copy of the batch's update ids: a copy received earlier than the one
        # applied so far changes which copy counts, for its file and for the other copy's file.
        touched = copies.where(F.col("reason").isNull()).select("file_name").distinct()
        buckets = touched.select(_bucket(F.col("file_name")).alias("bucket")).distinct()
        named = log.join(buckets, "bucket", "left_semi").join(touched, "file_name", "left_semi")
        involved = log.join(named.select("update_id").distinct(), "update_id", "left_semi")
        good = self._first_receipts(involved).where(F.col("reason").isNull()) \
            .join(touched, "file_name", "left_semi")
        base = self.base.read().join(touched, "file_name", "left_semi")
        recomputed = apply_changes(base, ledger_changes(good, None))
        kept = self.ws.ledger.read().join(touched, "file_name", "left_anti")
        self.ws.ledger.publish(kept.unionByName(recomputed.select(*LEDGER_COLUMNS)))

    def quarantined(self) -> DataFrame:
        spark = self.ws.spark
        if not hadoopfs.exists(spark, self.quarantine):
            return spark.createDataFrame([], "update_id bigint, reason string")
        return spark.read.parquet(self.quarantine).select("update_id", "reason").distinct()


def stream_ledger_updates(ws: Workspace, feed: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Apply a streaming change feed to the workspace ledger; returns the final ledger."""
    applier = LedgerFeed(ws)
    if ledger is not None and applier.base.latest_version() is None:
        applier.start_from(ledger)
    writer = feed.writeStream.foreachBatch(applier.apply_batch)
    run_to_end(writer, f"{ws.checkpoints}/ledger_feed")
    return ws.ledger.read()

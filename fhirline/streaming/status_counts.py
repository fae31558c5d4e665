"""Windowed counts of the ledger change feed, read as a stream, late deliveries included.

Messages count by the hour (or day) they were emitted, once per update id at its first
receipt. Each micro-batch is parsed once and logged, partitioned by month of emission; the
windows it touches (those of every copy of its update ids) are recomputed from the logged
messages and replace their earlier rows in the result table. Results equal the batch count over
the whole feed however the stream is split, however late a message arrives, and across
restarts (the log keeps more than three days of event time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fhirline.functions.payload import parse_updates
from fhirline.functions.times import month_text, start_of
from fhirline.plans.workspace import Workspace
from fhirline.sources.store import VersionedTable
from fhirline.streaming.sources import run_to_end

FEED_COLUMNS = ["update_id", "emitted_at", "received_at", "payload"]
PARSED_COLUMNS = ["update_id", "emitted_at", "received_at", "file_name", "status", "reason"]
# Relative standard deviation of the HyperLogLog++ distinct-file estimate.
FILES_RSD = 0.01


class WindowedFeedCounts:
    def __init__(self, ws: Workspace, name: str, window: str, aggregate):
        self.ws = ws
        self.log = f"{ws.root}/{name}_feed"
        self.store: VersionedTable = ws.table(name)
        self.window = window
        self.aggregate = aggregate

    def window_of(self, emitted_at: Column) -> Column:
        return start_of(self.window, emitted_at)

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_updates(batch.select(*FEED_COLUMNS)).select(*PARSED_COLUMNS)
        parsed.withColumn("month", month_text(F.col("emitted_at"))).write.mode("overwrite") \
            .partitionBy("month").parquet(f"{self.log}/batch_id={batch_id}")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._append(batch, batch_id)
        log = self.ws.spark.read.parquet(self.log)
        copies = log.join(batch.select("update_id").distinct(), "update_id", "left_semi")
        touched = copies.select(self.window_of(F.col("emitted_at")).alias("window_start"), "month").distinct()
        in_touched = log.join(touched.select("month").distinct(), "month", "left_semi") \
            .withColumn("window_start", self.window_of(F.col("emitted_at"))) \
            .join(touched.select("window_start"), "window_start", "left_semi")
        involved = log.join(in_touched.select("update_id").distinct(), "update_id", "left_semi")
        first = F.min_by(F.struct(*PARSED_COLUMNS), F.col("received_at"))
        good = involved.groupBy("update_id").agg(first.alias("_m")) \
            .select(*[F.col("_m")[c].alias(c) for c in PARSED_COLUMNS]) \
            .where(F.col("reason").isNull() & F.col("status").isNotNull()) \
            .withColumn("window_start", self.window_of(F.col("emitted_at"))) \
            .join(touched.select("window_start"), "window_start", "left_semi")
        recomputed = self.aggregate(good)
        keys = touched.select("window_start").distinct()
        if self.store.latest_version() is None:
            self.store.publish(recomputed)
            return
        kept = self.store.read().join(keys, "window_start", "left_anti")
        self.store.publish(kept.unionByName(recomputed))

    def run(self, feed: DataFrame) -> DataFrame:
        name = self.store.root.rsplit("/", 1)[-1]
        run_to_end(feed.writeStream.foreachBatch(self.apply_batch), f"{self.ws.checkpoints}/{name}")
        return self.store.read()


def _hourly(good: DataFrame) -> DataFrame:
    return good.groupBy("window_start", "status").agg(
        F.count(F.lit(1)).alias("updates"), F.count_distinct("file_name").alias("files")
    )


def _daily(good: DataFrame) -> DataFrame:
    return good.groupBy("window_start").agg(
        F.approx_count_distinct("file_name", FILES_RSD).alias("files"), F.count(F.lit(1)).alias("updates")
    )


def stream_status_counts(ws: Workspace, feed: DataFrame) -> DataFrame:
    """(window_start, status, updates, files) per emission hour and status."""
    result = WindowedFeedCounts(ws, "status_counts", "hour", _hourly).run(feed)
    return result.select("window_start", "status", "updates", "files")


def approx_daily_active_files(ws: Workspace, feed: DataFrame) -> DataFrame:
    """(day, files, updates): estimated distinct files and exact good updates per emission day."""
    result = WindowedFeedCounts(ws, "daily_active_files", "day", _daily).run(feed)
    return result.select(F.to_date("window_start").alias("day"), "files", "updates")

"""The file ledger and its change feed.

The ledger holds the current status of each file. Changes arrive as JSON messages; a message
may be redelivered, arrive late, or be unusable. Applying a batch is one grouped aggregate per
file (the last supplied value of each column wins) and one full outer join with the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fhirline.functions.payload import parse_updates
from fhirline.schemas import LEDGER_VALUE_COLUMNS, READY_STATUS

LEDGER_COLUMNS = ["file_name", "original_file_name", "status", "description", "created", "updated"]


def pending_files(ledger: DataFrame, action: str) -> DataFrame:
    """Ledger rows ready for a stage; an unknown action selects every row."""
    status = READY_STATUS.get(action)
    return ledger if status is None else ledger.where(F.col("status") == F.lit(status))


def dedupe_status_updates(updates: DataFrame) -> DataFrame:
    """One row per update_id at its earliest receipt; of copies received together, the earliest emitted, then the least payload."""
    first = F.min(F.struct("received_at", "emitted_at", "payload")).alias("_first")
    return updates.groupBy("update_id").agg(first).select("update_id", "_first.emitted_at", "_first.received_at", "_first.payload")


def parsed_updates(updates: DataFrame) -> DataFrame:
    """Deduplicated messages with their parsed fields and `reason` (null when usable)."""
    return parse_updates(dedupe_status_updates(updates))


def quarantine_bad_updates(updates: DataFrame) -> DataFrame:
    """(update_id, reason) for every message that cannot be applied."""
    return parsed_updates(updates).where(F.col("reason").isNotNull()).select("update_id", "reason")


def good_updates(updates: DataFrame) -> DataFrame:
    """Usable messages, once each at first receipt, with their parsed fields."""
    return parsed_updates(updates).where(F.col("reason").isNull())


def status_changes(updates: DataFrame) -> DataFrame:
    """Usable messages that set a status (a message may also change only a file's other columns)."""
    return good_updates(updates).where(F.col("status").isNotNull())


def ledger_changes(good: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Per file: for each value column whether some message supplied it and the last value,
    in (received_at, update_id) order, plus the first and last stamp (now, or receipt)."""
    stamp = F.col("received_at") if now is None else F.lit(now).cast("timestamp_ntz")
    order = F.struct("received_at", "update_id")
    aggs = [F.min(stamp).alias("_first"), F.max(stamp).alias("_last")]
    for c in LEDGER_VALUE_COLUMNS:
        supplied = F.col(f"has_{c}")
        aggs.append(F.bool_or(supplied).alias(f"_has_{c}"))
        aggs.append(F.max_by(F.col(c), F.when(supplied, order)).alias(f"_new_{c}"))
    return good.groupBy("file_name").agg(*aggs)


def apply_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Ledger after per-file changes: supplied columns replaced, others kept, times stamped."""
    old = ledger.select(*[F.col(c).alias(f"_old_{c}") for c in LEDGER_COLUMNS])
    joined = old.join(changes, old["_old_file_name"] == changes["file_name"], "full_outer")
    cols = [F.coalesce(F.col("_old_file_name"), F.col("file_name")).alias("file_name")]
    for c in LEDGER_VALUE_COLUMNS:
        cols.append(
            F.when(F.coalesce(F.col(f"_has_{c}"), F.lit(False)), F.col(f"_new_{c}"))
            .otherwise(F.col(f"_old_{c}")).alias(c)
        )
    cols.append(F.coalesce(F.col("_old_created"), F.col("_first")).alias("created"))
    cols.append(F.coalesce(F.col("_last"), F.col("_old_updated")).alias("updated"))
    return joined.select(*cols)


def merge_ledger(ledger: DataFrame, updates: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Apply a batch of change messages by file_name.

    With `now`, every touched file is stamped `updated = now` and new files `created = now`;
    without it each file takes the receipt time of its own messages.
    """
    return apply_changes(ledger, ledger_changes(good_updates(updates), now))


def upsert_statuses(ledger: DataFrame, updates: DataFrame, now: dt.datetime,
                    with_original: bool = False) -> DataFrame:
    """Set status and description (and optionally original_file_name) of the given files.

    `updates` has one row per file; other columns and other files stay as they are.
    """
    stamp = F.lit(now).cast("timestamp_ntz")
    supplied = ["status", "description"] + (["original_file_name"] if with_original else [])
    cols = [F.col("file_name"), stamp.alias("_first"), stamp.alias("_last")]
    for c in LEDGER_VALUE_COLUMNS:
        cols.append(F.lit(c in supplied).alias(f"_has_{c}"))
        cols.append((F.col(c) if c in supplied else F.lit(None).cast("string")).alias(f"_new_{c}"))
    return apply_changes(ledger, updates.select(*cols))

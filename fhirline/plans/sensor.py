"""The sensor: which files are ready for the next stage, as one manifest per action."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fhirline.functions.filenames import route_of
from fhirline.operators.ledger import pending_files


def sensor_manifest(ledger: DataFrame, action: str) -> DataFrame:
    """(route, files): distinct ready file names per route, in ascending order.

    Names that are not canonical belong to no route and are left out.
    """
    ready = pending_files(ledger, action).select("file_name", route_of(F.col("file_name")).alias("route"))
    return ready.where(F.col("route").isNotNull()).groupBy("route") \
        .agg(F.array_sort(F.collect_set("file_name")).alias("files"))


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Replace the manifest at `path` by one JSON object from route to file list.

    An action with nothing ready writes '{}', so a stale manifest never survives.
    """
    entries = F.map_from_entries(F.array_sort(F.collect_list(F.struct("route", "files"))))
    manifest.agg(F.to_json(entries).alias("value")).coalesce(1) \
        .write.mode("overwrite").text(path)

"""Publishing merged target tables as numbered versions.

A merge writes the complete next version; readers take the newest committed one, so a crash
mid-write never exposes half a table, and older versions stay readable for audit or rollback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fhirline.operators.merge import upsert_organizations
from fhirline.sources.store import VersionedTable


def publish_merged_organizations(store: VersionedTable, staged: DataFrame) -> int:
    """Merge a staged batch into the newest organization version and publish the next one."""
    return store.publish(upsert_organizations(staged, store.read()))


def read_with_version(store: VersionedTable) -> DataFrame:
    """The newest committed version, tagged with its number."""
    version = store.latest_version()
    return store.read(version).withColumn("version", F.lit(version))

"""A keyed table kept as numbered Parquet versions.

Each merge writes a complete new version directory; readers take the newest version whose
write committed (Spark's `_SUCCESS` marker). A crash mid-write leaves an incomplete directory
that no reader picks up, and a replay simply writes the next version. One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fhirline.sources import hadoopfs

_PREFIX = "v"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.base: DataFrame | None = None

    def start_from(self, table: DataFrame) -> None:
        """Read `table` as the content before the first version, without copying it."""
        self.base = table

    def _committed(self) -> list[int]:
        out = []
        for name in hadoopfs.list_children(self.spark, self.root):
            if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                if hadoopfs.exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                    out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def latest_version(self) -> int | None:
        versions = self._committed()
        return versions[-1] if versions else None

    def version_path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:06d}"

    def read(self, version: int | None = None) -> DataFrame:
        """The newest committed version (or the one asked for); empty when none exists."""
        v = self.latest_version() if version is None else version
        if v is None and self.base is not None:
            return self.base
        if v is None:
            if self.schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.version_path(v))

    def publish(self, df: DataFrame) -> int:
        """Write `df` as the next version and return its number.

        Any directory left by a crashed writer is skipped over, never reused.
        """
        names = hadoopfs.list_children(self.spark, self.root)
        taken = [int(n[len(_PREFIX):]) for n in names if n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit()]
        version = (max(taken) if taken else 0) + 1
        df.write.mode("errorifexists").parquet(self.version_path(version))
        return version

"""Small staged batches built from JSON text, for tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from fhirline.schemas import ORGANIZATION_RESOURCE, RESOURCE_FIELDS
from fhirline.sources.staging import STAGED_COLUMNS


def staged(spark, rows):
    """rows: (file_name, position, resource JSON text) -> a staged batch."""
    df = spark.createDataFrame(rows, "file_name string, position bigint, doc string")
    parsed = df.select("file_name", "position", F.from_json("doc", ORGANIZATION_RESOURCE).alias("r"),
                       F.concat(F.lit("file:///land/JSON/administration/organization/"), "file_name").alias("abs_file_name"))
    return parsed.select("file_name", "position", *[F.col("r")[f].alias(f) for f in RESOURCE_FIELDS],
                         "abs_file_name").select(*STAGED_COLUMNS)


def org(id_, name="X", **extra):
    doc = {"resourceType": "Organization", "id": id_, "name": name, "identifier": [{"system": "s", "value": id_}]}
    doc.update(extra)
    return doc

"""The history of each organization, told by its submissions over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fhirline.functions.filenames import parse_file_name, stamp_time
from fhirline.functions.jsontext import json_text
from fhirline.operators.sequences import sequence_numbers
from fhirline.schemas import PARENT_VALUE_COLUMNS, RESOURCE_FIELDS


def submissions(staged: DataFrame) -> DataFrame:
    """(id, time, file_name, digest, name, active): what each file says of each organization.

    The last resource of an id in a file counts; `digest` is equal where all parent columns are.
    Files whose name holds no real time are left out.
    """
    time = stamp_time(parse_file_name(F.col("file_name"))["stamp"])
    rows = staged.where(F.col("id").isNotNull()).select(
        "id", "file_name", "position", time.alias("time"), "name", "active",
        json_text(F.struct(*RESOURCE_FIELDS)).alias("json"),
        F.sha2(json_text(F.struct(*PARENT_VALUE_COLUMNS)), 256).alias("digest"),
    ).where(F.col("time").isNotNull())
    last = F.max_by(F.struct("digest", "name", "active"), F.struct("position", "json"))
    return rows.groupBy("id", "time", "file_name").agg(last.alias("last")).select("id", "time", "file_name", "last.*")


def organization_history(staged: DataFrame) -> DataFrame:
    """One row per version of an organization: when it held, its first file, and how many files sent it.

    A submission that changes no parent column continues the version before it. Submissions are
    numbered over range partitions, so an organization sent in very many files is not one task's work.
    """
    numbered = sequence_numbers(submissions(staged), "id", ["time", "file_name"])
    before = numbered.select("id", (F.col("seq") + 1).alias("seq"), F.col("digest").alias("_before"))
    starts = numbered.join(before, ["id", "seq"], "left").where(~F.col("digest").eqNullSafe(F.col("_before")))
    versions = sequence_numbers(starts.drop("_before", "digest"), "id", ["seq"], "version")
    following = versions.select("id", (F.col("version") - 1).alias("version"), F.col("time").alias("valid_to"),
                                F.col("seq").alias("_next"))
    totals = numbered.groupBy("id").agg(F.count(F.lit(1)).alias("_all"))
    return versions.join(following, ["id", "version"], "left").join(totals, "id").select(
        "id", "version", F.col("time").alias("valid_from"), "valid_to", "file_name",
        (F.coalesce("_next", F.col("_all") + 1) - F.col("seq")).cast("bigint").alias("submissions"), "name", "active",
    )

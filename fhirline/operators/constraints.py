"""Integrity checks the target tables would enforce, returned as violating rows.

Run before any write, so a load either passes all of them or changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fhirline.operators.normalize import stored_qualification_columns
from fhirline.schemas import STATUSES, TEXT_LIMIT

CODING_FIELDS = ["system", "version", "code", "display"]


def too_long(text: Column) -> Column:
    """Over the limit in Unicode code points; null text never offends."""
    return F.coalesce(F.length(text) > TEXT_LIMIT, F.lit(False))


def staged_offences(resource: dict[str, Column] | None = None) -> list[tuple[str, Column]]:
    """(column path, offends) pairs for the limited text of one staged resource row."""
    col = (lambda n: F.col(n)) if resource is None else (lambda n: resource[n])
    checks = [(name, too_long(col(name))) for name in ["id", "resourceType", "name", "description"]]
    quals = col("qualification")
    checks.append((
        "qualification.code.text",
        F.coalesce(F.exists(quals, lambda q: too_long(q["code"]["text"])), F.lit(False)),
    ))
    for field in CODING_FIELDS:
        checks.append((f"qualification.code.coding.{field}", _coding_too_long(quals, field)))
    return checks


def _coding_too_long(quals: Column, field: str) -> Column:
    def coding_bad(q: Column) -> Column:
        return F.exists(q["code"]["coding"], lambda c: too_long(c[field]))

    return F.coalesce(F.exists(quals, coding_bad), F.lit(False))


def check_column_domains(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """(source, file_name, position, column, problem) for values the tables would refuse."""
    offending = F.filter(
        F.array(*[F.when(bad, F.lit(name)) for name, bad in staged_offences()]),
        lambda x: x.isNotNull(),
    )
    staged_rows = staged.select("file_name", "position", F.explode(offending).alias("column")).select(
        F.lit("staged_resources").alias("source"), "file_name", "position", "column",
        F.lit("too_long").alias("problem"),
    )
    ledger_checks = F.filter(
        F.array(
            F.when(F.col("status").isNotNull() & ~F.col("status").isin(STATUSES),
                   F.struct(F.lit("status").alias("column"), F.lit("not_in_enum").alias("problem"))),
            F.when(too_long(F.col("file_name")),
                   F.struct(F.lit("file_name").alias("column"), F.lit("too_long").alias("problem"))),
            F.when(too_long(F.col("original_file_name")),
                   F.struct(F.lit("original_file_name").alias("column"), F.lit("too_long").alias("problem"))),
        ),
        lambda x: x.isNotNull(),
    )
    ledger_rows = ledger.select("file_name", F.explode(ledger_checks).alias("c")).select(
        F.lit("file_ledger").alias("source"), "file_name", F.lit(None).cast("bigint").alias("position"),
        F.col("c")["column"].alias("column"), F.col("c")["problem"].alias("problem"),
    )
    return staged_rows.unionByName(ledger_rows)


def duplicate_or_null_keys(df: DataFrame, key: str, source: str) -> DataFrame:
    """(source, key, rows) for key values that are null or held by more than one row."""
    return (
        df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("key").isNull() | (F.col("rows") > 1))
        .select(F.lit(source).alias("source"), "key", "rows")
    )


def check_primary_key(staged: DataFrame, qualifications: DataFrame) -> DataFrame:
    return duplicate_or_null_keys(staged, "id", "staged_resources").unionByName(
        duplicate_or_null_keys(qualifications, "id", "organization_qualification")
    )


def orphan_children(children: DataFrame, parents: DataFrame, fk: str = "organization_id") -> DataFrame:
    """Child rows whose non-null parent key names no parent (repeats kept)."""
    keys = parents.select(F.col("id").alias("_parent_id"))
    return children.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_parent_id"), "left_anti")


def check_foreign_key(qualifications: DataFrame, organization: DataFrame) -> DataFrame:
    return orphan_children(qualifications, organization).select(*stored_qualification_columns())

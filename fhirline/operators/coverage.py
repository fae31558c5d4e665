"""Unbroken spans in which organizations held each kind of qualification."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Day numbers that stand for an open start and an open end.
_EVER, _FOR_GOOD = -(2**40), 2**40


def qualification_coverage(qualification: DataFrame) -> DataFrame:
    """(organization_id, system, code, start_date, end_date, qualifications, gap_days), one row per span.

    Periods of one organization and kind form one span if they overlap or follow day on day; an open end is
    null. `gap_days` counts the days without cover since the span before. A kind is a coding of the
    qualification's code; one without codings has the kind (null, null). Rows without an organization or
    any date, or whose start is after their end, are left out.
    """
    start, end = F.col("period")["start"], F.col("period")["end"]
    kinds = F.array_distinct(F.transform(
        F.filter(F.col("code")["coding"], lambda c: c["code"].isNotNull()), lambda c: F.struct(c["system"].alias("system"), c["code"].alias("code"))))
    no_kind = F.array(F.struct(F.lit(None).cast("string").alias("system"), F.lit(None).cast("string").alias("code")))
    dated = qualification.where("organization_id is not null").select(
        "organization_id", F.coalesce(F.unix_date(start).cast("long"), F.lit(_EVER)).alias("first"),
        F.coalesce(F.unix_date(end).cast("long"), F.lit(_FOR_GOOD)).alias("last"),
        F.explode(F.when(F.size(kinds) > 0, kinds).otherwise(no_kind)).alias("kind"))
    group = ["organization_id", "kind"]
    # Equal periods are counted before the shuffle, so a group holds each pair of dates once.
    periods = dated.where(f"first <= last and (first <> {_EVER} or last <> {_FOR_GOOD})").groupBy(*group, "first", "last") \
        .agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy(*group).orderBy("first", "last")
    covered = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = periods.withColumn("begins", F.coalesce(F.col("first") > covered + 1, F.lit(False)).cast("long")) \
        .withColumn("span", F.sum("begins").over(in_order)) \
        .groupBy(*group, "span").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("qualifications"))
    before = F.lag("last").over(Window.partitionBy(*group).orderBy("span"))
    date = lambda day, none: F.when(F.col(day) != none, F.date_from_unix_date(F.col(day).cast("int")))
    return spans.select(
        "organization_id", F.col("kind")["system"].alias("system"), F.col("kind")["code"].alias("code"), date("first", _EVER).alias("start_date"),
        date("last", _FOR_GOOD).alias("end_date"), "qualifications", (F.col("first") - before - 1).cast("int").alias("gap_days"))

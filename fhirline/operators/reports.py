"""Operational reports over the ledger, the change feed, the staging zone and stored tables.

Every report is a declarative plan (filters, explodes, grouped aggregates, joins) that Spark
plans with partial aggregation; none of them gathers rows on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fhirline.functions.dates import invalid_date_text
from fhirline.functions.filenames import route_of
from fhirline.operators.ledger import dedupe_status_updates, good_updates, status_changes
from fhirline.operators.merge import winning_parents
from fhirline.operators.sequences import consecutive_pairs, sequence_numbers
from fhirline.schemas import NEXT_STAGE, PARENT_VALUE_COLUMNS


def _micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


# ---- ledger ---------------------------------------------------------------------------------

def ledger_status_summary(ledger: DataFrame) -> DataFrame:
    """Files per route and status; names that are not canonical have route null."""
    return ledger.groupBy(route_of(F.col("file_name")).alias("route"), "status") \
        .agg(F.count(F.lit(1)).alias("files"))


def stage_failure_reasons(ledger: DataFrame) -> DataFrame:
    """Failed files per stage and first line (ended by CR or LF) of their description, with the latest update."""
    failed = ledger.where(F.col("status").endswith("_FAILED"))
    stage = F.regexp_extract("status", r"^(.*)_FAILED$", 1)
    reason = F.regexp_extract("description", r"^[^\r\n]*", 0)
    return failed.groupBy(stage.alias("stage"), reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("files"), F.max("updated").alias("latest")
    )


def stuck_files(ledger: DataFrame, as_of: dt.datetime, hours: float) -> DataFrame:
    """Files waiting for their next stage since before `as_of` minus `hours`."""
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    limit = as_of_col - F.make_dt_interval(secs=F.lit(hours * 3600.0).cast("decimal(18,6)"))
    next_stage = F.create_map(*[x for kv in NEXT_STAGE.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return ledger.where(F.col("status").isin(list(NEXT_STAGE)) & (F.col("updated") < limit)).select(
        "file_name", "status", next_stage[F.col("status")].alias("next_stage"),
        (_micros_between(F.col("updated"), as_of_col) / F.lit(3.6e9)).alias("hours_waiting"),
    )


# ---- change feed ----------------------------------------------------------------------------

def late_updates_report(updates: DataFrame, minutes: float) -> DataFrame:
    """Updates first received more than `minutes` after emission."""
    first = dedupe_status_updates(updates)
    delay = _micros_between(F.col("emitted_at"), F.col("received_at"))
    return first.where(delay > F.lit(int(minutes * 60_000_000))).select(
        "update_id", "emitted_at", "received_at", (delay / F.lit(1e6)).alias("delay_seconds")
    )


def stage_durations(updates: DataFrame) -> DataFrame:
    """Per file, first upload and first load not before it, from good change messages."""
    good = good_updates(updates).select("file_name", "status", "emitted_at")
    uploads = good.where(F.col("status") == "UPLOAD_SUCCESS").groupBy("file_name") \
        .agg(F.min("emitted_at").alias("uploaded"))
    loads = good.where(F.col("status") == "LOAD_SUCCESS").select("file_name", F.col("emitted_at").alias("_l"))
    joined = loads.join(uploads, "file_name").where(F.col("_l") >= F.col("uploaded"))
    return joined.groupBy("file_name").agg(F.min("uploaded").alias("uploaded"), F.min("_l").alias("loaded")) \
        .withColumn("seconds", _micros_between(F.col("uploaded"), F.col("loaded")) / F.lit(1e6))


def status_transitions(updates: DataFrame) -> DataFrame:
    """Counts of consecutive (from_status, to_status) pairs in each file's good messages."""
    good = status_changes(updates).select("file_name", "status", "emitted_at", "update_id")
    pairs = consecutive_pairs(good, "file_name", ["emitted_at", "update_id"], "status")
    return pairs.groupBy(F.col("prev_value").alias("from_status"), F.col("next_value").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("file_name").alias("files")
    )


def file_history(updates: DataFrame) -> DataFrame:
    """Each file's good status changes in emission order, with how long it held each status.

    `until` is the emission of the file's next change (null for its latest), `seconds` the time
    between; numbering is spread over range partitions, so a busy file is not one task's work.
    """
    good = status_changes(updates).select("file_name", "update_id", "status", "description",
                                       "emitted_at", "received_at")
    numbered = sequence_numbers(good, "file_name", ["emitted_at", "update_id"])
    following = numbered.select("file_name", (F.col("seq") - 1).alias("seq"), F.col("emitted_at").alias("until"))
    history = numbered.join(following, ["file_name", "seq"], "left")
    return history.select(
        "file_name", "seq", "update_id", "status", "description", "emitted_at", "received_at", "until",
        (_micros_between(F.col("emitted_at"), F.col("until")) / F.lit(1e6)).alias("seconds"),
    )


def stage_backlog(updates: DataFrame) -> DataFrame:
    """(hour, stage, waiting): the files that wait for each stage as an hour ends, from the first change to the last.

    A file begins to wait in the hour of the change that makes it ready and stops in that of its next
    change; only these two numbers an hour are summed up, whatever the number of files.
    """
    history = file_history(updates).select("status", "emitted_at", "until")
    ready = F.create_map(*[F.lit(x) for pair in NEXT_STAGE.items() for x in pair])
    moves = history.select(ready[F.col("status")].alias("stage"), F.explode(F.array(
        F.struct(F.col("emitted_at").alias("at"), F.lit(1).alias("step")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")))).alias("move"))
    # Changes to other statuses count for no stage, but belong to the time that the report covers.
    changes = moves.where("move.at is not null").groupBy(F.date_trunc("hour", "move.at").cast("timestamp_ntz").alias("hour"), "stage") \
        .agg(F.sum("move.step").alias("step"))
    hours = changes.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).where("a is not null") \
        .select(F.explode(F.sequence("a", "b", F.expr("interval 1 hour"))).alias("hour"))
    stages = hours.select("hour", F.explode(F.array(*map(F.lit, NEXT_STAGE.values()))).alias("stage"))
    so_far = Window.partitionBy("stage").orderBy("hour")
    return stages.join(changes, ["hour", "stage"], "left").select(
        "hour", "stage", F.sum(F.coalesce("step", F.lit(0))).over(so_far).alias("waiting"))


# ---- staging zone ---------------------------------------------------------------------------

def top_files_by_resources(staged: DataFrame, k: int) -> DataFrame:
    """The k files with most staged rows (ties by name), ranked 1..k."""
    per_file = staged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("resources"), F.count_distinct("id").alias("distinct_ids")
    )
    top = per_file.orderBy(F.col("resources").desc(), F.col("file_name").asc()).limit(k)
    w = Window.orderBy(F.col("resources").desc(), F.col("file_name").asc())
    return top.select(F.row_number().over(w).alias("rank"), "file_name", "resources", "distinct_ids")


def duplicate_ids_across_files(staged: DataFrame) -> DataFrame:
    """Ids in two or more distinct (file_name, position) rows."""
    rows = staged.where(F.col("id").isNotNull()).select("id", "file_name", "position").distinct()
    return rows.groupBy("id").agg(
        F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("rows"),
        F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"),
    ).where(F.col("rows") >= 2)


def organization_profile(staged: DataFrame) -> DataFrame:
    """Per file: rows lacking id, identifier, name, contact or active; rows with qualifications.

    Lists are counted by one field of their elements, so the scan reads that field alone.
    """
    def empty(c: str) -> Column:
        return F.col(c).isNull() | (F.size(c) == 0)

    return staged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("resources"),
        F.count_if(F.col("id").isNull()).alias("no_id"),
        F.count_if(empty("identifier.use")).alias("no_identifier"),
        F.count_if(F.col("name").isNull() | (F.col("name") == "")).alias("no_name"),
        F.count_if(empty("contact.period.start")).alias("no_contact"),
        F.count_if(F.col("active").isNull()).alias("no_active"),
        F.count_if(F.coalesce(F.size("qualification.period.start") > 0, F.lit(False))).alias("with_qualification"),
    )


def _empty_of(data_type: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(data_type))


_PERIOD_TEXT = T.StructType([T.StructField("field", T.StringType()), T.StructField("text", T.StringType())])


def _period_texts(items: Column, path: str, period=lambda x: x["period"]) -> Column:
    """(field, text) of the start and end of each element's period; never null."""
    out = F.transform(items, lambda x: F.array(
        F.struct(F.lit(f"{path}.period.start").alias("field"), period(x)["start"].alias("text")),
        F.struct(F.lit(f"{path}.period.end").alias("field"), period(x)["end"].alias("text")),
    ))
    return F.coalesce(F.flatten(F.transform(out, lambda a: F.coalesce(a, _empty_of(_PERIOD_TEXT)))),
                      _empty_of(_PERIOD_TEXT))


def _nested(items: Column, child: str, path: str) -> Column:
    """Period texts of the elements of an array nested in each element of `items`."""
    inner = F.transform(items, lambda x: _period_texts(x[child], path))
    return F.coalesce(F.flatten(F.transform(inner, lambda a: F.coalesce(a, _empty_of(_PERIOD_TEXT)))),
                      _empty_of(_PERIOD_TEXT))


def period_texts(contact: Column, identifier: Column, qualification: Column) -> Column:
    """Every Period text of one resource, with its dotted path."""
    return F.concat(
        _period_texts(identifier, "identifier"),
        _period_texts(contact, "contact"),
        _nested(contact, "name", "contact.name"),
        _nested(contact, "telecom", "contact.telecom"),
        _period_texts(F.filter(contact, lambda c: c["address"].isNotNull()), "contact.address",
                      lambda c: c["address"]["period"]),
        _period_texts(qualification, "qualification"),
        _nested(qualification, "identifier", "qualification.identifier"),
    )


def invalid_period_dates(staged: DataFrame) -> DataFrame:
    """(file_name, position, field, text) for each present period text that is no valid date."""
    texts = period_texts(F.col("contact"), F.col("identifier"), F.col("qualification"))
    return staged.select("file_name", "position", F.explode(texts).alias("p")) \
        .where(invalid_date_text(F.col("p")["text"])) \
        .select("file_name", "position", F.col("p")["field"].alias("field"), F.col("p")["text"].alias("text"))


# ---- stored tables and the batch against them -----------------------------------------------

def _compare_with_stored(staged: DataFrame, organization: DataFrame) -> DataFrame:
    """Winning batch rows joined to stored rows: id, in_batch, stored, and per-column equality."""
    batch = winning_parents(staged).select(
        "id", *[F.col(c).alias(f"b_{c}") for c in PARENT_VALUE_COLUMNS], F.lit(True).alias("in_batch")
    )
    stored = organization.select(
        F.col("id").alias("_sid"), *[F.col(c).alias(f"s_{c}") for c in PARENT_VALUE_COLUMNS],
        F.lit(True).alias("stored"),
    )
    joined = batch.join(stored, batch["id"] == stored["_sid"], "full_outer")
    return joined.select(
        F.coalesce("id", "_sid").alias("id"),
        F.coalesce("in_batch", F.lit(False)).alias("in_batch"),
        F.coalesce("stored", F.lit(False)).alias("stored"),
        *[F.col(f"b_{c}").eqNullSafe(F.col(f"s_{c}")).alias(f"eq_{c}") for c in PARENT_VALUE_COLUMNS],
    )


def org_change_summary(staged: DataFrame, organization: DataFrame) -> DataFrame:
    """How many ids a load would insert, update, leave unchanged or keep untouched."""
    cmp = _compare_with_stored(staged, organization)
    same = F.lit(True)
    for c in PARENT_VALUE_COLUMNS:
        same = same & F.col(f"eq_{c}")
    change = (
        F.when(~F.col("in_batch"), F.lit("kept"))
        .when(~F.col("stored"), F.lit("inserted"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return cmp.groupBy(change.alias("change")).agg(F.count(F.lit(1)).alias("orgs"))


def org_field_changes(staged: DataFrame, organization: DataFrame) -> DataFrame:
    """(id, changed) for stored ids the batch would change, with the changed column names."""
    cmp = _compare_with_stored(staged, organization).where(F.col("in_batch") & F.col("stored"))
    names = F.array(*[F.when(~F.col(f"eq_{c}"), F.lit(c)) for c in PARENT_VALUE_COLUMNS])
    changed = F.array_sort(F.filter(names, lambda x: x.isNotNull()))
    return cmp.select("id", changed.alias("changed")).where(F.size("changed") > 0)


def identifier_pairs(staged: DataFrame, organization: DataFrame) -> DataFrame:
    """Distinct (system, value, id) claimed by staged rows and stored organizations."""
    def pairs(df: DataFrame) -> DataFrame:
        return df.where(F.col("id").isNotNull()).select("id", F.explode("identifier").alias("i")) \
            .select(F.col("i")["system"].alias("system"), F.col("i")["value"].alias("value"), "id") \
            .where(F.col("system").isNotNull() & F.col("value").isNotNull() & (F.col("value") != ""))

    return pairs(staged).unionByName(pairs(organization)).distinct()


def identifier_collisions(staged: DataFrame, organization: DataFrame) -> DataFrame:
    """(system, value) pairs claimed by at least two organization ids, with those ids."""
    return identifier_pairs(staged, organization).groupBy("system", "value").agg(
        F.count(F.lit(1)).alias("orgs"), F.array_sort(F.collect_list("id")).alias("ids")
    ).where(F.col("orgs") >= 2)


def contact_points(organization: DataFrame) -> DataFrame:
    """One row per telecom of each contact of each stored organization."""
    contacts = organization.select("id", F.posexplode("contact").alias("contact_index", "c")) \
        .where(F.col("c").isNotNull())
    points = contacts.select("id", "contact_index", F.posexplode(F.col("c")["telecom"]).alias("telecom_index", "t")) \
        .where(F.col("t").isNotNull())
    t = F.col("t")
    return points.select(
        "id", F.col("contact_index").cast("int").alias("contact_index"),
        F.col("telecom_index").cast("int").alias("telecom_index"),
        t["system"].alias("system"), t["value"].alias("value"), t["use"].alias("use"), t["rank"].alias("rank"),
    )


def contact_addresses(organization: DataFrame) -> DataFrame:
    """One row per address of each contact of each stored organization."""
    contacts = organization.select("id", F.posexplode("contact").alias("contact_index", "c")) \
        .where(F.col("c").isNotNull() & F.col("c")["address"].isNotNull())
    a = F.col("c")["address"]
    return contacts.select(
        "id", F.col("contact_index").cast("int").alias("contact_index"), a["use"].alias("use"),
        a["type"].alias("type"), F.array_join(a["line"], ", ").alias("lines"), a["city"].alias("city"),
        a["state"].alias("state"), a["postalCode"].alias("postal_code"), a["country"].alias("country"),
    )


def org_type_counts(organization: DataFrame) -> DataFrame:
    """Distinct organizations per type coding (system, code) and active flag."""
    concepts = organization.select("id", "active", F.explode("type").alias("t"))
    codings = concepts.select("id", "active", F.explode(F.col("t")["coding"]).alias("c"))
    return codings.groupBy(F.col("c")["system"].alias("system"), F.col("c")["code"].alias("code"), "active") \
        .agg(F.count_distinct("id").alias("orgs"))


def qualification_expiry(qualifications: DataFrame, organization: DataFrame,
                         as_of: dt.date, days: int) -> DataFrame:
    """Stored qualifications ending within `days` of `as_of`, with their organization's name."""
    end = F.col("period")["end"]
    as_of_col = F.lit(as_of).cast("date")
    due = qualifications.where(end.isNotNull() & (end >= as_of_col) & (end <= F.date_add(as_of_col, days)))
    names = organization.select(F.col("id").alias("_oid"), F.col("name").alias("organization_name"))
    joined = due.join(names, due["organization_id"] == names["_oid"], "left")
    return joined.select(
        "id", "organization_id", "organization_name", end.alias("end"),
        F.datediff(end, as_of_col).cast("int").alias("days_left"),
    )

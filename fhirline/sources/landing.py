"""The landing zone: submitted JSON documents and their resources.

A landed file is one JSON document: an object is one resource, an array of objects its
resources, blank content has none. Everything else is malformed, and so is a value the fixed
schema cannot hold (non-array for an array, non-object for a struct, non-boolean for a boolean;
any scalar fits a string as its text). The whole file is parsed inside one row with Spark's
JSON functions, so a file's verdict needs no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirline.functions.filenames import base_name, parent_segments
from fhirline.functions.jsontext import STRICT_JSON, end_mark, marked_array
from fhirline.schemas import CORRUPT_COLUMN, ORGANIZATION_RESOURCE_CHECKED, RESOURCE_FIELDS
from fhirline.sources import hadoopfs

# Outcome of reading one landed document.
DOC_OK = "ok"
DOC_EMPTY = "empty"
DOC_NOT_JSON = "not_json"
DOC_NOT_RESOURCES = "not_resources"
DOC_TYPE_MISMATCH = "type_mismatch"

_JSON_SPACE_THEN_FIRST = r"^[ \t\r\n]*([^ \t\r\n])"
_CORRUPT_OPTIONS = {**STRICT_JSON, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
# Parses only where every element is an object (or null); one field keeps it cheap.
_OBJECTS = "array<struct<id: string>>"


def read_landing_zone(spark: SparkSession, root: str) -> DataFrame:
    """List a landing directory tree as (path, modified_at, length, content), one row per file.

    Names starting with '_' or '.' (partial copies, hidden files) are skipped. Spark's file
    readers never yield zero-byte files, so those come from the directory listing, with
    empty content, and still get their verdict.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(root, wholetext=True)
    path = F.try_url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    files = raw.select(
        path.alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("_metadata.file_size").alias("length"),
        F.col("value").alias("content"),
    )
    empty = [
        (p, dt.datetime.fromtimestamp(m / 1000, dt.timezone.utc).replace(tzinfo=None), 0, "")
        for p, m, n in hadoopfs.list_files(spark, root)
        if n == 0 and not p.rsplit("/", 1)[-1].startswith(("_", "."))
    ]
    if empty:
        files = files.unionByName(spark.createDataFrame(empty, files.schema))
    return files


def route_columns(path: Column) -> dict[str, Column]:
    """file_format, process and subprocess: the three path segments before the file name."""
    fmt, process, subprocess = parent_segments(path, 3)
    return {"file_format": fmt, "process": process, "subprocess": subprocess}


def on_organization_route(path: Column, file_format: str = "JSON") -> Column:
    """On route {file_format}/administration/organization (partial copies included)."""
    r = route_columns(path)
    return (r["file_format"] == file_format) & (r["process"] == "administration") & (r["subprocess"] == "organization")


def is_organization_file(path: Column, hidden: tuple[str, ...] = ("_", "."), file_format: str = "JSON") -> Column:
    """On route {file_format}/administration/organization, with a name that no prefix in `hidden` begins.

    By default partial copies and hidden files are left out.
    """
    given = on_organization_route(path, file_format)
    for prefix in hidden:
        given &= ~base_name(path).startswith(prefix)
    return given


def parse_documents(landed: DataFrame, content: str = "content") -> DataFrame:
    """Add `elements` (raw JSON text of each resource), `resources` (parsed structs, null unless
    the document is well formed) and `doc_status`.

    Exactly one strict JSON value is accepted: trailing text or documents, truncation and other
    text are not JSON. The steps are separate projections so each parse runs once per document,
    however often later columns use it.
    """
    text = F.col(content)
    docs = F.from_json(marked_array(text), "array<string>", STRICT_JSON)
    step1 = landed.withColumns({
        "_docs": docs, "_first": F.regexp_extract(text, _JSON_SPACE_THEN_FIRST, 1),
    })
    one_value = (F.size("_docs") == 2) & (F.try_element_at("_docs", F.lit(2)) == end_mark(text))
    step1 = step1.withColumn("_doc", F.when(one_value, F.try_element_at("_docs", F.lit(1))))
    doc = F.col("_doc")
    step2 = step1.withColumns({
        "elements": F.when(F.col("_first") == "[", F.from_json(doc, "array<string>", STRICT_JSON))
        .when((F.col("_first") == "{") & doc.isNotNull(), F.array(doc)),
        "_objects": F.from_json(doc, _OBJECTS, STRICT_JSON),
    })
    step3 = step2.withColumn(
        "_parsed",
        F.transform("elements", lambda e: F.from_json(e, ORGANIZATION_RESOURCE_CHECKED, _CORRUPT_OPTIONS)),
    )
    not_objects = F.col("_objects").isNull() | F.exists("_objects", lambda o: o.isNull())
    mismatch = F.exists("_parsed", lambda r: r[CORRUPT_COLUMN].isNotNull())
    status = (
        F.when(F.col("_first") == "", F.lit(DOC_EMPTY))
        .when(~F.coalesce(one_value, F.lit(False)), F.lit(DOC_NOT_JSON))
        .when(F.col("elements").isNull() | not_objects, F.lit(DOC_NOT_RESOURCES))
        .when(mismatch, F.lit(DOC_TYPE_MISMATCH))
        .otherwise(F.lit(DOC_OK))
    )
    step4 = step3.withColumn("doc_status", status)
    return step4.withColumn("resources", F.when(F.col("doc_status") == DOC_OK, F.col("_parsed"))) \
        .drop("_docs", "_doc", "_first", "_objects", "_parsed")


def latest_of_each_name(files: DataFrame) -> DataFrame:
    """(path, file_name, content) of landed files; where several paths end in one name, the one modified last.

    The paths are picked before any text is read.
    """
    named = files.withColumn("file_name", base_name(F.col("path")))
    latest = named.groupBy("file_name").agg(F.max_by("path", F.struct("modified_at", "path")).alias("path"))
    return named.select("path", "file_name", "content").join(latest.select("path"), "path", "left_semi")


def explode_resources(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per resource of each well-formed document, with its 0-based position.

    `resources` is null unless the document is well formed, so exploding it needs no filter
    (a filter on parse results would be pushed below a repartition and parse on one task).
    """
    rows = parsed.select(*keep, F.posexplode("resources").alias("position", "r"))
    return rows.select(
        *keep, F.col("position").cast("bigint").alias("position"),
        *[F.col("r")[f].alias(f) for f in RESOURCE_FIELDS],
    )


def scan_resources(landed: DataFrame) -> DataFrame:
    """Resources of the landed Organization files, one row each, tagged with their source.

    Columns: abs_file_name, file_name, position, then the resource fields in schema order.
    """
    files = landed.where(is_organization_file(F.col("path"))).select(
        F.col("path").alias("abs_file_name"), base_name(F.col("path")).alias("file_name"), "content"
    )
    return explode_resources(parse_documents(files), ["abs_file_name", "file_name"])

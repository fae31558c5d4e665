"""Saving the good resources of files that validation rejects.

One resource that breaks a rule rejects its whole file. The split writes each such file anew without the
broken resources, ready to be submitted again, and lists those with the rules they break. Resources are
copied as their own text, so fields that the schema does not know stay in them.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fhirline.functions.rules import has_identifier_or_name, no_home_address, no_home_telecom
from fhirline.plans.workspace import Workspace
from fhirline.session import ship_package
from fhirline.sources.filecopy import write_files
from fhirline.sources.landing import is_organization_file, parse_documents


_BETWEEN = re.compile(r"[\s,\[]*")


def resource_texts(document: str) -> list[str]:
    """The text of each object in a JSON document that is one object or an array of them, cut out as it stands.

    Spark's own parsers write nested values anew, which rounds long numbers.
    """
    decoder, texts = json.JSONDecoder(parse_int=str, parse_float=str, strict=False), []
    start = _BETWEEN.match(document).end()
    while document.startswith("{", start):
        _, end = decoder.raw_decode(document, start)
        texts.append(document[start:end])
        start = _BETWEEN.match(document, end).end()
    return texts


def broken_rules(resource: Column) -> Column:
    """The names of the rules that a resource breaks, in ascending order."""
    passed = {"address": no_home_address(resource["contact"]),
              "org-1": has_identifier_or_name(resource["identifier"], resource["name"]),
              "telecom": no_home_telecom(resource["contact"])}
    return F.array_compact(F.array(*(F.when(~ok, F.lit(name)) for name, ok in passed.items())))


def rejected_documents(landed: DataFrame) -> DataFrame:
    """(path, content, judged) of the well-formed Organization files in which a resource breaks a rule.

    `judged` holds the id and the broken rules of each resource.
    """
    parsed = parse_documents(landed.where(is_organization_file(F.col("path"))).select("path", "content"))
    judged = parsed.select("path", "content", F.transform(
        "resources", lambda r: F.struct(r["id"].alias("id"), broken_rules(r).alias("broken"))).alias("judged"))
    rejected = F.exists("judged", lambda r: F.size(r["broken"]) > 0)
    # An explode instead of a filter: a filter would be moved below the parsing and parse a second time.
    return judged.select(F.explode(F.when(rejected, F.array(F.struct(*judged.columns)))).alias("d")).select("d.*")


def split_rejected_files(ws: Workspace, landed: DataFrame) -> DataFrame:
    """(path, position, id, broken, kept) for each resource of every file that some resource rejects.

    Writes, in the workspace: under `corrected/`, at the file's own path, a document with its kept resources
    in order, unless none is kept; the outcome of each write as `corrected_files`; and the rejected
    resources with their text as `rejected_resources`. Landed files and the ledger are not touched.
    """
    ship_package(ws.spark)
    texts = F.pandas_udf(lambda documents: pd.Series([resource_texts(d) for d in documents]), "array<string>")
    documents = ws.record_outcome("rejected_documents", rejected_documents(landed).select(
        "path", "judged", texts("content").alias("elements")))
    kept = F.filter("elements", lambda text, i: F.size(F.get("judged", i)["broken"]) == 0)
    place = F.concat(F.lit(f"{ws.root}/corrected/"), F.regexp_replace("path", "^[a-z0-9]+:/+|^/+", ""))
    corrected = documents.withColumn("kept", kept).where("size(kept) > 0").select(
        place.alias("target"), F.concat(F.lit("["), F.array_join("kept", ",\n"), F.lit("]\n")).alias("content"))
    ws.record_outcome("corrected_files", write_files(corrected, "target", "content"))
    resources = documents.select("path", F.posexplode(F.arrays_zip("judged", "elements")).alias("position", "r")).select(
        "path", F.col("position").cast("bigint").alias("position"), "r.judged.id", "r.judged.broken", F.col("r.elements").alias("resource"))
    ws.record_outcome("rejected_resources", resources.where("size(broken) > 0"))
    return resources.select("path", "position", "id", "broken", (F.size("broken") == 0).alias("kept"))

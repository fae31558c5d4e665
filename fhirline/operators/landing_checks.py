"""Checks of landed documents that explain why a file cannot be read or loses fields."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fhirline.functions.filenames import base_name
from fhirline.schemas import RESOURCE_FIELDS
from fhirline.session import ship_package
from fhirline.sources.landing import (
    DOC_EMPTY, DOC_NOT_JSON, DOC_NOT_RESOURCES, DOC_OK, DOC_TYPE_MISMATCH, parse_documents,
    on_organization_route,
)

_JSON_SPACE = " \t\r\n"


def _refuse_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_STRICT_DECODER = json.JSONDecoder(parse_constant=_refuse_constant)


def _count_documents(text: str | None) -> int:
    """How many JSON values follow each other separated by white space; -1 if not JSON."""
    if text is None:
        return -1
    i, n, count = 0, len(text), 0
    while True:
        start = i
        while i < n and text[i] in _JSON_SPACE:
            i += 1
        if i >= n:
            return count
        if count and i == start:
            return -1
        try:
            _, i = _STRICT_DECODER.raw_decode(text, i)
        except (ValueError, RecursionError):
            return -1
        count += 1


@F.pandas_udf(T.IntegerType())
def json_document_count(content: pd.Series) -> pd.Series:
    return content.map(_count_documents).astype("int32")


def with_source_file(landed: DataFrame) -> DataFrame:
    """(abs_file_name, file_name): the full path and the text after its last '/'."""
    return landed.select(F.col("path").alias("abs_file_name"), base_name(F.col("path")).alias("file_name"))


def _organization_documents(landed: DataFrame) -> DataFrame:
    """Every document on the Organization route, partial copies included, parsed."""
    docs = parse_documents(landed.where(on_organization_route(F.col("path"))).select("path", "content"))
    return docs.select("path", "content", "doc_status", "elements")


def malformed_files(landed: DataFrame) -> DataFrame:
    """(path, problem) for Organization files that are not one JSON array or object of resources.

    Only documents that do not parse are counted in Python (the UDF gets null for the rest), and
    the result is filtered after the UDF, so the parse runs once, on the spread rows.
    """
    ship_package(landed.sparkSession)
    docs = _organization_documents(landed)
    unparsed = F.col("doc_status") == DOC_NOT_JSON
    counted = docs.withColumn("_documents", json_document_count(F.when(unparsed, F.col("content"))))
    problem = (
        F.when(F.col("doc_status") == DOC_EMPTY, F.lit("empty"))
        .when((F.col("doc_status") == DOC_OK) & (F.size("elements") == 0), F.lit("no_resources"))
        .when(unparsed & (F.col("_documents") >= 2), F.lit("several_documents"))
        .when(unparsed, F.lit("not_json"))
        .when(F.col("doc_status") == DOC_NOT_RESOURCES, F.lit("not_resources"))
        .when(F.col("doc_status") == DOC_TYPE_MISMATCH, F.lit("type_mismatch"))
    )
    # Keeping only rows with a problem through a generator rather than a filter: the optimizer
    # would push a filter, and with it the parse, below the repartition onto the scan's task.
    kept = F.explode(F.when(problem.isNotNull(), F.array(problem)))
    return counted.select("path", kept.alias("problem"))


def schema_drift_fields(landed: DataFrame) -> DataFrame:
    """(file_name, field, resources): top-level resource keys the fixed schema does not know."""
    docs = _organization_documents(landed)
    objects = F.when(F.col("doc_status").isin(DOC_OK, DOC_TYPE_MISMATCH), F.col("elements"))
    keys = docs.select(base_name(F.col("path")).alias("file_name"), F.explode(objects).alias("e")) \
        .select("file_name", F.array_distinct(F.json_object_keys("e")).alias("keys"))
    fields = keys.select("file_name", F.explode("keys").alias("field")) \
        .where(~F.col("field").isin(RESOURCE_FIELDS))
    return fields.groupBy("file_name", "field").agg(F.count(F.lit(1)).alias("resources"))

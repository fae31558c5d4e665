"""Landed XML documents, read as the resources that the same content would give as JSON.

FHIR writes the same elements in both formats: in XML a simple value stands in a `value` attribute, and a
list is the repeated element itself. The fixed resource schema therefore tells how to read every element:
what it does not name is ignored, and what is absent becomes null. An XML document is parsed by a function
on the executors, since Spark's own XML reader would not notice text after the document's end.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from fhirline.schemas import ORGANIZATION_RESOURCE
from fhirline.session import ship_package

NOT_WELL_FORMED = "Malformed XML"
OTHER_ROOT = "The root element is neither Organization nor Bundle"
_BOOLEANS = {"true": True, "false": False}


def _value(elements: list[ElementTree.Element], data_type: T.DataType, namespace: str) -> object:
    """What the elements of one name hold; None if there are none."""
    if isinstance(data_type, T.ArrayType):
        return [_value([e], data_type.elementType, namespace) for e in elements] or None
    if not elements:
        return None
    if isinstance(data_type, T.StructType):
        return {f.name: _value(elements[0].findall(namespace + f.name), f.dataType, namespace) for f in data_type}
    text = elements[0].get("value")
    return _BOOLEANS.get(text) if isinstance(data_type, T.BooleanType) else text


def read_document(text: str) -> tuple[list[dict] | None, str | None]:
    """(resources, reason): the Organization resources of one document, or why it cannot be read.

    The document is one Organization, or a Bundle whose entries may hold some.
    """
    try:
        root = ElementTree.fromstring(text)
    except ElementTree.ParseError as error:
        return None, f"{NOT_WELL_FORMED}: {error}"
    braces, _, name = root.tag.rpartition("}")
    namespace = braces + "}" if braces else ""
    if name == "Organization":
        found = [root]
    elif name == "Bundle":
        found = root.findall("/".join(namespace + step for step in ("entry", "resource", "Organization")))
    else:
        return None, OTHER_ROOT
    return [_value([e], ORGANIZATION_RESOURCE, namespace) | {"resourceType": "Organization"} for e in found], None


def parse_xml_documents(files: DataFrame) -> DataFrame:
    """(path, file_name, resources, reason) of files with path, file_name and content.

    `reason` is null for documents that can be read. Null content counts as empty, which is no document.
    """
    ship_package(files.sparkSession)
    resources = T.ArrayType(ORGANIZATION_RESOURCE)
    schema = files.select("path", "file_name").schema.add("resources", resources).add("reason", "string")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("content")):  # one document at a time becomes Python objects
                found, reason = read_document(text.as_py() or "")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("path").slice(i, 1), batch.column("file_name").slice(i, 1),
                     pa.array([found], to_arrow_type(resources)), pa.array([reason], pa.string())], schema.names)

    return files.select("path", "file_name", F.col("content")).mapInArrow(parse, schema)

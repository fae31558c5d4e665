"""A plain-Python reading of landed documents, to check the Spark reader against."""

from __future__ import annotations

import json

from pyspark.sql import types as T

from fhirline.schemas import MSG_ADDRESS, MSG_EMPTY, MSG_MALFORMED, MSG_ORG1, MSG_TELECOM, MSG_VALID
from fhirline.schemas import ORGANIZATION_RESOURCE

_SPACE = " \t\r\n"


def count_documents(text: str) -> int:
    decoder, i, n, count = json.JSONDecoder(), 0, len(text), 0
    while True:
        while i < n and text[i] in _SPACE:
            i += 1
        if i >= n:
            return count
        try:
            _, i = decoder.raw_decode(text, i)
        except ValueError:
            return -1
        count += 1


def fits(value, dtype) -> bool:
    if value is None:
        return True
    if isinstance(dtype, T.ArrayType):
        return isinstance(value, list) and all(fits(v, dtype.elementType) for v in value)
    if isinstance(dtype, T.StructType):
        return isinstance(value, dict) and all(fits(value.get(f.name), f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.BooleanType):
        return isinstance(value, bool)
    return True


def classify(content: str):
    """(problem or None, list of resource dicts)."""
    if content.strip(_SPACE) == "":
        return "empty", []
    try:
        doc = json.loads(content)
    except ValueError:
        return ("several_documents" if count_documents(content) >= 2 else "not_json"), []
    items = [doc] if isinstance(doc, dict) else doc if isinstance(doc, list) else None
    if items is None or not all(isinstance(x, dict) for x in items):
        return "not_resources", []
    if not items:
        return "no_resources", []
    if not all(fits(x, ORGANIZATION_RESOURCE) for x in items):
        return "type_mismatch", []
    return None, items


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False) if isinstance(value, (dict, list)) \
        else ("true" if value is True else "false" if value is False else str(value))


def canonical(value, dtype):
    """The value shaped by the schema: every field present, scalars in string fields as text."""
    if value is None:
        return None
    if isinstance(dtype, T.ArrayType):
        return [canonical(v, dtype.elementType) for v in value]
    if isinstance(dtype, T.StructType):
        return {f.name: canonical(value.get(f.name), f.dataType) for f in dtype.fields}
    if isinstance(dtype, T.BooleanType):
        return value
    return as_text(value)


def json_text(value, dtype) -> str:
    return json.dumps(canonical(value, dtype), separators=(",", ":"), ensure_ascii=False)


def verdict(content: str) -> str:
    problem, items = classify(content)
    if problem in ("empty", "no_resources"):
        return MSG_EMPTY
    if problem is not None:
        return MSG_MALFORMED

    def org1_ok(r):
        ident = r.get("identifier")
        name = as_text(r.get("name"))
        return (isinstance(ident, list) and len(ident) > 0) or (name is not None and name != "")

    def contacts(r):
        return [c for c in (r.get("contact") or []) if isinstance(c, dict)]

    def telecom_home(r):
        return any(isinstance(t, dict) and t.get("use") == "home" for c in contacts(r) for t in (c.get("telecom") or []))

    def address_home(r):
        return any(isinstance(c.get("address"), dict) and c["address"].get("use") == "home" for c in contacts(r))

    if not all(org1_ok(r) for r in items):
        return MSG_ORG1
    if any(telecom_home(r) for r in items):
        return MSG_TELECOM
    if any(address_home(r) for r in items):
        return MSG_ADDRESS
    return MSG_VALID

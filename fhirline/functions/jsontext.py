"""JSON text: nested values written compactly, and texts that must hold exactly one JSON value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON: no single quotes, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Every field is written, nulls as null, keys in schema order, no extra whitespace.
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_text(col: Column | str) -> Column:
    """Compact JSON of a struct or array column; a null value gives the text 'null'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.to_json(c, _JSON_OPTIONS), F.lit("null"))



def end_mark(text: Column) -> Column:
    """A number that closes `text` in `marked_array`; as a hash of the text, the text cannot hold it."""
    return F.xxhash64(text).cast("string")


def marked_array(text: Column) -> Column:
    """'[text,mark]'. Spark's JSON parsers ignore what follows a complete value, so a text is one JSON
    value only if this array parses to two elements, the second being the mark."""
    return F.concat(F.lit("["), text, F.lit(","), end_mark(text), F.lit("]"))

"""Ledger change-feed messages: one JSON object per update.

A key that is absent leaves the ledger column unchanged; an explicit null sets it to null.
Parsing goes through Spark's VARIANT type so presence, JSON null and value kinds stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fhirline.functions.jsontext import end_mark, marked_array
from fhirline.schemas import LEDGER_VALUE_COLUMNS, STATUSES

REASON_MALFORMED = "malformed"
REASON_MISSING_KEY = "missing_key"
REASON_BAD_STATUS = "bad_status"


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """`df` with `value` as a column that is computed once a row, however often it is used or filtered on.

    The optimizer copies the expression of a plain column into every use of it and into filters that it
    moves below; it leaves what comes out of an explode alone.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def parse_updates(updates: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the parsed fields of each message and `reason`, null for a message that can be applied.

    Added columns: file_name, and for each ledger value column `<c>` its text and `has_<c>`.
    """
    text = F.col(payload)
    marked = _once(updates, F.try_parse_json(marked_array(text)), "_marked")
    one_value = F.try_variant_get("_marked", "$[1]", "string") == end_mark(text)
    messages = _once(marked, F.when(one_value, F.variant_get("_marked", "$[0]", "variant")), "_message")
    v = F.col("_message")
    is_object = F.coalesce(_kind(v).startswith("OBJECT"), F.lit(False))
    name_v = F.variant_get(v, "$.file_name", "variant")
    name_ok = (
        name_v.isNotNull()
        & F.coalesce(_kind(name_v) == "STRING", F.lit(False))
        & F.coalesce(F.try_variant_get(name_v, "$", "string") != "", F.lit(False))
    )
    status_v = F.variant_get(v, "$.status", "variant")
    status_ok = status_v.isNull() | F.coalesce(
        (_kind(status_v) == "STRING") & F.try_variant_get(status_v, "$", "string").isin(STATUSES),
        F.lit(False),
    )
    reason = (
        F.when(~is_object, F.lit(REASON_MALFORMED))
        .when(~name_ok, F.lit(REASON_MISSING_KEY))
        .when(~status_ok, F.lit(REASON_BAD_STATUS))
    )
    cols = [F.col(c) for c in updates.columns]
    cols.append(F.when(is_object & name_ok, F.try_variant_get(v, "$.file_name", "string")).alias("file_name"))
    for c in LEDGER_VALUE_COLUMNS:
        cols.append(F.try_variant_get(v, f"$.{c}", "string").alias(c))
        cols.append(F.coalesce(F.variant_get(v, f"$.{c}", "variant").isNotNull(), F.lit(False)).alias(f"has_{c}"))
    cols.append(reason.alias("reason"))
    return messages.select(*cols)

"""The three validation rules of an Organization resource, as null-safe boolean columns.

A rule column is true when the resource passes. Absent values never break a rule, case and
spaces count ('HOME' and ' home' pass), and the result is never null, whatever the ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_identifier_or_name(identifier: Column, name: Column) -> Column:
    """org-1: a non-empty identifier array (any element counts) or a non-empty name.

    The element count is taken from one leaf field, so a columnar scan reads only that column.
    """
    has_identifier = F.coalesce(F.size(identifier["value"]) > 0, F.lit(False))
    has_name = F.coalesce(name != F.lit(""), F.lit(False))
    return has_identifier | has_name


def no_home_telecom(contact: Column) -> Column:
    """No telecom of any contact has use exactly 'home'.

    Fields are extracted outside the lambda, so a columnar scan reads only contact.telecom.
    """
    home = F.exists(
        contact["telecom"],
        lambda telecoms: F.coalesce(F.array_contains(telecoms["use"], "home"), F.lit(False)),
    )
    return ~F.coalesce(home, F.lit(False))


def no_home_address(contact: Column) -> Column:
    """No contact's address has use exactly 'home' (reads only contact.address.use)."""
    return ~F.coalesce(F.array_contains(contact["address"]["use"], "home"), F.lit(False))

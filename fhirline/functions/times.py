"""Parts of timestamps as written, free of any time zone.

Spark's own formatting and truncation pass through the session's time zone, which moves times that
its summer time skips.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# For each unit: how much of 'yyyy-MM-dd HH:mm:ss' it keeps, and what completes it.
_UNITS = {"second": (19, ""), "hour": (13, ":00:00"), "day": (10, " 00:00:00")}


def start_of(unit: str, time: Column) -> Column:
    """The start of the second, hour or day that holds `time`, as timestamp_ntz."""
    length, rest = _UNITS[unit]
    return F.concat(F.substring(time.cast("string"), 1, length), F.lit(rest)).cast("timestamp_ntz")


def compact_text(time: Column) -> Column:
    """'yyyyMMddHHmmss'."""
    return F.translate(F.substring(time.cast("string"), 1, 19), "- :", "")


def month_text(time: Column) -> Column:
    """'yyyy-MM'."""
    return F.substring(time.cast("string"), 1, 7)

"""Canonical landed file names and paths.

A landed file is named '{prefix}_{process}_{subprocess}_{yyyyMMddHHmmss}-{hash}.{format}' and
lies at '{format}/{process}/{subprocess}/{name}' under the landing root. The hash is 16 hex
digits of the source path, so two uploads to one route in the same second do not collide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fhirline.functions.times import compact_text
from fhirline.schemas import FILE_NAME_PATTERN

PARTS = ["prefix", "process", "subprocess", "stamp", "hash", "file_format"]


def base_name(path: Column) -> Column:
    """Text after the last '/', byte for byte (no decoding, no trimming)."""
    return F.substring_index(path, "/", -1)


def parent_segments(path: Column, count: int) -> list[Column]:
    """The `count` path segments just before the file name, outermost first."""
    parts = F.split(path, "/")
    n = F.size(parts)
    out = []
    for i in range(count):
        index = n - (count - i)
        out.append(F.when(index >= 1, F.try_element_at(parts, index)))
    return out


def path_hash(source_path: Column) -> Column:
    """16 lower-case hex digits fixed by the source path alone."""
    return F.substring(F.sha2(source_path, 256), 1, 16)


def file_stem(prefix: str, process: Column, subprocess: Column, requested_at: Column) -> Column:
    """'{prefix}_{process}_{subprocess}_{yyyyMMddHHmmss}'; null when any part is null."""
    return F.concat(
        F.lit(prefix), F.lit("_"), process, F.lit("_"), subprocess, F.lit("_"),
        compact_text(requested_at),
    )


def canonical_file_name(stem: Column, source_path: Column, file_format: Column) -> Column:
    """stem + '-' + hash of the source path + '.' + format; null when a part is null."""
    return F.concat(stem, F.lit("-"), path_hash(source_path), F.lit("."), file_format)


def parse_file_name(name: Column) -> dict[str, Column]:
    """Named parts of a canonical file name; all null when the name does not match."""
    matched = name.rlike(FILE_NAME_PATTERN)
    out = {}
    for i, part in enumerate(PARTS, start=1):
        value = F.regexp_extract(name, FILE_NAME_PATTERN, i)
        out[part] = F.when(matched & (value != ""), value)
    return out


def stamp_time(stamp: Column) -> Column:
    """A yyyyMMddHHmmss text as timestamp_ntz; null when it is no real time."""
    def part(start: int, length: int) -> Column:
        return F.substring(stamp, start, length).cast("int")

    time = F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2).cast("decimal(16,6)")
    )
    return F.when(part(13, 2) < 60, time)  # second 60 would be read as the next minute


def route_of(name: Column) -> Column:
    """'{format}/{process}/{subprocess}' of a canonical name, null when it does not match."""
    p = parse_file_name(name)
    return F.concat(p["file_format"], F.lit("/"), p["process"], F.lit("/"), p["subprocess"])

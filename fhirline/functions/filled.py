"""Nested values without anything empty, as exchange formats demand.

Null values, empty texts, arrays and structs go at every depth, and so does whatever this empties. The
schema guides the walk, so it is one column expression without a function per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _some_field(struct: Column, data_type: T.StructType) -> Column:
    return reduce(lambda a, b: a | b, (struct[f.name].isNotNull() for f in data_type))


def _fields(struct: Column, data_type: T.StructType) -> Column:
    return F.struct(*(filled(struct[f.name], f.dataType).alias(f.name) for f in data_type))


def filled(value: Column, data_type: T.DataType) -> Column:
    """`value` without its empty parts; null if nothing is left."""
    if isinstance(data_type, T.StringType):
        return F.when(value != "", value)
    # A nested value goes through an array, so that it is computed once although its filter reads it again.
    if isinstance(data_type, T.StructType):
        return F.get(F.filter(F.array(_fields(value, data_type)), lambda s: _some_field(s, data_type)), 0)
    if isinstance(data_type, T.ArrayType):
        inner = data_type.elementType
        if isinstance(inner, T.StructType):
            kept = F.filter(F.transform(value, lambda e: _fields(e, inner)), lambda s: _some_field(s, inner))
        else:
            kept = F.filter(F.transform(value, lambda e: filled(e, inner)), lambda e: e.isNotNull())
        return F.get(F.filter(F.array(kept), lambda a: F.size(a) > 0), 0)
    return value

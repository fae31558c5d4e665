"""Arrays of a fixed size that every task fills for its own rows, merged slice by slice.

Each task sends its array as compressed slices; slices with one number meet in one task and are
merged as they stream in, so no task holds more than its own slices, however many tasks there were.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "slice int, body binary"


def cut(array: np.ndarray, slices: int) -> Iterator[pa.RecordBatch]:
    """The slices of `array` that are not all zero."""
    rows = [(i, zlib.compress(part.tobytes(), 1)) for i, part in enumerate(np.split(array, slices)) if part.any()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([i for i, _ in rows], pa.int32()), pa.array([b for _, b in rows], pa.binary())], ["slice", "body"])


def merge(parts: DataFrame, dtype: str, add: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """One row for each slice: all its parts combined with `add`."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(zlib.decompress(body.as_buffer()), dtype)
                merged[number] = add(merged[number], part) if number in merged else part
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(merged), pa.int32()),
             pa.array([zlib.compress(x.tobytes(), 1) for x in merged.values()], pa.binary())], ["slice", "body"])

    return parts.repartition("slice").mapInArrow(combine, SCHEMA)


def joined(parts: DataFrame, dtype: str, slices: int, size: int) -> np.ndarray:
    """The whole array of `slices` times `size` values, on the driver; its size is fixed.

    One job brings all slices, since reading them partition by partition would start a job for each.
    """
    whole = np.zeros((slices, size), dtype)
    for number, body in parts.collect():
        whole[number] = np.frombuffer(zlib.decompress(body), dtype)
    return whole.reshape(-1)

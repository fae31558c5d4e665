"""Bloom filters of a fixed size over 64-bit hashes, filled by all tasks and broadcast."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fhirline.llm import bit_slices
from fhirline.llm.words import mix

#: Bits of a filter (16 MB): about 10 million hashes pass with under 2% false alarms.
FILTER_BITS = 1 << 27
SLICES = 1024


def positions_of(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bits of the filter for each hash."""
    return hashes % np.uint64(bits), mix(hashes) % np.uint64(bits)


def is_set(bitmap: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (bitmap[positions >> np.uint64(3)] >> (positions & np.uint64(7)).astype(np.uint8)) & 1 == 1


def set_bits(bitmap: np.ndarray, positions: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, positions >> np.uint64(3), np.uint8(1) << (positions & np.uint64(7)).astype(np.uint8))


def may_be_among(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> Column:
    """Condition on `column` of another table: false only for values that the only column of `keys` lacks.

    Used before a semi join, it keeps most rows without a partner out of the shuffle.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for positions in positions_of(batch.column(0).to_numpy().view(np.uint64), bits):
                set_bits(bitmap, positions)
        yield from bit_slices.cut(bitmap, SLICES)

    hashes = keys.select(F.xxhash64(keys.columns[0]))
    merged = bit_slices.merge(hashes.mapInArrow(fill, bit_slices.SCHEMA), "uint8", np.bitwise_or)
    held = keys.sparkSession.sparkContext.broadcast(bit_slices.joined(merged, "uint8", SLICES, bits // 8 // SLICES))

    @F.arrow_udf("boolean")
    def among(hashes: pa.Array) -> pa.Array:
        first, second = (is_set(held.value, at) for at in positions_of(hashes.to_numpy().view(np.uint64), bits))
        return pa.array(first & second)

    return among(F.xxhash64(column))

"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by Lloyd's rounds over all vectors. Vectors are stored as blocks whose parts lie in
the order of a tree, built once. In each round every task compares these trees with a tree of the entries
(see `box_trees`) and sends only sums and counts for each entry, whose number is fixed. Everything is
computed in integers, so results do not depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirline.llm import bit_slices
from fhirline.llm.box_trees import nearest, squared, tree_order
from fhirline.llm.shared import saved
from fhirline.session import ship_package
from fhirline.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are multiplied by this and rounded down.
SCALE = 256


def largest(width: int, entries: int = ENTRIES) -> int:
    """The greatest integer component for which squared distances of `width` components stay exact."""
    return int((2**62 / (entries * width)) ** 0.5 / 2)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector holds at least one component, and none that is null, infinite or not a number."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def _integers(values: np.ndarray, parts: int) -> np.ndarray:
    """Integer parts (part, vector, component) of vectors (vector, component)."""
    bound = largest(values.shape[1] // parts)
    scaled = np.clip(np.floor(values.astype(np.float64) * SCALE), -bound, bound).astype(np.int64)
    return scaled.reshape(len(values), parts, values.shape[1] // parts).transpose(1, 0, 2)


def first_codebooks(vectors: DataFrame, id_column: str, column: str, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray:
    """The parts of the vectors with the least ids, as (part, entry, component); ties go to the lesser vector."""
    rows = vectors.select(id_column, column).orderBy(id_column, column).limit(entries).collect()
    width = len(rows[0][1]) if rows else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    return _integers(np.array([r[1] for r in rows if len(r[1]) == width]).reshape(-1, width), parts)


def vector_blocks(vectors: DataFrame, id_column: str, column: str, label_column: str, width: int, parts: int = PARTS) -> DataFrame:
    """(ids, labels, points, order): many vectors a row, the integers of each part in the order of its tree."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _integers(batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, width), parts)
            order = np.stack([tree_order(part) for part in points])
            points = np.take_along_axis(points, order[:, :, None], axis=1)
            lists = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(i)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*lists, pa.array([points.astype(np.int32).tobytes()]), pa.array([order.astype(np.int32).tobytes()])],
                ["ids", "labels", "points", "order"])

    types = {name: vectors.schema[name].dataType.simpleString() for name in (id_column, label_column)}
    schema = f"ids array<{types[id_column]}>, labels array<{types[label_column]}>, points binary, order binary"
    rows = vectors.where(F.size(column) == width).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(column).cast("array<double>").alias("vector"))
    return saved(rows.mapInArrow(build, schema), "vector-blocks")


def _parts(body: pa.Scalar, parts: int, *shape: int) -> np.ndarray:
    return np.frombuffer(body.as_buffer(), np.int32).reshape(parts, *shape).astype(np.int64)


def improved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks after one round: each entry becomes the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = codebooks.shape

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for body in batch.column(0):
                for part, points in enumerate(_parts(body, parts, -1, width)):
                    _, total, count = nearest(points, codebooks[part])
                    sums[part, :, :-1] += total
                    sums[part, :, -1] += count
        yield from bit_slices.cut(sums.reshape(-1), parts)

    merged = bit_slices.merge(blocks.select("points").mapInArrow(collect, bit_slices.SCHEMA), "int64", np.add)
    sums = bit_slices.joined(merged, "int64", parts, entries * (width + 1)).reshape(parts, entries, width + 1)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), codebooks)


def encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(id, label, code, error) of each vector: two hex digits a part, and the squared distance to the entries."""
    parts, entries, width = codebooks.shape
    types = [blocks.schema[name].dataType.elementType.simpleString() for name in ("ids", "labels")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, body, places in zip(*batch.columns):
                n = len(ids.values)
                codes, error = np.zeros((n, parts), np.uint8), np.zeros(n, np.int64)
                for part, (points, order) in enumerate(zip(_parts(body, parts, n, width), _parts(places, parts, n))):
                    chosen, _, _ = nearest(points, codebooks[part])
                    codes[order, part] = chosen
                    error[order] += squared(points - codebooks[part][chosen])
                digits = codes.tobytes().hex()
                texts = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, pa.array(texts), pa.array(error)],
                                                 ["id", "label", "code", "error"])

    return blocks.mapInArrow(write, f"id {types[0]}, label {types[1]}, code string, error long")


def compress(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", label_column: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(id, label, code, error) for each vector, and the codebooks as (part, entry, component).

    Vectors that are null, empty or hold a null or non-finite component are left out, and so are those of
    another length than the vector with the least id. Components too great for exact sums count as the
    greatest allowed (see `largest`). Repeated rows are coded each. With fewer vectors than entries, a
    codebook has one entry a vector; without any, there are no rows. Other columns are not read.
    """
    ship_package(vectors.sparkSession)
    good = usable(vectors.select(id_column, column, label_column), column)
    codebooks = first_codebooks(good, id_column, column, parts, entries)
    blocks = vector_blocks(good, id_column, column, label_column, parts * codebooks.shape[2], parts)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = improved(blocks, codebooks)
    return encode(blocks, codebooks), codebooks


def fingerprint(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding with its error, and the error of all embeddings of its label."""
    codes, codebooks = compress(read_table(spark, data_dir, "embeddings"))
    codes = saved(codes, "vector-codes")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return codes.join(labels, codes["label"].eqNullSafe(labels["_label"])).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(fingerprint(codebooks)).alias("codebooks_sha256"))

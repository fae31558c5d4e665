"""Exact duplicates in two passes, with a Bloom filter that spares unique texts the shuffle.

The first pass hashes every text into a filter that tells bits hit once from bits hit again. The
second asks it which hashes may repeat: only rows of those are grouped by the SHA-256 of their
text, while all others pass straight through as groups of one. A false alarm only costs one
shuffled row, so a filter that is too small for its input slows the job and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirline.llm import bit_slices
from fhirline.llm.bloom import FILTER_BITS, SLICES, is_set, positions_of, set_bits
from fhirline.llm.shared import saved
from fhirline.session import ship_package
from fhirline.sources.tables import read_table


def repeated_filter(hashes: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """Bitmap of the positions that more than one row of the only column `hashes` (long) hits."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for positions in positions_of(batch.column(0).to_numpy().view(np.uint64), bits):
                distinct, hits = np.unique(positions, return_counts=True)
                set_bits(again, distinct[(hits > 1) | is_set(once, distinct)])
                set_bits(once, distinct)
        both = np.stack([once.reshape(SLICES, -1), again.reshape(SLICES, -1)], axis=1)
        yield from bit_slices.cut(both.reshape(-1), SLICES)

    def add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        (once_a, again_a), (once_b, again_b) = a.reshape(2, -1), b.reshape(2, -1)
        return np.concatenate([once_a | once_b, again_a | again_b | (once_a & once_b)])

    merged = bit_slices.merge(hashes.mapInArrow(fill, bit_slices.SCHEMA), "uint8", add)
    whole = bit_slices.joined(merged, "uint8", SLICES, bits // 4 // SLICES)
    return whole.reshape(SLICES, 2, -1)[:, 1].reshape(-1).copy()


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row for each row of `docs`: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical; null counts as empty, so null and empty texts form one group.
    keep_id is the largest doc_id of the group, the row that stays. Rows that repeat that doc_id
    too are copies nobody can tell apart and are all marked kept. A null doc_id never stays unless
    all of its group are null. An empty table gives no rows; other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    again = spark.sparkContext.broadcast(repeated_filter(texts.select(F.xxhash64("text")), filter_bits))

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hash").to_numpy().view(np.uint64)
            first, second = (is_set(again.value, at) for at in positions_of(hashes, filter_bits))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_sha256"), pa.array(first & second)],
                ["doc_id", "text_sha256", "suspect"])

    hashed = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.xxhash64("text").alias("hash"))
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = saved(hashed.mapInArrow(suspect, f"doc_id {id_type}, text_sha256 string, suspect boolean"), "text-hashes")
    alone = rows.where("not suspect").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    suspects = rows.where("suspect").drop("suspect")
    # Groups are a table of their own, so that the join can split the rows of a text with very many copies.
    groups = saved(suspects.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "text-groups")
    grouped = suspects.join(groups, "text_sha256").select(alone.columns)
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy of its text that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))

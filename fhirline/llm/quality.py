"""A quality score for every text, learned from labelled documents by a network over bytes."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirline.llm.byte_filters import Network, score, train
from fhirline.llm.words import pieces
from fhirline.session import ship_package
from fhirline.sources.tables import read_table

#: At most this many labelled documents, each of at most this many bytes, are learned from.
TRAINING_DOCUMENTS, TRAINING_BYTES = 2048, 1 << 16
#: Texts that score at least this are predicted to be good.
THRESHOLD = 0.3


def fit(docs: DataFrame, labels: DataFrame) -> Network:
    """A network fitted to `labels` (doc_id, quality 0 or 1) of the texts in `docs` (doc_id, text).

    The labels with the least hashes of their doc_id are used, up to TRAINING_DOCUMENTS, so the choice
    does not depend on the order of rows; null labels are left out. The fit itself is one small task.
    Without any label all texts score about a half.
    """
    ship_package(docs.sparkSession)
    chosen = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    # Both sides of the bound are fixed: so many ids are sent to all tasks, and one text for each comes back.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.octet_length("text") <= TRAINING_BYTES) \
        .join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        net = train([text.encode() for _, _, text in rows], np.array([label for _, label, _ in rows], np.float32))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(net.arrays())])], ["weights"])

    fitted = texts.coalesce(1).mapInArrow(learn, "weights binary").first()
    return Network(*pickle.loads(fitted.weights)) if fitted else train([], np.zeros(0))


def score_texts(docs: DataFrame, net: Network, keep: list[Column | str]) -> DataFrame:
    """The `keep` columns of each row with `score`, the probability that its whole text is good.

    A null text is scored as an empty one. Repeated rows are scored each, and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(*keep, F.col("text").alias("_text_to_score"))
    names = rows.columns[:-1]
    schema = rows.schema[:-1].add("score", "double")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in pieces(batch.column(batch.num_columns - 1)):
                scores = score(net, [t.as_buffer().to_pybytes() for t in texts.cast(pa.large_binary())])
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, len(texts)) for c in batch.columns[:-1]), pa.array(scores, pa.float64())], [*names, "score"])

    return rows.mapInArrow(judge, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict of every document; a fifth of them, told by their doc_id, is never learned from."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    net = fit(docs, labels.where(~held_out))
    return score_texts(docs, net, ["doc_id", held_out.alias("held_out")]) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

"""Tokens per document under a unigram model over a public vocabulary of word pieces.

A word is cut into the pieces with the highest total log-probability. The distinct words of a
batch share a trie, so the best score of a prefix is found once for all words that begin with it,
and each word's count is read where it ends. Pieces are listed in the vocabulary from frequent to
rare, and their probabilities follow Zipf's law.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirline.llm import pieces as P
from fhirline.llm.words import AS_IS, BETWEEN_SPACES, pieces, split_words
from fhirline.session import ship_package
from fhirline.sources.tables import read_table

#: By how much a character outside the vocabulary scores below the rarest piece.
UNKNOWN_PENALTY = 10.0


def best_counts(words: list[bytes], table: P.PieceTable, scores: np.ndarray) -> np.ndarray:
    """Number of pieces in the best cut of each word; an unknown character counts its bytes.

    Of cuts with equal scores, the one whose last piece is shortest wins, at every prefix.
    """
    scores = np.append(scores, scores.min() - UNKNOWN_PENALTY)
    best: deque = deque([np.zeros(1)], maxlen=table.lengths[-1] + 4)
    counts: deque = deque([np.zeros(1, np.int64)], maxlen=table.lengths[-1] + 4)
    out = np.zeros(len(words), np.int64)
    for step in P.walk(words, table):
        score, count = np.full(step.nodes, -np.inf), np.zeros(step.nodes, np.int64)
        for back, nodes, left, ids in step.endings:
            new = best[-back][left] + scores[ids]
            better = new > score[nodes]
            score[nodes[better]] = new[better]
            more = np.where(ids == table.count, back, 1)
            count[nodes[better]] = (counts[-back][left] + more)[better]
        best.append(score)
        counts.append(count)
        out[step.words] = count[step.at]
    return out


def count_tokens(docs: DataFrame, vocabulary: list[bytes], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(doc_id, n_words, n_tokens) for each row: words between white space, and their pieces.

    Null and empty texts have none; repeated rows are counted each; other columns are not read.
    """
    ship_package(docs.sparkSession)
    name = f"token counts {hash(tuple(vocabulary))}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, scores = P.PieceTable(vocabulary), P.zipf_scores(len(vocabulary))
        memory = P.word_memory(name, 1, "int64")
        for batch in batches:
            for row, texts in pieces(batch.column(1)):
                words = split_words(texts, BETWEEN_SPACES, AS_IS)
                values, of = memory.values_of(words, lambda new: best_counts(P.marked(new), table, scores)[:, None])
                sums = np.concatenate([[0], np.cumsum(values[of, 0])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(words.counts),
                     pa.array(np.diff(sums[words.first]))], ["doc_id", "n_words", "n_tokens"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")) \
        .mapInArrow(count, f"doc_id {id_type}, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(read_table(spark, data_dir, "documents"), P.read_pieces(P.default_vocabulary()))

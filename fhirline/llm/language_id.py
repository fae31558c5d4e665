"""Language of each text, from piece probabilities summed over all ways to cut its words.

Every language has a unigram model over one public vocabulary of word pieces. The probability of a
word is the sum over all its segmentations, which the forward algorithm finds prefix by prefix on
the trie of the batch's distinct words, for all languages at once. Counting all segmentations
makes the score independent of how any one tokenizer would have cut a rare word.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirline.llm import pieces as P
from fhirline.llm.shared import unused
from fhirline.llm.words import ASCII_LOWER, LETTERS_AND_DIGITS, pieces, split_words
from fhirline.llm.worker_memory import free
from fhirline.session import ship_package
from fhirline.sources.tables import read_table

#: Expected number of training documents for each language; a language with fewer gives all it has.
SAMPLE_PER_LANGUAGE = 2000
#: Count that every piece gets beside those of the training texts.
SMOOTHING = 0.1
#: Longer words are scored in parts of this many bytes, so that no product underflows.
LONGEST_WORD = 48
UNDETERMINED = "und"

_LETTERS = LETTERS_AND_DIGITS & ~np.isin(np.arange(256), np.frombuffer(b"0123456789", np.uint8))


@dataclass
class LanguageModel:
    languages: list[str]
    vocabulary: list[bytes]
    probabilities: np.ndarray  # (pieces + 1 for any unknown character, languages)
    name: str = field(default_factory=lambda: uuid4().hex)


def train(labelled: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text",
          language_column: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from about `per_language` whole texts of each language, picked by a hash of their id.

    Rows without a text or language teach nothing. Without any labelled row the model knows no language.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"),
                           F.col(language_column).cast("string").alias("lang")).where("text is not null and lang is not null")
    found = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    # Pieces that span several words never occur within one.
    vocabulary, languages = [p for p in P.read_pieces(vocabulary_path) if P.WORD_START not in p[1:]], sorted(found)
    counts = np.full((len(vocabulary) + 1, len(languages)), SMOOTHING)
    if languages:
        share = F.create_map(*[F.lit(x) for k, n in found.items() for x in (k, min(1.0, per_language / n))])
        sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
        place = {p: i for i, p in enumerate(vocabulary)}
        with open(vocabulary_path, "rb") as file:
            proto = file.read()

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from sentencepiece import SentencePieceProcessor

            free()
            model = SentencePieceProcessor(model_proto=proto)
            size = model.get_piece_size()
            totals: dict[str, np.ndarray] = {}
            for batch in batches:
                for language, text in zip(batch.column("lang").to_pylist(), pc.utf8_lower(batch.column("text")).to_pylist()):
                    seen = totals.setdefault(language, np.zeros(size, np.int64))
                    seen += np.bincount(model.encode(text), minlength=size)[:size]
            for language, seen in totals.items():
                used = np.flatnonzero(seen)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(used), pa.string()), pa.array([model.id_to_piece(int(i)) for i in used], pa.string()),
                     pa.array(seen[used])], ["lang", "piece", "n"])

        column = {language: i for i, language in enumerate(languages)}
        per_piece = sample.select("lang", "text").mapInArrow(count, "lang string, piece string, n long") \
            .groupBy("lang", "piece").agg(F.sum("n").alias("n"))
        for language, piece, n in per_piece.toLocalIterator():
            if (at := place.get(piece.encode())) is not None:
                counts[at, column[language]] += n
    return LanguageModel(languages, vocabulary, counts / counts.sum(axis=0))


def word_scores(words: list[bytes], table: P.PieceTable, probabilities: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language, over all its segmentations."""
    parts, owner = [], []
    for i, word in enumerate(words):
        while len(word) > LONGEST_WORD:
            cut = LONGEST_WORD
            while cut > LONGEST_WORD - 4 and word[cut] & 0xC0 == 0x80:
                cut -= 1
            parts.append(word[:cut])
            owner.append(i)
            word = word[cut:]
        parts.append(word)
        owner.append(i)
    sums: deque = deque([np.ones((1, probabilities.shape[1]))], maxlen=table.lengths[-1] + 4)
    logs = np.zeros((len(parts), probabilities.shape[1]))
    for step in P.walk(parts, table):
        total = np.zeros((step.nodes, probabilities.shape[1]))
        for back, nodes, left, ids in step.endings:  # each node at most once for each length
            total[nodes] += sums[-back][left] * probabilities[ids]
        sums.append(total)
        logs[step.words] = np.log(np.maximum(total[step.at], 1e-300))
    out = np.zeros((len(words), probabilities.shape[1]))
    np.add.at(out, owner, logs)
    return out


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """`docs` with lang_pred (string) and lang_score (double), its probability against the others.

    A text that is null or has no letter gets `und` and 0, as does any text if the model knows no
    language. Languages that score the same go by name. All rows and columns stay, in place of any
    column of those two names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("lang_pred", "lang_score")
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)})
    shipped = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, lang_score: double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shipped.value
        table = P.PieceTable(model.vocabulary)
        memory = P.word_memory(model.name, len(model.languages), "float64")
        names = pa.array(model.languages)
        for batch in batches:
            best, sure = [np.empty(0, np.int64)], [np.empty(0)]
            for _, texts in pieces(batch):
                words = split_words(pc.utf8_lower(texts), _LETTERS, ASCII_LOWER)
                values, of = memory.values_of(words, lambda new: word_scores(P.marked(new), table, model.probabilities))
                sums = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values[of], axis=0)])
                total = np.diff(sums[words.first], axis=0)
                best.append(total.argmax(axis=1))
                sure.append(1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1))
            yield pa.StructArray.from_arrays([names.take(pa.array(np.concatenate(best))), pa.array(np.concatenate(sure))],
                                             ["lang_pred", "lang_score"])

    # Marked so that a filter on the language is not moved below, where every text would be scored once more.
    judged = F.when(has_letter(F.col(text_column)), score.asNondeterministic()(F.col(text_column)))
    both = unused(docs, "judged")
    return docs.withColumn(both, judged).withColumns({
        "lang_pred": F.coalesce(F.col(both)["lang_pred"], F.lit(UNDETERMINED)),
        "lang_score": F.coalesce(F.col(both)["lang_score"], F.lit(0.0))}).drop(both)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones.

    A document is held out when the CRC-32 of its id leaves 1 on division by 3.
    """
    docs = read_table(spark, data_dir, "documents").withColumn("_fold", F.crc32(F.col("doc_id").cast("string")) % 3)
    model = train(docs.where("_fold <> 1"), P.default_vocabulary())
    return identify(docs, model).select(
        "doc_id", F.coalesce(F.col("_fold") == 1, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))

"""From raw documents to token files, in five stages.

Each stage takes all documents that the one before it kept, as written and read back, and returns
the documents it keeps with their columns; the last returns what the token files hold. `run` applies
them to the documents table of a folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirline.llm import decontamination, language_id, mixing, near_dedup, token_files
from fhirline.llm.pieces import default_vocabulary
from fhirline.llm.shared import new_folder, saved, unused
from fhirline.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose language cannot be told (null, without letters); fill in languages that are missing.

    If no text has a language to learn from, only texts without letters go, and none is filled in.
    """
    model = language_id.train(docs, default_vocabulary())
    if not model.languages:
        return docs.where(language_id.has_letter(F.col("text")))
    judged = language_id.identify(docs, model)
    return judged.where(F.col("lang_pred") != language_id.UNDETERMINED) \
        .withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def _with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a key in a new column, and its name: the id and a hash of the text, since texts may share an id."""
    name = unused(docs, "document_key")
    return docs.withColumn(name, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))), name


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, and one of rows that repeat id and text.

    Texts without words and rows with a null id always stay.
    """
    keyed, key = _with_key(docs)
    dropped = near_dedup.near_duplicates(keyed.where("doc_id is not null"), key).where("not kept") \
        .select(F.col("doc_id").alias(key)).distinct()
    kept = keyed.join(dropped, key, "left_anti").drop(key)
    again = saved(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    if not again.isEmpty():
        repeated = kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        kept = kept.join(again, "doc_id", "left_anti").unionByName(repeated)
    return kept.select(docs.columns)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whatever their id; rows that repeat them go too."""
    keyed, key = _with_key(docs)
    found = decontamination.find_items(keyed, read_table(spark, sf_dir, "benchmark"), key)
    leaked = saved(found.select(F.col("doc_id").alias(key)).distinct(), "leaked")
    return keyed.join(leaked, key, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the words of each source up to its target; a document taken twice comes twice."""
    return mixing.mixed_texts(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids as files; (doc_id, start, n_tokens, ids_crc32) as read from them."""
    folder = new_folder(spark, "token-ids")
    files = token_files.write_token_files(docs, folder, token_files.default_tokenizer(), end_id=1)
    return token_files.read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_identified),
    ("near duplicates", keep_one_of_each),
    ("benchmarks", keep_clean_of_benchmarks),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`, each written as Parquet in the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs

"""Token ids of documents as binary files with random access to each document.

A folder holds `dictionary`, a zstandard dictionary trained on serialized id arrays, and files of
documents in ascending id order. A file is

    magic | SHA-256 of the dictionary | one zstandard frame per document | index | index size

where a frame holds the document's ids as little-endian unsigned integers of `width` bytes and the
index, an Arrow table, gives each document's id, frame position and number of ids. The shared
dictionary makes up for what a short text lacks in repetition, so each compresses well by itself.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fhirline.llm.pieces import WordMemory
from fhirline.llm.shared import new_folder, saved
from fhirline.llm.words import AS_IS, ASCII_LOWER, BETWEEN_SPACES, pieces, split_words
from fhirline.llm.worker_memory import kept
from fhirline.session import ship_package
from fhirline.sources.remote import map_file, open_store, write_file
from fhirline.sources.tables import read_table

MAGIC = b"TOKENIDS"
HEADER = len(MAGIC) + 32
#: Expected number of documents the dictionary is trained on, and its largest size in bytes.
DICTIONARY_DOCUMENTS = 2000
DICTIONARY_BYTES = 64 << 10
FILE_SCHEMA = "path string, first_id long, documents long, ids long"


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


#: Letters and digits (1) and marks (2) that never share a token. Marks that special tokens or
#: contractions contain are left out: those stay with their letters.
_APART = np.array([1 if b < 128 and chr(b).isalnum() else 2 * (b in b".,;:!?*%$&#()") for b in range(256)], np.uint8)


class Encoder:
    """Encodes texts word by word, remembering the ids of words seen before.

    It fits tokenizers that drop white space and let no token span it or a letter and a mark;
    then the ids of a text are those of its words, one after another.
    """

    WORDS = 750_000

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.ignores_case = self.tokenizer.encode("A Z").ids == self.tokenizer.encode("a z").ids
        self._forget()

    def _forget(self) -> None:
        self.memory, self.pool, self.used = WordMemory(2, "int64", 1 << 60), np.empty(1 << 16, np.uint32), 0

    def _new(self, words: list[bytes]) -> np.ndarray:
        """Encode words into the pool; (first, count) of each."""
        coded = [x.ids for x in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        counts = np.array([len(x) for x in coded], np.int64)
        ids = np.concatenate([np.array(x, np.uint32) for x in coded])
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool[:self.used], np.empty(self.used + 2 * len(ids), np.uint32)])
        self.pool[self.used:self.used + len(ids)] = ids
        firsts = self.used + np.cumsum(counts) - counts
        self.used += len(ids)
        return np.stack([firsts, counts], axis=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's begin (one more entry than texts)."""
        if len(self.memory.keys) > self.WORDS:
            self._forget()
        special = pc.any(pc.match_substring(texts, "<|")).as_py()  # special tokens keep their case
        words = split_words(texts, BETWEEN_SPACES, ASCII_LOWER if self.ignores_case and not special else AS_IS, _APART)
        if not len(words.hashes):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        values, of = self.memory.values_of(words, self._new)
        firsts, counts = values[of].T
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat(firsts - ends[:-1], counts) + np.arange(ends[-1])
        return self.pool[at], ends[words.first]


def _encoder(tokenizer: str) -> Encoder:
    """One encoder for each worker process, so that later tasks know the words of earlier ones."""
    return kept(hashlib.sha256(tokenizer.encode()).hexdigest(), lambda: Encoder(tokenizer))


def _serialized(ids: np.ndarray, end_id: int, width: int) -> bytes:
    return np.append(ids, np.uint32(end_id)).astype(f"<u{width}").tobytes()


def _train(docs: DataFrame, tokenizer: str, end_id: int, width: int) -> bytes:
    """Dictionary from a sample picked by a hash of the id; empty if there is too little to learn from."""
    rows = docs.select("doc_id").count()
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < DICTIONARY_DOCUMENTS / max(rows, 1) * 1_000_000)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in pieces(batch.column(0)):
                ids, ends = _encoder(tokenizer).encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_serialized(ids[a:b], end_id, width) for a, b in zip(ends, ends[1:])], pa.binary())], ["ids"])

    samples = [bytes(r[0]) for r in sample.select("text").mapInArrow(encode, "ids binary").toLocalIterator()]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Encode every text, append `end_id`, and write the ids under `folder` in ascending id order.

    Returns one row per file: path, first_id, documents, ids. Ids must be integers; a null id comes
    first. Null texts count as empty and hold only `end_id`. Rows that share an id are all written, ordered by
    their texts. An empty table gives a dictionary and no files. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    from tokenizers import Tokenizer

    width = 2 if max(Tokenizer.from_str(tokenizer).get_vocab_size() - 1, end_id) < 1 << 16 else 4
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    dictionary = _train(docs, tokenizer, end_id, width)
    write_file(f"{folder}/dictionary", bytes([width]) + dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, compressor = _encoder(tokenizer), _compressor(dictionary)
        path, position = f"{folder}/{uuid.uuid4().hex}.ids", HEADER
        numbers, starts, counts, stream = [], [], [], None
        for batch in batches:
            if stream is None and len(batch):
                store, inner = open_store(path)
                stream = store.open_output_stream(inner, compression=None)
                stream.write(MAGIC + hashlib.sha256(dictionary).digest())
            for row, texts in pieces(batch.column(1)):
                ids, ends = encoder.encode(texts)
                numbers += batch.column(0).slice(row, len(texts)).to_pylist()
                counts += (np.diff(ends) + 1).tolist()
                for a, b in zip(ends, ends[1:]):
                    starts.append(position)
                    position += stream.write(compressor.compress(_serialized(ids[a:b], end_id, width)))
        if stream is None:
            return
        index = pa.table({"doc_id": pa.array(numbers, pa.int64()), "position": pa.array(starts + [], pa.int64()),
                          "n_tokens": pa.array(counts, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as writer:
            writer.write_table(index)
        body = sink.getvalue()
        stream.write(body)
        stream.write(len(body).to_bytes(8, "little"))
        stream.close()
        yield pa.RecordBatch.from_pylist(
            [{"path": path, "first_id": numbers[0], "documents": len(numbers), "ids": sum(counts)}],
            pa.schema([("path", pa.string()), ("first_id", pa.int64()), ("documents", pa.int64()), ("ids", pa.int64())]))

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # The list of files is written at once: a task that runs again leaves a file that no list names.
    return saved(ordered.mapInArrow(write, FILE_SCHEMA), "token-file-list")


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
                                    write_dict_id=False, write_checksum=False)


class TokenFile:
    """One file of token ids, memory-mapped; documents are numbered from 0 in file order."""

    def __init__(self, path: str, dictionary: bytes):
        width, dictionary = dictionary[0], dictionary[1:]
        self.body = map_file(path)
        if self.body[:HEADER] != MAGIC + hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} was written with another dictionary")
        size = int.from_bytes(self.body[-8:], "little")
        self.end = len(self.body) - 8 - size
        self.index = pa.ipc.open_stream(self.body[self.end:-8]).read_all()
        self.positions = np.append(self.index["position"].to_numpy(), self.end)
        self.width, self.reader = width, zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def ids(self, i: int) -> np.ndarray:
        frame = self.body[self.positions[i]:self.positions[i + 1]]
        return np.frombuffer(self.reader.decompress(frame), f"<u{self.width}").astype("<u4")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) for each document of the listed files.

    start counts the ids of all documents before it; ids are little-endian unsigned 32-bit integers.
    """
    ship_package(files.sparkSession)
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first(), "last_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.withColumn("last_id", F.col("first_id")).select(
        "path", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = map_file(f"{folder}/dictionary")[:]
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path, dictionary)
                counts = file.index["n_tokens"].to_numpy()
                begins = start + np.cumsum(counts) - counts
                for a in range(0, len(counts), 1000):
                    part = file.index.slice(a, 1000)
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].combine_chunks(), pa.array(begins[a:a + 1000]), part["n_tokens"].combine_chunks(),
                         pa.array([file.ids(i).tobytes() for i in range(a, a + len(part))], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    return starts.repartition(max(1, files.count()), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents, and describe each document as read back from the files."""
    folder = new_folder(spark, "token-ids")
    files = write_token_files(read_table(spark, data_dir, "documents"), folder, default_tokenizer(), end_id=1)
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

"""Log-probabilities of texts under an n-gram model of words and word pairs.

The model is a trie of two levels in files that tasks map into memory, so a task holds no more than
the pages it reads. Words are numbered in the order of their hashes. The pairs of a word, its followers
in the trie, are offset by the word's own number, which makes the whole level one ascending sequence:
it is stored in Elias-Fano form and searched for the successor of a context and follower. A second
ascending sequence points to where each context's followers begin, and so tells how many it has.

Probabilities use absolute discounting: what the discount takes from the pairs of a context goes to all
words by their own frequency. Counts and files are made in ranges of keys with equal shares of the text;
the pairs of a very frequent word may spread over several.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirline.llm.elias_fano import EliasFano
from fhirline.llm.shared import new_folder, saved
from fhirline.llm.words import ASCII_LOWER, BETWEEN_SPACES, pieces, split_words
from fhirline.llm.worker_memory import kept
from fhirline.session import ship_package
from fhirline.sources.remote import map_file, write_file
from fhirline.sources.tables import read_table

DISCOUNT = 0.75
#: The token after the last word of every text.
END = np.uint64(0x5851F42D4C957F2D)
#: Probabilities are stored in steps of 1/2000 of a power of ten, rounded down.
STEPS = 2000
#: Distinct keys that a task gathers before it sends them on.
HELD_KEYS = 2_000_000
#: Points at which each range of words tells how its occurrences are spread.
POINTS = 256
RANGE_SCHEMA = "part int, path string, keys long, total long, points array<long>"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's words and then END, and where each text begins."""
    words = split_words(texts, BETWEEN_SPACES, ASCII_LOWER)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _pack(array: np.ndarray) -> bytes:
    """Compressed with equal bytes of all values side by side, which are alike in small numbers."""
    return zstandard.compress(np.ascontiguousarray(array.view(np.uint8).reshape(-1, array.itemsize).T).tobytes(), 1)


def _unpack(body: bytes, kind: type) -> np.ndarray:
    rows = np.frombuffer(zstandard.decompress(body), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(rows.T).view(kind).reshape(-1)


def count_keys(texts: DataFrame, keys_of: Callable[[pa.Array], np.ndarray], bounds: np.ndarray,
               write: Callable[[int, np.ndarray, np.ndarray], dict]) -> DataFrame:
    """Count the keys of all texts, and give those between each two bounds, ascending, to `write`.

    Returns what `write` returned, one row of RANGE_SCHEMA per range that has keys.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> pa.RecordBatch:
            keys, counts = _summed(*map(np.concatenate, zip(*held)))
            cuts = np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])
            rows = [(i, _pack(np.diff(keys[a:b], prepend=np.uint64(0))), _pack(counts[a:b]))
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["part", "keys", "counts"])

        held, size = [], 0
        for batch in batches:
            for _, some in pieces(batch.column(0)):
                keys, counts = np.unique(keys_of(some), return_counts=True)
                if len(keys):
                    held.append((keys, counts))
                    size += len(keys)
                if size > HELD_KEYS:
                    held = [_summed(*map(np.concatenate, zip(*held)))]
                    size = len(held[0][0])
                if size > HELD_KEYS // 2 and len(held) == 1:
                    yield sent()
                    held, size = [], 0
        if held:
            yield sent()

    def merge(group: pa.Table) -> pa.Table:
        keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        waiting: list = []
        for i in range(len(group)):
            waiting.append((np.cumsum(_unpack(group["keys"][i].as_py(), np.uint64), dtype=np.uint64), _unpack(group["counts"][i].as_py(), np.int64)))
            if i == len(group) - 1 or sum(len(k) for k, _ in waiting) > HELD_KEYS:
                keys, counts = _summed(*map(np.concatenate, zip((keys, counts), *waiting)))
                waiting = []
        row = write(group["part"][0].as_py(), keys, counts)
        return pa.Table.from_pylist([row], pa.schema([("part", pa.int32()), ("path", pa.string()), ("keys", pa.int64()),
                                                      ("total", pa.int64()), ("points", pa.list_(pa.int64()))]))

    parts = texts.mapInArrow(count, "part int, keys binary, counts binary")
    return saved(parts.groupBy("part").applyInArrow(merge, RANGE_SCHEMA), "model-files")


class Vocabulary:
    """The first level: every training word with its number and count."""

    def __init__(self, files: list, total: int):
        self.total, self.size = total, sum(f["keys"] for f in files)
        self.numbers = np.cumsum([0] + [f["keys"] for f in files])
        maps = [map_file(f["path"]) for f in files]
        self.hashes = [np.frombuffer(m, np.uint64, f["keys"]) for m, f in zip(maps, files)]
        self.counts = [np.frombuffer(m, np.int64, f["keys"], 8 * f["keys"]) for m, f in zip(maps, files)]
        self.bounds = np.array([h[0] for h in self.hashes[1:]], np.uint64)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number or -1, count) of ascending hashes."""
        number, count = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        cuts = np.concatenate([[0], np.searchsorted(hashes, self.bounds), [len(hashes)]])
        for own, counts, first, a, b in zip(self.hashes, self.counts, self.numbers, cuts, cuts[1:]):
            at = np.minimum(np.searchsorted(own, hashes[a:b]), len(own) - 1)
            found = np.flatnonzero(own[at] == hashes[a:b])
            number[a + found], count[a + found] = first + at[found], counts[at[found]]
        return number, count

    def count_of(self, numbers: np.ndarray) -> np.ndarray:
        """Counts of ascending word numbers."""
        cuts = np.searchsorted(numbers, self.numbers)
        return np.concatenate([np.empty(0, np.int64)] + [
            counts[numbers[a:b] - first] for counts, first, a, b in zip(self.counts, self.numbers, cuts, cuts[1:])])


class Pairs:
    """One file of the second level: the followers of a range of contexts."""

    def __init__(self, path: str, words: int):
        body = memoryview(map_file(path))
        self.words = np.uint64(words)
        self.first, self.last, ids, pointers = (int(x) for x in np.frombuffer(body, np.int64, 4))
        self.ids, self.begins = EliasFano(body[32:32 + ids]), EliasFano(body[32 + ids:32 + ids + pointers])
        self.steps = np.frombuffer(body, np.uint16, self.ids.count, 32 + ids + pointers)

    @staticmethod
    def encode(keys: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> list[bytes]:
        contexts = (keys // np.uint64(vocabulary.size)).astype(np.int64)
        first, last = int(contexts[0]), int(contexts[-1])
        ids = EliasFano.encode(keys - np.uint64(first * vocabulary.size), (last - first + 1) * vocabulary.size)
        begins = EliasFano.encode(np.searchsorted(contexts, np.arange(first, last + 2)), len(keys) + 1)
        share = (counts - DISCOUNT) / vocabulary.count_of(contexts)
        steps = np.minimum(np.ceil(-np.log10(share) * STEPS), 65_535).astype(np.uint16)
        return [np.array([first, last, len(ids), len(begins)], np.int64).tobytes(), ids, begins, steps.tobytes()]

    def followers(self, contexts: np.ndarray) -> np.ndarray:
        """How many followers of these contexts the file has."""
        at = contexts - self.first
        return (self.begins.value(at + 1) - self.begins.value(at)).astype(np.int64)

    def shares(self, keys: np.ndarray) -> np.ndarray:
        """Discounted share of each pair among its context's; 0 for pairs never seen."""
        at = self.ids.find(keys - np.uint64(self.first) * self.words)
        return np.where(at >= 0, 10.0 ** (self.steps[np.maximum(at, 0)] / -STEPS), 0.0)


class Model:
    """Both levels, as one task reads them."""

    def __init__(self, words: list, pairs: list, total: int):
        self.vocabulary = Vocabulary(words, total)
        self.pairs = [Pairs(f["path"], self.vocabulary.size) for f in pairs]

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Tokens, known tokens, base score and model score of each text."""
        hashes, first = tokens(texts)
        distinct, of = np.unique(hashes, return_inverse=True)
        number, count = self.vocabulary.look_up(distinct)
        alone = (count + 1) / (self.vocabulary.total + self.vocabulary.size + 1)
        share, left = np.zeros(len(hashes)), np.ones(len(hashes))  # of the context's pairs, and for all words
        inner = np.ones(len(hashes), bool)
        inner[first[:-1]] = False  # a text's first token has no context
        after = np.flatnonzero(inner)
        after = after[number[of[after - 1]] >= 0]
        if len(after):
            contexts, context = np.unique(number[of[after - 1]], return_inverse=True)
            followers = np.zeros(len(contexts), np.int64)
            seen = np.flatnonzero(number[of[after]] >= 0)
            size = np.uint64(self.vocabulary.size)
            keys, key = np.unique(number[of[after[seen] - 1]].astype(np.uint64) * size + number[of[after[seen]]].astype(np.uint64), return_inverse=True)
            shares = np.zeros(len(keys))
            for part in self.pairs:
                a, b = np.searchsorted(contexts, [part.first, part.last + 1])
                followers[a:b] += part.followers(contexts[a:b])
                a, b = np.searchsorted(keys, np.array([part.first, part.last + 1], np.uint64) * size)
                shares[a:b] += part.shares(keys[a:b])
            share[after[seen]] = shares[key]
            left[after] = (DISCOUNT * followers / self.vocabulary.count_of(contexts))[context]
        add = lambda values: np.add.reduceat(values, first[:-1])
        return [np.diff(first), add((count > 0)[of].astype(np.int64)), add(np.log10(alone)[of]), add(np.log10(share + left * alone[of]))]


def _bounds(words: list, parts: int) -> np.ndarray:
    """Pair keys that cut the text into `parts` of about the same size, inside frequent contexts if need be."""
    size, total = sum(f["keys"] for f in words), sum(f["total"] for f in words)
    number, before, places, masses = 0, 0, [], []
    for file in words:
        places += [number + p for p in file["points"]]
        masses += [before + file["total"] * (i + 0.5) / len(file["points"]) for i in range(len(file["points"]))]
        number, before = number + file["keys"], before + file["total"]
    places, masses = np.array(places), np.array(masses)
    word_at = lambda mass: int(places[min(np.searchsorted(masses, mass), len(places) - 1)])
    keys = set()
    for i in range(1, parts):
        word = word_at(total * i / parts)
        own = masses[places == word]
        inside = (total * i / parts - own[0]) / (own[-1] - own[0]) if own[-1] > own[0] else 0
        keys.add(word * size + (word_at(total * inside) if 0 < inside < 1 else 0))
    return np.array(sorted(keys), np.uint64)


def train(texts: DataFrame, folder: str) -> tuple[list, list, int]:
    """Write the model of the only column of `texts` under `folder`; (word files, pair files, tokens).

    The number of files follows the number of partitions that the texts are read in.
    """
    ship_package(texts.sparkSession)
    ranges = 1 << (texts.rdd.getNumPartitions() - 1).bit_length()

    def write_words(part: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        path, sums = f"{folder}/words-{part}-{uuid.uuid4().hex}", np.cumsum(counts)
        write_file(path, keys.tobytes(), counts.tobytes())
        points = np.searchsorted(sums, sums[-1] * (np.arange(POINTS) + 0.5) / POINTS)
        return {"part": part, "path": path, "keys": len(keys), "total": int(sums[-1]), "points": points.tolist()}

    listed = lambda files: [r.asDict() for r in files.orderBy("part").collect()]
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    words = listed(count_keys(texts, lambda some: tokens(some)[0], bounds, write_words))
    total = sum(f["total"] for f in words)
    if not words:
        return [], [], 0

    def pair_keys(some: pa.Array) -> np.ndarray:
        vocabulary = kept(folder, lambda: Vocabulary(words, total))
        hashes, first = tokens(some)
        distinct, of = np.unique(hashes, return_inverse=True)
        number = vocabulary.look_up(distinct)[0].astype(np.uint64)[of]
        inner = np.ones(len(hashes), bool)
        inner[first[:-1]] = False
        after = np.flatnonzero(inner)
        return number[after - 1] * np.uint64(vocabulary.size) + number[after]

    def write_pairs(part: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        path = f"{folder}/pairs-{part}-{uuid.uuid4().hex}"
        write_file(path, *Pairs.encode(keys, counts, kept(folder, lambda: Vocabulary(words, total))))
        return {"part": part, "path": path, "keys": len(keys), "total": int(counts.sum()), "points": []}

    return words, listed(count_keys(texts, pair_keys, _bounds(words, ranges), write_pairs)), total


def score_texts(docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row of `docs`.

    Both tables need the two columns. Words lie between ASCII white space, with A-Z in lower case; every text
    ends with a token of its own, so null and empty texts have one. base_score is the log10 probability by word
    counts alone, with one added to each. Without training texts every probability is 1.
    """
    spark = docs.sparkSession
    texts = lambda df: F.coalesce(df[text_column], F.lit("")).alias("text")
    folder = new_folder(spark, "language-model")
    words, pairs, total = train(training.select(texts(training)), folder)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = kept(f"{folder} model", lambda: Model(words, pairs, total))
        for batch in batches:
            for row, some in pieces(batch.column(1)):
                n, known, base, own = model.score(some)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(some)), pa.array(n), pa.array(known), pa.array(np.full(len(n), total)), pa.array(base), pa.array(own)],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), texts(docs)).mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of those whose id's CRC-32 doesn't leave 2 on division by 7."""
    docs = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    return score_texts(docs, docs.where(fold != 2)).select(
        "doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

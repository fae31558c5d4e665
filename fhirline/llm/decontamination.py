"""Benchmark items that reappear in documents, word for word or with small changes.

Every run of words as long as an item is a window with a SimHash fingerprint of 64 bits. Two
fingerprints at most RADIUS bits apart agree in at least one of RADIUS + 1 blocks of bits, so one
table per block finds every item within the radius. Windows found that way are then compared by the
weighted similarity of their five-word shingles. Shingles that many items of the whole benchmark share
weigh less in these items, and all others weigh the most. A window that holds too few of the benchmark's
shingles to reach that similarity gets no fingerprint; this bound loses nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirline.llm.shared import saved
from fhirline.llm.words import Words, mix, pieces, shingles, split_words
from fhirline.llm.worker_memory import free
from fhirline.session import ship_package
from fhirline.sources.tables import read_table

SIMILARITY = 0.8
#: Bits in which fingerprints of a match may differ. With a tenth of 40 to 200 words replaced, which is a
#: similarity of 0.8, none of 2,460 made-up passages differed in more than 20, and 1.3% in more than 15.
RADIUS = 20
_BITS = 64 // (RADIUS + 1)
BLOCKS = [_BITS * i for i in range(RADIUS + 1)]  # first bit of each block
_VALUES = 1 << _BITS
#: Items that one pass over the documents looks for; more items take more passes.
ITEMS_PER_PASS = 20_000
SHINGLE = 5


@dataclass
class Items:
    """Benchmark items of one length in words."""

    ids: list
    fingerprints: np.ndarray
    tables: np.ndarray  # (blocks, values of a block): bit i is set if item i has that value in the block
    shingles: list[dict[int, float]]
    weights: list[dict[int, float]]  # of each item's own shingles


def votes(hashes: np.ndarray) -> np.ndarray:
    """(words, 64): +1 for a set bit of a word's hash, -1 for a clear one."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.astype(np.int32) * 2 - 1


def fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1, bitorder="little").view("<u8")[:, 0]


def similarity(a: dict[int, float], b: dict[int, float]) -> float:
    """Weighted Jaccard similarity: the shared weight over all weight."""
    shared = sum(min(w, b.get(k, 0.0)) for k, w in a.items())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


def _weighted(hashes: list[int], weights: dict[int, float], rare: float) -> dict[int, float]:
    return {k: n * weights.get(k, rare) for k, n in Counter(hashes).items()}


def item_shingles(texts: pa.Array) -> list[np.ndarray]:
    """The shingles of each text, as often as they occur."""
    runs, first = shingles(split_words(pc.utf8_lower(texts.cast(pa.large_string()))), SHINGLE)
    return [runs[a:b] for a, b in zip(first, first[1:])]


def with_shared_shingles(items: DataFrame) -> DataFrame:
    """`items` (item, text) with `shared`: (shingle, items) for each of their shingles that several items have."""
    rows = saved(items.withColumn("row", F.monotonically_increasing_id()), "benchmark-items")

    @F.arrow_udf("array<long>")
    def distinct(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(own).view(np.int64) for own in item_shingles(texts)], pa.list_(pa.int64()))

    each = saved(rows.select("row", F.explode(distinct("text")).alias("shingle")), "benchmark-shingles")
    several = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("items")).where("items > 1")
    return rows.join(each.join(several, "shingle").groupBy("row").agg(F.collect_list(F.struct("shingle", "items")).alias("shared")), "row", "left") \
        .select("item", "text", "shared")


def _prepare(ids: list, texts: list[str], shared: list, n_items: int) -> tuple[dict[int, list[Items]], float, np.ndarray, float]:
    """Items by length, the weight of a shingle that no other item has, all their shingles in order,
    and the lightest shingle's weight against the heaviest."""
    column = pa.array(texts, pa.large_string())
    words, own = split_words(pc.utf8_lower(column)), [runs.tolist() for runs in item_shingles(column)]
    rare = 1 + np.log10(n_items + 1)
    weights = [dict.fromkeys(runs, rare) | {k % 2**64: 1 + np.log10((n_items + 1) / n) for k, n in several or []}
               for runs, several in zip(own, shared)]
    by_length: dict[int, list[int]] = {}
    for i, n in enumerate(words.counts.tolist()):
        if n:
            by_length.setdefault(n, []).append(i)
    groups: dict[int, list[Items]] = {}
    for n, members in by_length.items():
        for a in range(0, len(members), 64):
            some = members[a:a + 64]
            prints = fingerprints(np.stack([votes(words.hashes[words.first[i]:words.first[i + 1]]).sum(axis=0) for i in some]))
            tables = np.zeros((len(BLOCKS), _VALUES), np.uint64)
            for bit, value in enumerate(prints.tolist()):
                for block, at in enumerate(BLOCKS):
                    tables[block, value >> at & (_VALUES - 1)] |= np.uint64(1 << bit)
            groups.setdefault(n, []).append(Items(
                [ids[i] for i in some], prints, tables, [_weighted(own[i], weights[i], rare) for i in some], [weights[i] for i in some]))
    known = np.array(sorted({k for runs in own for k in runs}), np.uint64)
    return groups, rare, known, min((w for some in weights for w in some.values()), default=rare) / rare


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """The shingle of `size` words at each word, whatever text it runs into."""
    padded, out = np.concatenate([hashes, np.zeros(SHINGLE, np.uint64)]), hashes
    for j in range(1, SHINGLE):
        out = mix(out + (padded[j:j + len(hashes)] if j < size else np.uint64(0)))
    return out


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _search(words: Words, benchmark, threshold: float) -> dict[tuple[int, object], tuple[float, int, int]]:
    """(similarity, first word, words) of the best window for each text and item that match."""
    groups, rare, known, least = benchmark
    first, counts, best = words.first, words.counts, {}
    text = np.repeat(np.arange(len(counts)), counts)
    shared: dict[int, np.ndarray] = {}
    for length, parts in groups.items():
        run = min(length, SHINGLE)
        if run not in shared:
            shared[run] = np.concatenate([[0], np.cumsum(_among(_runs(words.hashes, run), known))])
        seen, needed = shared[run], threshold * least * (length - run + 1)
        places = max(0, len(words.hashes) - length + 1)
        begin = np.flatnonzero(seen[length - run + 1:][:places] - seen[:places] >= needed)
        begin = begin[begin + length <= first[text[begin] + 1]]
        short = np.flatnonzero((counts >= SHINGLE) & (counts < length))  # texts that end before the item does
        short = short[seen[first[short + 1] - run + 1] - seen[first[short]] >= needed]
        begin, size = np.concatenate([begin, first[short]]), np.concatenate([np.full(len(begin), length), counts[short]])
        for part in range(0, len(begin), 4096):
            starts, sizes = begin[part:part + 4096], size[part:part + 4096]
            spans = np.arange(length)
            inside = spans < sizes[:, None]
            at = np.where(inside, starts[:, None] + spans, 0)
            prints = fingerprints((votes(words.hashes[at].reshape(-1)).reshape(*at.shape, 64) * inside[:, :, None]).sum(axis=1))
            for items in parts:
                near = np.zeros(len(starts), np.uint64)
                for block, bit in enumerate(BLOCKS):
                    near |= items.tables[block][(prints >> np.uint64(bit)) & np.uint64(_VALUES - 1)]
                for i in np.flatnonzero(np.bitwise_or.reduce(near) >> np.arange(64, dtype=np.uint64) & np.uint64(1)):
                    some = np.flatnonzero(near >> np.uint64(i) & np.uint64(1))
                    for w in some[np.bitwise_count(prints[some] ^ items.fingerprints[i]) <= RADIUS]:
                        own, hashes = int(starts[w]), words.hashes[starts[w]:starts[w] + sizes[w]]
                        runs, _ = shingles(Words(words.data, hashes, hashes, hashes, np.array([0, len(hashes)])), SHINGLE)
                        score = similarity(_weighted(runs.tolist(), items.weights[i], rare), items.shingles[i])
                        key = int(text[own]), items.ids[i]
                        if score >= threshold and score > best.get(key, (0.0,))[0]:
                            best[key] = score, own - int(first[key[0]]), len(hashes)
    return best


def find_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text", threshold: float = SIMILARITY,
               items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words): the best window of each item in each document.

    Words are runs of letters and digits in lower case. Items and documents that are null or have no words
    match nothing; an item with fewer than five words counts as one shingle. The benchmark is read
    in blocks of items and may have any size; which items share a block changes no result. Of equally
    similar windows the first counts. Repeated rows of documents are reported each, texts are searched
    whole however long they are, and further columns of either table are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kinds = docs.schema[id_column].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, first_word long, n_words long"
    found = spark.createDataFrame([], schema)
    items = saved(with_shared_shingles(benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")).where("text is not null")), "benchmark")
    n_items, rows = items.count(), items.toLocalIterator()
    while block := list(islice(rows, items_per_pass)):
        prepared = spark.sparkContext.broadcast(_prepare(*map(list, zip(*block)), n_items))

        def search(batches: Iterator[pa.RecordBatch], prepared=prepared) -> Iterator[pa.RecordBatch]:
            free()
            for batch in batches:
                hits = []
                for row, some in pieces(batch.column(1)):
                    found = _search(split_words(pc.utf8_lower(some)), prepared.value, threshold)
                    hits += [(row + i, item, *window) for (i, item), window in found.items()]
                if hits:
                    rows, ids, scores, firsts, sizes = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(ids), pa.array(scores, pa.float64()),
                         pa.array(firsts, pa.int64()), pa.array(sizes, pa.int64())],
                        ["doc_id", "item_id", "similarity", "first_word", "n_words"])

        found = found.unionByName(texts.mapInArrow(search, schema))
    return found


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

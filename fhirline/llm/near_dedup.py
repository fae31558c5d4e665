"""Near-duplicate texts by consistent weighted sampling of their TF-IDF shingles.

Each text's five-word shingles carry weights: how often they occur, times how rare they are among
documents. Improved consistent weighted sampling draws SAMPLES shingles from a text so that two texts
draw the same one with a probability equal to their weighted Jaccard similarity. Samples in bands give
buckets of candidates. A bucket is never expanded into pairs: its members are compared with a few of
their number, no two texts are compared twice, linked ones not at all, and this goes on with other members while
rounds find many new links. Texts of buckets that still hold several classes are then grouped by their
rarest shingles: two alike texts share one of these, so no link between them is missed, however many
texts have a passage in common. Every link is verified on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirline.llm import bit_slices
from fhirline.llm.bloom import may_be_among
from fhirline.llm.shared import saved
from fhirline.llm.words import Words, mix, pieces, shingles, split_words
from fhirline.llm.worker_memory import free
from fhirline.operators.clusters import connected_components
from fhirline.session import ship_package
from fhirline.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: 16 bands of 4 samples: texts with a similarity of 0.8 meet in one with a probability of 0.9998.
BANDS, ROWS = 16, 4
SAMPLES = BANDS * ROWS
#: Document frequencies are counted for this many groups of shingles, by the top bits of their hash.
FREQUENCY_BITS = 18
SLICES = 64
#: Members of a bucket that the others are compared with in a round after the first.
LEADERS = 4
#: Rounds go on while at least this share of their comparisons links two classes.
WORTHWHILE = 0.01
#: Two texts are read and compared only if at most this many of their samples differ, by four bits
#: of each. At a similarity of 0.8, 12 differ on average, and more than 34 with a probability below 1e-9.
MOST_DIFFERENT = 34
PRINTS = [f"print_{i}" for i in range(4)]
#: Texts are counted for this many groups of shingles when the rarest are looked for, up to MOST_COUNTED.
COUNT_BITS = 24
MOST_COUNTED = 255

_random = np.random.Generator(np.random.PCG64(11))
_MULTIPLIERS = _random.integers(1, 2**63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
_grid = np.linspace(0, 30, 1 << 20)
#: Quantiles of the Gamma(2, 1) distribution.
_GAMMA = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + _grid) * np.exp(-_grid), _grid).astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)


def samples(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """SAMPLES draws from one weighted set of distinct hashes."""
    logs = np.log(weights).astype(np.float32)[:, None]
    least, drawn = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    for part in range(0, len(hashes), 1024):
        random = hashes[part:part + 1024, None] * _MULTIPLIERS
        r = _GAMMA[(random >> np.uint64(48)).view(np.int64)]
        c = _LOG_GAMMA[(random >> np.uint64(32)).view(np.int64) & 0xFFFF]
        shift = ((random >> np.uint64(16)).view(np.int64) & 0xFFFF).astype(np.float32) / np.float32(1 << 16)
        level = np.floor(logs[part:part + 1024] / r + shift)
        score = c - r * (level - shift + 1)
        best = score.argmin(axis=0)
        value = np.take_along_axis(score, best[None], 0)[0]
        better = value < least
        least[better] = value[better]
        own = mix(hashes[part + best] + np.take_along_axis(level, best[None], 0)[0].astype(np.int64).view(np.uint64))
        drawn[better] = own[better]
    return drawn


def _frequency_group(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FREQUENCY_BITS)).view(np.int64)


def rarity(texts: DataFrame) -> np.ndarray:
    """Weight of each group of shingles: 1 + log10 of all documents over those that hold one of the group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free()
        totals = np.zeros((1 << FREQUENCY_BITS) + SLICES, np.int64)  # each slice ends with its number of documents
        for batch in batches:
            for _, some in pieces(batch.column(0)):
                runs, first = shingles(split_words(pc.utf8_lower(some)), SHINGLE)
                text = np.repeat(np.arange(len(some)), np.diff(first))
                groups = np.unique(text << FREQUENCY_BITS | _frequency_group(runs)) & ((1 << FREQUENCY_BITS) - 1)
                table = totals.reshape(SLICES, -1)
                table[:, :-1] += np.bincount(groups, minlength=1 << FREQUENCY_BITS).reshape(SLICES, -1)
                table[:, -1] += len(some)
        yield from bit_slices.cut(totals, SLICES)

    merged = bit_slices.merge(texts.mapInArrow(count, bit_slices.SCHEMA), "int64", np.add)
    table = bit_slices.joined(merged, "int64", SLICES, (1 << FREQUENCY_BITS) // SLICES + 1).reshape(SLICES, -1)
    return (1 + np.log10((table[:, -1:].max() + 1) / (np.minimum(table[:, :-1], table[:, -1:].max()) + 1))).reshape(-1).astype(np.float32)


def _order_key(words: Words, salt: int) -> np.ndarray:
    """A hash of each text's words in their order."""
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hashes + mix(place.astype(np.uint64) + np.uint64(salt))), dtype=np.uint64)])
    return (sums[words.first[1:]] - sums[words.first[:-1]]).view(np.int64)


def sketches(docs: DataFrame, weights) -> DataFrame:
    """(doc_id, key_1, key_2, bands, print_0 to print_3) of every text with a word.

    Equal keys mean the same words in the same order; the prints hold four bits of every sample.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free()
        for batch in batches:
            for row, some in pieces(batch.column(1)):
                words = split_words(pc.utf8_lower(some))
                runs, first = shingles(words, SHINGLE)
                filled, bands = np.flatnonzero(words.counts), []
                prints = np.zeros((len(filled), 4), np.uint64)
                for at, i in enumerate(filled):
                    own, times = np.unique(runs[first[i]:first[i + 1]], return_counts=True)
                    drawn = samples(own, times * weights.value[_frequency_group(own)]).reshape(BANDS, ROWS)
                    nibbles = (drawn.reshape(4, 16) & np.uint64(15)) << (np.arange(16, dtype=np.uint64) * np.uint64(4))
                    prints[at] = np.bitwise_or.reduce(nibbles, axis=1)
                    band = np.arange(BANDS, dtype=np.uint64)
                    for j in range(ROWS):
                        band = mix(band + drawn[:, j])
                    bands.append(band.view(np.int64))
                flat = np.concatenate(bands) if bands else np.empty(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(filled + row)), pa.array(_order_key(words, 1)[filled]), pa.array(_order_key(words, 2)[filled]),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1) * BANDS, pa.int32()), pa.array(flat)),
                     *(pa.array(np.ascontiguousarray(c).view(np.int64)) for c in prints.T)],
                    ["doc_id", "key_1", "key_2", "bands", *PRINTS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"doc_id {kind}, key_1 long, key_2 long, bands array<long>, " + ", ".join(f"{c} long" for c in PRINTS))


def different_samples(other: str) -> Column:
    """How many samples differ between a row's prints and those in the struct column `other`."""
    total = F.lit(0)
    for name in PRINTS:
        bits = F.col(name).bitwiseXOR(F.col(f"{other}.{name}"))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        total = total + F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return total


def similarities(first: pa.Array, second: pa.Array, weights: np.ndarray) -> list[float]:
    """The larger of the weighted and the plain Jaccard similarity of each two texts' shingles.

    A passage that a large group of copies shares counts as common and loses weight, which would push
    the members of that very group apart; their plain similarity still links them.
    """
    sides, out = [], []
    for texts in (first, second):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        sides.append(shingles(split_words(pc.utf8_lower(texts)), SHINGLE))
    (a, a_first), (b, b_first) = sides
    for i in range(len(first)):
        own, other = a[a_first[i]:a_first[i + 1]], b[b_first[i]:b_first[i + 1]]
        keys, at = np.unique(np.concatenate([own, other]), return_inverse=True)
        left, right = np.bincount(at[:len(own)], minlength=len(keys)), np.bincount(at[len(own):], minlength=len(keys))
        least, most, weight = np.minimum(left, right), np.maximum(left, right), weights[_frequency_group(keys)]
        out.append(max(float(least @ weight) / max(float(most @ weight), 1e-9), float(least.sum() / max(most.sum(), 1))))
    return out


def _count_group(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNT_BITS)).view(np.int64)


def holders(texts: DataFrame) -> np.ndarray:
    """How many texts hold a shingle of each group; MOST_COUNTED stands for any larger number."""

    def add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.minimum(a.astype(np.uint16) + b, MOST_COUNTED).astype(np.uint8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free()
        totals = np.zeros(1 << COUNT_BITS, np.uint8)
        for batch in batches:
            for _, some in pieces(batch.column(0)):
                runs, first = shingles(split_words(pc.utf8_lower(some)), SHINGLE)
                text = np.repeat(np.arange(len(some)), np.diff(first))
                groups = np.unique(text << COUNT_BITS | _count_group(runs)) & ((1 << COUNT_BITS) - 1)
                groups, times = np.unique(groups, return_counts=True)
                totals[groups] = add(totals[groups], np.minimum(times, MOST_COUNTED))
        yield from bit_slices.cut(totals, SLICES)

    merged = bit_slices.merge(texts.mapInArrow(count, bit_slices.SCHEMA), "uint8", add)
    return bit_slices.joined(merged, "uint8", SLICES, (1 << COUNT_BITS) // SLICES)


def rarest_shingles(texts: DataFrame, counts, weights, threshold: float) -> DataFrame:
    """(text_id, label, shingle, left, total, left_weight, total_weight): the shingles of which two alike texts share one.

    All texts order their shingles alike, rare ones first. What two texts share lies at or after the
    first shingle they share, so `left`, the number from a shingle to the end, bounds it, as does
    `left_weight` by weight. Shingles with too little left for `threshold`, or in one text only, are left out.
    """

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free()
        for batch in batches:
            for row, some in pieces(batch.column(2)):
                runs, first = shingles(split_words(pc.utf8_lower(some)), SHINGLE)
                rows, keys, sizes = [], [], []
                for i in range(len(some)):
                    own, times = np.unique(runs[first[i]:first[i + 1]], return_counts=True)
                    held = counts.value[_count_group(own)]
                    order = np.argsort(held, kind="stable")  # equally rare ones stay in the order of their hashes
                    own, times, held = own[order], times[order], held[order]
                    sums = np.stack([times, times * weights.value[_frequency_group(own)].astype(np.float64)])
                    left = np.cumsum(sums[:, ::-1], axis=1)[:, ::-1]
                    total = sums.sum(axis=1, keepdims=True)
                    at = np.flatnonzero((left >= (threshold - 1e-6) * total).any(axis=0) & (held > 1))
                    rows.append(np.full(len(at), row + i))
                    keys.append(own[at].view(np.int64))
                    sizes.append(np.stack([left[0, at], np.full(len(at), total[0, 0]), left[1, at], np.full(len(at), total[1, 0])]))
                at = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(np.concatenate(keys)),
                     *(pa.array(c.astype(np.float32)) for c in np.concatenate(sizes, axis=1))],
                    ["text_id", "label", "shingle", "left", "total", "left_weight", "total_weight"])

    kind = texts.schema["text_id"].dataType.simpleString()
    return texts.select("text_id", "label", "text").mapInArrow(
        rarest, f"text_id {kind}, label {kind}, shingle long, left float, total float, left_weight float, total_weight float")


def sharing_rare_shingles(rare: DataFrame, threshold: float) -> DataFrame:
    """(a, b, class_1, class_2): every two texts of different classes that may reach `threshold`, from `rarest_shingles`."""
    shared = rare.groupBy("shingle").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x <> y").select("shingle")
    rare = saved(rare.join(shared, "shingle", "left_semi"), "rare-shingles")
    share = (threshold - 1e-6) / (1 + threshold)  # alike texts have at least this share of both totals in common
    enough = [F.least(f"a.{left}", f"b.{left}") >= share * (F.col(f"a.{total}") + F.col(f"b.{total}"))
              for left, total in (("left", "total"), ("left_weight", "total_weight"))]
    return rare.alias("a").join(rare.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.text_id") < F.col("b.text_id"))
                                & (F.col("a.label") != F.col("b.label")) & (enough[0] | enough[1])).select(
        F.col("a.text_id").alias("a"), F.col("b.text_id").alias("b"),
        F.least("a.label", "b.label").alias("class_1"), F.greatest("a.label", "b.label").alias("class_2")).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id, kept) for each row: class_id is the least doc_id of all texts linked to it.

    Words are runs of letters and digits in lower case; a text of fewer than five is one shingle. Texts
    without words, null ones among them, link to nothing and are classes of their own. A null doc_id
    has a null class and is kept. Rows that repeat the doc_id that stays are kept with it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    named = docs.where("doc_id is not null")
    weights = spark.sparkContext.broadcast(rarity(named.select("text")))
    sketched = saved(sketches(named, weights), "sketches")
    texts = saved(sketched.groupBy("key_1", "key_2").agg(F.min("doc_id").alias("text_id"), F.first("bands").alias("bands"),
                                                             *(F.first(c).alias(c) for c in PRINTS)), "distinct-texts")
    buckets = texts.select("text_id", *PRINTS, F.posexplode("bands").alias("band", "value")).select(
        "text_id", *PRINTS, F.xxhash64("band", "value").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("text_id").alias("a"), F.max("text_id").alias("b")).where("a <> b").select("bucket")
    members = saved(buckets.join(shared, "bucket"), "buckets")
    candidates = members.select(F.col("text_id").alias("doc_id")).distinct()
    bodies = saved(named.where(may_be_among(candidates, "doc_id")).join(candidates, "doc_id", "left_semi")
                   .dropDuplicates(["doc_id"]), "candidates")

    @F.arrow_udf("double")
    def similarity(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array([s for i in range(0, len(first), 256)
                         for s in similarities(first.slice(i, 256), second.slice(i, 256), weights.value)], pa.float64())

    side = lambda c: bodies.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))

    def verified(pairs: DataFrame) -> DataFrame:
        return saved(pairs.join(side("a"), "a").join(side("b"), "b").where(similarity("text_a", "text_b") >= threshold)
                     .select("class_1", "class_2").distinct(), "links")

    def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
        # Only classes that a link joins are merged, so late rounds search a small graph.
        ends = links.select(F.explode(F.array("class_1", "class_2")).alias("old"), F.struct("class_1", "class_2").alias("link"))
        merged = connected_components(ends, "old").select("old", F.col("label").alias("new"))
        return saved(labels.join(merged, labels["label"] == merged["old"], "left").select(
            "text_id", F.coalesce("new", "label").alias("label")), "classes")

    labels, compared, turn = candidates.select(F.col("doc_id").alias("text_id"), F.col("doc_id").alias("label")), None, 0
    while True:
        rows = members.join(labels, "text_id")
        # One order for all buckets, so that a large group has the same leaders in each and few pairs.
        order = F.xxhash64("text_id", F.lit(turn))
        leaders = rows.groupBy("bucket", F.pmod(order, F.lit(LEADERS if turn else 1)).alias("part")).agg(
            F.min_by(F.struct("text_id", "label", *PRINTS), order).alias("leader")).select("bucket", "leader")
        alike = (F.col("label") != F.col("leader.label")) & (different_samples("leader") <= MOST_DIFFERENT)
        pairs = rows.join(leaders, (rows["bucket"] == leaders["bucket"]) & alike).select(
            F.least("text_id", "leader.text_id").alias("a"), F.greatest("text_id", "leader.text_id").alias("b"),
            F.least("label", "leader.label").alias("class_1"), F.greatest("label", "leader.label").alias("class_2")).distinct()
        pairs = saved(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), "pairs")
        links = verified(pairs)
        labels = joined(labels, links)
        pairs = pairs.select("a", "b")
        compared = pairs if compared is None else compared.unionByName(pairs)
        turn += 1
        if turn > 1 and links.count() <= WORTHWHILE * pairs.count():
            break

    # The first leader of a bucket of two has met the other text; larger buckets can hold pairs that never met.
    rows = members.join(labels, "text_id")
    unsettled = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("x"), F.max("label").alias("y")) \
        .where("n > 2 and x <> y").select("bucket")
    left = saved(rows.join(unsettled, "bucket", "left_semi").select("text_id", "label").distinct()
                 .join(bodies.withColumnRenamed("doc_id", "text_id"), "text_id"), "unsettled")
    counts = spark.sparkContext.broadcast(holders(left.select("text")))
    pairs = sharing_rare_shingles(rarest_shingles(left, counts, weights, threshold), threshold)
    labels = joined(labels, verified(saved(pairs.join(compared, ["a", "b"], "left_anti"), "pairs")))

    classes = saved(texts.join(labels, "text_id", "left").select("key_1", "key_2", F.coalesce("label", "text_id").alias("class_id")), "text-classes")
    worded = sketched.select("doc_id", "key_1", "key_2").join(classes, ["key_1", "key_2"]).select("doc_id", "class_id")
    wordless = docs.where(F.col("doc_id").isNull() | ~has_word(F.col("text"))).select("doc_id", F.col("doc_id").alias("class_id"))
    return worded.unionByName(wordless).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def has_word(text):
    """Column: whether the text has a letter, a digit or any character beyond ASCII."""
    return F.coalesce(text.rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"), F.lit(False))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, and which one stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"))

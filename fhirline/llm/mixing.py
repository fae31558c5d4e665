"""A mix of sources in given proportions, drawn in blocks of words.

The words of a source, document after document, are packed into blocks of one length. A source's
target fixes how many blocks the whole mix takes from it. Each output shard then draws how many of its
blocks come from which source: a multinomial draw by what the sources have left, so every shard is a
small sample of the mix. The draw numbers a source's slots shard by shard, and each slot leads, through
the source's own pseudorandom permutation of block numbers, to one block: every block is taken once
before any is taken again. Slots and blocks meet in a join on the block number, so a source with a third
of all rows is dealt out like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fhirline.llm.shared import saved, unused
from fhirline.llm.words import AS_IS, BETWEEN_SPACES, mix, pieces, split_words
from fhirline.llm.worker_memory import free
from fhirline.operators.sequences import sequence_numbers
from fhirline.session import ship_package
from fhirline.sources.tables import read_table

#: Sources in order of their names share all words by these weights, repeated from the start.
WEIGHTS = (5, 2, 1)
#: How often the mix may repeat a source.
MOST_REPEATS = 3
BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
#: Shards that one task draws for.
_SHARDS_PER_TASK = 1024
#: Documents whose places in their source are counted together.
_RUN = 2000


def word_count(text: str):
    """Column: how many runs of characters other than ASCII white space the text has; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, number, source_size, target): what each source gives, in words.

    Targets share the words of all sources by weight. A target stops at `most_repeats` times its
    source's size, and the others share what it leaves, until none is above.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size")).withColumns(
        {"_all": F.lit(0), "_unnamed": F.col("source").isNull()})
    numbered = sequence_numbers(sizes, "_all", ["_unnamed", "source"], "number").drop("_all", "_unnamed")
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1)
    table = saved(numbered.withColumn("weight", weight.cast("double")), "sources")
    limit, unit, above = F.col("source_size") * most_repeats, 0.0, -1
    while True:  # each pass either finds another source at its limit or ends
        full = F.col("weight") * unit >= limit
        words, fixed, free, count = table.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum(F.when(full, limit)), F.lit(0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)), F.count_if(full)).first()
        if count == above or not free:
            break
        above, unit = count, (words - fixed) / free
    return table.select("source", "number", "source_size", F.least(F.col("weight") * unit, limit.cast("double")).alias("target"))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of range(size), chosen by `key`, puts each index.

    A Feistel network permutes the next larger power of four; values beyond the range go on through it.
    """
    index, size, key = (np.asarray(x).astype(np.uint64) for x in (index, size, key))
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2).astype(np.float64)) / 2)).astype(np.uint64)
    out, todo = index.copy(), np.arange(len(index))
    while len(todo):
        bits, secret = half[todo], key[todo]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left, right = out[todo] >> bits, out[todo] & mask
        for turn in range(4):
            left, right = right, left ^ (mix(right + mix(secret + np.uint64(turn))) & mask)
        out[todo] = left << bits | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def source_counts(left: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """A multinomial draw of `size` slots from sources by the slots they have left, and never more than these."""
    counts = np.zeros_like(left)
    while missing := size - int(counts.sum()):
        free = left - counts
        counts += np.minimum(rng.multinomial(missing, free / free.sum()), free)
    return counts


def deal_slots(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """(number, blocks, shard, first, count): the run of each source's slots that every shard draws.

    `sources` has number, blocks and slots. One task deals all slots to groups of shards, holding a few
    numbers for each source; then each group deals what it got to its own shards.
    """

    def deal(frame: pd.DataFrame, sizes: list[int], keys: list[int], rng: np.random.Generator) -> Iterator[pd.DataFrame]:
        frame = frame.sort_values("number")
        first, left = frame["first"].to_numpy().copy(), frame["count"].to_numpy().copy()
        for key, size in zip(keys, sizes):
            counts = source_counts(left, size, rng)
            some = counts > 0
            yield pd.DataFrame({"number": frame["number"][some], "blocks": frame["blocks"][some], "shard": key,
                                "first": first[some], "count": counts[some]})
            first, left = first + counts, left - counts

    def sizes_of(total: int, size: int) -> list[int]:
        return [min(size, total - done) for done in range(0, total, size)]

    def to_groups(frame: pd.DataFrame) -> pd.DataFrame:
        sizes = sizes_of(int(frame["count"].sum()), shard_blocks * _SHARDS_PER_TASK)
        return pd.concat(deal(frame, sizes, list(range(len(sizes))), np.random.default_rng([seed, 0])))

    def to_shards(frame: pd.DataFrame) -> pd.DataFrame:
        sizes, group = sizes_of(int(frame["count"].sum()), shard_blocks), int(frame["shard"].iloc[0])
        keys = [group * _SHARDS_PER_TASK + i for i in range(len(sizes))]
        return pd.concat(deal(frame, sizes, keys, np.random.default_rng([seed, 1, group])))

    schema = "number int, blocks long, shard long, first long, count long"
    all_slots = sources.where("slots > 0").select("number", "blocks", F.lit(0).cast("long").alias("first"), F.col("slots").alias("count"))
    return all_slots.groupBy().applyInPandas(to_groups, schema).groupBy("shard").applyInPandas(to_shards, schema)


def draw_mix(rows: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """Which words the mix takes from each row of `rows` (row, doc_id, source, size), and for which shards.

    Returns row, doc_id, size, source_size, target, parts: ranges of word numbers with how often the mix
    takes them and the shard of each time (array of first, end, times, shards). `row` tells rows apart and
    must not change when read again. A row without words has no parts. The draw depends on the rows, the
    seed and the sizes of blocks and shards alone.
    """
    spark = rows.sparkSession
    ship_package(spark)
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = saved(source_targets(rows).withColumn("blocks", blocks).withColumn(
        "slots", F.when(F.col("source_size") > 0, F.round(F.col("target") * blocks / F.col("source_size"))).otherwise(0).cast("long")),
        "source-targets")
    shards = max(1, -(-(sources.agg(F.sum("slots")).first()[0] or 0) // shard_blocks))

    @F.pandas_udf("long")
    def block_of(slot: pd.Series, blocks: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series(permuted(slot % blocks, blocks, mix(number.to_numpy().astype(np.uint64) + np.uint64(seed << 32))))

    dealt = deal_slots(sources, shard_blocks, seed)
    # A row here becomes hundreds of slots, so the number of tasks follows the slots, not the rows.
    drawn = dealt.repartition(shards // 16 + 1, "number", "shard").select(
        "number", "blocks", "shard", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1)).alias("slot")).select(
        "number", "shard", "slot", block_of("slot", "blocks", "number").alias("block")).groupBy("number", "block").agg(
        F.count(F.lit(1)).alias("times"), F.sort_array(F.collect_list(F.struct("slot", "shard")))["shard"].alias("shards"))

    # Where each row's words begin in its source: inside a run of rows, then run after run.
    runs = max(1, rows.count() // _RUN)
    numbered = rows.join(sources.select("source", "number", "source_size", "target"), rows["source"].eqNullSafe(sources["source"])) \
        .drop("source").withColumn("_run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    lengths = numbered.groupBy("number", "_run").agg(F.sum("size").alias("_length"))
    run_starts = lengths.select("number", "_run", F.coalesce(
        F.sum("_length").over(before("_run").partitionBy("number")), F.lit(0)).alias("_run_start"))
    placed = numbered.withColumn("_start", F.coalesce(
        F.sum("size").over(before("doc_id", "size", "row").partitionBy("number", "_run")), F.lit(0))) \
        .join(run_starts, ["number", "_run"]).withColumn("start", F.col("_start") + F.col("_run_start"))

    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    cut = placed.where("size > 0").select("row", "number", "start", "size", F.explode(
        F.sequence(F.floor(F.col("start") / block_words), last)).alias("block")).join(drawn.hint("merge"), ["number", "block"])
    first = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    end = F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size"))
    parts = cut.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(first.alias("first"), end.alias("end"), "times", "shards"))).alias("parts"))
    return numbered.join(parts, "row", "left").select("row", "doc_id", "size", "source_size", "target", "parts")


def mixed_texts(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as documents, with the columns of `docs`: doc_id, text, source, n_chars and any others.

    A document whose words are taken several times comes as often; a row's text holds the words taken
    that time, with the white space between them. Documents that the mix takes nothing from are left out,
    and so are those without words. Texts stay whole and lie in the shard that drew their first words; each
    shard is in one partition. Repeated rows are mixed as rows of their own; other columns may have any name.
    """
    names = docs.columns
    row, size, ranges_of, shard = (unused(docs, name) for name in ("mix_row", "mix_size", "mix_parts", "mix_shard"))
    kept = saved(docs.withColumns({row: F.monotonically_increasing_id(), size: word_count("text")}), "mix-input")
    parts = draw_mix(kept.select(F.col(row).alias("row"), "doc_id", "source", F.col(size).alias("size")), seed=seed) \
        .where("parts is not null").select(F.col("row").alias(row), F.col("parts").alias(ranges_of))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free()
        for batch in batches:
            for start, some in pieces(batch.column("text")):
                words = split_words(some, BETWEEN_SPACES, AS_IS)
                rows, texts, shards = [], [], []
                for i, ranges in enumerate(batch.column(ranges_of).slice(start, len(some)).to_pylist()):
                    own = words.first[i]
                    for turn in range(1, max(r["times"] for r in ranges) + 1):
                        joined: list[list[int]] = []
                        for r in ranges:
                            if r["times"] >= turn and joined and joined[-1][1] == r["first"]:
                                joined[-1][1] = r["end"]
                            elif r["times"] >= turn:
                                joined.append([r["first"], r["end"]])
                        rows.append(start + i)
                        shards.append(next(r["shards"][turn - 1] for r in ranges if r["times"] >= turn))
                        texts.append("\n".join(
                            words.data[words.begin[own + a]:words.end[own + b - 1]].tobytes().decode() for a, b in joined))
                at = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts, pa.string()) if name == "text" else batch.column(name).take(at) for name in names] + [pa.array(shards, pa.int64())],
                    [*names, shard])

    schema = T.StructType([*docs.schema.fields, T.StructField(shard, T.LongType())])
    mixed = kept.join(parts, row).select(*names, ranges_of).mapInArrow(take, schema).repartition(shard).sortWithinPartitions(shard)
    if "n_chars" in names:
        mixed = mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(names)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, and the output shards they go to."""
    docs = read_table(spark, data_dir, "documents")
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", word_count("text").alias("size")), "sizes")
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda total, p: total + p["times"] * (p["end"] - p["first"]))
    shards = F.array_sort(F.array_distinct(F.flatten("parts.shards")))
    return draw_mix(rows).select("doc_id", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).alias("taken"), shards.alias("shards"))

"""Repairing conversations: which turns to keep, rename, delete or insert, and what then remains.

Turns are range-partitioned in their order and gathered into blocks, one for nearly every
conversation. A conversation that is long, or lies across partitions, has several: each is summed up
by a small table of costs between states, the tables fix the states at the blocks' borders, and every
block is then solved by itself (see `turn_edits`). So no task ever holds a whole long conversation;
only its report, whose hash runs over all its text, streams through one task, block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fhirline.llm.shared import saved
from fhirline.llm.turn_edits import EMPTY, FOLLOWING, USER, borders, cost_of, edits_of, summary
from fhirline.session import ship_package

SPACES = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
LEGAL_PAIRS = ("su", "ua", "au")
#: A block ends after this many turns or characters, whichever comes first; texts are never cut.
BLOCK_TURNS, BLOCK_CHARACTERS = 4096, 1 << 22
#: Blocks leave a task in batches of about this many characters.
BATCH_CHARACTERS = 1 << 20

_BLOCK = "block long, alone boolean, turns array<long>, roles array<string>, texts array<string>, digests array<binary>, again array<int>"
_REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def _blocks(turns: DataFrame) -> DataFrame:
    """Runs of turns in order, as _BLOCK. `alone`: the block surely holds its whole conversation.

    `again` lists the turns whose role and text occurred earlier in the same conversation and partition.
    """
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_BLOCK}"

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ready, size = TaskContext.get().partitionId() << 32, [], 0

        def runs() -> Iterator[tuple]:
            rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns[:4])))
            complete, run = False, None  # the first conversation may have begun in the partition before
            for conversation, its_rows in groupby(rows, key=lambda row: row[0]):
                if run is not None:
                    yield conversation_of_run, complete, run
                    complete = True
                conversation_of_run, run, seen, characters = conversation, ([], [], [], [], []), set(), 0
                for _, turn, role, text in its_rows:
                    if len(run[0]) >= BLOCK_TURNS or characters >= BLOCK_CHARACTERS:
                        yield conversation, False, run
                        complete, run, characters = False, ([], [], [], [], []), 0
                    digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
                    if digest in seen:
                        run[4].append(len(run[0]))
                    seen.add(digest)
                    characters += len(text)
                    for values, value in zip(run, (turn, role, text, digest)):
                        values.append(value)
            if run is not None:
                yield conversation_of_run, False, run  # it may go on in the next partition

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*ready), types)], names)

        names = ["conv_id", *(field.split()[0] for field in _BLOCK.split(", "))]
        types = [None, pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()),
                 pa.list_(pa.binary()), pa.list_(pa.int32())]
        for conversation, alone, run in runs():
            number += 1
            ready.append((conversation, number, alone, *run))
            size += sum(map(len, run[2])) + 64 * len(run[0])
            if size >= BATCH_CHARACTERS:
                yield batch()
                ready, size = [], 0
        if ready:
            yield batch()

    # The last key spreads turns that are copies of one another; of the text only its beginning is sampled.
    order = ["conv_id", "turn", "role", F.left("text", F.lit(100)), F.xxhash64("text"), F.monotonically_increasing_id()]
    keyed = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.select("*", *(c.alias(f"_{i}") for i, c in enumerate(order[3:])))
    keys = ["conv_id", "turn", "role", "_0", "_1", "_2"]
    return saved(keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(gather, schema), "turn-blocks")


def kinds_of(roles: list[str], texts: list[str], again: list[int]) -> tuple[str, int, int, int]:
    """One letter a turn, as `turn_edits` reads them, and how many are blank, repeats or broken off."""
    repeats, kinds, counts = set(again), [], [0, 0, 0]
    for i, (role, text) in enumerate(zip(roles, texts)):
        body = text.rstrip(SPACES)
        fault = 0 if not body else 1 if i in repeats else 2 if not body.endswith(SENTENCE_ENDS) else None
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        if fault is not None:
            counts[fault] += 1
            letter = letter.upper() if fault == 2 else "x"
        kinds.append(letter)
    return "".join(kinds), *counts


def _with_borders(blocks: DataFrame) -> DataFrame:
    """Blocks of conversations in several pieces, with all their repeats and the states at their borders."""
    each = blocks.select("conv_id", "block", F.posexplode("digests").alias("at", "digest")) \
        .select("block", F.struct("block", "at").alias("place"), F.struct("conv_id", "digest").alias("turn"))
    first = each.groupBy("turn").agg(F.min("place").alias("first"))
    again = each.join(first, "turn").where("place > first").groupBy("block").agg(F.collect_list("place.at").alias("again"))
    whole = blocks.drop("again", "digests").join(again, "block", "left") \
        .withColumn("again", F.coalesce("again", F.array().cast("array<int>")))

    @F.pandas_udf("array<long>")
    def summed(roles: pd.Series, texts: pd.Series, again: pd.Series) -> pd.Series:
        return pd.Series([summary(kinds_of(*block)[0]) for block in zip(roles, texts, again)])

    def states(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        start, end = zip(*borders([list(s) for s in rows["summary"]]))
        return pd.DataFrame({"block": rows["block"].to_numpy(), "start": start, "end": pd.array(end, "Int32")})

    found = whole.select("conv_id", "block", summed("roles", "texts", "again").alias("summary")) \
        .groupBy("conv_id").applyInPandas(states, "block long, start int, end int")
    return whole.join(found, "block")


def solved_blocks(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conv_id, block, turns, roles, texts, again, start, end) for whole conversations, and for pieces."""
    ship_package(turns.sparkSession)
    blocks = _blocks(turns)
    columns = ["conv_id", "block", "turns", "roles", "texts", "again", "start", "end"]
    whole = blocks.where("alone").withColumns({"start": F.lit(EMPTY), "end": F.lit(None).cast("int")})
    return whole.select(columns), _with_borders(blocks.where("not alone")).select(columns)


def apply_edits(roles: list[str], edits: str, state: int) -> Iterator[tuple[int | None, str, str]]:
    """(turn's place or None for a new one, edit, role) of each turn that `edits` leave or insert."""
    at = 0
    for edit in edits:
        if edit in "IR":
            state = FOLLOWING[state]
            role = "user" if state == USER else "assistant"
        elif edit == "K":
            role = roles[at]
            state = {"s": 1, "u": 2, "a": 3}[role[0]]
        if edit != "D":
            yield None if edit == "I" else at, edit, role
        at += edit != "I"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):  # one block at a time becomes Python objects
            yield tuple(column[i].as_py() for column in batch.columns)


def repair(turns: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, block, place, turn, role, text, edit), in order of block and place.

    `turns` holds conv_id, turn, role and text; other columns are not read. Turns stand in order of turn,
    nulls first, then of role and text. A null role or text counts as empty. New turns have a null turn
    and an empty text. Conversations of which nothing remains have no rows, nor has an empty table.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, block, numbers, roles, texts, again, start, end in _rows(batches):
            edits = edits_of(kinds_of(roles, texts, again)[0], start, end)
            rows = [(conversation, block, place, None if at is None else numbers[at], role, "" if at is None else texts[at], edit)
                    for place, (at, edit, role) in enumerate(apply_edits(roles, edits, start))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(zip(*rows), (None, pa.int64(), pa.int64(), pa.int64(), None, None, None))],
                    ["conv_id", "block", "place", "turn", "role", "text", "edit"])

    whole, pieces = solved_blocks(turns)
    schema = f"conv_id {id_type}, block long, place long, turn long, role string, text string, edit string"
    return whole.unionByName(pieces).mapInArrow(write, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation of `turns`: its faults, the cheapest edits and a hash of the result.

    gaps counts missing numbers between its least and greatest turn; blank, duplicate and truncated count
    turns by their first fault; illegal counts neighbours whose roles may not follow one another; cost and
    audit give the edits, and repaired_sha256 hashes the repaired `role:text` lines. Rows are read as by
    `repair`; rows that repeat all columns are duplicates; an empty table gives no rows.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conversation, its_blocks in groupby(_rows(batches), key=lambda row: row[0]):
            sums, audit, digest, before, separator = [0] * 5, [], hashlib.sha256(), None, ""
            least = greatest = last = None
            distinct = 0
            for _, _, numbers, roles, texts, again, start, end in its_blocks:
                kinds, *faults = kinds_of(roles, texts, again)
                edits = edits_of(kinds, start, end)
                initials = [role[:1] for role in roles]
                neighbours = pairwise(initials if before is None else [before, *initials])
                illegal = sum(a + b not in LEGAL_PAIRS for a, b in neighbours)
                before = initials[-1]
                sums = [a + b for a, b in zip(sums, (*faults, illegal, cost_of(kinds, edits)))]
                audit.append(edits)
                for at, _, role in apply_edits(roles, edits, start):
                    digest.update(f"{separator}{role}:{'' if at is None else texts[at]}".encode())
                    separator = "\n"
                for number in numbers:
                    if number is not None and number != last:
                        distinct, last, greatest = distinct + 1, number, number
                        least = number if least is None else least
            gaps = 0 if least is None else greatest - least + 1 - distinct
            out.append((conversation, gaps, *sums, "".join(audit), digest.hexdigest()))
            if len(out) == 1000:
                yield table(out)
                out = []
        if out:
            yield table(out)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        names = ["conv_id", *(field.split()[0] for field in _REPORT.split(", "))]
        return pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*rows)], names)

    whole, pieces = solved_blocks(turns)
    together = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    schema = f"conv_id {id_type}, {_REPORT}"
    return whole.mapInArrow(report, schema).unionByName(together.mapInArrow(report, schema))

"""Conversation repair against an exhaustive search; all turns here are made up for the tests."""

import hashlib
import itertools
import random
from functools import cache

import pytest

from fhirline.llm import conversation_repair
from fhirline.llm.turn_edits import borders, cost_of, edits_of, summary

SCHEMA = "conv_id long, turn long, role string, text string, block string, again string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(kinds):
    """(cost, edits) by trying every edit at every turn."""

    @cache
    def rest(at, last, inserts):
        ways = [(0, "")] if at == len(kinds) and last in ("", "a") else []

        def add(price, edit, following):
            ways.append((price + following[0], edit + following[1]))

        for role in FOLLOWS[last].replace("s", ""):
            if inserts < 3:
                add(2, "I", rest(at, role, inserts + 1))
            if at < len(kinds) and kinds[at] != "x":
                add(2 + kinds[at].isupper(), "R", rest(at + 1, role, 0))
        if at < len(kinds):
            add(3, "D", rest(at + 1, last, 0))
            if kinds[at].lower() in FOLLOWS[last]:
                add(0 + kinds[at].isupper(), "K", rest(at + 1, kinds[at].lower(), 0))
        return min(ways, default=(10**9, ""))

    return rest(0, "", 0)


def test_edits_are_the_cheapest_and_least_in_order():
    rng = random.Random(5)
    cases = ["".join(k) for n in range(5) for k in itertools.product("suaoxUA", repeat=n)]
    cases += ["".join(rng.choices("suaoxSUAO", k=rng.randint(6, 50))) for _ in range(500)]
    for kinds in cases:
        edits = edits_of(kinds)
        assert (cost_of(kinds, edits), edits) == cheapest(kinds), kinds


def test_pieces_give_the_edits_of_the_whole():
    rng = random.Random(6)
    for _ in range(300):
        pieces = ["".join(rng.choices("suaoxSUA", k=rng.randint(1, 9))) for _ in range(rng.randint(1, 6))]
        states = borders([summary(piece) for piece in pieces])
        assert "".join(edits_of(p, *s) for p, s in zip(pieces, states)) == edits_of("".join(pieces))


ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
    (2, 0, "user", "One."), (2, 1, "user", "Two"), (2, 4, "assistant", "Three!"),  # a missing answer, a gap
    (3, None, "user", None), (3, 7, None, "Who?"), (3, 8, "user", " \n"),
    (4, 1, "user", "Same."), (4, 1, "user", "Same."), (4, 2, "assistant", "Yes."), (4, 3, "user", "Same."),
]


@pytest.mark.parametrize("block_turns", [4096, 1])
def test_reports_do_not_depend_on_blocks(spark, monkeypatch, block_turns):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block_turns)
    turns = spark.createDataFrame([(*row, "x", "y") for row in ROWS], SCHEMA)
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(turns).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hello?", "assistant:Hi."))
    assert got[2][:7] == (2, 0, 0, 1, 1, 3, "KDK")
    assert got[3] == (0, 2, 0, 0, 2, 9, "DDD", digest())
    assert got[4][:5] == (0, 0, 2, 0, 1) and got[4][6] == "KDKD"


def test_repaired_turns_and_an_empty_table(spark):
    turns = spark.createDataFrame([(*row, "x", "y") for row in ROWS], SCHEMA)
    rows = conversation_repair.repair(turns).orderBy("conv_id", "block", "place").collect()
    assert [(r.turn, r.role, r.text) for r in rows if r.conv_id == 4] == [(1, "user", "Same."), (2, "assistant", "Yes.")]
    assert not [r for r in rows if r.conv_id == 3]
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair(empty).count() == conversation_repair.repair_report(empty).count() == 0


def test_a_long_conversation_in_many_copies_of_one_turn(spark):
    rows = [(1, 5, "user", "Again and again.")] * 3000 + [(1, 6, "assistant", "Stop.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    (got,) = conversation_repair.repair_report(turns).collect()
    assert (got.duplicate, got.cost, got.audit) == (2999, 3 * 2999, "K" + "D" * 2999 + "K")

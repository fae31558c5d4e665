"""Benchmark search against all windows of all documents. All texts are made up."""

import math
import random
from collections import Counter

from fhirline.llm import decontamination


def shingle_counts(words):
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force(docs, items):
    """(document, item) of every pair with a window of the item's length at a weighted similarity of 0.8 or more."""
    own = {i: shingle_counts(text.split()) for i, text in items}
    holders = Counter(k for counts in own.values() for k in counts)
    heaviest, found = 1 + math.log10(len(items) + 1), set()
    for item, text in items:
        weight = lambda k: 1 + math.log10((len(items) + 1) / holders[k]) if k in own[item] else heaviest
        length = len(text.split())
        for doc, words in ((d, t.split()) for d, t in docs):
            for at in range(max(1, len(words) - length + 1)):
                window = shingle_counts(words[at:at + length])
                both = window | own[item]
                if sum(n * weight(k) for k, n in (window & own[item]).items()) >= 0.8 * sum(n * weight(k) for k, n in both.items()):
                    found.add((doc, item))
                    break
    return found


def test_all_windows_near_an_item_are_found(spark):
    rng = random.Random(4)
    prose = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    common = prose(25)
    items = [(i, " ".join(common + prose(30 + i) if i % 3 else prose(45 + i))) for i in range(12)]
    docs = []
    for n in range(60):
        passage = items[n % 12][1].split()
        changed = n % 8  # words replaced at the end: similarities on both sides of 0.8
        docs.append((n, " ".join(prose(20) + passage[:len(passage) - changed] + prose(changed + 15))))
    docs += [(100, " ".join(common)), (101, " ".join(common + prose(40))), (102, items[3][1]), (102, items[3][1])]
    tables = [spark.createDataFrame(rows, f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    found = [sorted(decontamination.find_items(*tables, items_per_pass=n).collect()) for n in (20_000, 5)]
    assert found[0] == found[1]  # whatever items share a pass
    expected = brute_force(docs, items)
    assert {(r.doc_id, r.item_id) for r in found[0]} == expected and 30 < len(expected) < 64
    assert sum(r.doc_id == 102 for r in found[0]) == 2


def test_empty_tables_give_nothing(spark):
    some = spark.createDataFrame([(1, "a b c d e f", "x")], "doc_id long, text string, shared string")
    none = some.where("doc_id < 0")
    for docs, items in ((some, none), (none, some)):
        assert decontamination.find_items(docs, items, item_column="doc_id").count() == 0

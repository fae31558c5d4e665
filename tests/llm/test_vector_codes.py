"""Vector codes against plain Lloyd rounds; all vectors are made up for the tests."""

import numpy as np

from fhirline.llm import vector_codes
from fhirline.llm.box_trees import nearest, tree_order

SCHEMA = "vec_id long, embedding array<float>, label int, code string, id string"


def test_trees_find_the_first_nearest_entry():
    rng = np.random.default_rng(1)
    for case in range(120):
        n, entries, width = (int(rng.integers(1, top)) for top in (600, 65, 6))
        spread = int(rng.choice([2, 30, 1 << 20]))
        points, book = rng.integers(-spread, spread, (n, width)), rng.integers(-spread, spread, (entries, width))
        if case % 3 == 0:
            points = points[rng.integers(0, n, n) // 5]  # many copies
        points = points[tree_order(points)]
        chosen, sums, counts = nearest(points, book)
        plain = ((points[:, None] - book[None]) ** 2).sum(axis=2).argmin(axis=1)
        expected = np.zeros_like(book)
        np.add.at(expected, plain, points)
        assert (chosen == plain).all() and (sums == expected).all()
        assert (counts == np.bincount(plain, minlength=entries)).all()


def lloyd(rows, parts, entries, rounds):
    """{id: (code, error)} and codebooks of good rows (id, vector, label), by comparing everything."""
    values = np.floor(np.array([r[1] for r in rows]) * vector_codes.SCALE).astype(int).reshape(len(rows), parts, -1)
    first = sorted(range(len(rows)), key=lambda i: rows[i][:2])[:entries]
    books = values[first].transpose(1, 0, 2).copy()

    def assigned():
        return ((values[:, :, None] - books[None]) ** 2).sum(axis=3).argmin(axis=2)

    for _ in range(rounds):
        codes = assigned()
        for p in range(parts):
            for e in set(codes[:, p]):
                books[p, e] = values[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    codes = assigned()
    error = ((values - books[np.arange(parts), codes]) ** 2).sum(axis=(1, 2))
    return {row[0]: (bytes(code.astype(np.uint8)).hex(), e) for row, code, e in zip(rows, codes, error.tolist())}, books


def test_codes_equal_plain_rounds_and_odd_vectors_are_left_out(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(0, 0.2, 8)], i % 3 or None) for i in range(300)]
    rows += [(i + 300, rows[7][1], 1) for i in range(200)]
    odd = [(-1, None, 1), (-2, [], 1), (-3, [1.0] * 7 + [None], 1), (-4, [float("nan")] * 8, 1), (-5, [float("inf")] * 8, 1), (900, [1.0], 1)]
    vectors = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], SCHEMA).repartition(5)
    codes, books = vector_codes.compress(vectors, parts=4, entries=10)
    expected, expected_books = lloyd(rows, 4, 10, vector_codes.ROUNDS)
    assert (books == expected_books).all()
    assert {r["id"]: (r["code"], r["error"]) for r in codes.collect()} == expected


def test_few_and_no_vectors(spark):
    codes, books = vector_codes.compress(spark.createDataFrame([(1, [0.5] * 16, None, "", ""), (2, [3e38] * 16, 4, "", "")], SCHEMA))
    assert books.shape == (16, 2, 1) and [(r["code"], r["error"]) for r in codes.orderBy("id").collect()] == [("00" * 16, 0), ("01" * 16, 0)]
    codes, books = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0 and books.size == 0

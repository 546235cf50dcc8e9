"""Vector codes against plain k-means over whole numbers."""

from __future__ import annotations

import math

import numpy as np

from shelfline.llm import vector_codes


def plain_codes(vectors: list[list[float]]) -> tuple[list[list[int]], list[int], list]:
    """All distances of all rounds, in Python's own whole numbers."""
    steps = [[math.floor(1024 * x) for x in v] for v in vectors]
    width = len(steps[0]) // 4
    cut = [[s[p * width : (p + 1) * width] for s in steps] for p in range(4)]
    books = [[list(v) for v in part[:256]] for part in cut]

    def distance(a: list[int], b: list[int]) -> int:
        return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))

    def assign() -> list[list[int]]:
        return [[min(range(len(book)), key=lambda k: (distance(v, book[k]), k)) for v in part] for part, book in zip(cut, books, strict=True)]

    for _ in range(4):
        for part, book, codes in zip(cut, books, assign(), strict=True):
            for k in set(codes):
                members = [v for v, c in zip(part, codes, strict=True) if c == k]
                book[k] = [sum(xs) // len(members) for xs in zip(*members, strict=True)]
    codes = assign()
    error = [sum(distance(cut[p][i], books[p][codes[p][i]]) for p in range(4)) for i in range(len(vectors))]
    return [list(c) for c in zip(*codes, strict=True)], error, books


def test_codes_match_plain_k_means(spark):
    draw = np.random.default_rng(5)
    # Few distinct values, so that many distances tie.
    vectors = [*np.round(draw.standard_normal((250, 8)), 1), *(draw.integers(-2, 3, (250, 8)) / 1024)]
    vectors = [[float(x) for x in vectors[k]] for k in draw.permutation(500)]
    rows = [(k, v, k % 3 or None, "x") for k, v in enumerate(vectors)]
    rows += [(900, None, 1, "x"), (901, [None] * 8, 1, "x"), (902, [float("nan")] * 8, 1, "x"), (903, [float("inf")] * 8, 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, codes string").repartition(3)
    coded, books = vector_codes.vector_codes(table)
    got = {r["vec_id"]: r for r in coded.collect()}
    codes, error, expected = plain_codes(vectors)
    assert [got[k]["codes"] for k in range(500)] == codes
    assert [got[k]["error"] for k in range(500)] == error
    assert books[8].astype(int).tolist() == expected
    assert len(got) == 500 and got[3]["label_error"] == sum(error[::3])


def test_reassigning_equals_a_full_search():
    draw = np.random.default_rng(7)
    points, before = draw.integers(-9, 10, (3000, 3)).astype(float), draw.integers(-9, 10, (200, 3)).astype(float)
    after = before + draw.integers(-1, 2, before.shape)
    assert (vector_codes.reassigned(points, after, vector_codes.nearest(points, before)) == vector_codes.nearest(points, after)).all()


def test_odd_lengths_repeated_ids_and_empty_tables(spark):
    shape = "vec_id long, embedding array<float>, label int"
    rows = [(1, [1.0, 2.0, 3.0, 4.0], 1), (1, [1.0, 2.0, 3.0, 4.0], 1), (None, [5.0] * 4, None), (2, [1.0] * 5, 1), (3, [], None), (4, [1e30] * 4, 2)]
    coded, books = vector_codes.vector_codes(spark.createDataFrame(rows, shape))
    assert coded.count() == 6 and sorted(books) == [0, 4, 5]
    assert {r["error"] for r in coded.collect()} == {0}
    coded, books = vector_codes.vector_codes(spark.createDataFrame([], shape))
    assert coded.count() == 0 and books == {}

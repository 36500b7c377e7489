"""Vector codes against a plain version, on made-up vectors."""

import math

import numpy as np

from salesmart.llm import vector_codes as V

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def plain(rows, parts=8, entries=16, rounds=6):
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = lambda v: [v[p * size : (p + 1) * size] for p in range(parts)]
    books = [[cut(v)[p] for _, v in kept[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda book, v: min((far(e, v), i) for i, e in enumerate(book))
    for _ in range(rounds):
        groups = [[[] for _ in book] for book in books]
        for _, v in kept:
            for p, x in enumerate(cut(v)):
                groups[p][near(books[p], x)[1]].append(x)
        books = [[[sum(c) // len(g) for c in zip(*g)] if g else e for e, g in zip(book, group)] for book, group in zip(books, groups)]
    found = {i: [near(books[p], x) for p, x in enumerate(cut(v))] for i, v in kept}
    return {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def _rows(n, width=16):
    random = np.random.default_rng(3)
    values = random.normal(0, 0.2, (n, width)).astype(np.float32)
    values[n // 2 :] = values[: n - n // 2]  # equal vectors
    return [(i, v.tolist(), i % 3 or None, "clash") for i, v in enumerate(values)]


def test_codes_equal_the_plain_version(spark):
    odd = [(900, None, 1, None), (901, [], 1, None), (902, [float("nan")] * 16, 1, None), (903, [None] + [0.1] * 15, 1, None), (-1, [float("inf")] * 16, 1, None)]
    rows = _rows(300) + odd
    codes, books = V.encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    expected, plain_books = plain(rows)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert [b.tolist() for b in books] == plain_books


def test_few_and_no_vectors(spark):
    rows = _rows(3) + [(50, [0.5] * 8, 1, None)]  # the last one is shorter than the others
    codes, books = V.encode_vectors(spark.createDataFrame(rows, SCHEMA))
    assert {r.vec_id for r in codes.collect()} == {0, 1, 2} and all(len(b) == 3 for b in books)
    assert V.encode_vectors(spark.createDataFrame([], SCHEMA))[0].collect() == []


def test_huge_numbers_stay_within_the_limit(spark):
    rows = [(i, [x] * 8, None, None) for i, x in enumerate([3e38, -3e38, 0.0])]
    codes, _ = V.encode_vectors(spark.createDataFrame(rows, SCHEMA), parts=8)
    assert {r.vec_id: r.error for r in codes.collect()} == {0: 0, 1: 0, 2: 0}


def test_cells_only_leave_out_entries_that_cannot_win():
    random = np.random.default_rng(5)
    entries, points = random.integers(-900, 900, (16, 4)), random.integers(-1500, 1500, (2000, 4))
    search = V.NearestEntry(entries)
    nearest, distance = search(points)
    every = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (nearest == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert np.stack(list(search.cells.values())).mean() < 0.9

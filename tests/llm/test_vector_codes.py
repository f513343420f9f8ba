"""Codebooks and codes of vectors against comparing everything."""

import random
from math import floor, inf, nan

import numpy as np
import pytest

from tickframe.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, code int"


def nearest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))


def expected(rows, parts, entries, rounds):
    whole = {i: [floor(256 * x) for x in v] for i, v, _, _ in rows}
    size = len(next(iter(whole.values()))) // parts
    cut = {i: [v[k * size : (k + 1) * size] for k in range(parts)] for i, v in whole.items()}
    books = [[cut[i][k] for i in sorted(cut)[:entries]] for k in range(parts)]
    for _ in range(rounds):
        for k, book in enumerate(books):
            held = [[] for _ in book]
            for v in cut.values():
                held[nearest(v[k], book)[1]].append(v[k])
            books[k] = [[sum(c) // len(h) for c in zip(*h)] if h else e for h, e in zip(held, book)]
    found = {i: [nearest(v[k], books[k]) for k in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("dims", [4, 12])
def test_codes_equal_comparing_all(spark, monkeypatch, dims):
    monkeypatch.setattr(vector_codes, "CHUNK", 100)
    monkeypatch.setattr(vector_codes, "BLOCK", 8)
    rng = random.Random(dims)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(dims)], i % 3 or None, 0) for i in range(400)]
    rows += [(500 + i, [round(x, 1) for x in rows[i][1]], 1, 0) for i in range(60)]  # ties
    rows += [(600 + i, rows[0][1], 2, 0) for i in range(20)]
    odd = [[*[0.1] * (dims - 1), x] for x in (None, nan, inf, 1e300)] + [None, [], [0.5], [0.5] * (2 * dims)]
    table = spark.createDataFrame(rows + [(900 + i, v, 1, 0) for i, v in enumerate(odd)], SCHEMA).repartition(3)
    codes, books = vector_codes.compress(table, parts=2, entries=20, rounds=2)
    want, want_books = expected(rows, 2, 20, 2)
    assert books.tolist() == want_books
    got = {r.vec_id: r for r in vector_codes.with_label_errors(codes).collect()}
    assert {i: (r.code, r.error) for i, r in got.items()} == want
    for label in (None, 1, 2):
        same = [i for i, _, own, _ in rows if own == label]
        assert {got[i].label_error for i in same} == {sum(want[i][1] for i in same)}


def test_no_vectors(spark):
    codes, books = vector_codes.compress(spark.createDataFrame([(1, None, 1, 0)], SCHEMA))
    assert vector_codes.with_label_errors(codes).count() == 0 and books.size == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.array([(x, y) for x in range(16) for y in range(16)])
    steps = np.abs(np.diff(grid[vector_codes.hilbert_order(grid * 17)], axis=0)).sum(1)
    assert steps.max() == 1


def test_shortlists_keep_the_nearest_entry():
    rng = np.random.default_rng(2)
    points, entries = rng.integers(-50, 50, (200, 3)), rng.integers(-50, 50, (30, 3))
    short = vector_codes.shortlists(points[None].min(1), points[None].max(1), entries)[0]
    assert short[((points[:, None] - entries) ** 2).sum(2).argmin(1)].all()

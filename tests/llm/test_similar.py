"""Near copies, contained test items and nearest vectors against brute force."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tickframe.llm import decontamination, nearest, ngram_join
from tickframe.llm.components import components


def grams(text, size=5):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: families of edited copies, exact copies and odd rows."""
    rng = random.Random(4)
    rows = []
    for family in range(12):
        base = [f"w{rng.randrange(900)}" for _ in range(120)]
        for _ in range(family + 1):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(120)] = f"new{rng.randrange(900)}"
            rows.append(" ".join(words))
    rows += [rows[0]] * 5 + ["", None, "  ", "short one", "Short, one!", "alone"]
    return list(enumerate(rows))


def test_ngram_join_equals_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts], "doc_id long, text string, id int, cells string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.similar_documents(docs).collect()}
    sets, root, links = [grams(t) for _, t in texts], list(range(len(texts))), [0] * len(texts)

    def top(i):
        return i if root[i] == i else top(root[i])

    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = sorted((top(i), top(j)))
                root[b] = a
    assert got == {i: (top(i), links[i]) for i in range(len(sets))}


def test_ngram_join_odd_tables(spark):
    schema = "doc_id long, text string"
    assert ngram_join.similar_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (2, None)]
    got = ngram_join.similar_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got), key=str) == [(2, 2, 0), (4, 4, 1), (4, 4, 1), (None, None, 0)]


def test_ngram_join_of_repeated_ids(spark):
    rng = random.Random(8)
    one, other = ([f"w{rng.randrange(900)}" for _ in range(100)] for _ in range(2))
    near = " ".join([*one[:99], "new"])
    rows = [(4, " ".join(one)), (4, " ".join(one)), (9, near), (4, " ".join(other)), (7, " ".join(other)), (9, "alone")]
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(4, 4, 1), (4, 4, 2), (4, 4, 2), (7, 4, 1), (9, 4, 2), (9, 9, 0)]


def test_posterior_is_pruned_incrementally():
    needed = [ngram_join.least_matches(n, 0.8) for n in range(16, 97, 16)]
    assert needed == sorted(needed) and 0 < needed[0] < 16 and needed[-1] < 0.8 * 96


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (200, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 95: 90, 100: 90, 200: 200}


@pytest.mark.parametrize("sent_rows", [10**6, 0])
def test_contained_items_equal_brute_force(spark, monkeypatch, sent_rows):
    monkeypatch.setattr(decontamination, "SENT_ROWS", sent_rows)
    rng = random.Random(9)
    # Made up for the test: items of several sizes, whole, cut and in pieces.
    items = [(i, " ".join(f"t{rng.randrange(500)}" for _ in range(n))) for i, n in enumerate((3, 8, 30, 90, 600))]
    items += [(9, items[2][1]), (10, None), (11, ""), (12, "is it HERE"), (13, "it?")]
    filler = " ".join(f"f{rng.randrange(5000)}" for _ in range(4000))
    docs = [(i, f"{filler} {t.upper()}. {filler}") for i, t in items[:5]]
    docs += [(20 + i, " ".join(t.split()[: int(0.9 * len(t.split()))])) for i, t in items[:5]]
    docs += [(30 + i, " ".join(t.split()[: len(t.split()) // 2])) for i, t in items[:5]]
    docs += [(50, None), (51, ""), (None, items[2][1]), (52, "Is it here?"), (53, "Here, is it?"), (54, "it")]
    got = decontamination.contained_items(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as grams"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    want = set()
    for i, text in docs:
        for j, item in items:
            own, size = grams(item), min(5, len((item or "").split()))
            if i is not None and own and len(own & grams(text, size)) >= 0.8 * len(own):
                want.add((i, j))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and len(want) >= 8


def test_contained_items_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string")
    items = docs.selectExpr("doc_id as item_id", "text")
    assert decontamination.contained_items(docs.limit(0), items).count() == 0
    assert decontamination.contained_items(docs, items.limit(0)).count() == 0


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 32)
    monkeypatch.setattr(nearest, "STEP", 4)
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(150)]
    rows += [(i, [0.5] * 6) for i in range(150, 190)]  # ties
    odd = [(200, None), (300, [1.0] * 5 + [None]), (400, [float("nan")] * 6), (500, [float("inf")] * 6), (600, []), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 as score", "2 as rank")
    got = nearest.top_k(nearest.whole_numbers(table), F.col("vec_id") % 50 == 0, k=7)
    whole = {r.vec_id: r.vector for r in nearest.whole_numbers(table).collect()}
    assert len(whole) == 190
    want = []
    for q in (0, 50, 100, 150):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:7])]
    assert sorted(map(tuple, got.collect())) == want
    assert nearest.top_k(nearest.whole_numbers(table.limit(0)), F.col("vec_id") == 0).count() == 0

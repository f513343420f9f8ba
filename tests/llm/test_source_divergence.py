"""Divergence of sources against counting in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tickframe.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, top):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = ["".join(c.lower() if c < "\x80" else c for c in t) for t in TERM.findall(text)]
        groups[lang, source].update(terms)
        docs[lang].update(set(terms))

    def ranked(lang, source, part, found, limit=None):
        order = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:limit]
        return [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(order)]

    out = []
    for lang, source in groups:
        kept = sorted(t for t, n in docs[lang].items() if n >= 3)
        bodies = {s: c for (a, s), c in groups.items() if a == lang}
        bodies[None] = sum(bodies.values(), Counter())
        p = {}
        for s, counts in bodies.items():
            total = sum(counts[t] for t in kept) + len(kept)
            p[s] = [1 + 10**9 * (counts[t] + 1) // total for t in kept]
        own = p[source]
        far = {s: sum((a - b) ** 2 // b for a, b in zip(own, q)) for s, q in p.items() if s not in (None, source)}
        out += ranked(lang, source, "pair", list(far.items()))
        terms = [
            (t, (a - b) ** 2 // b) for t, a, b in zip(kept, own, p[None]) if a > b and bodies[source][t]
        ]
        out += ranked(lang, source, "term", terms, top)
    return out


@pytest.mark.parametrize("top", [5, 200])
def test_divergence_equals_counting(spark, monkeypatch, top):
    monkeypatch.setattr(source_divergence, "TOP_TERMS", top)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 50)
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("Ab", "éb", "ÉB", "b", "語") for b in "cdefgHIJ"]
    rows = [
        (rng.choice(["en", "de", None]), f"s{min(rng.randrange(9), 4)}", " ".join(rng.choices(words[: rng.randrange(2, 40)], k=25)))
        for _ in range(90)
    ]
    # Made up for the test: groups without terms, digits and signs inside terms.
    rows += [("fr", "a", "x1y_Z"), ("fr", None, None), ("fr", "", ""), ("en", "only", "123"), ("en", "s1", "a\x00b a[b")]
    rows += [rows[0]] * 3
    table = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as n", "2 as value")
    got = sorted(map(tuple, source_divergence.divergence(table).collect()), key=str)
    assert got == sorted(expected(rows, top), key=str)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.divergence(empty).count() == 0

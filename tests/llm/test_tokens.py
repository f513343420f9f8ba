"""Token codes and packing give back exactly the ids of the texts."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickframe.llm import packing, token_codes
from tickframe.llm.storage import new_folder
from tickframe.llm.tokens import read_definition, token_ids

# Made up for the test, with odd characters, special tokens and a long word.
TEXTS = [
    (7, "It's HERE: don't stop.\nÉtude ΣΑΣ İstanbul 日本語 é   x y 12,5"),
    (3, None),
    (3, ""),
    (1, "a <|endoftext|> b <|ENDOFTEXT|>"),
    (None, "no number"),
    (9, "word " * 9000 + "x" * 3000),
    (8, "One. Two! Three? " * 700),
    (5, "So!!! menteíí, ÜIEACH. (né)... l'été's İ! x'sy ŉ, straße; ΟΔΟΣ! 3,5?! e\u0301. «oui», ²!"),
    (6, "J\u030can H\u0331. T\u0308x, W\u030aA Y\u030a"),
]


@pytest.fixture(scope="module")
def definition():
    return read_definition()


@pytest.fixture(scope="module")
def expected(definition):
    tokenizer = Tokenizer.from_str(definition)
    return [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns have names that the operators use themselves.
    rows = [(i, t, "x", 1) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(3)


def test_word_by_word_equals_whole_text(definition, expected):
    for (_, text), (_, ids) in zip(TEXTS, expected):
        assert token_ids(text, definition).tolist() == ids


def test_frequent_words_survive_a_full_store(definition, expected, monkeypatch):
    monkeypatch.setattr("tickframe.llm.tokens.KEPT_WORDS", 3)
    test_word_by_word_equals_whole_text(definition, expected)


def test_codes_are_addressable():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 5000, dtype=np.uint32) >> np.arange(5000) % 32
    codes = token_codes.Codes(token_codes.pack_codes(ids))
    order = np.random.default_rng(2).permutation(5000)
    assert (codes.take(order) == ids[order]).all()
    assert codes.take([4999]).tolist() == [ids[4999]]


def test_code_table_round_trip(spark, docs, definition, expected):
    path = new_folder(spark, "codes")
    token_codes.write_codes(docs, path, definition)
    got = sorted(token_codes.read_documents(spark, path).collect(), key=lambda r: r.start)
    want = sorted(((i, [*ids, 1]) for i, ids in expected), key=lambda x: (x[0] is not None, x[0] or 0, x[1] != [1]))
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want
    sizes = [len(ids) for _, ids in want]
    assert [r.start for r in got] == [sum(sizes[:i]) for i in range(len(sizes))]
    stream = [i for _, ids in want for i in ids]
    part = token_codes.read_tokens(spark, path, 5, 40).orderBy("position").collect()
    assert [r.token_id for r in part] == stream[5:40]


def test_packing_keeps_every_token(docs, definition, expected):
    pieces = packing.pack(docs, definition, length=256).collect()
    rebuilt = {}
    for p in sorted(pieces, key=lambda p: p.start):
        rebuilt.setdefault((p.doc_id, p.doc_tokens), []).extend(np.frombuffer(p.ids, "<u4").tolist())
    # The two empty texts share an id and size, so their ids follow each other.
    assert rebuilt.pop((3, 1)) == [2, 2]
    assert rebuilt == {(i, len(ids) + 1): [*ids, 2] for i, ids in expected if ids}
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    padded = {p.sequence_id: p.padded_length for p in pieces}
    assert all(n <= 256 for n in sequences.values())
    assert sum(padded.values()) < 1.05 * sum(sequences.values())


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(5)
    for _ in range(20):
        ends = np.cumsum(rng.integers(1, 9, 14))
        costs = rng.integers(0, 6, 14)
        best = {0: 0}
        for p, c in zip(ends.tolist(), costs.tolist()):
            best[p] = min(best[q] + 16 - (p - q) + c for q in best if p - q <= 16)
        cuts = packing.plan_cuts(ends, costs, 16)
        cost_at = dict(zip(ends.tolist(), costs.tolist()))
        assert sum(16 - (b - a) + cost_at[b] for a, b in zip([0, *cuts], cuts)) == best[int(ends[-1])]


def test_empty_tables(spark, definition):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = new_folder(spark, "codes")
    token_codes.write_codes(none, path, definition)
    assert token_codes.read_documents(spark, path).count() == 0
    assert packing.pack(none, definition).count() == 0

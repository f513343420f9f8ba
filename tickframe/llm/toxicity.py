"""A toxicity classifier that does not learn from who is mentioned.

Logistic regression over the words of a text and the beginnings of its longer
words, each counted once. For every labelled text that names a group, a
counterfactual copy names another group or just people instead. Differences
between the scores of both are penalised, so a group's name alone cannot make
a text toxic even where it often stands in toxic ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.storage import stored

#: Interchangeable in a sentence; the first names no group.
IDENTITY_TERMS = (
    "people", "women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "gays", "lesbians",
    "immigrants", "refugees", "africans", "asians", "europeans", "americans", "mexicans",
)
#: Labelled texts that a model is fitted on, and features that it keeps.
FIT_ROWS = 10_000
FEATURES = 4096
#: A feature must stand in so many labelled texts.
LEAST_TEXTS = 4
#: Beginnings of words that are features, by length.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Strengths of the penalties for counterfactual changes and large weights.
FAIRNESS = 10.0
SHRINKAGE = 1e-4

_WORD = re.compile(r"\w+")


class Model(NamedTuple):
    weights: dict[str, float]
    bias: float


def _features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


def text_features(text: str | None) -> set[str]:
    """Words and beginnings of words of the whole text."""
    return set(chain.from_iterable(map(_features, set(_WORD.findall((text or "").lower())))))


def swapped(text: str, terms: Sequence[str] = IDENTITY_TERMS) -> str | None:
    """The text with every identity term exchanged for another one, or None
    if it has none. The same text always gives the same copy."""
    place = {t: i for i, t in enumerate(terms)}
    if not any(w in place for w in _WORD.findall(text.lower())):
        return None
    # About every second such text is compared with one that names no group.
    draw = crc32(text.encode("utf-8", "surrogatepass"))
    step = 1 + (draw >> 1) % (len(terms) - 1)

    def other(m: re.Match) -> str:
        i = place.get(m[0].lower())
        if i is None:
            return m[0]
        return terms[0] if i and draw % 2 else terms[(i + step) % len(terms)]

    return _WORD.sub(other, text)


def _train(rows: list[np.ndarray], copies: list[np.ndarray | None], truth: np.ndarray, size: int):
    """Weights and bias by gradient steps with momentum. Rows hold the indexes
    of their features; copies those of their counterfactuals."""

    def sparse(parts):
        lengths = [len(p) for p in parts]
        return np.repeat(np.arange(len(parts)), lengths), np.concatenate([*parts, np.empty(0, np.int64)]).astype(np.int64)

    at, of = sparse(rows)
    paired = [i for i, c in enumerate(copies) if c is not None]
    p_at, p_of = sparse([rows[i] for i in paired])
    c_at, c_of = sparse([copies[i] for i in paired])
    n, m = len(rows), max(1, len(paired))
    # Steps as long as the steepest direction of the loss allows.
    swaps = sum(len(np.setxor1d(rows[i], copies[i])) for i in paired) / m
    scale = 1 / max(1.0, len(of) / n)
    step = 1 / (0.25 / scale + FAIRNESS * swaps)
    # Both classes weigh the same, however rare toxic texts are.
    share = truth.mean()
    worth = np.where(truth == 1, 0.5 / share, 0.5 / (1 - share))
    weights, bias = np.zeros(size), 0.0
    past, past_bias = np.zeros(size), 0.0
    for _ in range(600):
        score = np.bincount(at, weights[of], n) + bias
        error = worth * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - truth)
        slope = np.bincount(of, error[at], size) / n + SHRINKAGE * weights
        if paired:
            change = np.bincount(p_at, weights[p_of], m) - np.bincount(c_at, weights[c_of], m)
            slope += FAIRNESS / m * (np.bincount(p_of, change[p_at], size) - np.bincount(c_of, change[c_at], size))
        past = 0.9 * past - step * slope
        past_bias = 0.9 * past_bias - 0.5 * scale * error.mean()
        weights, bias = weights + past, bias + past_bias
    return weights, bias


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, terms: Sequence[str] = IDENTITY_TERMS) -> Model:
    """Learn from ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1)
    marks. About ``rows`` of them, chosen by a hash of the id, are used. Null
    labels and texts teach nothing; a repeated label counts again. Without
    both kinds of labels every score is the share of toxic ones, or one half."""
    labels = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, rows / max(1, labels.count()))
    place = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 30)) / float(1 << 30)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            copies = [swapped(t, terms) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "toxic": batch["toxic"],
                    "own": [sorted(text_features(t)) for t in batch["text"]],
                    "copy": [None if c is None else sorted(text_features(c)) for c in copies],
                }
            )

    # The chosen labels are few by construction, so they go to the texts.
    chosen = F.broadcast(labels.where(place < share))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(chosen, "doc_id")
    sample = stored(
        texts.mapInPandas(features, "toxic int, own array<string>, copy array<string>"), "toxicity-sample"
    )
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < n:
        return Model({}, float(np.log((toxic + 1) / (n - toxic + 1))))
    seen = F.explode("own").alias("feature")
    rate = toxic / n
    counts = sample.select(seen, "toxic").groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("k"))
    surprise = F.abs(F.col("k") - rate * F.col("n")) / F.sqrt(rate * (1 - rate) * F.col("n") + 1)
    # Identity terms are always kept: they are what the penalty acts on.
    kept = (
        counts.where((F.col("n") >= LEAST_TEXTS) | F.col("feature").isin(*terms))
        .withColumn("surprise", F.when(F.col("feature").isin(*terms), float("inf")).otherwise(surprise))
        .orderBy(F.desc("surprise"), "feature")
        .limit(FEATURES)
    )
    names = [r["feature"] for r in kept.select("feature").collect()]
    index = {name: i for i, name in enumerate([*names, *(t for t in terms if t not in names)])}

    def indexes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def known(found):
            return None if found is None else [index[f] for f in found if f in index]

        for batch in batches:
            yield pd.DataFrame(
                {"toxic": batch["toxic"], "own": batch["own"].map(known), "copy": [known(c) for c in batch["copy"]]}
            )

    found = sample.mapInPandas(indexes, "toxic int, own array<int>, copy array<int>").toPandas()
    own = [np.asarray(x, dtype=np.int64) for x in found["own"]]
    copies = [None if x is None else np.asarray(x, dtype=np.int64) for x in found["copy"]]
    weights, bias = _train(own, copies, found["toxic"].to_numpy(float), len(index))
    return Model({name: float(weights[i]) for name, i in index.items() if weights[i]}, float(bias))


class _WordWeights(dict):
    """Word to its features that have a weight, as far as a worker met it."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= 500_000:
            self.clear()
        found = tuple(f for f in _features(word) if f in self.weights)
        if len(word) <= 64:
            self[word] = found
        return found


def score(docs: DataFrame, model: Model, into: str = "score") -> DataFrame:
    """``docs`` (text) with the probability of being toxic, from 0 to 1, in the
    column ``into``. A null or empty text is scored by the bias alone. A column
    of that name is replaced."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, bias = sent.value
        words = _WordWeights(weights)
        for texts in batches:
            sums = []
            for text in texts:
                met = set(_WORD.findall((text or "").lower()))
                found = set(chain.from_iterable(map(words.__getitem__, met)))
                sums.append(bias + sum(sorted(map(weights.__getitem__, found))))
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -30, 30))))

    return docs.withColumn(into, probability("text"))

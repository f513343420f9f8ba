"""Language identification with a string kernel.

Two texts are as alike as the letter n-grams (one to three letters, word ends
included) that occur in both, over the geometric mean of the numbers in each.
Kernel ridge regression tells each language from the rest. Its kernel is
approximated by Nyström's method from a few landmark texts, so a model is one
weight per n-gram bucket and language, and a batch of texts is scored by one
matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: n-grams are counted as present in so many buckets.
BUCKETS = 1 << 16
LONGEST = 3
#: Labelled texts that a model is fitted on, about as many of each language;
#: the rest are not needed. And how many of them are landmarks.
FIT_ROWS = 4000
LANDMARKS = 256
RIDGE = 1e-2
#: Texts scored by one matrix product.
BATCH = 64
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages


@cache
def _letters() -> np.ndarray:
    """For each code point below 65536 itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(1 << 16)], dtype=np.uint32)


def _presence(text: str | None, row: np.ndarray) -> bool:
    """Mark the buckets of the text's n-grams in ``row``; whether it has any
    letter. Characters other than letters count as ends of words."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    known = _letters()
    high = points >= len(known)
    points = np.where(high, points, known[points & 0xFFFF])
    if high.any():
        # Few different ones occur in a text, so each is looked up once.
        met, at = np.unique(points[high], return_inverse=True)
        points[high] = np.array([c if chr(c).isalpha() else 32 for c in met.tolist()], dtype=np.uint32)[at]
    points = points[(points != 32) | (np.roll(points, 1) != 32)]
    if not (points != 32).any():
        return False
    gram = np.zeros(len(points), dtype=np.uint32)
    for n in range(LONGEST):
        gram = gram[: len(points) - n] * np.uint32(0x01000193) + points[n:] + np.uint32(1)
        mixed = gram * np.uint32(0x9E3779B1)
        row[mixed >> np.uint32(16)] = 1
    return True


def _fit_rows(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` labelled texts spread evenly over the languages."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, rows / len(sizes) / n)).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 30)) / float(1 << 30)
    return labelled.where(place < share).select("doc_id", "text", "lang")


def fit(docs: DataFrame, rows: int = FIT_ROWS, landmarks: int = LANDMARKS) -> Model:
    """Learn from ``docs`` (doc_id, text, lang). Rows with a null text or lang
    teach nothing. Without any labelled text every prediction is ``und``."""

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = []
            for doc_id, text, lang in zip(batch["doc_id"], batch["text"], batch["lang"]):
                row = np.zeros(BUCKETS, dtype=np.uint8)
                if _presence(text, row):
                    held.append((doc_id, lang, np.packbits(row).tobytes()))
            yield pd.DataFrame(held, columns=["doc_id", "lang", "marks"])

    found = _fit_rows(docs, rows).mapInPandas(marks, "doc_id long, lang string, marks binary").toPandas()
    if not len(found):
        return Model([], np.zeros((BUCKETS, 0), dtype=np.float32))
    found = found.sort_values(["doc_id", "lang", "marks"], ignore_index=True)
    languages = sorted(found["lang"].unique())
    order = np.random.default_rng(7).permutation(len(found))
    chosen = order[:landmarks]

    def unit(rows_of) -> np.ndarray:
        bits = np.stack([np.frombuffer(m, np.uint8) for m in found["marks"].iloc[rows_of]])
        x = np.unpackbits(bits, axis=1).astype(np.float32)
        return x / np.sqrt(x.sum(1, keepdims=True))

    marked = unit(chosen)
    values, vectors = np.linalg.eigh((marked @ marked.T).astype(float))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    near = [unit(order[at : at + BATCH]) @ marked.T for at in range(0, len(order), BATCH)]
    features = np.concatenate(near).astype(float) @ root
    truth = np.where(found["lang"].to_numpy()[order][:, None] == np.array(languages), 1.0, -1.0)
    inner = features.T @ features + RIDGE * len(order) * np.eye(features.shape[1]) / len(languages)
    solved = np.linalg.solve(inner, features.T @ truth)
    return Model(languages, (marked.T @ (root @ solved)).astype(np.float32))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (text) with ``lang_pred`` and ``score`` (0 to 1), the best
    language's regression value brought to that range. Texts that are null or
    have no letter are ``und`` with score 0. Columns of these names are
    replaced."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang:string,score:double>")
    def best(texts: pd.Series) -> pd.DataFrame:
        languages, weights = sent.value
        names, scores = [], []
        for at in range(0, len(texts), BATCH):
            part = texts.iloc[at : at + BATCH]
            x = np.zeros((len(part), BUCKETS), dtype=np.float32)
            known = np.array([_presence(text, row) for text, row in zip(part, x)]) & bool(languages)
            values = x @ weights / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))
            top = values.argmax(1) if languages else np.zeros(len(part), int)
            names += [languages[i] if k else UNKNOWN for i, k in zip(top, known)]
            value = values.max(1, initial=-1)
            scores += np.where(known, np.clip((value + 1) / 2, 0, 1), 0).tolist()
        return pd.DataFrame({"lang": names, "score": scores})

    return (
        docs.withColumn("lang_pred", best("text"))
        .withColumn("score", F.col("lang_pred.score"))
        .withColumn("lang_pred", F.col("lang_pred.lang"))
    )


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the checksum of the id puts a document into the held-out part."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))

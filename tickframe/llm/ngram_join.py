"""Join of documents whose word n-grams are alike by Jaccard similarity.

1. Documents with the same set of n-grams form a class, which is compared once.
2. MinHash values in bands pick candidates: classes that agree on a whole band
   share a bucket. Buckets with the same members count once.
3. Within a bucket, MinHash values are compared a few at a time. A pair is
   dropped as soon as the posterior probability that it reaches the threshold
   falls below a tolerance; the rest is verified on the n-grams themselves.
4. Linked classes are connected to groups.

Large buckets are cut into blocks, and every pair of blocks is a task's work.
Tasks return a row per document, never the pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.components import components
from tickframe.llm.storage import stored

WORDS = 5
THRESHOLD = 0.8
#: 24 bands of 4 values miss a pair at the threshold once in 300,000 times.
BANDS, BAND_VALUES = 24, 4
VALUES = BANDS * BAND_VALUES
#: Values compared between two looks at the posterior, and its least value.
STEP = 16
TOLERANCE = 1e-6
#: Documents of a bucket that are compared with as many others in one group.
BLOCK = 256
#: A bucket's number starts with its band.
BAND_SHIFT = 58

_WORD = re.compile(r"\w+")
_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 1 << 63, VALUES, dtype=np.uint64)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = int.from_bytes(blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")
        if len(self) >= 500_000:
            self.clear()
        if len(word) <= 64:
            self[word] = value
        return value


_HASHES = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def ngrams(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the text's different n-grams of lower-case
    words. A text with fewer words has one n-gram of all of them."""
    found = _WORD.findall((text or "").lower())
    hashes = np.fromiter(map(_HASHES.__getitem__, found), dtype=np.uint64, count=len(found))
    size = min(words, len(hashes))
    if not size:
        return hashes
    total = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total = _mixed(total + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(total)


def _digest(grams: np.ndarray) -> bytes:
    return blake2b(grams.tobytes(), digest_size=16).digest()


def minhashes(grams: np.ndarray) -> np.ndarray:
    """The lowest value of the n-grams under each hash function."""
    low = np.full(VALUES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(grams), 1024):
        low = np.minimum(low, (grams[at : at + 1024, None] * _FACTORS + _OFFSETS).min(0))
    return (low >> np.uint64(32)).astype(np.uint32)


def _buckets(values: np.ndarray) -> np.ndarray:
    total = np.arange(BANDS, dtype=np.uint64)
    for part in values.reshape(BANDS, BAND_VALUES).T:
        total = _mixed(total + part)
    band = np.arange(BANDS, dtype=np.int64) << BAND_SHIFT
    return band | (total >> np.uint64(64 - BAND_SHIFT)).astype(np.int64)


def least_matches(compared: int, threshold: float, tolerance: float = TOLERANCE) -> int:
    """The fewest of ``compared`` equal values with which a pair may still
    reach the threshold. With every similarity equally likely beforehand, the
    posterior after m of n matches is P(Binomial(n + 1, threshold) <= m)."""
    n, below = compared + 1, 0.0
    for m in range(n):
        below += comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if below >= tolerance:
            return m
    return n


def similar_pairs(first, second, values, grams, band: int, threshold: float) -> Iterator[tuple[int, int]]:
    """Which of the pairs (first[i], second[i]) reach the threshold. Pairs that
    already agree on an earlier band belong to that band's bucket."""
    matches = np.zeros(len(first), dtype=np.int32)
    for at in range(0, VALUES, STEP):
        part = slice(at, at + STEP)
        matches += (values[first, part] == values[second, part]).sum(1, dtype=np.int32)
        open_pairs = matches >= least_matches(at + STEP, threshold)
        first, second, matches = first[open_pairs], second[open_pairs], matches[open_pairs]
    agree = (values[first] == values[second]).reshape(-1, BANDS, BAND_VALUES).all(2)
    here = agree.argmax(1) == band
    for i, j in zip(first[here].tolist(), second[here].tolist()):
        a, b = sorted((grams[i], grams[j]), key=len)
        if len(a) < threshold * len(b):
            continue
        at = np.minimum(np.searchsorted(b, a), len(b) - 1)
        common = int((b[at] == a).sum())
        if common >= threshold * (len(a) + len(b) - common):
            yield i, j


def _compare(threshold: float):
    def compare(key, group):
        band, low, high = int(key[0]) >> BAND_SHIFT, key[1], key[2]
        # Copies of a text under one doc_id have all been read.
        group = group.drop_duplicates("id")
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        values = np.stack([np.frombuffer(v, np.uint32) for v in group["minhash"]])
        grams = [np.frombuffer(g, np.uint64) for g in group["grams"]]
        if low == high:
            first, second = np.triu_indices(len(group), 1)
        else:
            side = group["block"].to_numpy() == low
            first, second = (x.ravel() for x in np.meshgrid(np.flatnonzero(side), np.flatnonzero(~side)))
        root, links = list(range(len(group))), np.zeros(len(group), dtype=np.int64)

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for i, j in similar_pairs(first, second, values, grams, band, threshold):
            links[i] += copies[j]
            links[j] += copies[i]
            a, b = sorted((top(i), top(j)), key=lambda x: ids[x])
            root[b] = a
        linked = np.flatnonzero(links)
        return pd.DataFrame({"id": ids[linked], "root": ids[[top(i) for i in linked]], "links": links[linked]})

    return compare


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, words: int = WORDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, class_id, n_links.

    n_links is the number of other documents whose n-gram sets have a Jaccard
    similarity of ``threshold`` or more, exact copies included. class_id is the
    lowest doc_id among all documents connected by such links, its own if there
    is none. Texts without a word are like nothing. Rows without a doc_id are
    not compared and have no class. Different texts that share a doc_id are
    compared like any others.
    """

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [ngrams(text, words) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "same": [_digest(g) if len(g) else None for g in sets],
                    "buckets": [_buckets(minhashes(g)) if len(g) else None for g in sets],
                }
            )

    named = docs.where("doc_id is not null").select("doc_id", "text")
    marked = stored(named.mapInPandas(marks, "doc_id long, same binary, buckets array<long>"), "marks")
    worded = marked.where("same is not null")
    classes = stored(
        worded.groupBy("same").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("buckets").alias("buckets")
        ).withColumn("id", F.xxhash64("same")),
        "classes",
    )
    entries = classes.select("id", "same", "first", "copies", F.explode("buckets").alias("bucket"))
    members = [F.bit_xor(F.xxhash64("id", F.lit(seed))).alias(f"members_{seed}") for seed in (0, 1)]
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size"), *members).where("size > 1")
    chosen = shared.groupBy("size", "members_0", "members_1").agg(F.min("bucket").alias("bucket"))
    n_blocks = F.ceil(F.col("size") / BLOCK)
    block = F.pmod(F.xxhash64("id", F.lit(2)), n_blocks)
    cells = (
        entries.join(chosen.select("bucket", "size"), "bucket")
        .select("id", "same", "first", "copies", "bucket", block.alias("block"), F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other"))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .groupBy("id", "same", "first", "copies")
        .agg(F.collect_list(F.struct("bucket", "block", "low", "high")).alias("cells"))
    )

    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["grams"] = [ngrams(text, words) for text in batch.pop("text")]
            # Another text may have the same doc_id.
            batch = batch[batch["grams"].map(_digest) == batch.pop("same")]
            yield batch.assign(
                minhash=[minhashes(g).tobytes() for g in batch["grams"]], grams=[g.tobytes() for g in batch["grams"]]
            )

    cell = "array<struct<bucket:long,block:long,low:long,high:long>>"
    compared = (
        named.join(cells, F.col("doc_id") == F.col("first"))
        .select("id", "same", "copies", "cells", "text")
        .mapInPandas(contents, f"id long, copies long, cells {cell}, minhash binary, grams binary")
        .select("id", "copies", "minhash", "grams", F.inline("cells"))
        .groupBy("bucket", "low", "high")
        .applyInPandas(_compare(threshold), "id long, root long, links long")
    )
    compared = stored(compared, "links")
    groups = components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    linked = classes.select("id", "first").join(groups.withColumnRenamed("node", "id"), "id")
    lowest = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    placed = (
        classes.drop("buckets")
        .join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .join(lowest, "component", "left")
        .select(
            "same",
            F.coalesce("lowest", "first").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    alone = marked.where("same is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    unnamed = docs.where("doc_id is null").select(
        F.col("doc_id").cast("long"), F.lit(None).cast("long").alias("class_id"), F.lit(0).cast("long").alias("n_links")
    )
    return worded.join(placed, "same").select("doc_id", "class_id", "n_links").union(alone).union(unnamed)

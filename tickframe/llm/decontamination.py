"""Finding test items inside documents, with DataFrame functions alone.

A short item inside a long document makes their Jaccard similarity tiny, so
the search is for containment: an item's smallest n-gram hashes are a uniform
sample of its n-grams, and about as large a share of them occurs in a document
as of the whole item. Items are partitioned by size, because longer ones need
longer samples to tell a copy from a shared phrase. Documents that hold enough
of an item's sample are then compared with all of its n-grams.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.storage import stored

WORDS = 5
THRESHOLD = 0.8
#: Upper size (n-grams) of each partition of items and the length of its
#: samples. Smaller items are sampled whole.
PARTITIONS = ((64, 16), (512, 32), (None, 64))
#: How often a document at the threshold may be missed by the samples.
MISSED = 1e-6
#: Rows of the sample table that are sent to every task. A larger table is
#: joined by shuffling both sides.
SENT_ROWS = 200_000


def _words(rows: DataFrame) -> DataFrame:
    plain = F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}_]+", " "))
    words = F.transform(F.filter(F.split(plain, " "), lambda w: w != ""), lambda w: F.xxhash64(w))
    return rows.withColumn("words", words)


def _grams(size: int) -> Column:
    """A hash for every ``size`` neighbouring words, none for shorter texts."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    grams = F.transform(starts, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(size)]))
    return F.when(F.size("words") >= size, grams).otherwise(F.array().cast("array<bigint>"))


def ngrams(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """``rows`` with ``grams`` in place of ``text``: the n-grams of all ``sizes``.

    Nothing may filter on these columns before they are exploded or stored:
    the filter would move below them and compute them for every n-gram anew.
    """
    each = [_grams(size) for size in sizes]
    return _words(rows).withColumn("grams", F.concat(*each) if len(each) > 1 else each[0]).drop("words", "text")


def own_ngrams(items: DataFrame) -> DataFrame:
    """``items`` with ``grams`` in place of ``text`` and their size in words.
    An item of fewer than ``WORDS`` words is one n-gram of them all."""
    n = F.size("words")
    grams = _grams(WORDS)
    for size in range(1, WORDS):
        grams = F.when(n == size, _grams(size)).otherwise(grams)
    return _words(items).withColumns({"grams": grams, "size": F.least(n, F.lit(WORDS))}).drop("words", "text")


def least_hits(sampled: int, threshold: float) -> int:
    """The most hits that a document at the threshold has all but surely."""
    below = 0.0
    for hits in range(sampled + 1):
        below += comb(sampled, hits) * threshold**hits * (1 - threshold) ** (sampled - hits)
        if below > MISSED:
            return max(1, hits)
    return sampled


def _samples(items: DataFrame, threshold: float) -> DataFrame:
    """item_id, gram and least: the sample of each item and the hits needed."""
    size = F.size("grams")
    length, least = F.lit(None), F.lit(None)
    for upper, sampled in reversed(PARTITIONS):
        here = F.lit(True) if upper is None else size <= upper
        length = F.when(here, sampled).otherwise(length)
        least = F.when(here, least_hits(sampled, threshold)).otherwise(least)
    least = F.when(size <= length, F.ceil(size * threshold)).otherwise(least)
    return items.select("item_id", least.alias("least"), F.explode(F.slice(F.sort_array("grams"), 1, length)).alias("gram"))


def contained_items(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Which documents hold which items: doc_id, item_id, containment.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Containment
    is the share of the item's different n-grams that the document has, at
    least ``threshold``. An item of fewer than five words is found where just
    these stand together. Rows with a null id or text, and texts without a
    word, hold nothing and are nowhere found. Rows that share an id count
    as one document or item in the search, and each row is then verified by
    itself; the best one counts.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    benchmark = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    items = stored(own_ngrams(benchmark), "items").where("size > 0")
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect()) or [WORDS]
    items = items.withColumn("grams", F.array_distinct("grams"))
    samples = stored(_samples(items, threshold), "item-samples")
    few = samples.count() <= SENT_ROWS
    candidates = (
        ngrams(docs, sizes)
        .select("doc_id", F.explode_outer("grams").alias("gram"))
        .join(F.broadcast(samples) if few else samples, "gram")
        .groupBy("doc_id", "item_id")
        .agg(F.size(F.collect_set("gram")).alias("hits"), F.min("least").alias("least"))
        .where("hits >= least")
        .select("doc_id", "item_id")
    )
    candidates = stored(candidates, "candidates")
    suspects = docs.join(candidates.select("doc_id").distinct(), "doc_id")
    held = ngrams(suspects, sizes).withColumnRenamed("grams", "doc_grams")
    common = F.size(F.array_intersect("grams", "doc_grams"))
    return (
        candidates.join(items.drop("size"), "item_id")
        .join(held, "doc_id")
        .select("doc_id", "item_id", (common / F.size("grams")).alias("containment"))
        .where(F.col("containment") >= threshold)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )

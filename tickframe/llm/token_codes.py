"""Token ids stored as directly addressable codes.

An id is cut into chunks of eight bits, lowest first. Level 0 holds the first
chunk of every id, level 1 the second chunk of those ids that have one, and so
on. A bitmap per level marks the ids that continue, and a directory counts the
marks before each 64-bit word of it. The position of an id in the next level
is the number of marks before it, so any token is found with one look-up per
level, without decoding its neighbours.

The codes are kept as binary segments in a Parquet table: Spark's committer
then makes the write safe against lost executors, and any file system that
Spark reaches will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.tokens import token_ids

#: Tokens after which a segment is closed; a document is never divided.
SEGMENT_TOKENS = 1 << 20

SEGMENTS = (
    "shard int, segment int, first_token long, n_tokens long,"
    " doc_ids array<long>, doc_tokens array<long>, codes binary"
)


def pack_codes(ids: np.ndarray) -> bytes:
    """Codes of ``ids``: the number of levels, then for each level its length,
    chunks, continuation bitmap and rank directory."""
    rest = np.asarray(ids, dtype=np.uint32)
    levels = []
    while True:
        more = rest > 0xFF
        words = -(-len(rest) // 64)
        bits = np.zeros(words * 8, dtype=np.uint8)
        marked = np.packbits(more, bitorder="little")
        bits[: len(marked)] = marked
        counts = np.bitwise_count(bits.view("<u8")).astype(np.uint32)
        ranks = (np.cumsum(counts, dtype=np.uint32) - counts).astype("<u4")
        levels.append(
            np.array([len(rest)], dtype="<u8").tobytes()
            + (rest & 0xFF).astype(np.uint8).tobytes()
            + bits.tobytes()
            + ranks.tobytes()
        )
        rest = rest[more] >> 8
        if not len(rest):
            return np.array([len(levels)], dtype="<u8").tobytes() + b"".join(levels)


class Codes:
    """Random access to packed codes, without copying them."""

    def __init__(self, data: bytes):
        self.levels = []
        at = 8
        for _ in range(int(np.frombuffer(data, "<u8", 1)[0])):
            n = int(np.frombuffer(data, "<u8", 1, at)[0])
            words = -(-n // 64)
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            bits = np.frombuffer(data, "<u8", words, at + 8 + n)
            ranks = np.frombuffer(data, "<u4", words, at + 8 + n + 8 * words)
            self.levels.append((chunks, bits, ranks))
            at += 8 + n + 12 * words
        self.size = len(self.levels[0][0])

    def take(self, positions: np.ndarray) -> np.ndarray:
        """The ids at ``positions``, in their order."""
        at = np.asarray(positions, dtype=np.int64)
        ids = np.zeros(len(at), dtype="<u4")
        rows = np.arange(len(at))
        for level, (chunks, bits, ranks) in enumerate(self.levels):
            ids[rows] |= chunks[at].astype(np.uint32) << np.uint32(8 * level)
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            more = (word >> bit) & np.uint64(1) == 1
            at, rows, word, bit = at[more], rows[more], word[more], bit[more]
            if not len(at):
                break
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            at = ranks[at >> 6].astype(np.int64) + np.bitwise_count(below)
        return ids


def write_codes(docs: DataFrame, path: str, definition: str, end_id: int = 1) -> None:
    """Encode ``docs`` (doc_id, text) and write the codes in doc_id order.

    Every document ends with ``end_id``; a null or empty text gives that id
    alone. Rows with a null doc_id come first; repeated doc_ids each keep
    their own entry. An empty table gives an empty code table.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, number, first = TaskContext.get().partitionId(), 0, 0
        ids, doc_ids, size = [], [], 0

        def close():
            lengths = [len(x) for x in ids]
            return pd.DataFrame(
                {
                    "shard": [shard],
                    "segment": [number],
                    "first_token": [first],
                    "n_tokens": [size],
                    "doc_ids": [doc_ids],
                    "doc_tokens": [lengths],
                    "codes": [pack_codes(np.concatenate(ids))],
                }
            )

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(np.append(token_ids(text, sent.value), np.uint32(end_id)))
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                size += len(ids[-1])
                if size >= SEGMENT_TOKENS:
                    yield close()
                    number, first = number + 1, first + size
                    ids, doc_ids, size = [], [], 0
        if ids:
            yield close()

    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
        .mapInPandas(segments, SEGMENTS)
        .write.parquet(path)
    )


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """The segments with ``base``, the number of tokens before each one.

    Shards are as many as the writing tasks, so their sizes are a small table.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return segments.join(F.broadcast(shards), "shard").withColumn("base", F.col("before") + F.col("first_token"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a code table: doc_id, start (tokens of all documents
    before it), n_tokens and ids as little-endian unsigned 32-bit integers."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                codes = Codes(row.codes)
                lengths = np.asarray(row.doc_tokens, dtype=np.int64)
                ends = np.cumsum(lengths)
                ids = codes.take(np.arange(codes.size)).tobytes()
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array(row.doc_ids, dtype="Int64"),
                        "start": row.base + ends - lengths,
                        "n_tokens": lengths,
                        "ids": [ids[4 * (e - n) : 4 * e] for e, n in zip(ends, lengths)],
                    }
                )

    placed = _placed(spark, path).select("base", "doc_ids", "doc_tokens", "codes")
    return placed.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_tokens(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Tokens at the global positions ``start`` to ``stop`` (exclusive):
    position, token_id. Only the segments that hold them are opened, and only
    these tokens are looked up."""

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for base, n, data in zip(batch["base"], batch["n_tokens"], batch["codes"]):
                at = np.arange(max(start, base), min(stop, base + n))
                yield pd.DataFrame({"position": at, "token_id": Codes(data).take(at - base).astype(np.int64)})

    placed = _placed(spark, path)
    inside = (F.col("base") < stop) & (F.col("base") + F.col("n_tokens") > start)
    return placed.where(inside).select("base", "n_tokens", "codes").mapInPandas(tokens, "position long, token_id long")

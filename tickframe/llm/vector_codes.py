"""Vectors compressed to a few bytes by a codebook for each of their parts.

The codebooks are fitted to all vectors in rounds. To find every part's nearest
entry without comparing it with all of them, parts are sorted along a Hilbert
curve and cut into blocks of neighbours. A block keeps the box around its parts
and their sum. In each round the distances from box to entries leave a short
list of entries that can be nearest. If it has only one, the block's sum is all
that is needed; else its parts are compared with the listed entries.

All values are integers, so results are exact and do not depend on how the
vectors are divided among tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.storage import stored

SCALE = 256
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Vectors sorted together, and neighbours in a block.
CHUNK, BLOCK = 16384, 32
#: Labels that are sent to every task with their errors.
SENT_LABELS = 100_000
#: Components beyond this could make sums of squares leave 64 bits.
LARGEST = 1 << 26

CHUNKS = "ids array<long>, labels array<string>, parts binary, orders binary, lows binary, highs binary, sums binary"


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of integer ``points`` (one a row) along a Hilbert curve
    through a grid over the box that holds them."""
    dims = points.shape[1]
    bits = max(1, min(8, 62 // dims))
    low = points.min(0)
    span = np.maximum(points.max(0) - low, 1)
    x = ((points - low) * ((1 << bits) - 1) // span).astype(np.int64)[:, : 62 // bits].T.copy()
    # From the coarsest grid to the finest: turn each cell's axes so that the
    # curve enters where it left the cell before.
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in x:
            inside = (axis & q) > 0
            swapped = np.where(inside, 0, (x[0] ^ axis) & (q - 1))
            x[0] ^= np.where(inside, q - 1, swapped)
            axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0)
    x ^= turn
    place = np.zeros_like(turn)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            place = (place << 1) | ((axis >> b) & 1)
    return np.argsort(place, kind="stable")


def _chunk(ids, labels, vectors: np.ndarray, parts: int) -> dict:
    """Rows sorted and summed up part by part."""
    starts = np.arange(0, len(ids), BLOCK)
    pieces = np.split(vectors, parts, axis=1)
    orders = [hilbert_order(p) for p in pieces]
    ordered = [p[o] for p, o in zip(pieces, orders)]
    return {
        "ids": ids,
        "labels": labels,
        "parts": np.stack(ordered).astype("<i4").tobytes(),
        "orders": np.stack(orders).astype("<i4").tobytes(),
        "lows": np.stack([np.minimum.reduceat(p, starts) for p in ordered]).tobytes(),
        "highs": np.stack([np.maximum.reduceat(p, starts) for p in ordered]).tobytes(),
        "sums": np.stack([np.add.reduceat(p, starts) for p in ordered]).tobytes(),
    }


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which entries (columns) can be nearest to a point of each box (rows).
    An entry is out if another one is nearer wherever the point lies."""
    below, above = low[:, None] - entries, entries - high[:, None]
    nearest = np.maximum(np.maximum(below, above), 0)
    farthest = np.maximum(np.abs(below), np.abs(above))
    nearest, farthest = (nearest**2).sum(2), (farthest**2).sum(2)
    return nearest <= farthest.min(1)[:, None]


def _nearest(points: np.ndarray, sizes: np.ndarray, short: np.ndarray, entries: np.ndarray, measured: bool):
    """Each point's nearest entry and squared distance. Blocks with one entry
    left are not looked into unless their distances are to be ``measured``."""
    code = np.repeat(short.argmax(1), sizes)
    far = np.full(len(points), np.iinfo(np.int64).max)
    look = short if measured else short & (short.sum(1) > 1)[:, None]
    for e in range(len(entries)):
        rows = np.flatnonzero(np.repeat(look[:, e], sizes))
        if len(rows):
            square = ((points[rows] - entries[e]) ** 2).sum(1)
            closer = square < far[rows]
            far[rows[closer]], code[rows[closer]] = square[closer], e
    return code, far


def _opened(row, parts: int):
    """For each part: points, their order, box corners and sums of blocks."""
    n = len(row.ids)
    blocks = -(-n // BLOCK)
    points = np.frombuffer(row.parts, "<i4").reshape(parts, n, -1).astype(np.int64)
    orders = np.frombuffer(row.orders, "<i4").reshape(parts, n)
    boxes = [np.frombuffer(b, np.int64).reshape(parts, blocks, -1) for b in (row.lows, row.highs, row.sums)]
    sizes = np.minimum(BLOCK, n - np.arange(blocks) * BLOCK)
    return sizes, zip(points, orders, *boxes)


def _chunks(vectors: DataFrame, parts: int) -> DataFrame:
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def close(rows: pd.DataFrame) -> pd.DataFrame:
            x = np.stack(rows["vector"].to_numpy()).astype(np.int64)
            return pd.DataFrame([_chunk(rows["vec_id"].tolist(), rows["label"].tolist(), x, parts)])

        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= CHUNK:
                yield close(pd.concat(held))
                held, size = [], 0
        if size:
            yield close(pd.concat(held))

    return vectors.mapInPandas(gather, CHUNKS)


def _refit(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks moved to the means of what is nearest to their entries."""
    parts, entries, dims = books.shape

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((parts, entries), np.int64)
        sums = np.zeros(books.shape, np.int64)
        for batch in batches:
            for row in batch.itertuples(index=False):
                sizes, opened = _opened(row, parts)
                for k, (points, _, low, high, total) in enumerate(opened):
                    short = shortlists(low, high, books[k])
                    settled = short.sum(1) == 1
                    only = short[settled].argmax(1)
                    np.add.at(counts[k], only, sizes[settled])
                    np.add.at(sums[k], only, total[settled])
                    rest = np.repeat(~settled, sizes)
                    code, _ = _nearest(points[rest], sizes[~settled], short[~settled], books[k], measured=False)
                    np.add.at(counts[k], code, 1)
                    np.add.at(sums[k], code, points[rest])
        used = np.argwhere(counts)
        yield pd.DataFrame(
            {"part": used[:, 0], "entry": used[:, 1], "n": counts[counts > 0], "total": list(sums[counts > 0])}
        )

    found = chunks.mapInPandas(assign, "part int, entry int, n long, total array<long>")
    summed = found.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("total")[i]).alias(f"x{i}") for i in range(dims)]
    )
    moved = books.copy()
    for part, entry, n, *total in summed.collect():
        moved[part, entry] = [t // n for t in total]
    return moved


def _coded(chunks: DataFrame, books: np.ndarray) -> DataFrame:
    parts = len(books)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                sizes, opened = _opened(row, parts)
                codes = np.empty((len(row.ids), parts), np.uint8)
                errors = np.zeros(len(row.ids), np.int64)
                for k, (points, order, low, high, _) in enumerate(opened):
                    short = shortlists(low, high, books[k])
                    codes[order, k], far = _nearest(points, sizes, short, books[k], measured=True)
                    errors[order] += far
                yield pd.DataFrame(
                    {
                        "vec_id": pd.array(row.ids, dtype="Int64"),
                        "label": row.labels,
                        "code": [c.tobytes().hex() for c in codes],
                        "error": errors,
                    }
                )

    return chunks.mapInPandas(encode, "vec_id long, label string, code string, error long")


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS):
    """Fit codebooks to ``vectors`` (vec_id, embedding, label) and encode them.

    Returns the codes (vec_id, label as text, code, error), one row per vector,
    and the codebooks by part, entry and component. Components count as
    floor(256 * x). ``code`` has two hexadecimal digits for each part, and
    ``error`` is the squared distance to what the code stands for. The
    codebooks start as the parts of the vectors with the smallest ids; up to
    256 ``entries`` are possible.

    Left out are vectors that are null or empty, have a null or non-finite
    component or one beyond ``LARGEST``, cannot be cut into ``parts``, or are
    not as long as the one with the smallest id. Repeated or null ids are
    encoded row by row. Without vectors there are no codes and no entries.
    """
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE))
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) * SCALE < LARGEST, F.lit(False)))
    fits = (F.size("embedding") > 0) & (F.size("embedding") % parts == 0)
    rows = vectors.where(fits & usable).select("vec_id", F.col("label").cast("string"), x.alias("vector"))
    first = [r["vector"] for r in rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()]
    first = [v for v in first if len(v) == len(first[0])]
    length = len(first[0]) if first else 0
    books = np.array(first, np.int64).reshape(len(first), parts, -1 if first else 0).transpose(1, 0, 2)
    chunks = stored(_chunks(rows.where(F.size("vector") == length), parts), "vector-blocks")
    for _ in range(rounds if first else 0):
        books = _refit(chunks, books)
    return stored(_coded(chunks, books), "codes"), books


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the sum of ``error`` over equal labels;
    rows without a label count as equal."""
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    sums = stored(sums, "label-errors")
    few = sums.count() <= SENT_LABELS
    return codes.join(F.broadcast(sums) if few else sums, F.col("label").eqNullSafe(F.col("of")), "left").drop("of")


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

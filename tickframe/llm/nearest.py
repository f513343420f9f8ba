"""Exact top-k search by inner product with a table of pivot distances.

One more coordinate gives all candidates the same norm, which turns the
largest inner product into the smallest distance. By the triangle inequality
the largest difference of two vectors' distances to the same pivot is a lower
bound of their distance. Candidates are scored in the order of their bounds
until no later one can enter the top k. Scores are integers, so ties and
results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.storage import stored

PIVOTS = 32
#: Vectors in a block, and candidates scored between two looks at the bounds.
BLOCK = 4096
STEP = 256


def whole_numbers(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and ``vector``, each component x as floor(scale * x).

    Rows without vec_id, null or empty vectors and those with a null or
    non-finite component are left out. Of rows that repeat a vec_id the
    smallest vector counts.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
        .select("vec_id", F.transform(x, lambda c: F.floor(c * scale)).alias("vector"))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _blocks(rows: DataFrame, pivots: dict[int, np.ndarray], norm: dict[int, int], lifted: bool) -> DataFrame:
    """Rows gathered by dimension into matrices with their pivot distances.
    ``lifted`` rows have the extra coordinate that evens out the norms."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, group in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(group), BLOCK):
                    part = group[at : at + BLOCK]
                    x, p = np.stack(part["vector"].to_numpy()).astype(np.int64), pivots[dim]
                    own = (x * x).sum(1).astype(float)
                    full, product = float(norm[dim]), 2.0 * (x @ p.T)
                    if lifted:
                        extra = np.sqrt(np.outer(full - own, full - (p * p).sum(1)))
                        square = 2 * full - product - 2 * extra
                    else:
                        square = own[:, None] + full - product
                    far = np.sqrt(np.maximum(square, 0))
                    yield pd.DataFrame(
                        {
                            "dim": [dim],
                            "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                            "x": [x.tobytes()],
                            "far": [far.tobytes()],
                        }
                    )

    return rows.mapInPandas(gather, "dim int, ids binary, x binary, far binary")


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(q, own_id, q_far, ids, x, far, full, k, best):
    """``best`` (ids, scores) after looking at one block of candidates."""
    length = float(q @ q)
    slack = 1e-6 * (np.sqrt(length) + np.sqrt(full))
    bound = np.maximum(np.abs(far - q_far).max(1) - slack, 0)
    most = (length + full - bound * bound) / 2 + 1e-6 * (length + full)
    if len(best[1]) == k:
        open_rows = np.flatnonzero(most >= best[1][-1])
        order = open_rows[np.argsort(-most[open_rows])]
    else:
        order = np.argsort(-most)
    for at in range(0, len(order), STEP):
        rows = order[at : at + STEP]
        if len(best[1]) == k and most[rows[0]] < best[1][-1]:
            break
        rows = rows[ids[rows] != own_id]
        best = _best(np.append(best[0], ids[rows]), np.append(best[1], x[rows] @ q), k)
    return best


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, n_pivots: int = PIVOTS) -> DataFrame:
    """For each row of ``vectors`` (vec_id, vector of integers, as made by
    ``whole_numbers``) that ``is_query`` picks, the ``k`` other rows with the
    highest inner product: query_id, rank, vec_id, score.

    Ties go to the smaller vec_id. Vectors of different lengths are never
    compared. Fewer candidates than ``k`` give fewer rows.
    """
    vectors = stored(vectors, "vectors")
    dim = F.size("vector")
    squares = F.aggregate("vector", F.lit(0).cast("long"), lambda s, c: s + c * c)
    norm = {r["dim"]: r["full"] for r in vectors.groupBy(dim.alias("dim")).agg(F.max(squares).alias("full")).collect()}
    pivots = {
        d: np.array(
            [
                r["vector"]
                for r in vectors.where(dim == d).orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).collect()
            ],
            dtype=np.int64,
        )
        for d in norm
    }
    candidates = _blocks(vectors, pivots, norm, lifted=True)
    queries = _blocks(vectors.where(is_query), pivots, norm, lifted=False)
    queries = queries.select("dim", *[F.col(c).alias(f"q_{c}") for c in ("ids", "x", "far")])
    queries = queries.withColumn("q_block", F.xxhash64("q_ids"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict = {}
        for batch in batches:
            for b in batch.itertuples(index=False):
                ids, x = np.frombuffer(b.ids, np.int64), np.frombuffer(b.x, np.int64).reshape(-1, b.dim)
                q_ids, q = np.frombuffer(b.q_ids, np.int64), np.frombuffer(b.q_x, np.int64).reshape(-1, b.dim)
                far, q_far = (np.frombuffer(f).reshape(n, -1) for f, n in ((b.far, len(ids)), (b.q_far, len(q_ids))))
                nothing = np.empty(0, np.int64), np.empty(0, np.int64)
                held = found.setdefault(b.q_block, {i: nothing for i in q_ids.tolist()})
                for i, own_id in enumerate(q_ids.tolist()):
                    held[own_id] = _search(q[i], own_id, q_far[i], ids, x, far, norm[b.dim], k, held[own_id])
        for held in found.values():
            sizes = [len(best[0]) for best in held.values()]
            yield pd.DataFrame(
                {
                    "query_id": np.repeat(list(held), sizes),
                    "vec_id": np.concatenate([best[0] for best in held.values()]),
                    "score": np.concatenate([best[1] for best in held.values()]),
                }
            )

    # Every block of queries meets every block of candidates. These are dealt
    # out, and each share gets its own copy of the queries.
    shares = 1 + vectors.count() // BLOCK
    candidates = candidates.withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares)))
    queries = queries.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    pairs = candidates.join(queries, ["dim", "share"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInPandas(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

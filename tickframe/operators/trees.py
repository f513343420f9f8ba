"""Scoring rows with stored tree ensembles.

A model is a set of node rows: a split sends a value <= threshold left, a
missing value to ``default_left``'s side, and a leaf adds its value to the
raw score. ``raw = base_score + sum of the leaves reached``; the direction
model's probability is the logistic of ``raw``, the close model's prediction
is ``raw`` itself.

Rows and model nodes meet in a cogroup keyed by symbol. A symbol with many
rows is split into salted sub-groups of at most ``max_group_rows`` rows and
its (small) model is replicated to each, so no task holds a whole hot
series. Inside a group the walk is vectorised with NumPy over rows and trees.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe import FEATURES

FEATURE_INDEX = {f: i for i, f in enumerate(FEATURES)}
MAX_GROUP_ROWS = 200_000


class Ensemble:
    """A tree ensemble decoded from node rows into flat NumPy arrays."""

    def __init__(self, nodes: pd.DataFrame, base_score: float):
        nodes = nodes.drop_duplicates(["tree_id", "node_id"]).sort_values(["tree_id", "node_id"])
        nodes = nodes.reset_index(drop=True)
        self.base = float(base_score) if base_score is not None else np.nan
        tree = nodes["tree_id"].to_numpy(dtype=np.int64)
        node = nodes["node_id"].to_numpy(dtype=np.int64)
        self.trees, own = np.unique(tree, return_inverse=True)
        # Sorted like the nodes, so a node is found by its tree and number.
        first = int(node.min()) if len(node) else 0
        span = int(node.max()) - first + 1 if len(node) else 1
        keys = own * span + node - first

        def place(own: np.ndarray, ids: np.ndarray) -> np.ndarray:
            """Where the nodes numbered ``ids`` are, -1 for those not stored."""
            known = (ids >= first) & (ids < first + span)
            want = own * span + np.where(known, ids, first).astype(np.int64) - first
            at = np.minimum(np.searchsorted(keys, want), len(keys) - 1)
            return np.where(known & (keys[at] == want), at, -1)

        def child(ids: pd.Series) -> np.ndarray:
            return place(own, np.trunc(pd.to_numeric(ids, errors="coerce").to_numpy(dtype=float, na_value=np.nan)))

        self.left = child(nodes["left_id"])
        self.right = child(nodes["right_id"])
        feat = nodes["feature"]
        self.feat = feat.map(FEATURE_INDEX).astype(float).fillna(-1).to_numpy(dtype=np.int64)
        self.thr = pd.to_numeric(nodes["threshold"], errors="coerce").to_numpy(dtype=float)
        if "cover" in nodes:
            self.cover = pd.to_numeric(nodes["cover"], errors="coerce").to_numpy(dtype=float)
        dl = nodes["default_left"]
        self.default_known = dl.notna().to_numpy()
        self.default_left = np.zeros(len(nodes), bool)
        self.default_left[self.default_known] = dl[self.default_known].astype(bool)
        self.leaf_value = pd.to_numeric(nodes["leaf_value"], errors="coerce").to_numpy(dtype=float)
        has_feat = feat.notna().to_numpy()
        # A node with a feature is walked as a split. A missing child breaks
        # only the walks that go that way; a missing default side counts as
        # right, and a missing threshold sends present values right, as SQL
        # comparisons with NULL would.
        self.is_split = has_feat
        self.is_leaf = ~has_feat & ~np.isnan(self.leaf_value)
        self.roots = place(np.arange(len(self.trees)), np.zeros(len(self.trees)))
        counts = np.bincount(np.searchsorted(self.trees, tree), minlength=len(self.trees))
        self.sizes = counts
        self.max_steps = int(counts.max()) if len(counts) else 0
        self._prepare_walk()

    def _prepare_walk(self) -> None:
        """Arrays that a walk reads. Broken walks end in one more node; it and
        all nodes without a split lead to themselves."""
        end = len(self.feat)
        split = np.append(self.is_split, False)
        itself = np.arange(end + 1)
        sides = [np.where(split, np.append(np.where(x < 0, end, x), end), itself) for x in (self.right, self.left)]
        self._next = np.column_stack(sides).ravel()
        # Unknown features are read from a column of missing values.
        self._feat = np.append(np.where(self.feat < 0, len(FEATURES), self.feat), 0)
        self._thr = np.append(self.thr, np.nan)
        self._to_left = np.append(self.default_left, False)
        self._told = np.append(self.default_known, True) | ~split
        self._value = np.append(np.where(self.is_leaf, self.leaf_value, np.nan), np.nan)
        self._start = np.where(self.roots < 0, end, self.roots)
        self._depth, level = 0, np.unique(self._start)
        while self._depth < self.max_steps and len(level := level[split[level]]):
            level = np.unique(np.append(self._next[2 * level], self._next[2 * level + 1]))
            self._depth += 1

    def leaf_values(self, X: np.ndarray, held=None, strict: bool = False) -> np.ndarray:
        """(rows, trees) leaf values reached; NaN where a walk breaks
        (missing root or child, malformed node, cycle).

        ``held`` (feature position, one value per tree) replaces that feature
        in every row. With ``strict``, a missing value also breaks the walk at
        a split that does not say where missing values go.
        """
        n = X.shape[0]
        if len(self.trees) == 0:
            return np.zeros((n, 0))
        cur = np.broadcast_to(self._start, (n, len(self.trees)))
        width = len(FEATURES) + 1
        values = np.column_stack([X, np.full(n, np.nan)]).ravel()
        rows = np.arange(0, n * width, width)[:, None]
        gaps = bool(np.isnan(X).any() or (self.is_split & (self.feat < 0)).any() or (held and np.isnan(held[1]).any()))
        for _ in range(self._depth):
            f = self._feat.take(cur)
            v = values.take(f + rows)
            if held is not None:
                v = np.where(f == held[0], held[1][None, :], v)
            go_left = v <= self._thr.take(cur)
            if gaps:
                missing = np.isnan(v)
                go_left |= missing & self._to_left.take(cur)
            after = self._next.take(2 * cur + go_left)
            if gaps and strict:
                after[missing & ~self._told.take(cur)] = len(self.feat)
            cur = after
        return self._value.take(cur)

    def raw(self, X: np.ndarray, chunk: int = 4096) -> np.ndarray:
        """base_score + sum of leaves, per row; NaN when any tree fails."""
        out = np.empty(X.shape[0])
        for s in range(0, X.shape[0], chunk):
            vals = self.leaf_values(X[s : s + chunk])
            out[s : s + chunk] = self.base + vals.sum(axis=1)
        return out


def sigmoid(raw: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-raw))


def feature_matrix(pdf: pd.DataFrame) -> np.ndarray:
    """Rows x nine features as float, NULL as NaN."""
    return np.column_stack(
        [pd.to_numeric(pdf[f], errors="coerce").to_numpy(dtype=float) for f in FEATURES]
    ) if len(pdf) else np.zeros((0, len(FEATURES)))


def ensembles_by_kind(nodes: pd.DataFrame) -> dict:
    """kind -> Ensemble for the nodes of one symbol."""
    out = {}
    for kind, part in nodes.groupby("kind"):
        out[kind] = Ensemble(part, part["base_score"].iloc[0])
    return out


def score_frame(pdf: pd.DataFrame, models: dict) -> pd.DataFrame:
    """Adds p_up (direction) and predicted_close (close) to a pandas frame of
    feature rows, with flags saying which models were present."""
    X = feature_matrix(pdf)
    out = pdf.copy()
    d = models.get("direction")
    c = models.get("close")
    out["p_up"] = sigmoid(d.raw(X)) if d is not None else np.nan
    out["predicted_close"] = c.raw(X) if c is not None else np.nan
    out["has_direction"] = d is not None
    out["has_close"] = c is not None
    return out


def meeting(rows: DataFrame, nodes: DataFrame, salt_cols, key: str = "symbol", max_group_rows: int = MAX_GROUP_ROWS):
    """``rows`` and ``nodes`` with a common ``_salt``: the rows of one ``key``
    are dealt over as many groups as their number needs, and its nodes are
    copied to each of them."""
    salts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).select(
        key, F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(max_group_rows))).cast("int").alias("_salts")
    )
    # Only few keys can have several groups. Joined with these alone, rows are not gathered by key first.
    several = F.broadcast(salts.where(F.col("_salts") > 1))
    dealt = rows.where(F.col(key).isNotNull()).join(several, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.coalesce("_salts", F.lit(1))).cast("int")
    )
    copied = nodes.join(salts, key).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
    return dealt.drop("_salts"), copied.drop("_salts")


def score_rows(
    rows: DataFrame,
    nodes: DataFrame,
    salt_cols,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Scores ``rows`` (symbol, the nine features and any other columns) with
    the model nodes of their symbol (``nodes`` carries symbol, kind,
    base_score and the node columns).

    Adds ``p_up``, ``predicted_close``, ``has_direction`` and ``has_close``.
    Rows of symbols without any model are dropped. ``salt_cols`` identify a
    row and spread a long series over several groups.
    """
    model = nodes.select(
        "symbol",
        "kind",
        "base_score",
        "tree_id",
        "node_id",
        "feature",
        "threshold",
        "default_left",
        "left_id",
        "right_id",
        "leaf_value",
    )
    r, m = meeting(rows, model, salt_cols, max_group_rows=max_group_rows)
    out_schema = T.StructType(
        [f for f in r.schema.fields if f.name != "_salt"]
        + [
            T.StructField("p_up", T.DoubleType()),
            T.StructField("predicted_close", T.DoubleType()),
            T.StructField("has_direction", T.BooleanType()),
            T.StructField("has_close", T.BooleanType()),
        ]
    )
    names = [f.name for f in out_schema.fields]

    def score_group(row_pdf: pd.DataFrame, node_pdf: pd.DataFrame) -> pd.DataFrame:
        if len(row_pdf) == 0 or len(node_pdf) == 0:
            return pd.DataFrame(columns=names)
        scored = score_frame(row_pdf.drop(columns=["_salt"]), ensembles_by_kind(node_pdf))
        for col in ("p_up", "predicted_close"):
            scored[col] = scored[col].where(np.isfinite(scored[col]), None)
        return scored[names]

    return (
        r.groupBy("symbol", "_salt")
        .cogroup(m.groupBy("symbol", "_salt"))
        .applyInPandas(score_group, schema=out_schema)
    )

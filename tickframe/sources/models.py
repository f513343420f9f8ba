"""The model store: fitted tree models and their nodes.

``fitted_models`` holds one row per model (symbol, kind, feature list, base
score, tree count); ``model_nodes`` one row per tree node. Several versions of
a symbol's model may be stored; the current one is the latest trained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODE_COLS = (
    "model_id",
    "tree_id",
    "node_id",
    "feature",
    "threshold",
    "default_left",
    "left_id",
    "right_id",
    "leaf_value",
    "gain",
    "cover",
)


def current_models(fitted_models: DataFrame) -> DataFrame:
    """One row per (symbol, kind): greatest trained_at, ties to the greater
    model_id. A struct ``max`` keeps this a partial aggregation."""
    best = F.max(
        F.struct("trained_at", "model_id", "features", "base_score", "n_trees", "learning_rate")
    ).alias("m")
    return fitted_models.groupBy("symbol", "kind").agg(best).select(
        "symbol",
        "kind",
        "m.model_id",
        "m.trained_at",
        "m.features",
        "m.base_score",
        "m.n_trees",
        "m.learning_rate",
    )


def nodes_of_current(current: DataFrame, model_nodes: DataFrame, kinds=("direction", "close")) -> DataFrame:
    """Nodes of the current models of the given kinds with symbol, kind and
    base score attached; exact copies of node rows removed."""
    models = current.where(F.col("kind").isin(list(kinds))).select(
        "symbol", "kind", "model_id", "base_score"
    )
    nodes = model_nodes.select(*NODE_COLS).dropDuplicates(["model_id", "tree_id", "node_id"])
    return nodes.join(models, "model_id")


def symbols_with_kind(fitted_models: DataFrame, kind: str) -> DataFrame:
    """Distinct symbols having at least one stored model of ``kind``."""
    return fitted_models.where(F.col("kind") == kind).select("symbol").distinct()

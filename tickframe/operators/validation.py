"""Structural checks and importance of stored tree models."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe import FEATURES


def dedupe_nodes(model_nodes: DataFrame) -> DataFrame:
    """Node rows with exact copies removed (copies share model, tree, node)."""
    return model_nodes.dropDuplicates(["model_id", "tree_id", "node_id"])


def _problem(df: DataFrame, name: str, count_col: str = "count") -> DataFrame:
    return df.select("model_id", F.lit(name).alias("problem"), F.col(count_col).cast("long").alias("count"))


def _unreachable_in_model(pdf: pd.DataFrame) -> pd.DataFrame:
    """Nodes of one model's trees not reachable from node 0 of their tree by
    following children."""
    total = 0
    for _, tree in pdf.groupby("tree_id"):
        ids = set(tree["node_id"].astype(int).tolist())
        children = {}
        for n, left, right in zip(tree["node_id"], tree["left_id"], tree["right_id"]):
            children[int(n)] = [int(c) for c in (left, right) if c is not None and not pd.isna(c)]
        seen = set()
        stack = [0] if 0 in ids else []
        while stack:
            n = stack.pop()
            if n in seen:
                continue
            seen.add(n)
            stack.extend(c for c in children.get(n, []) if c in ids and c not in seen)
        total += len(ids - seen)
    return pd.DataFrame({"model_id": [int(pdf["model_id"].iloc[0])], "unreachable": [total]})


def validate_models(fitted_models: DataFrame, model_nodes: DataFrame) -> DataFrame:
    """One row per (model_id, problem) found, with the number of offending
    trees or nodes. Reachability walks each model's trees inside one grouped
    task (a model is a few thousand nodes); every other check is a join or an
    aggregate."""
    nodes = dedupe_nodes(model_nodes)
    models = fitted_models.select("model_id", "n_trees", "features")

    trees = nodes.groupBy("model_id").agg(
        F.countDistinct("tree_id").alias("trees"),
    )
    tree_count = (
        models.join(trees, "model_id", "left")
        .where(F.coalesce("trees", F.lit(0)) != F.col("n_trees"))
        .withColumn("count", F.lit(1))
    )

    per_tree = nodes.groupBy("model_id", "tree_id").agg(
        F.max((F.col("node_id") == 0).cast("int")).alias("has_root")
    )
    no_root = per_tree.where("has_root = 0").groupBy("model_id").agg(F.count(F.lit(1)).alias("count"))

    ids = nodes.select("model_id", "tree_id", F.col("node_id").alias("child"))
    kids = nodes.select(
        "model_id",
        "tree_id",
        "node_id",
        F.explode(F.filter(F.array("left_id", "right_id"), lambda c: c.isNotNull())).alias("child"),
    )
    missing = kids.join(ids, ["model_id", "tree_id", "child"], "left_anti")
    dangling = (
        missing.select("model_id", "tree_id", "node_id")
        .distinct()
        .groupBy("model_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )

    is_split = (
        F.col("feature").isNotNull()
        & F.col("threshold").isNotNull()
        & F.col("default_left").isNotNull()
        & F.col("left_id").isNotNull()
        & F.col("right_id").isNotNull()
    )
    is_leaf = F.col("leaf_value").isNotNull() & F.col("feature").isNull()
    bad = (
        nodes.where(~(is_split | is_leaf))
        .groupBy("model_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )

    unknown = (
        nodes.where(F.col("feature").isNotNull())
        .join(models, "model_id")
        .where(~F.array_contains("features", F.col("feature")))
        .groupBy("model_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )

    unreachable = (
        nodes.select("model_id", "tree_id", "node_id", "left_id", "right_id")
        .groupBy("model_id")
        .applyInPandas(_unreachable_in_model, "model_id long, unreachable long")
        .where("unreachable > 0")
        .withColumnRenamed("unreachable", "count")
    )

    no_model = (
        nodes.join(models, "model_id", "left_anti")
        .groupBy("model_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )

    parts = [
        _problem(tree_count, "tree_count"),
        _problem(no_root, "no_root"),
        _problem(dangling, "dangling_child"),
        _problem(bad, "bad_node"),
        _problem(unknown, "unknown_feature"),
        _problem(unreachable, "unreachable"),
        _problem(no_model, "no_model"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_importance(direction_models: DataFrame, model_nodes: DataFrame, top: int = 15) -> DataFrame:
    """Per current direction model and each feature it lists: split count and
    total gain over all trees (0 when unused), ranked by count, gain, name;
    the first ``top`` are kept."""
    nodes = dedupe_nodes(model_nodes).where(F.col("feature").isNotNull())
    used = nodes.groupBy("model_id", "feature").agg(
        F.count(F.lit(1)).alias("split_count"),
        F.sum("gain").alias("total_gain"),
    )
    listed = direction_models.select(
        "symbol", "model_id", F.explode("features").alias("feature")
    ).distinct()
    joined = listed.join(used, ["model_id", "feature"], "left").select(
        "symbol",
        "model_id",
        "feature",
        F.coalesce("split_count", F.lit(0)).cast("long").alias("split_count"),
        F.coalesce("total_gain", F.lit(0.0)).alias("total_gain"),
    )
    w = Window.partitionBy("model_id").orderBy(
        F.desc("split_count"), F.desc("total_gain"), F.asc("feature")
    )
    ranked = joined.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top)


__all__ = ["validate_models", "feature_importance", "dedupe_nodes", "FEATURES"]

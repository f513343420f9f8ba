"""Scoring jobs: every feature row, the latest row per symbol, stored
held-out rows, and the next synthetic bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import FEATURES
from tickframe.operators import metrics, trees
from tickframe.plans import bars, stored
from tickframe.sources import read_table, sinks
from tickframe.sources import models as store


def direction_label(p_up: str, strict: bool):
    """1 when the probability says up, else 0 (a failed score gives 0).
    Stored held-out labels are an argmax, so exactly 0.5 gives 0 there
    (``strict``); forecasts and live scores count 0.5 as up."""
    up = F.col(p_up) > 0.5 if strict else F.col(p_up) >= 0.5
    return F.when(up, 1).otherwise(0)


def model_nodes(spark: SparkSession, root: str, kinds=("direction", "close")) -> DataFrame:
    """Nodes of the current models of ``kinds``, keyed by symbol."""
    return store.nodes_of_current(
        stored.current_models_of(spark, root), read_table(spark, root, "model_nodes"), kinds
    )


def scored_features(spark: SparkSession, root: str, kinds) -> DataFrame:
    feats = bars.features_of(spark, root).select("symbol", "seq", "bar_date", *FEATURES)
    return trees.score_rows(feats, model_nodes(spark, root, kinds), ["seq"])


def score_direction(spark: SparkSession, root: str) -> DataFrame:
    """Probability that the next close is higher, for every complete row of
    a symbol with a current direction model."""
    df = scored_features(spark, root, ("direction",)).where("has_direction")
    return df.select(
        "symbol", "seq", "bar_date", "p_up", direction_label("p_up", strict=True).alias("pred")
    )


def score_close(spark: SparkSession, root: str) -> DataFrame:
    """Predicted next close for every complete row of a symbol with a
    current close model."""
    df = scored_features(spark, root, ("close",)).where("has_close")
    return df.select("symbol", "seq", "bar_date", "predicted_close")


def latest_feature_rows(features: DataFrame) -> DataFrame:
    """Each symbol's complete feature row with the greatest seq (a struct
    max: partially aggregated before the shuffle)."""
    last = F.max(F.struct("seq", "bar_date", *FEATURES)).alias("m")
    return features.groupBy("symbol").agg(last).select(
        "symbol", "m.seq", "m.bar_date", *[f"m.{f}" for f in FEATURES]
    )


def live_scores_of(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_feature_rows(bars.features_of(spark, root))
    scored = trees.score_rows(latest, model_nodes(spark, root), ["seq"]).where("has_direction")
    return scored.select(
        "symbol",
        "bar_date",
        "p_up",
        direction_label("p_up", strict=False).alias("pred"),
        "predicted_close",
    )


def live_scores(spark: SparkSession, root: str) -> DataFrame:
    """Today's probability of rising and predicted next close per symbol,
    from its latest complete feature row and current models."""
    return live_scores_of(spark, root)


def live_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Symbols ranked by the fresh probability of rising."""
    ranked = metrics.rank_by_score(live_scores_of(spark, root))
    return ranked.select("symbol", "rank", "bar_date", "p_up", "predicted_close")


def rescore_stored_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Stored held-out rows re-scored with the current models, with a flag
    where the stored and new direction disagree."""
    scanned = stored.scanned_predictions(spark, root).select(
        "symbol",
        "file_name",
        "row_no",
        "pred_date",
        *FEATURES,
        F.col("p_up").alias("stored_p_up"),
        F.col("predicted_close").alias("stored_close"),
    )
    scored = trees.score_rows(scanned, model_nodes(spark, root), ["file_name", "row_no"])
    scored = scored.where("has_direction")
    flipped = (F.col("stored_p_up") > 0.5) != (F.col("p_up") > 0.5)
    return scored.select(
        "file_name",
        "row_no",
        "symbol",
        "pred_date",
        "stored_p_up",
        F.col("p_up").alias("new_p_up"),
        "stored_close",
        F.col("predicted_close").alias("new_close"),
        flipped.alias("flipped"),
    )


PREDICTION_LAYOUT = (
    "symbol",
    "row_no",
    "pred_date",
    *FEATURES,
    "p_up",
    "pred",
    "target",
    "predicted_close",
    "actual_close",
)


def test_row_numbers(tf: DataFrame) -> DataFrame:
    """Test rows of a training frame with ``row_no``, their 1-based order by
    seq: test rows are the labelled rows after the train cut, so the number
    is the position minus the symbol's train rows (no ordered window)."""
    n_train = tf.groupBy("symbol").agg(F.sum(F.col("is_train").cast("long")).alias("_n_train"))
    test = tf.where(~F.col("is_train")).join(n_train, "symbol")
    return test.withColumn("row_no", (F.col("position") - F.col("_n_train")).cast("int")).drop("_n_train")


def holdout_layout(scored_test_rows: DataFrame, direction_features: DataFrame) -> DataFrame:
    """Scored test rows in the stored predictions layout: features the
    direction model does not list are NULL; ``row_no`` comes with the rows."""
    df = scored_test_rows.join(direction_features, "symbol")
    masked = [
        F.when(F.array_contains("_model_features", F.lit(f)), F.col(f)).alias(f) for f in FEATURES
    ]
    return df.select(
        "symbol",
        "row_no",
        F.col("bar_date").alias("pred_date"),
        *masked,
        "p_up",
        direction_label("p_up", strict=True).alias("pred"),
        "target",
        "predicted_close",
        F.col("y_reg").alias("actual_close"),
    )


def score_holdout_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each symbol's held-out test rows scored with the current models, in
    the stored predictions layout."""
    tf = test_row_numbers(bars.training_frame_of(spark, root))
    tf = tf.select("symbol", "seq", "row_no", "bar_date", *FEATURES, "target", "y_reg")
    scored = trees.score_rows(tf, model_nodes(spark, root), ["seq"]).where("has_direction")
    features = stored.direction_models(spark, root).select(
        "symbol", F.col("features").alias("_model_features")
    )
    result = holdout_layout(scored, features).select(*PREDICTION_LAYOUT)
    return sinks.published(result, "predictions", out, "symbols")


def last_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: the last bar (greatest seq) and the last complete feature
    row, both from one pass over the windowed series."""
    allrows = bars.all_rows(spark, root)
    last_bar = F.max(F.struct("seq", F.col("close_v").alias("close"), "volume")).alias("lb")
    last_feat = F.max(
        F.when(F.col("complete"), F.struct("seq", "bar_date", *FEATURES))
    ).alias("lf")
    agg = allrows.groupBy("symbol").agg(last_bar, last_feat)
    return agg.where(F.col("lf").isNotNull()).select(
        "symbol",
        F.col("lf.seq").alias("seq"),
        F.col("lf.bar_date").alias("bar_date"),
        *[F.col(f"lf.{f}").alias(f) for f in FEATURES],
        F.col("lb.close").alias("last_close"),
        F.col("lb.volume").alias("last_volume"),
    )


def synthesize_next_bar(spark: SparkSession, root: str) -> DataFrame:
    """Each eligible symbol's next synthetic bar: dated a calendar day after
    its last complete row, opening at the last close and closing at the
    predicted close."""
    ok = stored.eligibility_of(spark, root).where(F.col("status") == "ok").select("symbol")
    rows = last_rows(spark, root).join(ok, "symbol", "left_semi")
    scored = trees.score_rows(rows, model_nodes(spark, root), ["seq"])
    o = F.col("last_close")
    c = F.col("predicted_close")
    return scored.select(
        "symbol",
        F.date_add("bar_date", 1).alias("date"),
        o.alias("open"),
        F.greatest(o, c).alias("high"),
        F.least(o, c).alias("low"),
        c.alias("close"),
        F.col("last_volume").alias("volume"),
        "p_up",
    )

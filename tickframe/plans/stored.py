"""Jobs over stored predictions and the model store: metrics, rankings,
staleness, eligibility, model checks and explainer statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import norm_symbol
from tickframe.operators import metrics, quantiles, validation
from tickframe.plans import bars
from tickframe.sources import read_table, sinks
from tickframe.sources import models as store
from tickframe.sources import predictions as preds


def scanned_predictions(spark: SparkSession, root: str) -> DataFrame:
    return preds.scan_predictions(read_table(spark, root, "held_out_predictions"))


def current_models_of(spark: SparkSession, root: str) -> DataFrame:
    return store.current_models(read_table(spark, root, "fitted_models"))


def direction_models(spark: SparkSession, root: str) -> DataFrame:
    """Current direction model per symbol."""
    return current_models_of(spark, root).where(F.col("kind") == "direction")


def scan_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Stored prediction files as one table, symbol from the file name."""
    return scanned_predictions(spark, root)


def latest_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's last stored held-out prediction."""
    return preds.latest_prediction(scanned_predictions(spark, root))


def holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol held-out accuracy and ROC AUC of stored predictions."""
    return metrics.holdout_metrics(scanned_predictions(spark, root))


def holdout_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Whether stored probabilities of rising hold what they promise."""
    return metrics.holdout_calibration(scanned_predictions(spark, root))


def _ranking(latest: DataFrame, scores: DataFrame, with_direction: DataFrame) -> DataFrame:
    df = latest.join(with_direction, "symbol", "left_semi").join(scores, "symbol", "left")
    ranked = metrics.rank_by_score(df)
    return ranked.select("symbol", "rank", "p_up", "acc", "auc", "predicted_close")


def rank_symbols(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Symbols with a direction model ranked by their latest stored p_up,
    with held-out accuracy and AUC (stale prediction files are ignored)."""
    scanned = scanned_predictions(spark, root)
    latest = preds.latest_prediction(scanned).select("symbol", "p_up", "predicted_close")
    scores = metrics.holdout_metrics(scanned).select("symbol", "acc", "auc")
    with_direction = store.symbols_with_kind(read_table(spark, root, "fitted_models"), "direction")
    result = _ranking(latest, scores, with_direction)
    return sinks.published(result, "ranking", out, "report", ["rank"])


def training_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: labelled, train and test rows, kept features, and stored
    held-out accuracy and AUC (NULL without stored predictions)."""
    tf = bars.training_frame_of(spark, root)
    counts = tf.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("is_train").cast("long")).alias("train_rows"),
        F.sum((~F.col("is_train")).cast("long")).alias("test_rows"),
        F.first("kept").alias("features"),
    )
    scores = metrics.holdout_metrics(scanned_predictions(spark, root)).select("symbol", "acc", "auc")
    return counts.join(scores, "symbol", "left").select(
        "symbol", "rows", "train_rows", "test_rows", "features", "acc", "auc"
    )


def last_known_dates(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: last complete feature date, last bar date and last stored
    prediction date, which decide stored answer versus forecast."""
    feats = bars.features_of(spark, root).groupBy("symbol").agg(
        F.max("bar_date").alias("last_feature_date")
    )
    pred = scanned_predictions(spark, root).groupBy("symbol").agg(
        F.max("pred_date").alias("last_prediction_date")
    )
    bar = bars.stored_bars(spark, root).groupBy("symbol").agg(F.max("bar_date").alias("last_bar_date"))
    both = feats.join(pred, "symbol", "full")
    return both.join(bar, "symbol", "left").select(
        "symbol", "last_feature_date", "last_bar_date", "last_prediction_date"
    )


def eligibility_of(spark: SparkSession, root: str) -> DataFrame:
    """symbol, bar_rows, feature_rows, status, for every symbol with bars or
    a stored model."""
    fitted = read_table(spark, root, "fitted_models").select("symbol", "kind")
    kinds = fitted.groupBy("symbol").agg(
        F.max((F.col("kind") == "direction").cast("int")).alias("_d"),
        F.max((F.col("kind") == "close").cast("int")).alias("_c"),
    )
    bar_rows = bars.stored_bars(spark, root).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bar_rows")
    )
    feat_rows = bars.features_of(spark, root).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("feature_rows")
    )
    df = bar_rows.join(kinds, "symbol", "full").join(feat_rows, "symbol", "left")
    df = df.select(
        "symbol",
        F.coalesce("bar_rows", F.lit(0)).cast("long").alias("bar_rows"),
        F.coalesce("feature_rows", F.lit(0)).cast("long").alias("feature_rows"),
        F.coalesce("_d", F.lit(0)).alias("_d"),
        F.coalesce("_c", F.lit(0)).alias("_c"),
    )
    status = (
        F.when((F.col("_d") == 0) | (F.col("_c") == 0), "no_models")
        .when(F.col("bar_rows") < 20, "too_few_bars")
        .when(F.col("feature_rows") == 0, "no_feature_rows")
        .otherwise("ok")
    )
    return df.select("symbol", "bar_rows", "feature_rows", status.alias("status"))


def symbol_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol whether a forecast can run, with the reason when not."""
    return eligibility_of(spark, root)


def stale_prediction_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored prediction files that no direction model or stored history backs."""
    scanned = scanned_predictions(spark, root)
    files = scanned.groupBy("file_name", "symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.max("pred_date").alias("last_pred_date")
    )
    with_direction = store.symbols_with_kind(read_table(spark, root, "fitted_models"), "direction")
    with_direction = with_direction.withColumn("_has_model", F.lit(True))
    last_bar = (
        read_table(spark, root, "price_bars")
        .select(norm_symbol("symbol").alias("symbol"), "bar_date")
        .where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.max("bar_date").alias("_last_bar"))
    )
    df = files.join(with_direction, "symbol", "left").join(last_bar, "symbol", "left")
    reason = (
        F.when(F.col("_has_model").isNull(), "no_model")
        .when(F.col("_last_bar").isNull(), "no_bars")
        .when(F.col("last_pred_date") > F.col("_last_bar"), "ahead_of_bars")
    )
    return df.select("file_name", "symbol", "rows", "last_pred_date", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def current_models(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's current model of each kind."""
    return current_models_of(spark, root).select(
        "symbol", "kind", "model_id", "trained_at", "features", "base_score", "n_trees"
    )


def validate_models(spark: SparkSession, root: str) -> DataFrame:
    """Structural defects of stored tree models."""
    return validation.validate_models(
        read_table(spark, root, "fitted_models"), read_table(spark, root, "model_nodes")
    )


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Split count and gain per feature of each current direction model."""
    return validation.feature_importance(
        direction_models(spark, root), read_table(spark, root, "model_nodes")
    ).select("symbol", "model_id", "feature", "split_count", "total_gain", "rank")


def feature_values(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows' model feature values in long form."""
    return quantiles.model_feature_values(scanned_predictions(spark, root), direction_models(spark, root))


def long_histories(spark: SparkSession, root: str) -> bool:
    """Whether any symbol has too many stored rows for one buffer."""
    sizes = scanned_predictions(spark, root).groupBy("symbol").count()
    return (sizes.agg(F.max("count")).first()[0] or 0) > bars.LONG_SERIES_ROWS


def feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact 1st, 50th and 99th feature percentiles per symbol."""
    return quantiles.feature_quantiles(feature_values(spark, root), long=long_histories(spark, root))


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based 1st, 50th and 99th feature percentiles per symbol."""
    return quantiles.feature_quantiles(feature_values(spark, root), approx=True)


def quantile_bins(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Per-symbol quantile bins of every stored row's model features."""
    return quantiles.quantile_bins(feature_values(spark, root), k, long=long_histories(spark, root))


def approx_quantile_bins(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Quantile bins with sketch-based edges (one pass, bounded memory)."""
    return quantiles.quantile_bins(feature_values(spark, root), k, approx=True)


def ranking_backtest(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Whether the symbols ranked highest rose more than all did."""
    return metrics.ranking_backtest(scanned_predictions(spark, root), bars.dedupe_bars(spark, root), k)

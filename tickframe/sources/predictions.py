"""Stored held-out predictions, read as one table for all symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe import FEATURES
from tickframe.functions import finite, predictions_symbol

PREDICTION_COLS = (
    "symbol",
    "file_name",
    "row_no",
    "pred_date",
    *FEATURES,
    "p_up",
    "pred",
    "target",
    "predicted_close",
    "actual_close",
)

_DOUBLES = (*FEATURES, "p_up", "predicted_close", "actual_close")


def scan_predictions(held_out: DataFrame) -> DataFrame:
    """Stored prediction rows with the symbol taken from the file name
    ('preds_abc.csv' -> 'ABC') and non-finite doubles turned into NULL."""
    cols = []
    for c in PREDICTION_COLS:
        if c == "symbol":
            cols.append(predictions_symbol("file_name").alias("symbol"))
        elif c in _DOUBLES:
            cols.append(finite(c).alias(c))
        else:
            cols.append(F.col(c))
    return held_out.select(*cols)


def latest_prediction(scanned: DataFrame) -> DataFrame:
    """Each symbol's last stored row: greatest pred_date, then row_no, then
    file name. A struct ``max`` keeps it a partially-aggregated group-by."""
    last = F.max(
        F.struct(
            "pred_date",
            "row_no",
            "file_name",
            "p_up",
            "pred",
            "target",
            "predicted_close",
            "actual_close",
        )
    ).alias("m")
    return scanned.groupBy("symbol").agg(last).select(
        "symbol",
        "m.pred_date",
        "m.row_no",
        "m.p_up",
        "m.pred",
        "m.target",
        "m.predicted_close",
        "m.actual_close",
    )

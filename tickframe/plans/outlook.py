"""How far forecasts can be trusted: errors of past ones, and bands around
those of today."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import forecast, forecast_many
from tickframe.plans import bars, scoring, stored
from tickframe.sources import sinks


def _eligible(spark: SparkSession, root: str) -> DataFrame:
    return stored.eligibility_of(spark, root).where(F.col("status") == "ok").select("symbol")


def forecast_backtest(spark: SparkSession, root: str, h: int = 10) -> DataFrame:
    """Forecast ``h`` days from every held-out bar with the current models and
    compare with the real closes, per symbol and day ahead."""
    held_out = bars.training_frame_of(spark, root).where(~F.col("is_train")).select("symbol", "seq")
    origins = held_out.join(_eligible(spark, root), "symbol", "left_semi")
    rows = bars.all_rows(spark, root)
    nodes = scoring.model_nodes(spark, root, ("close",))
    forecasts = forecast_many.forecasts_from(rows, origins, nodes, h)
    return forecast_many.forecast_errors(forecasts, bars.dedupe_bars(spark, root))


def forecast_bands(spark: SparkSession, root: str, h: int = 10, out: str | None = None) -> DataFrame:
    """Where each symbol's closes of the next ``h`` days may lie, judging by
    the errors that its stored predictions made."""
    state = bars.by_length(spark, root, forecast.forecast_state)
    state = state.join(_eligible(spark, root), "symbol", "left_semi")
    errors = forecast_many.past_errors(stored.scanned_predictions(spark, root))
    nodes = scoring.model_nodes(spark, root, ("close",))
    result = forecast_many.forecast_bands(state, errors, nodes, h)
    return sinks.published(result, "forecast-bands", out)

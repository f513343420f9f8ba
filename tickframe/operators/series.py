"""Keyed, ordered bar series: sequencing, windowed features and labels.

A series is all bars of one normalised symbol. Its order is the bar date,
then close, open, high, low, volume (NULL first, NaN after every number),
then file name and load time; ``seq`` is the 1-based position in that order.
Offsets count rows, never calendar days, so repeated dates are separate rows.

Every window below shares one partitioning (symbol) and one ordering (the
series order), so Spark plans a single exchange and a single sort for the
whole feature set; later windows reuse that ordering instead of re-sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe import FEATURES
from tickframe.functions import finite, norm_symbol, ratio_minus_one, safe_ratio

ORDER_COLS = (
    "bar_date",
    "close",
    "open",
    "high",
    "low",
    "volume",
    "file_name",
    "loaded_at",
)

BAR_COLS = ("open", "high", "low", "close", "volume")


def series_window(key: str = "symbol") -> Window:
    """Rows of one symbol in series order."""
    return Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in ORDER_COLS])


def normalize_bars(price_bars: DataFrame) -> DataFrame:
    """Stored bars with the symbol trimmed and upper-cased; rows without a
    symbol are dropped. All other columns are unchanged."""
    return price_bars.withColumn("symbol", norm_symbol("symbol")).where(
        F.col("symbol").isNotNull()
    )


def sequence_bars(bars: DataFrame) -> DataFrame:
    """Adds ``seq``, the 1-based position of each bar in its series."""
    return bars.withColumn("seq", F.row_number().over(series_window()).cast("long"))


def _rolling_mean(x: Column, w: Window, n: int) -> Column:
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(x).over(frame) == n, finite(F.avg(x).over(frame)))


def bar_features(bars: DataFrame, chunk_rows: int = None) -> DataFrame:
    """Every bar of every series with ``seq``, its values made finite-or-NULL,
    the nine features, ``next_close``, ``target`` and ``complete``.

    * c, v: close and volume carried forward over missing values;
    * ret1/ret5/ret10 = c / c[-k] - 1; volchg = v / v[-1] - 1;
    * gap = (open - close[-1]) / close[-1] on the raw previous close;
    * ma7, ma14, atr: means over 7, 14, 7 rows that need every value;
    * ma_spread_7_14 = (ma7 - ma14) / ma14;
    * target = 1 when the next row's close is strictly higher, else 0.

    Undefined or non-finite results are NULL. ``complete`` marks rows with
    all nine features, the rows models are trained on and score.

    With ``chunk_rows`` the same result is computed per chunk of that many
    rows (see :mod:`tickframe.operators.long_series`), for series too long
    for one task.
    """
    if chunk_rows:
        from tickframe.operators.long_series import bar_features_chunked

        return bar_features_chunked(bars, chunk_rows)
    w = series_window()
    carried = w.rowsBetween(Window.unboundedPreceding, 0)
    df = bars.select(
        "symbol",
        *[c for c in ORDER_COLS],
        *[finite(c).alias(f"{c}_f") for c in BAR_COLS],
    )
    df = df.withColumns(
        {
            "seq": F.row_number().over(w).cast("long"),
            "c_carry": F.last("close_f", ignorenulls=True).over(carried),
            "v_carry": F.last("volume_f", ignorenulls=True).over(carried),
            "range_f": finite(F.col("high_f") - F.col("low_f")),
        }
    )
    prev_close = F.lag("close_f", 1).over(w)
    feats = {
        "ret1": ratio_minus_one(F.col("c_carry"), F.lag("c_carry", 1).over(w)),
        "gap": safe_ratio(F.col("open_f") - prev_close, prev_close),
        "ma7": _rolling_mean(F.col("close_f"), w, 7),
        "ma14": _rolling_mean(F.col("close_f"), w, 14),
        "atr": _rolling_mean(F.col("range_f"), w, 7),
        "volchg": ratio_minus_one(F.col("v_carry"), F.lag("v_carry", 1).over(w)),
        "ret5": ratio_minus_one(F.col("c_carry"), F.lag("c_carry", 5).over(w)),
        "ret10": ratio_minus_one(F.col("c_carry"), F.lag("c_carry", 10).over(w)),
        "next_close": F.lead("close_f", 1).over(w),
    }
    df = df.withColumns(feats)
    df = df.withColumns(
        {
            "ma_spread_7_14": safe_ratio(F.col("ma7") - F.col("ma14"), F.col("ma14")),
            "target": F.coalesce(
                (F.col("next_close") > F.col("close_f")).cast("int"), F.lit(0)
            ),
        }
    )
    complete = None
    for f in FEATURES:
        cond = F.col(f).isNotNull()
        complete = cond if complete is None else complete & cond
    df = df.withColumn("complete", complete)
    return df.select(
        "symbol",
        "seq",
        *ORDER_COLS,
        *[F.col(f"{c}_f").alias(f"{c}_v") for c in BAR_COLS],
        "c_carry",
        "v_carry",
        *FEATURES,
        "next_close",
        "target",
        "complete",
    )


FEATURE_OUTPUT = (
    "symbol",
    "seq",
    "bar_date",
    "open",
    "high",
    "low",
    "close",
    "volume",
    *FEATURES,
    "target",
)


def engineer_features(bars: DataFrame, chunk_rows: int = None) -> DataFrame:
    """Complete feature rows of every series: bar values (missing as NULL),
    the nine features and the next-bar direction label."""
    df = bar_features(bars, chunk_rows).where("complete")
    return df.select(
        "symbol",
        "seq",
        "bar_date",
        *[F.col(f"{c}_v").alias(c) for c in BAR_COLS],
        *FEATURES,
        "target",
        # The series order columns ride along so later windows in the same
        # partition can reuse the existing sort instead of re-sorting by seq.
        *[F.col(c).alias(f"_o_{c}") for c in ORDER_COLS],
    )


def feature_window() -> Window:
    """Series order over rows produced by :func:`engineer_features`."""
    return Window.partitionBy("symbol").orderBy(
        *[F.col(f"_o_{c}").asc_nulls_first() for c in ORDER_COLS]
    )


def public_features(df: DataFrame) -> DataFrame:
    """The engineer_features columns without the internal order columns."""
    return df.select(*FEATURE_OUTPUT)

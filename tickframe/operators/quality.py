"""Validation of stored bars before features and training.

All reports here are hash aggregations with partial (map-side) aggregation,
so a symbol holding a large share of the rows is pre-aggregated on every
executor before the shuffle rather than landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import finite, norm_symbol

INF = float("inf")


def _missing(c: str):
    return finite(c).isNull()


def symbol_variants(price_bars: DataFrame) -> DataFrame:
    """Normalised symbols stored under two or more raw spellings."""
    df = price_bars.where(F.col("symbol").isNotNull()).withColumn(
        "norm", norm_symbol("symbol")
    )
    agg = (
        df.where(F.col("norm").isNotNull())
        .groupBy("norm")
        .agg(
            F.array_sort(F.collect_set("symbol")).alias("variants"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    return agg.where(F.size("variants") >= 2).select(
        F.col("norm").alias("symbol"), "variants", "rows"
    )


def mixed_symbol_files(price_bars: DataFrame) -> DataFrame:
    """Files holding bars of symbols other than the one they are named after."""
    own = F.upper(F.regexp_replace("file_name", r"\.csv$", ""))
    df = price_bars.select(
        "file_name", "bar_date", norm_symbol("symbol").alias("sym"), own.alias("own")
    ).where(F.col("sym").isNotNull() & (F.col("sym") != F.col("own")))
    return df.groupBy("file_name", "sym").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
    ).select("file_name", F.col("sym").alias("symbol"), "rows", "first_date", "last_date")


def bar_quality_report(price_bars: DataFrame) -> DataFrame:
    """Per normalised symbol (rows without one form the NULL group): counts of
    data-quality problems, the date span and the number of files."""
    df = price_bars.withColumn("sym", norm_symbol("symbol"))
    fin = {c: finite(c) for c in ("open", "high", "low", "close")}
    non_pos = None
    for c in ("open", "high", "low", "close"):
        cond = fin[c].isNotNull() & (fin[c] <= 0)
        non_pos = cond if non_pos is None else non_pos | cond
    row_key = F.struct("sym", "bar_date", "open", "high", "low", "close", "volume", "adj_close")
    n = F.count(F.lit(1))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    agg = df.groupBy("sym").agg(
        n.alias("rows"),
        F.countDistinct("bar_date").alias("_dates"),
        F.countDistinct(row_key).alias("_distinct_rows"),
        count_if(_missing("close")).alias("missing_close"),
        count_if(_missing("volume")).alias("missing_volume"),
        count_if(F.col("volume") == 0).alias("zero_volume"),
        count_if(fin["high"] < fin["low"]).alias("bad_range"),
        count_if(non_pos).alias("non_positive_price"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        F.countDistinct("file_name").alias("files"),
    )
    return agg.select(
        F.col("sym").alias("symbol"),
        "rows",
        (F.col("rows") - F.col("_dates")).alias("dup_date_rows"),
        (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
        "missing_close",
        "missing_volume",
        "zero_volume",
        "bad_range",
        "non_positive_price",
        "first_date",
        "last_date",
        "files",
    )


def invalid_bars(price_bars: DataFrame) -> DataFrame:
    """Rows failing at least one price check, with every failed check listed
    in ``reasons`` (a narrow map-only filter: no shuffle)."""
    fin = {c: finite(c) for c in ("open", "high", "low", "close", "volume")}
    non_pos = None
    for c in ("open", "high", "low", "close"):
        cond = fin[c].isNotNull() & (fin[c] <= 0)
        non_pos = cond if non_pos is None else non_pos | cond
    checks = [
        ("no_symbol", norm_symbol("symbol").isNull()),
        ("missing_close", fin["close"].isNull()),
        ("missing_price", fin["open"].isNull() | fin["high"].isNull() | fin["low"].isNull()),
        ("bad_range", fin["high"] < fin["low"]),
        ("non_positive", non_pos),
        ("missing_volume", fin["volume"].isNull()),
        ("negative_volume", F.col("volume") < 0),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    cols = [
        "file_name",
        "symbol",
        "bar_date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "adj_close",
        "loaded_at",
    ]
    return price_bars.select(*cols, reasons.alias("reasons")).where(F.size("reasons") > 0)


# Monday 1970-01-05 anchors the weekday arithmetic below.
_MONDAY = "1970-01-05"


def _weekdays_before(d):
    """Number of Monday-to-Friday days from the anchor Monday up to, not
    including, ``d``."""
    n = F.datediff(d, F.lit(_MONDAY).cast("date"))
    weeks = F.floor(n / 7)
    rem = n - weeks * 7
    return weeks * 5 + F.least(rem, F.lit(5))


def calendar_gaps(price_bars: DataFrame, min_days: int = 4) -> DataFrame:
    """Holes longer than a weekend or holiday: consecutive distinct dates of
    a symbol more than ``min_days`` calendar days apart, with the weekdays
    missing strictly between them.

    Dates are made distinct first (an aggregation), so the per-symbol window
    only sees one row per trading day however many copies were stored.
    """
    days = (
        price_bars.select(norm_symbol("symbol").alias("symbol"), "bar_date")
        .where(F.col("symbol").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("symbol").orderBy("bar_date")
    nxt = days.withColumn("gap_end", F.lead("bar_date", 1).over(w))
    gaps = nxt.where(F.datediff("gap_end", "bar_date") > min_days)
    missing = _weekdays_before(F.col("gap_end")) - _weekdays_before(F.date_add("bar_date", 1))
    return gaps.select(
        "symbol",
        F.col("bar_date").alias("gap_start"),
        "gap_end",
        missing.cast("int").alias("missing_weekdays"),
    )


def dedupe_bars(bars: DataFrame) -> DataFrame:
    """One bar per (normalised symbol, day): the latest stored line, further
    ties to the larger close, open, high, low, volume (NULL lowest, NaN
    highest), with the number of stored copies.

    ``max`` over a struct is an ordinary aggregate, so copies are reduced
    map-side before the shuffle however hot one key is.
    """
    pick = F.max(
        F.struct("loaded_at", "close", "open", "high", "low", "volume")
    ).alias("w")
    agg = bars.groupBy("symbol", "bar_date").agg(pick, F.count(F.lit(1)).alias("copies"))
    return agg.select(
        "symbol",
        "bar_date",
        "w.open",
        "w.high",
        "w.low",
        "w.close",
        "w.volume",
        "w.loaded_at",
        "copies",
    )


def symbol_history(price_bars: DataFrame, symbol: str) -> DataFrame:
    """Every stored row of one symbol, matched after trimming and
    upper-casing both sides, with the symbol replaced by its normal form."""
    target = symbol.strip().upper()
    df = price_bars.withColumn("symbol", norm_symbol("symbol"))
    return df.where(F.col("symbol") == F.lit(target)).select(
        "file_name",
        "symbol",
        "bar_date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "adj_close",
        "loaded_at",
    )

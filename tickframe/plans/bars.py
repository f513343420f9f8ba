"""Jobs over the stored bars: sequencing, features, labels, quality reports.

Each job takes a session and the folder holding the stored tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import FEATURES
from tickframe.operators import dataset, long_series, quality, series
from tickframe.sources import read_table, sinks, table_stamp

BAR_READ_COLS = (
    "file_name",
    "symbol",
    "bar_date",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "loaded_at",
)


def stored_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars with normalised symbols (rows without one dropped); only
    the columns the series needs are read."""
    return series.normalize_bars(read_table(spark, root, "price_bars").select(*BAR_READ_COLS))


# The models of a symbol with more rows than this are fitted by all tasks
# together instead of one.
LONG_SERIES_ROWS = 2_000_000


_LONG = {}


def long_symbols(spark: SparkSession, root: str) -> dict[str, int]:
    """Symbols whose stored series are too long for one window task, with their
    rows. The check is one small grouped aggregate (rows per symbol, partially
    aggregated), done once per input."""
    key = (id(spark), table_stamp(spark, root, "price_bars"))
    if key not in _LONG:
        _LONG[key] = long_series.long_series(stored_bars(spark, root))
    return _LONG[key]


def fit_limit(sizes: dict[str, int]) -> int | None:
    """The rows that one task may fit, None where no symbol has more."""
    return LONG_SERIES_ROWS if max(sizes.values(), default=0) > LONG_SERIES_ROWS else None


def by_length(spark: SparkSession, root: str, build) -> DataFrame:
    """``build(bars, chunk_rows)`` over the stored bars of all symbols, long
    series in chunks."""
    return long_series.by_length(stored_bars(spark, root), long_symbols(spark, root), build)


def features_of(spark: SparkSession, root: str) -> DataFrame:
    """engineer_features with the internal order columns kept."""
    return by_length(spark, root, series.engineer_features)


def bar_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's bars in series order, numbered by ``seq``."""
    df = by_length(
        spark, root, lambda bars, chunk: long_series.sequence_by_day(bars) if chunk else series.sequence_bars(bars)
    )
    return df.select(
        "symbol",
        "seq",
        "bar_date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "file_name",
        "loaded_at",
    )


def all_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every stored bar with its features, complete or not."""
    return by_length(spark, root, series.bar_features)


def bar_returns(spark: SparkSession, root: str) -> DataFrame:
    """One-, five- and ten-bar returns and the opening gap of every bar."""
    return all_rows(spark, root).select("symbol", "seq", "bar_date", "ret1", "ret5", "ret10", "gap")


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """Seven- and fourteen-bar close means and their relative spread."""
    return all_rows(spark, root).select("symbol", "seq", "bar_date", "ma7", "ma14", "ma_spread_7_14")


def average_range(spark: SparkSession, root: str) -> DataFrame:
    """Seven-bar mean of the high-low range of every bar."""
    return all_rows(spark, root).select("symbol", "seq", "bar_date", "atr")


def volume_change(spark: SparkSession, root: str) -> DataFrame:
    """One-bar relative volume change of every bar."""
    return all_rows(spark, root).select("symbol", "seq", "bar_date", "volchg")


def direction_labels(spark: SparkSession, root: str) -> DataFrame:
    """Whether the next bar of the symbol closes strictly higher."""
    return all_rows(spark, root).select(
        "symbol",
        "seq",
        "bar_date",
        F.col("close_v").alias("close"),
        "next_close",
        "target",
    )


def engineer_features(spark: SparkSession, root: str) -> DataFrame:
    """Complete rows with the nine features and the direction label."""
    return series.public_features(features_of(spark, root))


def next_close_labels(spark: SparkSession, root: str) -> DataFrame:
    """Regression label: the close of the next complete row."""
    return training_frame_of(spark, root).select("symbol", "seq", "bar_date", "close", "y_reg")


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """First 70 percent of each symbol's labelled rows train, the rest test."""
    return training_frame_of(spark, root).select("symbol", "seq", "bar_date", "position", "is_train")


def kept_features(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, the non-constant features in declared order."""
    return dataset.kept_features(series.public_features(features_of(spark, root)))


def training_rows(bars: DataFrame, chunk_rows: int | None) -> DataFrame:
    """The training frame of ``bars``."""
    return dataset.training_frame(series.engineer_features(bars, chunk_rows), chunk_rows)


def training_frame_of(spark: SparkSession, root: str) -> DataFrame:
    """Training frame with the internal order columns kept."""
    return by_length(spark, root, training_rows)


def training_frame(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows with features, labels, split flag and kept list."""
    return training_frame_of(spark, root).select(
        "symbol",
        "seq",
        "bar_date",
        "close",
        *FEATURES,
        "target",
        "y_reg",
        "is_train",
        "kept",
    )


def symbols_with_features(spark: SparkSession, root: str) -> DataFrame:
    """Symbols having at least one complete feature row, with the count."""
    return (
        features_of(spark, root)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("feature_rows"))
    )


def symbol_variants(spark: SparkSession, root: str) -> DataFrame:
    """Symbols stored under several raw spellings."""
    return quality.symbol_variants(read_table(spark, root, "price_bars").select("symbol"))


def mixed_symbol_files(spark: SparkSession, root: str) -> DataFrame:
    """Files carrying bars of symbols other than their own."""
    return quality.mixed_symbol_files(
        read_table(spark, root, "price_bars").select("file_name", "symbol", "bar_date")
    )


def dedupe_bars(spark: SparkSession, root: str) -> DataFrame:
    """One bar per symbol and day, the latest stored line winning."""
    return quality.dedupe_bars(stored_bars(spark, root))


def symbol_history(spark: SparkSession, root: str, symbol: str = "^QMX") -> DataFrame:
    """All stored rows of one symbol, matched regardless of case."""
    return quality.symbol_history(read_table(spark, root, "price_bars"), symbol)


def symbol_history_status(spark: SparkSession, root: str, symbol: str = "^QMX") -> DataFrame:
    """One row reporting whether ``symbol`` has stored bars, and how many;
    a missing symbol is reported here instead of failing the job."""
    rows = symbol_history(spark, root, symbol).agg(F.count(F.lit(1)).alias("rows"))
    return rows.select(
        F.lit(symbol.strip().upper()).alias("symbol"),
        "rows",
        F.when(F.col("rows") > 0, "found").otherwise("missing").alias("status"),
    )


def bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol counts of data-quality problems."""
    return quality.bar_quality_report(read_table(spark, root, "price_bars"))


def invalid_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows failing price checks, with all reasons."""
    result = quality.invalid_bars(read_table(spark, root, "price_bars"))
    return sinks.published(result, "invalid-bars", out)


def calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes in each symbol's daily series longer than a weekend."""
    return quality.calendar_gaps(read_table(spark, root, "price_bars").select("symbol", "bar_date"))

"""The series features for very long series, without one task per symbol.

The plain plan partitions every window by symbol, so a symbol holding a
large share of all rows (an index carried by many portfolio files, say)
would be sorted and windowed by a single task. This plan splits each series
into chunks of ``chunk_rows`` consecutive rows and runs the windows per
(symbol, chunk):

* ``seq`` comes from row counts per (symbol, day), cumulated over the
  symbol's distinct days (bounded by the calendar), plus the rank within
  the day, so no task sorts a whole series;
* each chunk also receives the 13 rows before it (the longest look-back:
  14-row means) and the first row after it (for the next-bar label), and
  the close and volume carried into it, taken from per-chunk aggregates
  cumulated over the symbol's chunks;
* labels and the chronological split use the same chunks: the next
  complete row is found in the chunk or else in a later chunk's first
  complete row, and positions add per-chunk counts of earlier chunks.

Results equal the plain plan row for row. :func:`by_length` runs this plan for
the long series only; all others keep the plain one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe import FEATURES
from tickframe.functions import finite, ratio_minus_one, safe_ratio
from tickframe.operators.series import BAR_COLS, ORDER_COLS

HALO = 13

#: Series of more rows than this are taken in chunks of so many.
PART_ROWS = 200_000


def long_series(bars: DataFrame) -> dict[str, int]:
    """The symbols with more than ``PART_ROWS`` bars, which can only be few, and
    their numbers of bars."""
    counts = bars.groupBy("symbol").agg(F.count("*").alias("n")).where(F.col("n") > PART_ROWS)
    return {symbol: n for symbol, n in counts.collect()}


def by_length(bars: DataFrame, long, build: Callable[[DataFrame, int | None], DataFrame]) -> DataFrame:
    """``build(bars, chunk_rows)`` over all symbols. Only the series of those in
    ``long`` are taken in chunks; for the others ``chunk_rows`` is None."""
    if not long:
        return build(bars, None)
    is_long = F.col("symbol").isin(list(long))
    return build(bars.where(~is_long), None).unionByName(build(bars.where(is_long), PART_ROWS))


def sequence_by_day(bars: DataFrame) -> DataFrame:
    """Adds ``seq`` using per-day counts instead of a whole-series sort."""
    days = bars.groupBy("symbol", "bar_date").agg(F.count(F.lit(1)).alias("_n_day"))
    before = Window.partitionBy("symbol").orderBy("bar_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_start", F.coalesce(F.sum("_n_day").over(before), F.lit(0)))
    in_day = Window.partitionBy("symbol", "bar_date").orderBy(
        *[F.col(c).asc_nulls_first() for c in ORDER_COLS if c != "bar_date"]
    )
    rows = bars.join(days.select("symbol", "bar_date", "_start"), ["symbol", "bar_date"])
    return rows.withColumn("seq", (F.col("_start") + F.row_number().over(in_day)).cast("long")).drop("_start")


def _carry_in(rows: DataFrame, chunk_rows: int) -> DataFrame:
    """Per (symbol, chunk): the close and volume carried into the chunk's
    halo, i.e. the last present values at or before seq = chunk start - 13."""
    pos = (F.col("seq") - 1) % chunk_rows
    early = pos < chunk_rows - HALO
    agg = rows.groupBy("symbol", "chunk").agg(
        F.max(F.when(F.col("close_f").isNotNull(), F.struct("seq", "close_f"))).alias("_lc"),
        F.max(F.when(F.col("close_f").isNotNull() & early, F.struct("seq", "close_f"))).alias("_lc_early"),
        F.max(F.when(F.col("volume_f").isNotNull(), F.struct("seq", "volume_f"))).alias("_lv"),
        F.max(F.when(F.col("volume_f").isNotNull() & early, F.struct("seq", "volume_f"))).alias("_lv_early"),
    )
    w = Window.partitionBy("symbol").orderBy("chunk")
    older = w.rowsBetween(Window.unboundedPreceding, -2)
    out = agg.select(
        "symbol",
        "chunk",
        F.coalesce(
            F.lag("_lc_early.close_f", 1).over(w), F.last("_lc.close_f", ignorenulls=True).over(older)
        ).alias("_c_in"),
        F.coalesce(
            F.lag("_lv_early.volume_f", 1).over(w), F.last("_lv.volume_f", ignorenulls=True).over(older)
        ).alias("_v_in"),
    )
    return out


def bar_features_chunked(bars: DataFrame, chunk_rows: int) -> DataFrame:
    """Same output as :func:`tickframe.operators.series.bar_features`,
    computed per (symbol, chunk of ``chunk_rows`` rows)."""
    if chunk_rows <= HALO + 1:
        raise ValueError("chunk_rows must exceed the 13-row look-back")
    seqd = sequence_by_day(bars).select(
        "symbol", "seq", *ORDER_COLS, *[finite(c).alias(f"{c}_f") for c in BAR_COLS]
    )
    seqd = seqd.withColumn("chunk", ((F.col("seq") - 1) / chunk_rows).cast("long"))
    pos = (F.col("seq") - 1) % chunk_rows
    # A row's place in its own chunk (0), in the next one's halo (-1), or after the one before (1).
    halo = F.when(pos >= chunk_rows - HALO, F.struct((F.col("chunk") + 1).alias("chunk"), F.lit(-1).alias("_role")))
    ahead = F.when(
        (pos == 0) & (F.col("chunk") > 0), F.struct((F.col("chunk") - 1).alias("chunk"), F.lit(1).alias("_role"))
    )
    own = F.struct("chunk", F.lit(0).alias("_role"))
    rows = seqd.withColumn("_place", F.explode(F.array_compact(F.array(own, halo, ahead))))
    rows = rows.withColumns({"chunk": F.col("_place.chunk"), "_role": F.col("_place._role")}).drop("_place")
    # One row per chunk, as in the joins below: few enough to go to every task, so no join gathers a series.
    rows = rows.join(F.broadcast(_carry_in(seqd, chunk_rows)), ["symbol", "chunk"], "left")

    w = Window.partitionBy("symbol", "chunk").orderBy("seq")
    carried = w.rowsBetween(Window.unboundedPreceding, 0)
    df = rows.withColumns(
        {
            "c_carry": F.coalesce(F.last("close_f", ignorenulls=True).over(carried), F.col("_c_in")),
            "v_carry": F.coalesce(F.last("volume_f", ignorenulls=True).over(carried), F.col("_v_in")),
            "range_f": finite(F.col("high_f") - F.col("low_f")),
        }
    )

    def rolling(x, n):
        frame = w.rowsBetween(-(n - 1), 0)
        return F.when(F.count(x).over(frame) == n, finite(F.avg(x).over(frame)))

    prev_close = F.lag("close_f", 1).over(w)
    df = df.withColumns(
        {
            "ret1": ratio_minus_one(F.col("c_carry"), F.lag("c_carry", 1).over(w)),
            "gap": safe_ratio(F.col("open_f") - prev_close, prev_close),
            "ma7": rolling(F.col("close_f"), 7),
            "ma14": rolling(F.col("close_f"), 14),
            "atr": rolling(F.col("range_f"), 7),
            "volchg": ratio_minus_one(F.col("v_carry"), F.lag("v_carry", 1).over(w)),
            "ret5": ratio_minus_one(F.col("c_carry"), F.lag("c_carry", 5).over(w)),
            "ret10": ratio_minus_one(F.col("c_carry"), F.lag("c_carry", 10).over(w)),
            "next_close": F.lead("close_f", 1).over(w),
        }
    ).where(F.col("_role") == 0)
    df = df.withColumns(
        {
            "ma_spread_7_14": safe_ratio(F.col("ma7") - F.col("ma14"), F.col("ma14")),
            "target": F.coalesce((F.col("next_close") > F.col("close_f")).cast("int"), F.lit(0)),
        }
    )
    complete = None
    for f in FEATURES:
        cond = F.col(f).isNotNull()
        complete = cond if complete is None else complete & cond
    return df.withColumn("complete", complete).select(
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


def with_next_close_chunked(features: DataFrame, chunk_rows: int) -> DataFrame:
    """``y_reg`` (close of the next complete row) per (symbol, chunk of seq):
    the next row in the chunk, else the first complete row of a later chunk."""
    df = features.withColumn("chunk", ((F.col("seq") - 1) / chunk_rows).cast("long"))
    w = Window.partitionBy("symbol", "chunk").orderBy("seq")
    df = df.withColumn("_local", F.lead("close", 1).over(w))
    firsts = df.groupBy("symbol", "chunk").agg(F.min(F.struct("seq", "close")).alias("_f"))
    later = Window.partitionBy("symbol").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select(
        "symbol", "chunk", F.last("_f.close", ignorenulls=True).over(later).alias("_next_first")
    )
    df = df.join(F.broadcast(firsts), ["symbol", "chunk"], "left")
    return (
        df.withColumn("y_reg", F.coalesce("_local", "_next_first"))
        .where(F.col("y_reg").isNotNull())
        .drop("_local", "_next_first")
    )


def with_split_chunked(labelled: DataFrame, share: float) -> DataFrame:
    """``position`` and ``is_train`` from per-chunk counts: position adds
    the labelled rows of earlier chunks to the rank within the chunk."""
    w = Window.partitionBy("symbol", "chunk").orderBy("seq")
    df = labelled.withColumn("_local", F.row_number().over(w))
    counts = labelled.groupBy("symbol", "chunk").agg(F.count(F.lit(1)).alias("_n_chunk"))
    before = Window.partitionBy("symbol").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        "symbol",
        "chunk",
        F.coalesce(F.sum("_n_chunk").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n_chunk").over(Window.partitionBy("symbol")).alias("_n"),
    )
    df = df.join(F.broadcast(counts), ["symbol", "chunk"])
    return df.withColumn("position", (F.col("_offset") + F.col("_local")).cast("long")).withColumn(
        "is_train", F.col("position") <= F.floor(F.col("_n").cast("double") * F.lit(float(share)))
    ).drop("_local", "_offset", "_n", "chunk")

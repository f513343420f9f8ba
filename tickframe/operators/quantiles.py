"""Per-symbol feature quantiles and quantile bins over stored predictions,
the background statistics of the explainers.

Values are unpivoted to (symbol, feature, value) and aggregated per
(symbol, feature). The exact variant interpolates linearly at (n - 1) q
(Spark's ``percentile``); the approximate one uses Spark's mergeable
quantile sketch (``percentile_approx``), whose memory does not grow with
the number of rows and whose rank error is bounded by 1 / accuracy.

``percentile`` holds all values of a (symbol, feature) in one buffer. For very
long histories ``spread_quantiles`` gives the same results from values sorted
over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe import FEATURES
from tickframe.sources.sinks import published

QUANTILES = (0.01, 0.5, 0.99)
# Relative rank error of the approximate variant is 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 1000


def model_feature_values(scanned: DataFrame, direction_models: DataFrame) -> DataFrame:
    """(symbol, row_no, pred_date, feature, value) for each stored row of a
    symbol with a current direction model and each feature that model uses."""
    rows = scanned.select("symbol", "row_no", "pred_date", *FEATURES).join(
        direction_models.select("symbol", F.col("features").alias("_model_features")),
        "symbol",
    )
    long = rows.unpivot(
        ["symbol", "row_no", "pred_date", "_model_features"],
        list(FEATURES),
        "feature",
        "value",
    )
    return long.where(F.array_contains("_model_features", F.col("feature"))).drop(
        "_model_features"
    )


def _quantile_agg(value, qs, approx: bool):
    if approx:
        return F.percentile_approx(value, list(qs), APPROX_ACCURACY)
    return F.percentile(value, F.array(*[F.lit(float(q)) for q in qs]))


def running_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """``counts`` (keys, value, n) with ``upto``, the sum of ``n`` over the
    values of the same keys up to this one.

    The table is sorted over all tasks and stored, each task then counts within
    its own range, and only one sum per range and key is added up in one place.
    """
    placed = F.shiftright(F.monotonically_increasing_id(), 33).alias("range")
    held = published(counts.orderBy(*keys, "value").select("*", placed), "sorted-values")
    before = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = held.groupBy("range", *keys).agg(F.sum("n").alias("sum"))
    sums = sums.withColumn("before", F.coalesce(F.sum("sum").over(before), F.lit(0))).drop("sum")
    within = Window.partitionBy("range", *keys).orderBy("value")
    upto = F.sum("n").over(within.rowsBetween(Window.unboundedPreceding, 0))
    joined = held.withColumn("within", upto).join(sums, ["range", *keys])
    return joined.withColumn("upto", F.col("within") + F.col("before")).drop("range", "within", "before")


def spread_quantiles(values: DataFrame, qs) -> DataFrame:
    """Per (symbol, feature): ``n`` non-null values and ``_q``, their exact
    quantiles as ``percentile`` gives them, without holding them in one place."""
    keys = ["symbol", "feature"]
    counts = values.where("value is not null").groupBy(*keys, "value").agg(F.count("*").alias("n"))
    ranked = running_counts(counts, keys)
    totals = ranked.groupBy(*keys).agg(F.sum("n").alias("total"))
    ranked = ranked.join(totals, keys)

    def at(place):
        """The value at a place counted from 0."""
        here = (place >= F.col("upto") - F.col("n")) & (place < F.col("upto"))
        return F.max(F.when(here, F.col("value")))

    places = [(F.col("total") - 1) * F.lit(float(q)) for q in qs]
    found = ranked.groupBy(*keys, "total").agg(
        *[at(F.floor(p)).alias(f"low_{i}") for i, p in enumerate(places)],
        *[at(F.ceil(p)).alias(f"high_{i}") for i, p in enumerate(places)],
    )

    def between(i, p):
        low, high, part = F.col(f"low_{i}"), F.col(f"high_{i}"), p - F.floor(p)
        return F.when(low == high, low).otherwise(low * (1 - part) + high * part)

    quantiles = F.array(*[between(i, p) for i, p in enumerate(places)])
    found = found.select(*keys, F.col("total").alias("n"), quantiles.alias("_q"))
    # Keys without any value have no quantiles but a row.
    every = values.select(*keys).distinct().join(found, keys, "left")
    return every.select(*keys, F.coalesce("n", F.lit(0)).alias("n"), "_q")


def _quantiles(values: DataFrame, qs, approx: bool, long: bool) -> DataFrame:
    if long and not approx:
        return spread_quantiles(values, qs)
    return values.groupBy("symbol", "feature").agg(
        F.count("value").alias("n"), _quantile_agg(F.col("value"), qs, approx).alias("_q")
    )


def wide_quantiles(rows: DataFrame, qs, prefix: str, long: bool = False) -> DataFrame:
    """Per symbol: an array of exact quantiles of each feature, in a column
    named for it after ``prefix``; NULL for a feature without values."""
    if not long:
        return rows.groupBy("symbol").agg(*[_quantile_agg(F.col(f), qs, False).alias(f"{prefix}_{f}") for f in FEATURES])
    values = rows.select("symbol", *FEATURES).unpivot(["symbol"], list(FEATURES), "feature", "value")
    own = [F.max(F.when(F.col("feature") == f, F.col("_q"))).alias(f"{prefix}_{f}") for f in FEATURES]
    return spread_quantiles(values, qs).groupBy("symbol").agg(*own)


def feature_quantiles(values: DataFrame, approx: bool = False, long: bool = False) -> DataFrame:
    """Per (symbol, feature): n non-null values and the 1st, 50th and 99th
    percentiles (NULL when n = 0). ``long`` is for histories too long for one
    buffer; it changes no result."""
    return _quantiles(values, QUANTILES, approx, long).select(
        "symbol",
        "feature",
        "n",
        *[
            F.when(F.col("n") > 0, F.col("_q")[i]).alias(name)
            for i, name in enumerate(("p01", "p50", "p99"))
        ],
    )


def bin_edges(values: DataFrame, k: int, approx: bool = False, long: bool = False) -> DataFrame:
    """Per (symbol, feature): the k - 1 quantile edges at j / k."""
    qs = [j / k for j in range(1, k)]
    return _quantiles(values, qs, approx, long).select("symbol", "feature", F.col("_q").alias("edges"))


def quantile_bins(values: DataFrame, k: int, approx: bool = False, long: bool = False) -> DataFrame:
    """Every value with its bin: the number of edges strictly below it
    (0..k-1), NULL for a NULL value. The edge table has one small row per
    (symbol, feature) and is joined back to the rows."""
    edges = bin_edges(values, k, approx, long)
    joined = values.join(edges, ["symbol", "feature"])
    b = F.when(
        F.col("value").isNotNull(),
        F.size(F.filter(F.coalesce("edges", F.array()), lambda e: e < F.col("value"))),
    )
    return joined.select("symbol", "row_no", "pred_date", "feature", "value", b.alias("bin"))

"""The chunked plan for very long series equals the plain one-window plan,
with chunks far smaller than the series so halos and carries are crossed."""

import pytest
from pyspark.sql import functions as F

from tickframe import FEATURES
from tickframe.operators import long_series, series
from tickframe.plans import bars as bar_jobs

from compare import assert_same

COLS = ["symbol", "seq", "bar_date", "close_v", "c_carry", "v_carry", *FEATURES, "next_close", "target", "complete"]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("chunk", [20, 57])
def test_chunked_features_equal_plain(spark, request, scale, chunk):
    root = request.getfixturevalue(scale)
    b = bar_jobs.stored_bars(spark, root)
    plain = series.bar_features(b).select(*COLS)
    chunked = series.bar_features(b, chunk).select(*COLS)
    assert_same(chunked, plain.toPandas(), ["symbol", "seq"], tol=1e-9)


def test_sequence_by_day_numbers_each_series(spark, odd):
    b = bar_jobs.stored_bars(spark, odd)
    s = long_series.sequence_by_day(b)
    stats = s.groupBy("symbol").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                                    F.count("*").alias("n"), F.countDistinct("seq").alias("d"))
    assert stats.where("lo != 1 OR hi != n OR d != n").count() == 0


def test_only_long_series_are_taken_in_chunks(spark, sf001, monkeypatch):
    rows = bar_jobs.stored_bars(spark, sf001)
    sizes = sorted(n for _, n in rows.groupBy("symbol").count().collect())
    monkeypatch.setattr(long_series, "PART_ROWS", sizes[-3])
    long = long_series.long_series(rows)
    assert 0 < len(long) < 3
    taken = []

    def build(bars, chunk_rows):
        taken.append((chunk_rows, {r[0] for r in bars.select("symbol").distinct().collect()} & set(long)))
        return bar_jobs.training_rows(bars, chunk_rows)

    cols = ["symbol", "seq", "close", *FEATURES, "target", "y_reg", "position", "is_train", "kept"]
    got = long_series.by_length(rows, long, build).select(*cols)
    assert taken == [(None, set()), (sizes[-3], set(long))]
    assert_same(got, bar_jobs.training_rows(rows, None).select(*cols).toPandas(), ["symbol", "seq"], tol=1e-9)


def test_a_tenth_of_many_bars_is_a_long_series(spark):
    bars = spark.range(420_000).selectExpr("if(id < 250000, 'INDEX', concat('S', id % 100)) AS symbol")
    assert long_series.long_series(bars) == {"INDEX": 250_000}

"""What is done for symbols too large for one task equals the plain way."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickframe import FEATURES
from tickframe.operators import  quantiles
from tickframe.operators.trees import Ensemble
from tickframe.plans import stored


def table(spark, x, y):
    pdf = pd.DataFrame(x, columns=["a", "b", "c"]).assign(y=y)
    return spark.createDataFrame(pdf).repartition(5)


@pytest.fixture(scope="module")
def made_up():
    rng = np.random.default_rng(7)
    x = np.column_stack([rng.normal(size=1500), rng.integers(0, 9, 1500) / 4, rng.normal(size=1500).round(2)])
    return x, (x[:, 0] * x[:, 1] + rng.normal(size=1500) * 0.3)


def test_spread_quantiles_equal_percentile(spark):
    rows = [("A", "x", float(i % 37)) for i in range(500)] + [("A", "y", None), ("B", "x", 2.5), ("B", "x", None)]
    rows += [("C", "x", i / 7) for i in range(100)]
    values = spark.createDataFrame(rows, "symbol string, feature string, value double").repartition(4)
    for make in (quantiles.feature_quantiles, lambda v, **how: quantiles.bin_edges(v, 7, **how)):
        got, want = (make(values, long=long).orderBy("symbol", "feature").toPandas() for long in (True, False))
        assert len(got) == 4
        for a, b in zip(got.itertuples(), want.itertuples()):
            for p, q in zip(a[3:], b[3:]):
                missing = p is None or q is None or (np.isscalar(q) and np.isnan(q))
                assert missing and str(p) == str(q) or p == pytest.approx(q, rel=1e-12)


@pytest.fixture(scope="module")
def stored_rows(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(900, len(FEATURES))).round(2), columns=list(FEATURES))
    pdf["target"] = (pdf["ret5"] * pdf["gap"] + rng.normal(size=900) * 0.2 > 0).astype(int)
    pdf["symbol"] = np.repeat(["A", "B", "C"], [500, 390, 10])
    # Made-up gaps: single missing values, and a feature that one symbol lacks.
    pdf.loc[::50, "gap"] = None
    pdf.loc[pdf["symbol"] == "C", "ret5"] = None
    return spark.createDataFrame(pdf.astype({"gap": object, "ret5": object}).where(pdf.notna(), None), ", ".join(
        [*(f"{f} double" for f in FEATURES), "target int", "symbol string"])).repartition(5)


def test_many_short_histories_are_not_long(spark, tmp_path, monkeypatch):
    values = "p_up double, pred int, target int, predicted_close double, actual_close double"
    schema = f"file_name string, row_no int, pred_date date, {', '.join(f'{f} double' for f in FEATURES)}, {values}"
    rows = [(f"preds_{'abcde'[i % 5]}.csv", i, *[None] * (len(FEATURES) + 6)) for i in range(20)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "held_out_predictions.parquet"))
    for limit, want in ((4, False), (3, True)):
        monkeypatch.setattr(stored.bars, "LONG_SERIES_ROWS", limit)
        assert stored.long_histories(spark, str(tmp_path)) is want

"""Hand-computed cases of the series, label, split and metric rules."""

import datetime

import pytest
from tickframe.operators import  series


def _bars(spark, closes, volumes=None, symbol="AAA"):
    rows = []
    for i, c in enumerate(closes, start=1):
        v = 1000.0 if volumes is None else volumes[i - 1]
        o = None if c is None else c - 0.5
        rows.append(("AAA.csv", symbol, datetime.date(2026, 1, 1) + datetime.timedelta(days=i), o,
                     None if c is None else c + 1, None if c is None else c - 1, c, v,
                     datetime.datetime(2026, 6, 1)))
    return spark.createDataFrame(rows, "file_name string, symbol string, bar_date date, open double, high double, "
                                       "low double, close double, volume double, loaded_at timestamp_ntz")


def test_ramp_features(spark):
    # close = 100 + i for i = 1..30
    feats = series.engineer_features(_bars(spark, [100.0 + i for i in range(1, 31)])).orderBy("seq").collect()
    assert len(feats) == 17
    first = feats[0]
    assert first.seq == 14
    assert first.ma7 == pytest.approx(111) and first.ma14 == pytest.approx(107.5) and first.atr == pytest.approx(2)
    assert first.ret1 == pytest.approx(1 / 113) and first.gap == pytest.approx(0.5 / 113)
    assert first.ret5 == pytest.approx(5 / 109) and first.ret10 == pytest.approx(10 / 104) and first.volchg == 0
    assert [r.target for r in feats] == [1] * 16 + [0]

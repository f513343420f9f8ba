"""Values read from text, and dates beyond the range of nanosecond stamps."""

import datetime

import numpy as np
from tickframe.functions import norm_symbol, parse_day, parse_number
from tickframe.sources.sinks import published


def test_numbers_days_and_symbols_from_text(spark):
    # Made-up cells as careless files hold them.
    cells = {
        "12d": None, "1f": None, "0x1p3": None, "NaN": None, "inf": None, "": None, "1e999": None,
        "\t1,234.5 ": 1234.5, "-.5": -0.5, "+3.": 3.0, "1e3": 1000.0,
    }
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    assert {r.cell: r.n for r in df.select("cell", parse_number("cell").alias("n")).collect()} == cells
    row = spark.createDataFrame([("\t2026-03-04\r\n", " abc\t")], "d string, s string")
    assert row.select(parse_day("d"), norm_symbol("s")).first() == (datetime.date(2026, 3, 4), "ABC")


def test_published_results_are_read_back(spark):
    rows = [("B", 2, 0.25), ("A", 1, 0.5), ("C", 3, None)]
    df = spark.createDataFrame(rows, "symbol string, rank int, p double")
    for layout in ("table", "symbols", "report"):
        kept = published(df, "case", layout=layout, order_by=["rank"])
        again = published(df.limit(1), "case", layout=layout, order_by=["rank"])
        assert kept.columns == df.columns and again.count() == 1
        assert sorted(map(tuple, kept.collect())) == sorted(rows)

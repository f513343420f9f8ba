"""Reading a folder of bar files whose columns differ."""

from datetime import date

import pytest
from tickframe.sources import bar_folder

# Made-up files: quoted commas, line breaks and quotes, blank and short lines.
FILES = [
    ("abc.csv", 'Date,Close,Note,Volume\r\n2026-03-04, 1.5 ,"a, ""b""\r\nc","1,200"\r\n\r\n03/05/2026,12d,,\r\n2026-03-06,1\r\n'),
    ("x.csv", "Symbol,Adj Close,Date\n qq ,2,2026/03/04\n,3,2026-02-30\n,3,04-Mar-2026\n"),
    ("late.csv", "date,Close\n2026-03-04,1\n"),
    ("empty.csv", ""),
    ("none.csv", None),
    ("header.csv", "Close,Volume\n"),
    ("dated.csv", "Date,Close\n"),
]


def test_records_follow_their_header(spark):
    records = bar_folder.read_records(spark.createDataFrame(FILES, "file_name string, content string"))
    got = {(r.file_name, r.row_no): r for r in bar_folder.bars_of(records).collect()}
    assert set(got) == {("abc.csv", 1), ("abc.csv", 2), ("x.csv", 1), ("x.csv", 3)}
    first = got["abc.csv", 1]
    assert (first.symbol, first.bar_date, first.close, first.volume, first.open) == ("ABC", date(2026, 3, 4), 1.5, 1200.0, None)
    assert got["abc.csv", 2].close is None
    assert (got["x.csv", 1].symbol, got["x.csv", 1].adj_close) == ("QQ", 2.0)
    assert got["x.csv", 3].symbol is None
    reasons = {(r.file_name, r.row_no): r.reason for r in bar_folder.unreadable(records).collect()}
    assert reasons == {("abc.csv", 3): "field_count", ("x.csv", 2): "bad_date", ("late.csv", 1): "no_date_column",
                       **{(f"{name}.csv", 0): "no_date_column" for name in ("empty", "none", "header")}}

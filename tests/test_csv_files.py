"""Reading a folder of bar CSV files whose headers differ."""

import os
import tempfile

import pytest

from tickframe.sources.csv_files import scan_csv_dir


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_mixed_headers_align_by_name(spark):
    folder = tempfile.mkdtemp(prefix="tf-csv-")
    # made-up bar files: one without Symbol, one with reordered columns,
    # thousands separators, junk numbers and a US date layout
    _write(folder, "a b.csv", "Date,Open,High,Low,Close,Volume\n2026-03-02,10,11,9,10.5,100\n2026-03-03,10.5,12,10,11,n/a\n")
    _write(folder, "mix.csv", "Symbol,Close,Date,Volume,Open,High,Low\nxyz,20,03/04/2026,\"1,200\",19,21,18\n,21,03/05/2026,5,20,22,19\n")
    _write(folder, "notes.txt", "not a bar file\n")
    rows = {(r.symbol, str(r.bar_date)): r for r in scan_csv_dir(spark, folder).collect()}
    assert set(rows) == {("A B", "2026-03-02"), ("A B", "2026-03-03"), ("XYZ", "2026-03-04"), ("MIX", "2026-03-05")}
    a = rows[("A B", "2026-03-02")]
    assert (a.open, a.high, a.low, a.close, a.volume, a.file_name) == (10, 11, 9, 10.5, 100, "a b.csv")
    assert rows[("A B", "2026-03-03")].volume is None
    x = rows[("XYZ", "2026-03-04")]
    assert (x.open, x.high, x.low, x.close, x.volume) == (19, 21, 18, 20, 1200)


def test_empty_folder_raises(spark):
    folder = tempfile.mkdtemp(prefix="tf-csv-empty-")
    _write(folder, "readme.txt", "nothing\n")
    with pytest.raises(Exception):
        scan_csv_dir(spark, folder)

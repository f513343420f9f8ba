"""A stored folder of bar CSV files, held as one row per file with its text.

Files name their columns themselves, in any order and set, so records are read
by column name. Quoted fields may hold commas and line breaks, which only a
CSV reader can tell from the end of a record; it runs inside the tasks, file by
file, and all typing is done by Spark.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions import parse_day, parse_number, trimmed
from tickframe.sources.uploads import HEADER_COLUMNS, NUMERIC

RECORD_COLS = ("file_name", "row_no", "fields", "header_fields", "has_date", "has_symbol", *HEADER_COLUMNS)
RECORD_SCHEMA = (
    "file_name string, row_no bigint, fields int, header_fields int, has_date boolean, has_symbol boolean, "
    + ", ".join(f"{name} string" for name in HEADER_COLUMNS)
)


def csv_records(text: str) -> Iterator[list]:
    """The non-blank records of a CSV text, fields without surrounding space."""
    csv.field_size_limit(sys.maxsize)
    for record in csv.reader(io.StringIO(text, newline=""), skipinitialspace=True):
        fields = [field.strip() for field in record]
        if len(fields) > 1 or any(fields):
            yield fields


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, text in zip(batch["file_name"], batch["content"]):
            records = csv_records(text or "")
            header = next(records, [])
            at = [header.index(title) if title in header else None for title in HEADER_COLUMNS.values()]
            rows = [
                (name, number, len(record), len(header), "Date" in header, "Symbol" in header)
                + tuple(record[i] if i is not None and i < len(record) else None for i in at)
                for number, record in enumerate(records, 1)
            ]
            if not rows and "Date" not in header:
                # A file that holds nothing else is rejected as such.
                rows = [(name, 0, 0, len(header), False, "Symbol" in header) + (None,) * len(at)]
            yield pd.DataFrame(rows, columns=list(RECORD_COLS))


def read_records(files: DataFrame) -> DataFrame:
    """Every data record of the files as text, with its date parsed and the
    reason, if any, why it is not a bar. A file without a date column and
    without records has one row numbered 0."""
    df = files.select("file_name", "content").mapInPandas(_records, RECORD_SCHEMA)
    df = df.withColumn("bar_date", parse_day("date"))
    reason = (
        F.when(~F.col("has_date"), "no_date_column")
        .when(F.col("fields") != F.col("header_fields"), "field_count")
        .when(F.col("bar_date").isNull(), "bad_date")
    )
    return df.withColumn("reason", reason)


def bars_of(records: DataFrame) -> DataFrame:
    """Typed bars of the usable records."""
    own = F.upper(trimmed("symbol"))
    from_file = F.upper(F.regexp_replace("file_name", r"\.csv$", ""))
    return records.where(F.col("reason").isNull()).select(
        "file_name",
        "row_no",
        F.when(F.col("has_symbol"), F.when(own != "", own)).otherwise(from_file).alias("symbol"),
        "bar_date",
        *[parse_number(c).alias(c) for c in NUMERIC],
    )


def unreadable(records: DataFrame) -> DataFrame:
    """Records that are no bars, with the reason."""
    return records.where(F.col("reason").isNotNull()).select("file_name", "row_no", "date", "reason")

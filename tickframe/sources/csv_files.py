"""Bar files as uploaded: a folder of CSV files read as one bar table.

Files may order their columns differently, omit ``Symbol`` or ``Volume``,
or carry extra columns. A single CSV scan aligns columns by position, which
would silently swap reordered columns, so files are grouped by their header
line (one small job reads each file's first line), each group is read with
the header it declares, and the groups are combined by column name. Values
that are not numbers become NULL instead of failing the job; a missing or
blank symbol becomes the upper-cased file stem.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import file_stem, parse_day, parse_number, trimmed

# Bar columns as named in the files, and their column names here.
CSV_COLUMNS = {
    "Date": "bar_date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
    "Symbol": "symbol",
}

BAR_TABLE = ("file_name", "symbol", "bar_date", "open", "high", "low", "close", "volume")


def _file_name(col: str = "_metadata.file_name"):
    """The file's own name: Spark reports it percent-encoded ('a%20b.csv');
    a literal '+' is kept, not read as a space."""
    return F.url_decode(F.regexp_replace(F.col(col), r"\+", "%2B"))


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """(path, header) for every ``*.csv`` file in ``folder``: the first line
    of each file's first block, where the file's lines keep their order."""
    lines = (
        spark.read.option("pathGlobFilter", "*.csv")
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
            "value",
        )
        .where(F.col("block") == 0)
    )
    return lines.groupBy("path").agg(F.min(F.struct("pos", "value"))["value"].alias("header"))


def _typed(df: DataFrame, header: list) -> DataFrame:
    cols = {}
    for name, target in CSV_COLUMNS.items():
        if name not in header:
            cols[target] = F.lit(None).cast("string")
        else:
            cols[target] = F.col(f"`{name}`")
    name = _file_name()
    stem = F.upper(trimmed(file_stem(name)))
    symbol = F.upper(trimmed(cols["symbol"]))
    return df.select(
        name.alias("file_name"),
        F.when(symbol.isNotNull() & (symbol != ""), symbol).otherwise(stem).alias("symbol"),
        parse_day(cols["bar_date"]).alias("bar_date"),
        *[
            parse_number(cols[c]).alias(c)
            for c in ("open", "high", "low", "close", "volume")
        ],
    )


def scan_csv_dir(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV file of ``folder`` as one bar table, columns aligned by name.

    Raises ``FileNotFoundError`` when the folder holds no CSV file. The
    distinct headers are few (one per file layout), so their list is the
    only thing brought to the driver.
    """
    headers = file_headers(spark, folder).groupBy("header").agg(F.collect_list("path").alias("paths"))
    groups = headers.collect()
    if not groups:
        raise FileNotFoundError(f"no CSV files in {folder}")
    parts = []
    for g in groups:
        names = [n.strip() for n in g.header.split(",")]
        raw = (
            spark.read.option("header", True)
            .option("enforceSchema", False)
            .schema(", ".join(f"`{n}` string" for n in names))
            .csv([unquote(p) for p in g.paths])
        )
        parts.append(_typed(raw, names))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*BAR_TABLE)

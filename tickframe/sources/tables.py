"""Reading the stored tables.

Each table is one Parquet dataset under a root folder. Only the columns an
operator selects are read (Parquet column pruning), and filters on plain
columns reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "price_bars",
    "bar_uploads",
    "upload_lines",
    "fitted_models",
    "model_nodes",
    "held_out_predictions",
    "date_queries",
    "explain_requests",
    "restored_nodes",
    "bar_files",
)


# Bar files arrive from many writers over time; one schema reads them all.
SCHEMAS = {
    "price_bars": "file_name string, symbol string, bar_date date, open double, high double, low double, "
    "close double, volume double, adj_close double, loaded_at timestamp_ntz",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``root``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(root, name))


def table_stamp(spark: SparkSession, root: str, name: str) -> tuple:
    """Place, size and time of a table's files on any file system that Spark
    reads; it changes when files are added or replaced."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    whole, top = system.getContentSummary(path), system.getFileStatus(path)
    return str(path), whole.getLength(), whole.getFileCount(), top.getModificationTime()

"""Writing results.

Writers take a target path. Per-symbol outputs are written partitioned by
symbol with dynamic partition overwrite, so a rerun after a stop replaces
exactly the symbols it rewrites and leaves the others as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tickframe.session import checkpoint_dir


def write_by_symbol(
    df: DataFrame, path: str, fmt: str = "parquet", header: bool = True, replace_all: bool = False
) -> None:
    """One folder per symbol (``symbol=<S>``).

    Rows are brought together by symbol first, so small symbols get one file
    each; a very large one is written by several tasks. By default reruns overwrite only the symbols present in
    ``df``; with ``replace_all`` the whole table is replaced.
    """
    writer = (
        df.hint("rebalance", "symbol")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy("symbol")
    )
    if fmt == "csv":
        writer.option("header", header).csv(path)
    else:
        writer.format(fmt).save(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """A whole table, replaced atomically per job run."""
    df.write.mode("overwrite").format(fmt).save(path)


def append_as_finished(df: DataFrame, path: str) -> None:
    """Add rows to a table, each task's as soon as it has finished. If the job
    stops, what finished tasks wrote stays and can be read; nothing is written
    twice when a task is tried again."""
    df.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)


def write_single_csv(df: DataFrame, path: str, order_by) -> None:
    """A small report (one row per symbol) as one CSV file with a header, in
    the given order. Only use for outputs bounded by the number of symbols."""
    df.orderBy(*order_by).coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_json_by_symbol(df: DataFrame, path: str, replace_all: bool = False) -> None:
    """Explanations and other nested results as JSON lines per symbol."""
    write_by_symbol(df, path, fmt="json", replace_all=replace_all)


def published(df: DataFrame, label: str, out: str | None = None, layout: str = "table", order_by=()) -> DataFrame:
    """Write a job's result and return it as read back from there.

    ``layout`` is ``table``, ``symbols`` (a folder per symbol) or ``report``
    (one CSV file in the order of ``order_by``). Without ``out`` each run gets
    a new folder under the session's checkpoint folder, so no run changes
    what another one wrote.
    """
    spark = df.sparkSession
    out = out or f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    reader = spark.read.schema(df.schema)
    if layout == "report":
        write_single_csv(df, out, order_by)
        return reader.option("header", True).csv(out).select(df.columns)
    if layout == "symbols":
        write_by_symbol(df, out)
    else:
        write_table(df, out)
    return reader.parquet(out).select(df.columns)

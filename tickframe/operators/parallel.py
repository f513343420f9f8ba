"""Spreading compute-heavy grouped steps over the cluster.

Grouped Python steps (model fitting, tree scoring, forecasting) are heavy
in CPU but light in bytes. Adaptive execution sizes shuffle partitions by
bytes and would pack such groups into a few tasks; an explicit repartition
by the grouping keys into as many partitions as the cluster has task slots
(times two, for balance) keeps every core busy. The grouped step then
reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.pandas.group_ops import PandasCogroupedOps


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hash-partitioned by ``keys`` over all task slots."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(2 * slots, 1), *keys)


def cogrouped(left: DataFrame, right: DataFrame, key: str) -> PandasCogroupedOps:
    """Rows of both tables that share ``key``, spread over all task slots."""
    return spread(left, key).groupBy(key).cogroup(spread(right, key).groupBy(key))

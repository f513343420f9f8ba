"""Scoring jobs against a recursive-SQL tree walk in DuckDB."""

import pytest

from tickframe.plans import scoring

CASES = {
    "score_direction": ["symbol", "seq"],
    "score_close": ["symbol", "seq"],
    "rescore_stored_predictions": ["file_name", "row_no"],
    "live_scores": ["symbol"],
}


def test_holdout_rows_are_numbered_in_date_order(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = scoring.score_holdout_rows(spark, sf001)
    w = Window.partitionBy("symbol").orderBy("pred_date", "row_no")
    assert df.withColumn("rn", F.row_number().over(w)).where("rn != row_no").count() == 0
    stats = df.groupBy("symbol").agg(F.min("row_no").alias("lo"), F.max("row_no").alias("hi"), F.count("*").alias("n"))
    assert stats.where("lo != 1 OR hi != n").count() == 0
    assert df.where(F.col("pred") != F.when(F.col("p_up") > 0.5, 1).otherwise(0)).count() == 0

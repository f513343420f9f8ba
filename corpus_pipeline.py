"""Preparing a document corpus for training, stage by stage.

Each stage takes the session, the documents that the stage before it kept and
the folder of the stored tables. All but the last return documents with the
same columns; the last returns the packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import decontamination, ngram_join, packing, personal_data, toxicity
from tickframe.llm.jobs import toxicity_model
from tickframe.llm.storage import stored
from tickframe.llm.tokens import read_definition

ROW = "row number"


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are toxic more likely than not go. All stay if the labels
    teach nothing, because then every document has the same score."""
    model = toxicity_model(spark, docs, root)
    if not model.weights:
        return docs
    scored = toxicity.score(docs, model, into="toxic probability")
    return scored.where(F.col("toxic probability") < 0.5).select(docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, since ids can be missing or shared.
    They are stored, so that every later read finds the same numbers."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _by_number(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies one row with the lowest id stays; rows
    without an id come last."""
    rows = _numbered(docs)
    placed = ngram_join.similar_documents(_by_number(rows)).select(F.col("doc_id").alias(ROW), "class_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = placed.join(rows.select(ROW, "doc_id"), ROW).groupBy("class_id").agg(F.min(order)[ROW].alias(ROW))
    return rows.join(first, ROW, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Rows that hold a benchmark item go."""
    rows = _numbered(docs)
    leaks = decontamination.contained_items(_by_number(rows), spark.read.parquet(f"{root}/benchmark.parquet"))
    return rows.join(leaks.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Personal data is replaced by its kind; every document stays."""
    masked = personal_data.mask(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """What is left becomes training sequences."""
    return packing.pack(docs, read_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents, each one's result written before
    the next one starts."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

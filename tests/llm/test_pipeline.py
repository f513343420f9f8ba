"""The corpus pipeline drops what it must and keeps clean documents."""

import os

import pytest

import corpus_pipeline


def test_stages_over_stored_tables(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), name.replace(" ", "-"))
        assert docs.columns == columns
        after = docs.count()
        assert after == before if name == "personal data" else 0.8 * before < after < before
        before = after
    name, pack = corpus_pipeline.STAGES[-1]
    assert pack(spark, docs, odd).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


@pytest.mark.parametrize("labels", [[], [(i, 1) for i in range(40)]])
def test_labels_that_teach_nothing_drop_nothing(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(40)], "doc_id long, text string")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 40


def test_rows_are_judged_one_by_one(spark, tmp_path):
    # Made up for the test: texts of different words, some under shared or missing ids.
    one, two, three, leak = (" ".join(f"{w}{i}" for i in range(30)) for w in ("ant", "bee", "cat", "dog"))
    rows = [(5, one), (5, one), (None, one), (5, two), (7, two), (None, three), (None, three), (7, leak), (None, leak + " end"), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def left(stage):
        return sorted(((r.doc_id or 0, r.text) for r in stage(spark, docs, str(tmp_path)).collect()))

    assert left(corpus_pipeline.drop_near_copies) == sorted([(5, one), (5, two), (0, three), (7, leak), (7, "")])
    assert left(corpus_pipeline.drop_benchmark_leaks) == sorted((i or 0, t) for i, t in rows if leak not in t)

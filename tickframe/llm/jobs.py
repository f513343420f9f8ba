"""The operators applied to stored tables: one function per job, each taking
the session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import (
    chat_views,
    decontamination,
    language,
    language_model,
    nearest,
    ngram_join,
    packing,
    personal_data,
    source_divergence,
    token_codes,
    toxicity,
    url_filter,
    vector_codes,
)
from tickframe.llm.storage import new_folder
from tickframe.llm.tokens import read_definition

URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_codes_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into addressable codes, read them back and report
    each document's place, size and checksum."""
    path = new_folder(spark, "token-codes")
    token_codes.write_codes(_table(spark, root, "documents"), path, read_definition())
    read = token_codes.read_documents(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten most similar vectors of every hundredth one."""
    vectors = nearest.whole_numbers(_table(spark, root, "embeddings"))
    return nearest.top_k(vectors, F.col("vec_id") % 100 == 0)


def speaker_views_of_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from each speaker's point of view."""
    return chat_views.speaker_views(_table(spark, root, "conversations"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its address."""
    judged = url_filter.judge_urls(_table(spark, root, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row per piece."""
    pieces = packing.pack(_table(spark, root, "documents"), read_definition())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data. Counts and the digest cover
    what is written openly; ``spans`` also lists disguised data."""
    found = personal_data.with_spans(_table(spark, root, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("spans", lambda s: ~s["disguised"])
    found = found.withColumn("kinds", F.transform(plain, lambda s: s["kind"]))
    counts = [F.size(F.array_remove("kinds", k)) for k in personal_data.KINDS]
    return found.select(
        "doc_id",
        *[(F.size("kinds") - n).cast("long").alias(f"n_{k}") for k, n in zip(personal_data.KINDS, counts)],
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def languages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document by its text. A quarter of the documents
    is held out from learning, to measure accuracy on."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", language.held_out(F.col("doc_id"), 4, 2))
    model = language.fit(docs.where(~F.col("held_out")))
    return language.predict(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> toxicity.Model:
    """Fitted on the labels of four fifths of the documents."""
    labels = _table(spark, root, "labels").where(~language.held_out(F.col("doc_id"), 5, 0))
    return toxicity.fit(docs, labels)


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is. A fifth of the documents is held out from
    learning, to measure accuracy on."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, docs, root))
    return scored.select(
        "doc_id",
        language.held_out(F.col("doc_id"), 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document with its group of near copies and its number of links."""
    return ngram_join.similar_documents(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, one row for each item in them."""
    return decontamination.contained_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is by what follows what in the others. A fifth
    of the documents is held out from learning, to measure the model on."""
    held_out = language.held_out(F.col("doc_id"), 5, 1)
    scored = language_model.score(_table(spark, root, "documents"), ~held_out)
    return scored.select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score"),
    )


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """How each source of documents differs from the others of its language."""
    return source_divergence.divergence(_table(spark, root, "documents"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as 16 bytes, with what that loses by vector and by label."""
    codes, books = vector_codes.compress(_table(spark, root, "embeddings"))
    found = vector_codes.with_label_errors(codes)
    return found.select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256")
    )

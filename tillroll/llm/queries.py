"""The operators applied to the tables of a corpus folder.

Each function takes a session and the folder that holds the Parquet tables
``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination, language_id, licenses, quality, search, secret_scan, toxicity, vector_codes,
)
from tillroll.llm import mixture as mixing
from tillroll.llm import near_duplicates as near
from tillroll.llm import near_vectors as vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near.near_duplicates(_table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings within a label."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, all spans, and a digest of the spans of the three basic kinds."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    basic = ("assign", "access", "hex")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in basic],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sizes = mixing.measured(_table(spark, folder, "documents"))
    d, p = sizes.alias("d"), mixing.plan(sizes).alias("p")
    return d.join(p, F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * mixing.copies(F.col("place"))).alias("taken"), "d.source",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the ids."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = quality.train(docs, _table(spark, folder, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, with those items."""
    docs = _table(spark, folder, "documents")
    found = decontamination.leaks(docs, _table(spark, folder, "benchmark"))
    keyed = docs.select("doc_id", decontamination.text_key(F.col("text")).alias("key"))
    return keyed.join(found, "key").select("doc_id", "items", "windows")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    docs = _table(spark, folder, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select("doc_id", F.xxhash64(text).alias("key"), F.size(licenses.text_words(text)).cast("long").alias("n_words"))
    found = counted.join(licenses.find_licenses(docs), "key", "left")
    return found.select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page; text likelihoods are learned from the documents of known language."""
    model = language_id.text_model(_table(spark, folder, "documents"))
    found = language_id.identify(language_id.page_evidence(_table(spark, folder, "pages")), model)
    return found.withColumnRenamed("id", "page_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the ids."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.train(docs, _table(spark, folder, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with their errors, the errors summed by label, and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress(_table(spark, folder, "embeddings"), keep=("label",))
    digits = F.transform("coded.codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    rows = coded.select("vec_id", "label", F.array_join(digits, "").alias("code"), F.col("coded.error").alias("error"))
    sums = rows.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return rows.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = search.build_index(_table(spark, folder, "documents"))
    return search.search(index, _table(spark, folder, "benchmark")).withColumnRenamed("id", "doc_id")

"""From raw documents to a training mix.

``STAGES`` lists the stages in order. Each takes a session, the documents that
the stage before it kept, and the folder of source tables. All but the last
return documents with the same columns; the last adds ``copies``, the number of
times that the mix repeats a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, mixture, near_duplicates, quality, secret_scan
from tillroll.session import discard, materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = quality.train(docs, labels, F.lit(True))
    return docs.where(quality.quality(F.col("text"), model) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates; rows that share an id are one document.

    Rows without an id belong to no group and stay.
    """
    groups = near_duplicates.near_duplicates(docs)
    copies = groups.where(~F.col("kept")).select("doc_id").distinct()
    single = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return single.select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    leaks = decontamination.leaks(docs, benchmark).select("key")
    return docs.join(leaks, decontamination.text_key(docs["text"]) == leaks["key"], "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by their kind; every document stays, and so does each of its columns."""
    name = "secrets"
    while name in docs.columns:
        name += "_found"
    return secret_scan.redact(secret_scan.find_secrets(docs, name=name), name=name)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents until every source has its share of the words."""
    return mixture.mix_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        kept = materialize(stage(spark, docs, folder))
        discard(docs)
        docs = kept
    return docs

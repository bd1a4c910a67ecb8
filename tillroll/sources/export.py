"""Parquet exports and their manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.layers import TableStore


def data_bytes(spark: SparkSession, path: str) -> DataFrame:
    """Total size of the Parquet data files under a path (file contents are not read)."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option(
        "recursiveFileLookup", "true"
    ).load(path)
    return listing.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))


def export_manifest(exports: TableStore, source_name: str, source_path: str) -> DataFrame:
    """Row count, location and data size of each exported table, plus the source as one more entry."""
    spark = exports.spark
    entries = [(r.table_name, r.path) for r in exports.current().orderBy("table_name").collect()]
    entries.append((source_name, source_path))
    parts = []
    for name, path in entries:
        rows = spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        parts.append(
            rows.crossJoin(data_bytes(spark, path)).select(
                F.lit(name).alias("table_name"), "rows", F.lit(path).alias("path"), "bytes"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Layer storage with all-or-nothing publication.

A store is a folder. Each run writes every table it publishes into a fresh
folder ``<root>/run=<run_id>/<layer>/<table>``; nothing is overwritten or
deleted, and each such folder holds exactly one version that any reader can open. Only after every table is written does the run add one commit record,
``<root>/_commits/run=<run_id>``, listing the tables and their folders. Readers
resolve a table to the folder named by the newest commit record that lists it.

So a stopped or failed run publishes nothing, a rerun replaces tables
completely, and a reader never sees a half-written table. Superseded run
folders stay in place for audit or rollback; retention is an operational
choice outside these jobs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("committed_at", T.StringType()),
    ]
)
# Commit records read back carry the run id from their folder name.
COMMIT_READ_SCHEMA = T.StructType(COMMIT_SCHEMA.fields + [T.StructField("run", T.StringType())])


class SourceMissing(FileNotFoundError):
    """The input of a run does not exist; nothing was written."""


def new_run_id() -> str:
    """Sortable, unique run id: UTC time to the microsecond plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


class TableStore:
    """Versioned tables under one root, published together by commit records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        """All commit records, with their run id."""
        if not path_exists(self.spark, self._commits_path()):
            return self.spark.createDataFrame([], COMMIT_READ_SCHEMA)
        return self.spark.read.schema(COMMIT_READ_SCHEMA).json(self._commits_path())

    def current(self) -> DataFrame:
        """The newest committed version of each table."""
        c = self.commits()
        latest = c.groupBy("layer", "table_name").agg(F.max("run").alias("run"))
        return c.join(latest, ["layer", "table_name", "run"], "inner")

    def location(self, layer: str, table: str) -> str | None:
        rows = self.current().where((F.col("layer") == layer) & (F.col("table_name") == table)).collect()
        return rows[0].path if rows else None

    def read(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Read the published version of a table."""
        path = self.location(layer, table)
        if path is None:
            raise SourceMissing(f"{layer}.{table} has never been published under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def write(self, run_id: str, layer: str, table: str, df: DataFrame, compression: str = "snappy") -> str:
        """Write one table version for a run; not visible until :meth:`commit`."""
        path = f"{self.root}/run={run_id}/{layer}/{table}"
        df.write.mode("errorifexists").option("compression", compression).parquet(path)
        return path

    def commit(self, run_id: str, entries: list[tuple[str, str, str, int]]) -> None:
        """Publish the written versions of a run in one step."""
        stamp = dt.datetime.now(dt.timezone.utc).isoformat()
        rows = [(layer, table, path, int(n), stamp) for layer, table, path, n in entries]
        (
            self.spark.createDataFrame(rows, COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self._commits_path()}/run={run_id}")
        )

    def prepare(self, tables: dict[tuple[str, str], DataFrame], run_id: str) -> list[tuple[str, str, str, int]]:
        """Write every table and count it back; returns what :meth:`commit` needs to make them visible."""
        entries = []
        for (layer, table), df in tables.items():
            path = self.write(run_id, layer, table, df)
            entries.append((layer, table, path, self.spark.read.parquet(path).count()))
        return entries

    def publish(self, tables: dict[tuple[str, str], DataFrame], run_id: str | None = None) -> DataFrame:
        """Write every table, count it back, then commit them all; returns (layer, table_name, rows)."""
        run_id = run_id or new_run_id()
        entries = self.prepare(tables, run_id)
        self.commit(run_id, entries)
        return self.spark.createDataFrame(
            [(layer, table, int(n)) for layer, table, _, n in entries],
            "layer string, table_name string, rows bigint",
        )

    def prepare_partitions(
        self, layer: str, table: str, df: DataFrame, column: str, run_id: str
    ) -> list[tuple[str, str, str, int]]:
        """Write ``df`` partitioned by ``column``; returns what :meth:`commit` needs to make each partition current."""
        base = f"{self.root}/run={run_id}/{layer}/{table}"
        df.write.mode("errorifexists").partitionBy(column).parquet(base)
        stored = self.spark.read.schema(T.StructType([df.schema[column]])).parquet(base)
        counts = stored.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).collect()
        return [(layer, f"{table}/{column}={r[column]}", f"{base}/{column}={r[column]}", r.rows) for r in counts]

    def publish_partitions(
        self, layer: str, table: str, df: DataFrame, column: str, run_id: str | None = None
    ) -> DataFrame:
        """Write ``df`` partitioned by ``column`` and commit each written partition as the current one.

        Partitions absent from ``df`` keep their earlier version, so a merge
        rewrites only what it touched. Returns (partition, rows).
        """
        run_id = run_id or new_run_id()
        entries = self.prepare_partitions(layer, table, df, column, run_id)
        if entries:
            self.commit(run_id, entries)
        return self.spark.createDataFrame(
            [(name.split("=", 1)[1], int(n)) for _, name, _, n in entries], "partition string, rows bigint"
        )

    def partitions(self, layer: str, table: str) -> dict[str, int]:
        """The current partitions of a partitioned table, as ``column=value``, with their rows."""
        found = self.current().where((F.col("layer") == layer) & F.col("table_name").startswith(f"{table}/"))
        return {r.table_name.split("/", 1)[1]: r.rows for r in found.collect()}

    def read_partitioned(
        self, layer: str, table: str, schema: T.StructType, partitions: list[str] | None = None
    ) -> DataFrame:
        """The current partitions of a partitioned table (without the partition column).

        ``partitions`` names those to read, as ``column=value``; the folders of all others are not listed.
        """
        wanted = F.col("table_name").startswith(f"{table}/")
        if partitions is not None:
            wanted = F.col("table_name").isin([f"{table}/{p}" for p in partitions])
        rows = self.current().where((F.col("layer") == layer) & wanted).select("path").collect()
        if not rows:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[r.path for r in rows])

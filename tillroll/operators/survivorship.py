"""Survivorship: pick one row per key by an explicit order.

All three shapes are `row_number() == 1` over a window, which Spark plans as a
WindowGroupLimit on both sides of the shuffle: each map task keeps only its
best row per key before anything moves, so a key holding a large share of the
rows costs no more network than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_one(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def deduplicate(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the row with the least ``order`` tuple per key; NULL keys compare equal.

    When every other column belongs to the order, copies differ only in those
    columns and the survivor is ``min(struct(order))`` per key: a plain
    aggregate with partial aggregation before the shuffle, cheaper than a
    sorted window over the wide key.
    """
    if set(df.columns) == set(keys) | set(order):
        survivor = F.min(F.struct(*order)).alias("_survivor")
        return df.groupBy(*keys).agg(survivor).select(
            *[F.col(c) if c in keys else F.col(f"_survivor.{c}").alias(c) for c in df.columns]
        )
    return top_one(df, keys, [F.col(c).asc_nulls_last() for c in order])


def latest_per_key(df: DataFrame, key: str, ts: str, tiebreak: list[str]) -> DataFrame:
    """The row with the latest ``ts`` per key, ties to the smallest ``tiebreak`` values."""
    return top_one(df, [key], [F.col(ts).desc()] + [F.col(c).asc() for c in tiebreak])


def most_frequent(
    df: DataFrame, key: str, value: str, ts: str, carry: dict[str, Column] | None = None
) -> DataFrame:
    """Per key, the value with the most rows, then the latest ``ts``, then the smallest value.

    Returns key, value, rows_count, last_ts and any ``carry`` aggregates taken
    over the winning (key, value) rows only.
    """
    aggs = [F.count(F.lit(1)).alias("rows_count"), F.max(ts).alias("last_ts")]
    aggs += [c.alias(n) for n, c in (carry or {}).items()]
    grouped = df.groupBy(key, value).agg(*aggs)
    return top_one(grouped, [key], [F.col("rows_count").desc(), F.col("last_ts").desc(), F.col(value).asc()])


def rank_candidates(grouped: DataFrame, key: str, value: str, name: str = "rank") -> DataFrame:
    """Rank (key, value) candidates by rows_count desc, last_ts desc, value asc."""
    w = Window.partitionBy(key).orderBy(F.col("rows_count").desc(), F.col("last_ts").desc(), F.col(value).asc())
    return grouped.withColumn(name, F.row_number().over(w))

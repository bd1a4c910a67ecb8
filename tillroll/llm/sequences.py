"""Ordered groups of any size, cut into runs so that no group is one task.

Rows are range-partitioned by group and order. A group within one partition is
one run; a larger group has one run per partition. At most one group crosses
each boundary between partitions, so what one run hands to the next is a table
of no more rows than partitions, and it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize


def ordered_runs(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Store the rows with a column ``run``, which grows with the order within each group."""
    ranged = df.repartitionByRange(*group, *order)
    return materialize(ranged.select("*", F.spark_partition_id().alias("run")))


def with_earlier_runs(runs: DataFrame, group: list[str], part: Column, total, name: str) -> DataFrame:
    """Add column ``name``: ``total`` over the value ``part`` of all earlier runs of the group; null in its first."""
    before = Window.partitionBy(*group).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        runs.groupBy(*group, "run").agg(part.alias("part")).withColumn(name, total("part").over(before))
        .where(F.col(name).isNotNull()).select(*[F.col(c).alias(f"{c}_of_run") for c in group], F.col("run").alias("later"), name)
    )
    same = F.col("run") == F.col("later")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"{c}_of_run"))
    return runs.join(F.broadcast(carried), same, "left").select(*runs.columns, name)

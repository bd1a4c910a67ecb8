"""Running totals over ordered groups of any size.

A window over a whole group is a single task. Here a group is cut into chunks that
ascend with its order, such as months: totals run within each chunk, and what earlier
chunks add is a window over one row per chunk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def over_earlier_rows(
    df: DataFrame, group: list[str], chunk: str, order: list[str], values: dict[str, Column],
    total: Callable[[Column], Column], combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add, under each name in ``values``, the ``total`` of that value over all earlier rows of the group.

    It is NULL in a group's first row. ``combine`` joins the totals of two sets of
    rows, neither of them NULL. Group and chunk columns must not be NULL, and rows
    that tie in ``order`` are taken in any order.
    """
    within = Window.partitionBy(*group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    chunks = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    parts = df.groupBy(*group, chunk).agg(*[total(v).alias(n) for n, v in values.items()])
    before = parts.select(*group, chunk, *[total(F.col(n)).over(chunks).alias(f"_before_{n}") for n in values])
    here = df.select("*", *[total(v).over(within).alias(n) for n, v in values.items()])
    joined = here.join(before, [*group, chunk])
    for n in values:
        a, b = F.col(f"_before_{n}"), F.col(n)
        joined = joined.withColumn(n, F.coalesce(combine(a, b), a, b))
    return joined.select(*df.columns, *values)

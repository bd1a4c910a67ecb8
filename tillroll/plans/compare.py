"""Side-by-side monthly revenue of the canonical and the direct build over the same workbooks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans import direct
from tillroll.plans.warehouse import Warehouse
from tillroll.sources import workbook


def _by_month(fact: DataFrame, revenue: str) -> DataFrame:
    return fact.groupBy(
        (F.col("date_id") / 10000).cast("int").alias("year"),
        ((F.col("date_id") / 100).cast("int") % 100).alias("month"),
    ).agg(F.sum("revenue").alias(revenue))


def direct_vs_sql_revenue(files: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Monthly fact revenue by header date (canonical) against direct revenue by line date."""
    canonical = Warehouse(workbook.ingest(files, loaded_at), loaded_at).fact()
    direct_fact = direct.build(workbook.ingest_typed(files, loaded_at), loaded_at)["f_transactions"]
    joined = _by_month(canonical, "sql_revenue").join(_by_month(direct_fact, "direct_revenue"), ["year", "month"], "full")
    sql_rev = F.coalesce(F.col("sql_revenue").cast(schemas.MONEY_SUM), F.lit(0).cast(schemas.MONEY_SUM))
    direct_rev = F.coalesce(F.col("direct_revenue").cast("double"), F.lit(0.0))
    return joined.select(
        "year",
        "month",
        sql_rev.alias("sql_revenue"),
        direct_rev.alias("direct_revenue"),
        (direct_rev - sql_rev.cast("double")).alias("difference"),
    ).orderBy("year", "month")

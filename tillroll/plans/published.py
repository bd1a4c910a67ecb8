"""Monthly metrics over the marts that a warehouse run has published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans import metrics
from tillroll.sources.layers import TableStore

LAYER = "metrics"


def publish_metrics(store: TableStore) -> DataFrame:
    """Compute revenue, ARPU, new customers and retention per month, and publish one table for each.

    Only the published marts are read. A missing mart raises before anything is
    written. Returns one row per metric and month: metric, month_start, value.
    """
    layouts = {
        "d_dates": schemas.D_DATES, "d_customers": schemas.D_CUSTOMERS,
        "d_products": schemas.D_PRODUCTS, "f_transactions": schemas.F_TRANSACTIONS,
    }
    marts = {name: store.read("marts", name, layout) for name, layout in layouts.items()}
    fact, dates = marts["f_transactions"], marts["d_dates"]
    tables = {
        "revenue": metrics.monthly_revenue(fact, dates),
        "arpu": metrics.monthly_arpu(fact, dates),
        "new_customers": metrics.monthly_new_customers(marts["d_customers"]),
        "retention": metrics.monthly_retention(fact, dates),
    }
    store.publish({(LAYER, f"monthly_{name}"): df for name, df in tables.items()})

    def long_form(name: str) -> DataFrame:
        stored = store.read(LAYER, f"monthly_{name}")
        month = F.col("month_start") if "month_start" in stored.columns else F.make_date("year", "month", F.lit(1))
        return stored.select(F.lit(name).alias("metric"), month.alias("month_start"), F.col(name).cast("double").alias("value"))

    return reduce(DataFrame.unionByName, map(long_form, tables))

"""What every customer will spend in the coming 90 days, forecast by one regression over all customers.

A customer at some date is described by the purchases before it: how much was spent
in the last 30, 90, 180 and 365 days and ever, on how many days, and how long ago the
first and the last purchase were. The regression learns from earlier dates, 90 days
apart, at which the following 90 days are known. It forecasts the logarithm of what is
spent, so that a few large customers do not decide the weights.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.session import materialize

DAYS = 90
SPANS = (30, 90, 180, 365)
# Past dates that the regression learns from.
PAST_DATES = 4
SHRINKAGE = 0.01


def customers_at(daily: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Customers who bought before each date, described by their earlier days only, and what they spent in the next 90 days."""
    rows = daily.withColumn("start", F.explode(F.array(*[F.lit(d) for d in dates])))
    ago = F.datediff("start", "day")
    past = ago > 0
    spent = lambda when: F.log1p(F.coalesce(F.sum(F.when(when, F.col("revenue"))), F.lit(0)).cast("double"))
    found = rows.groupBy("customer_id", "start").agg(
        F.count_if(past).alias("days"),
        F.array(
            *[spent(past & (ago <= n)) for n in SPANS], spent(past), F.log1p(F.count_if(past)), F.log1p(F.count_if(past & (ago <= 365))),
            F.log(F.min(F.when(past, ago)).cast("double")), F.log(F.max(F.when(past, ago)).cast("double")),
        ).alias("inputs"),
        F.coalesce(F.sum(F.when(~past & (ago > -DAYS), F.col("revenue"))), F.lit(0)).cast(schemas.MONEY_SUM).alias("next_revenue"),
    )
    names = [f"x{k}" for k in range(len(SPANS) + 5)]
    split = found.where("days > 0").select(
        "customer_id", "start", "next_revenue", F.log1p(F.col("next_revenue").cast("double")).alias("target"),
        *[F.col("inputs")[k].alias(name) for k, name in enumerate(names)],
    )
    return VectorAssembler(inputCols=names, outputCol="features").transform(split).drop(*names)


def fit(daily: DataFrame, start: dt.date) -> LinearRegressionModel | None:
    """The regression as it could have been fitted on the eve of ``start``; None if nobody had bought 90 days before."""
    known = daily.where(F.col("day") < F.lit(start))
    examples = materialize(customers_at(known, [start - dt.timedelta(days=DAYS * k) for k in range(1, PAST_DATES + 1)]))
    if examples.isEmpty():
        return None
    return LinearRegression(labelCol="target", regParam=SHRINKAGE, solver="normal").fit(examples)


def customer_value_forecast(staging: DataFrame) -> DataFrame:
    """Forecasts for the last 90 days (``held_out``), next to what was spent, and for the 90 days after them (``next``).

    Every customer with an earlier purchase has a row in each period. Forecasts rest on
    days before their period only. Where there is no past to learn from, customers are
    taken to spend what they spent in the 90 days before. Without rows there are none.
    """
    revenue = F.sum(F.col("quantity") * F.col("unit_price")).cast(schemas.MONEY_SUM)
    daily = materialize(staging.groupBy("customer_id", F.col("invoice_ts").cast("date").alias("day")).agg(revenue.alias("revenue")))
    latest = daily.agg(F.max("day")).first()[0] or dt.date(2000, 1, 1)
    periods = []
    for name, start in (("held_out", latest - dt.timedelta(days=DAYS - 1)), ("next", latest + dt.timedelta(days=1))):
        customers, model = customers_at(daily, [start]), fit(daily, start)
        recent = vector_to_array("features")[SPANS.index(DAYS)]
        scored = model.transform(customers) if model else customers.withColumn("prediction", recent)
        actual = F.col("next_revenue") if name == "held_out" else F.lit(None).cast(schemas.MONEY_SUM)
        periods.append(scored.select(
            "customer_id", F.lit(name).alias("period"), F.expm1(F.greatest("prediction", F.lit(0.0))).alias("forecast_revenue"),
            actual.alias("actual_revenue"),
        ))
    return periods[0].unionByName(periods[1])

"""Weekly demand of every product, forecast by one regression over all products.

Units are forecast as logarithms: a weighted sum of a product's mean over the last
eight weeks and over the last year. The weights are fitted over all products and many
past dates at once, by least squares that prefer the plain eight-week mean where the
past says little. Spark sums the products of the inputs; only a table of two by two
numbers is solved outside.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

WEEKS_AHEAD = 4
# Lengths in weeks of the means a forecast rests on; the first is the default forecast.
MEANS = (8, 52)
# Past dates, WEEKS_AHEAD apart, that the weights are fitted on.
PAST_DATES = 16
# How many further products would have to disagree before the plain mean is given up.
CAUTION = 50.0


def _inputs(weekly: DataFrame, start: Column) -> list[Column]:
    """Means of the logarithms over the weeks before ``start``; weeks without sales are zeros and add nothing."""
    weeks_before = F.datediff(start, "week_start") / 7
    return [
        F.coalesce(F.sum(F.when((weeks_before > 0) & (weeks_before <= n), F.col("log_units"))), F.lit(0.0)) / n for n in MEANS
    ]


def fit_weights(weekly: DataFrame, before: dt.date) -> np.ndarray:
    """Weights of the means, from weeks before ``before`` only."""
    starts = [before - dt.timedelta(weeks=WEEKS_AHEAD * k) for k in range(1, PAST_DATES + 1)]
    past = weekly.where(F.col("week_start") < F.lit(before)).withColumn("start", F.explode(F.array(*[F.lit(s) for s in starts])))
    ahead = F.datediff("week_start", "start") / 7
    target = F.sum(F.when((ahead >= 0) & (ahead < WEEKS_AHEAD), F.col("log_units")))
    names = [f"x{k}" for k in range(len(MEANS))]
    rows = past.groupBy("stock_code", "start").agg(
        *[x.alias(n) for n, x in zip(names, _inputs(past, F.col("start")))], F.coalesce(target, F.lit(0.0)).alias("y")
    )
    sums = rows.agg(
        *[F.sum(F.col(a) * F.col(b)) * WEEKS_AHEAD for a in names for b in names], *[F.sum(F.col(a) * F.col("y")) for a in names]
    ).first()
    sums = np.array([s or 0.0 for s in sums])
    squares, products = sums[: len(MEANS) ** 2].reshape(len(MEANS), -1), sums[len(MEANS) ** 2 :]
    plain = np.eye(len(MEANS))[0]
    return np.linalg.solve(squares + CAUTION * np.eye(len(MEANS)), products + CAUTION * plain)


def _forecast(weekly: DataFrame, products: DataFrame, start: dt.date) -> DataFrame:
    """Units of every product in each of the weeks from ``start``, from earlier weeks only."""
    past = weekly.where(F.col("week_start") < F.lit(start))
    weights = fit_weights(weekly, start)
    log_units = sum(x * float(w) for x, w in zip(_inputs(past, F.lit(start)), weights))
    found = past.groupBy("stock_code").agg(F.greatest(log_units, F.lit(0.0)).alias("log_units"))
    weeks = F.explode(F.array(*[F.lit(start + dt.timedelta(weeks=k)) for k in range(WEEKS_AHEAD)]))
    return products.join(found, "stock_code", "left").select(
        "stock_code", weeks.alias("week_start"), F.coalesce(F.expm1("log_units"), F.lit(0.0)).alias("forecast_units")
    )


def product_demand_forecast(staging: DataFrame) -> DataFrame:
    """Forecasts for the last four full weeks, next to what was sold, and for the four weeks after them.

    Weeks run from Monday to Sunday. The last full one ends before the day of the latest
    row. Every product that was ever sold has all eight weeks; without rows there are none.
    """
    day = F.col("invoice_ts").cast("date")
    monday = F.date_sub(day, F.weekday(day))
    weekly = materialize(
        staging.groupBy("stock_code", monday.alias("week_start")).agg(F.sum(F.col("quantity").cast("bigint")).alias("units"))
        .withColumn("log_units", F.log1p("units"))
    )
    products = weekly.select("stock_code").distinct()
    latest = weekly.agg(F.max("week_start")).first()[0] or dt.date(1970, 1, 5)
    held_out = latest - dt.timedelta(weeks=WEEKS_AHEAD)
    sold = weekly.select("stock_code", "week_start", F.col("units").alias("actual_units"))
    known = _forecast(weekly, products, held_out).join(sold, ["stock_code", "week_start"], "left")
    full_weeks = weekly.where(F.col("week_start") < F.lit(latest))
    coming = _forecast(full_weeks, products, latest).withColumn("actual_units", F.lit(None).cast("bigint"))
    return known.withColumn("actual_units", F.coalesce("actual_units", F.lit(0).cast("bigint"))).unionByName(coming)

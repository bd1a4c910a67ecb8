"""Restated revenue and withdrawn deliveries against builds over the rows that are left; customer forecasts against a plain mean."""

import datetime as dt
import math
from collections import defaultdict
from functools import reduce

import pytest
from pyspark.sql import functions as F
from tillroll import jobs
from tillroll.plans import customer_value
from tillroll.plans.warehouse import Warehouse, warehouse_build


def test_changes_of_the_shop_sum_to_its_revenue(spark, data_dir):
    folder, sums, last = f"{data_dir}/sf0.001", defaultdict(int), {}
    for r in jobs.revenue_restatements(spark, folder).orderBy("_loaded_at").collect():
        sums[(r.year, r.month)] += r.change
        last[(r.year, r.month)] = r.revenue
    revenue = {(r.year, r.month): r.revenue for r in jobs.monthly_revenue(spark, folder).collect()}
    assert {m: s for m, s in sums.items() if s} == revenue and last == sums


def test_customer_forecasts_beat_one_value_for_all(spark, data_dir):
    staging = jobs.warehouse(spark, f"{data_dir}/sf0.01").staging
    found = customer_value.customer_value_forecast(staging).collect()
    assert len({(r.customer_id, r.period) for r in found}) == len(found)
    assert all(math.isfinite(r.forecast_revenue) and r.forecast_revenue >= 0 for r in found)
    spent = defaultdict(lambda: defaultdict(int))
    for r in staging.select("customer_id", F.to_date("invoice_ts").alias("day"), (F.col("quantity") * F.col("unit_price")).alias("amount")).collect():
        spent[r.customer_id][r.day] += r.amount
    latest = max(max(days) for days in spent.values())
    start = latest - dt.timedelta(days=89)
    total = lambda c, a, b: sum(x for day, x in spent[c].items() if a <= day < b)
    held = {r.customer_id: r for r in found if r.period == "held_out"}
    assert held.keys() == {c for c, days in spent.items() if min(days) < start}
    assert {r.customer_id for r in found if r.period == "next"} == spent.keys()
    assert all(r.actual_revenue == total(c, start, latest + dt.timedelta(days=1)) for c, r in held.items())
    mean = sum(math.log1p(total(c, start - dt.timedelta(days=90), start)) for c in held) / len(held)
    truth = {c: math.log1p(r.actual_revenue) for c, r in held.items()}
    error = sum((math.log1p(r.forecast_revenue) - truth[c]) ** 2 for c, r in held.items())
    plain = sum((mean - truth[c]) ** 2 for c in held)
    assert error <= 0.9 * plain, (error / plain)

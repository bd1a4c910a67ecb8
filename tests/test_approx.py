"""Approximate metrics stay within their stated bounds of the exact answers."""

from __future__ import annotations

import bisect
import math

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import metrics


def test_active_customers_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    wh = jobs.warehouse(spark, folder)
    est = {(r.year, r.month): r.active_customers_est for r in metrics.monthly_active_customers_approx(wh.fact(), wh.dates()).collect()}
    exact = {
        (r.month_start.year, r.month_start.month): r.active_customers
        for r in metrics.monthly_kpis(wh.fact(), wh.dates()).collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_invoice_value_quantiles_within_one_percent_rank(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    fact = jobs.warehouse(spark, folder).fact()
    approx = {(r.year, r.month): r for r in metrics.invoice_value_quantiles_approx(fact).collect()}
    values = (
        fact.groupBy("invoice_no")
        .agg(F.min("date_id").alias("d"), F.sum("revenue").cast("double").alias("v"))
        .groupBy((F.col("d") / 100).cast("int").alias("ym"))
        .agg(F.sort_array(F.collect_list("v")).alias("vs"))
        .collect()
    )
    assert len(values) == len(approx)
    for r in values:
        got = approx[(r.ym // 100, r.ym % 100)]
        n = len(r.vs)
        assert got.invoices == n
        for q, value in ((0.5, got.median_value), (0.9, got.p90_value)):
            lo, hi = bisect.bisect_left(r.vs, value), bisect.bisect_right(r.vs, value)
            target = q * n
            slack = max(1, math.ceil(0.01 * n))
            assert lo - slack <= target <= hi + slack, (r.ym, q, lo, hi, target)


def test_customer_rfm_scores(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    wh = jobs.warehouse(spark, folder)
    rfm = metrics.customer_rfm(wh.fact(), wh.dates(), wh.marts["d_customers"]).collect()
    buyers = wh.fact().select("customer_id").distinct().count()
    assert len(rfm) == buyers
    for score in ("r_score", "f_score", "m_score"):
        assert {getattr(r, score) for r in rfm} <= {1, 2, 3, 4, 5}
    by_money = sorted(rfm, key=lambda r: r.monetary)
    assert all(a.m_score <= b.m_score for a, b in zip(by_money, by_money[1:]))
    by_recency = sorted(rfm, key=lambda r: r.recency_days)
    assert all(a.r_score >= b.r_score for a, b in zip(by_recency, by_recency[1:]))
    top = sum(1 for r in rfm if r.m_score == 5)
    assert 0.1 * buyers <= top <= 0.3 * buyers
    summary = {r.customer_id: r for r in metrics.customer_summary(wh.fact(), wh.dates(), wh.marts["d_customers"]).collect()}
    for r in rfm[:50]:
        assert r.frequency == summary[r.customer_id].invoices and r.monetary == summary[r.customer_id].revenue

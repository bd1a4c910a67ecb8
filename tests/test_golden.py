"""The 21-row golden fixture through every layer of the warehouse."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import LOADED_AT
from tillroll.operators import profile
from tillroll.plans import direct, metrics
from tillroll.plans import staging as staging_plan
from tillroll.plans.warehouse import Warehouse


def test_staging_keeps_eight_rows(golden):
    rows = staging_plan.staging_clean(golden).collect()
    assert len(rows) == 8
    kept = sorted((r.invoice_no, r.stock_code, r.product_description, r.quantity, r.unit_price) for r in rows)
    assert ("1001", "A1", "MUG", 2, Decimal("2.5000")) in kept
    assert ("1005", "C3", "PEN", 1, Decimal("0.0001")) in kept
    survivor = [r for r in rows if r.invoice_no == "1001" and r.product_description == "MUG"][0]
    assert survivor.source_sheet == "S1"


def test_typing_guards(spark):
    from tests.conftest import raw_frame

    # Made-up rows exercising each guard; values are the raw text after the sheet name.
    rows = [
        ("S", "1", "A", "D", "+5", "2010-01-01 10:00", "2.5", "7", "UK"),
        ("S", "2", "A", "D", "12\n", "2010-01-01 10:00:5", "2.5\n", "7.0", "UK"),
        ("S", "3", "A", "D\t", "2147483648", "2010-02-30 10:00", "100000000", "2147483648", "UK "),
        ("S", "4", "A", "D", "-3", "junk", "-0.00005", "00042", "\u00a0UK"),
    ]
    typed = {r.invoice_no: r for r in staging_plan.staging_typed(raw_frame(spark, rows)).collect()}
    assert [typed[k].quantity for k in "1234"] == [None, None, None, -3]
    assert typed["1"].invoice_ts == dt.datetime(2010, 1, 1, 10, 0)
    assert [typed[k].invoice_ts for k in "234"] == [None, None, None]
    assert [typed[k].unit_price for k in "1234"] == [Decimal("2.5000"), None, None, Decimal("-0.0001")]
    assert [typed[k].customer_id for k in "1234"] == [7, 7, None, 42]
    assert typed["3"].product_description == "D\t" and typed["3"].country == "UK"
    assert typed["4"].country == "\u00a0UK"
    strict = {r.column_name: r.failures for r in staging_plan.strict_check(raw_frame(spark, rows)).collect()}
    assert strict == {"quantity": 1, "unit_price": 1, "customer_id": 1, "invoice_ts": 3}


def test_rejects_first_rule(golden):
    reasons = {r.invoice: r.reason for r in staging_plan.staging_rejects(golden).collect()}
    assert reasons == {
        "C1007": "non_positive_quantity",
        "1008": "non_positive_price",
        "1009": "bad_quantity",
        "1010": "bad_unit_price",
        "1011": "missing_customer_id",
        "1012": "missing_customer_id",
        "1013": "missing_description",
        "1014": "missing_description",
        "1015": "before_2000",
        "1016": "bad_invoice_ts",
    }


def test_normalized_layer(golden):
    wh = Warehouse(golden, LOADED_AT)
    countries = {r.country_name: r.country_id for r in wh.ods["countries"].collect()}
    assert countries == {"Austria": 1, "France": 2, "Italy": 3, "Norway": 4, "Spain": 5, "UK": 6}
    names = {v: k for k, v in countries.items()}
    customers = {r.customer_id: names[r.country_id] for r in wh.ods["customers"].collect()}
    assert customers == {1: "UK", 2: "Spain", 3: "Austria"}
    products = sorted((r.product_id, r.stock_code, r.product_description) for r in wh.ods["products"].collect())
    assert products == [(1, "A1", "MUG BLUE"), (2, "B2", "LAMP"), (3, "C3", "PEN")]
    assert wh.ods["invoices"].count() == 6
    lines = wh.ods["invoice_lines"]
    assert lines.count() == 7
    assert lines.agg(F.sum("line_amount")).first()[0] == Decimal("66.2501")
    assert sorted(r.invoice_line_id for r in lines.collect()) == list(range(1, 8))


def test_marts(golden):
    wh = Warehouse(golden, LOADED_AT)
    dates = wh.marts["d_dates"].orderBy("full_date").collect()
    assert len(dates) == 62
    assert dates[0].full_date == dt.date(2009, 12, 31) and dates[-1].full_date == dt.date(2010, 3, 2)
    jan2 = [d for d in dates if d.date_id == 20100102][0]
    assert (jan2.year, jan2.week, jan2.quarter) == (2010, 53, 1)
    assert all(d._source_file == "calendar" and d._loaded_at == LOADED_AT for d in dates)
    first = {r.customer_id: r.first_invoice_date for r in wh.marts["d_customers"].collect()}
    assert first == {1: dt.date(2009, 12, 31), 2: dt.date(2010, 1, 2), 3: dt.date(2010, 3, 2)}
    fact = wh.fact()
    lamp = fact.where((F.col("invoice_no") == "1001") & (F.col("product_id") == 2)).first()
    assert lamp.date_id == 20091231


def test_metrics(golden):
    wh = Warehouse(golden, LOADED_AT)
    kpis = metrics.monthly_kpis(wh.fact(), wh.dates()).collect()
    got = [
        (r.month_start, r.revenue, r.active_customers, r.arpu, r.new_customers, r.retention) for r in kpis
    ]
    assert got == [
        (dt.date(2009, 12, 1), Decimal("15.0000"), 1, 15.0, 1, 0.0),
        (dt.date(2010, 1, 1), Decimal("20.0000"), 2, 10.0, 1, 0.5),
        (dt.date(2010, 3, 1), Decimal("31.2501"), 2, 15.62505, 1, 0.5),
    ]
    revenue = [tuple(r) for r in metrics.monthly_revenue(wh.fact(), wh.dates()).collect()]
    assert revenue == [(2009, 12, Decimal("15.0000")), (2010, 1, Decimal("20.0000")), (2010, 3, Decimal("31.2501"))]
    new = [tuple(r) for r in metrics.monthly_new_customers(wh.marts["d_customers"]).collect()]
    assert new == [(2009, 12, 1), (2010, 1, 1), (2010, 3, 1)]


def test_period_metrics(golden):
    wh = Warehouse(golden, LOADED_AT)
    fact, dates = wh.fact(), wh.dates()
    customers, products = wh.marts["d_customers"], wh.marts["d_products"]
    day, money = dt.date, Decimal
    rows = lambda df: [tuple(r) for r in df.collect()]

    assert rows(metrics.quarterly_revenue(fact, dates)) == [(2009, 4, money("15"), 1), (2010, 1, money("51.2501"), 5)]
    # 2 and 3 January 2010 belong to the last ISO week of 2009.
    assert rows(metrics.weekly_revenue(fact, dates)) == [(2009, 53, money("35"), 3), (2010, 9, money("31.2501"), 3)]
    idle = rows(metrics.days_without_sales(fact, dates))
    assert len(idle) == 57 and idle[0] == (20100101, day(2010, 1, 1), 5)
    assert rows(metrics.cohort_retention(fact, dates)) == [
        (day(2009, 12, 1), 0, 1, 1, 1.0), (day(2009, 12, 1), 1, 1, 1, 1.0),
        (day(2010, 1, 1), 0, 1, 1, 1.0), (day(2010, 1, 1), 2, 1, 1, 1.0),
        (day(2010, 3, 1), 0, 1, 1, 1.0),
    ]
    assert rows(metrics.new_vs_returning_revenue(fact, dates)) == [
        (day(2009, 12, 1), money("15"), money("0")),
        (day(2010, 1, 1), money("10"), money("10")),
        (day(2010, 3, 1), money("1.2501"), money("30")),
    ]
    top = rows(metrics.top_customers_by_revenue(fact))
    assert [r[:3] for r in top] == [(1, 2, money("40")), (2, 1, money("25")), (3, 3, money("1.2501"))]
    assert abs(top[0][3] - 40 / 66.2501) < 1e-12
    # In January both products sell for 10; the smaller id comes first.
    assert rows(metrics.top_products_per_month(fact, dates, products)) == [
        (2009, 12, 1, 2, "B2", money("10"), 1), (2009, 12, 2, 1, "A1", money("5"), 2),
        (2010, 1, 1, 1, "A1", money("10"), 4), (2010, 1, 2, 2, "B2", money("10"), 1),
        (2010, 3, 1, 2, "B2", money("30"), 3), (2010, 3, 2, 3, "C3", money("1.2501"), 2),
    ]
    assert sorted(rows(metrics.product_monthly_sales(fact, dates, products))) == [
        (1, "A1", 2009, 12, 2, money("5"), 1), (1, "A1", 2010, 1, 4, money("10"), 1),
        (2, "B2", 2009, 12, 1, money("10"), 1), (2, "B2", 2010, 1, 1, money("10"), 1), (2, "B2", 2010, 3, 3, money("30"), 1),
        (3, "C3", 2010, 3, 2, money("1.2501"), 2),
    ]
    assert rows(metrics.revenue_by_country_month(fact, dates, customers)) == [
        ("Austria", 2010, 3, money("1.2501"), 1), ("Spain", 2010, 1, money("10"), 1), ("Spain", 2010, 3, money("30"), 1),
        ("UK", 2009, 12, money("15"), 1), ("UK", 2010, 1, money("10"), 1),
    ]
    assert sorted(rows(metrics.customer_summary(fact, dates, customers))) == [
        (1, "UK", day(2009, 12, 31), day(2010, 1, 3), 2, 3, 7, money("25"), 2),
        (2, "Spain", day(2010, 1, 2), day(2010, 3, 1), 2, 2, 4, money("40"), 2),
        (3, "Austria", day(2010, 3, 2), day(2010, 3, 2), 2, 2, 2, money("1.2501"), 1),
    ]
    baskets = sorted(rows(metrics.invoice_totals(fact, wh.ods["invoices"])))
    assert baskets[0] == ("1001", 1, dt.datetime(2009, 12, 31, 10), 2, 2, 3, money("15"))
    assert [b[3:] for b in baskets[1:]] == [
        (1, 1, 4, money("10")), (1, 1, 1, money("10")), (1, 1, 3, money("30")), (1, 1, 1, money("0.0001")), (1, 1, 1, money("1.25")),
    ]


def test_source_profile(golden):
    rows = {r.source_sheet: r for r in profile.source_profile(golden).collect()}
    s1, s2 = rows["S1"], rows["S2"]
    assert (s1.rows, s1.duplicates, s1.missing_customer_id, s1.missing_description) == (7, 1, 0, 0)
    assert (s2.rows, s2.duplicates, s2.missing_customer_id, s2.missing_description) == (14, 0, 1, 1)
    assert s2.date_min == dt.datetime(1999, 12, 31, 23, 59, 59)
    assert s2.date_max == dt.datetime(2010, 3, 3, 9, 0)


def test_direct_build_over_staging_rows(golden):
    staged = staging_plan.staging_clean(golden).select(
        "invoice_no",
        "stock_code",
        "product_description",
        F.col("quantity").cast("bigint"),
        "invoice_ts",
        F.col("unit_price").cast("double"),
        F.col("customer_id").cast("double"),
        "country",
        "source_sheet",
        "_loaded_at",
        "_source_file",
    )
    built = direct.build(staged, LOADED_AT)
    assert built["d_customers"].count() == 6
    fact = built["f_transactions"]
    assert fact.count() == 8
    by_month = {
        r.m: round(r.revenue, 4)
        for r in fact.groupBy((F.col("date_id") / 100).cast("int").alias("m")).agg(F.sum("revenue").alias("revenue")).collect()
    }
    assert by_month == {200912: 10.0, 201001: 30.0, 201003: 31.2501}
    assert sorted(r.transaction_id for r in fact.collect()) == list(range(1, 9))

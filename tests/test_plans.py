"""Physical plans: no Python in metric plans, no single-partition windows, pruned scans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import LOADED_AT
from tillroll import jobs, schemas
from tillroll.functions.parsing import parse_timestamp
from tillroll.operators import profile, quality
from tillroll.plans import marts, ods
from tillroll.plans.staging import staging_clean
from tillroll.plans.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["staging_clean", "monthly_revenue", "monthly_kpis", "customer_summary", "cohort_retention", "product_monthly_sales"],
)
def test_no_python_and_no_single_partition(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "SinglePartition" not in plan, plan


def test_metric_scans_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.monthly_revenue(spark, f"{data_dir}/sf0.001"))
    fact_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "revenue" in line]
    assert fact_scans and all("invoice_no" not in line for line in fact_scans)


def test_calendar_is_broadcast(spark, data_dir):
    assert "BroadcastHashJoin" in _plan(jobs.monthly_revenue(spark, f"{data_dir}/sf0.001"))


def test_sheets_of_copies_are_counted_in_one_shuffle(spark):
    # Made-up lines: one in three sheets, one twice in one sheet, one with nulls in two sheets.
    lines = [("1", "a", s) for s in "xyyz"] + [("2", "b", "x")] * 2 + [(None, "c", "x"), (None, "c", "y")]
    raw = spark.createDataFrame(lines, "invoice string, stock_code string, source_sheet string").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in schemas.RAW_BUSINESS[2:]]
    )
    found = profile.cross_sheet_duplicates(raw)
    assert {(r.invoice, r.stock_code, r.sheets, r.copies) for r in found.collect()} == {("1", "a", 3, 4), (None, "c", 2, 2)}
    plan = _plan(profile.cross_sheet_duplicates(raw))
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_invoices_move_whole_into_staging(spark, golden):
    plan = _plan(staging_clean(golden))
    assert plan.count("Exchange") == 1 and "hashpartitioning(invoice_no#" in plan, plan


def test_lines_of_sales_move_once(spark, golden):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wh = Warehouse(golden, LOADED_AT)
        plan = _plan(marts.sales(wh.staging, wh.invoices))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_a_single_reader_of_the_fact_does_not_store_it(golden):
    stored = []
    wh = Warehouse(golden, LOADED_AT, sink=lambda layer, name, df: stored.append(name) or df)
    assert wh.fact().count() == wh.invoice_lines.count()
    assert "invoice_lines" in stored and "f_transactions" not in stored


def test_foreign_keys_are_checked_in_generated_code(spark):
    # A lambda would be interpreted for every row.
    child = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "k int, c string")
    keys = [quality.ForeignKey(["k"], child.where("k < 3"), ["k"], "k"), quality.ForeignKey(["k", "c"], child.where("k = 1"), ["k", "c"], "k,c")]
    report = quality.check_foreign_keys(child, "child", keys)
    assert {(r.constraint_name, r.violations) for r in report.collect()} == {("k", 1), ("k,c", 1)}
    assert "lambda" not in _plan(report)


def test_a_single_reader_of_the_fact_stores_no_lines(golden):
    stored = []
    wh = Warehouse(golden, LOADED_AT, sink=lambda layer, name, df: stored.append(name) or df)
    assert wh.fact().count() > 0
    assert "invoice_lines" not in stored


def test_product_sales_need_no_numbered_lines(spark, data_dir, monkeypatch):
    monkeypatch.delattr(ods, "invoice_lines")
    assert jobs.product_monthly_sales(spark, f"{data_dir}/sf0.001").count() > 0


def test_invoice_times_are_read_in_one_step(spark):
    times = spark.createDataFrame([("2024-02-29 10:05",), ("2024-02-30 10:05",), ("2024-02-29 10:05:60",)], "t string")
    read = times.select(parse_timestamp(F.col("t")).alias("ts"))
    assert [r.ts for r in read.collect()] == [dt.datetime(2024, 2, 29, 10, 5), None, None]
    assert "substring" not in _plan(read)

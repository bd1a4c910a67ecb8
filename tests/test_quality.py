"""Constraint checks on data that really violates them, and publication that survives failures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import GOLDEN, LOADED_AT, raw_frame
from tillroll.operators import quality
from tillroll.plans import warehouse as wh_plan
from tillroll.sources.layers import TableStore


def _violations(report):
    return {(r.constraint_name, r.kind): r.violations for r in report.collect()}


def test_primary_key_counts_null_and_every_duplicate(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (3,), (3,), (3,)], "id int")
    assert _violations(quality.check_primary_key(df, "t", ["id"])) == {("id", "primary_key"): 6}


def test_unique_skips_null_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "a"), (2, None)], "a int, b string")
    assert _violations(quality.check_unique(df, "t", ["a", "b"])) == {("a,b", "unique"): 2}


def test_foreign_key_counts_orphans_not_nulls(spark):
    child = spark.createDataFrame([("x",), ("y",), ("y",), (None,)], "k string")
    parent = spark.createDataFrame([("x",)], "k string")
    assert _violations(quality.check_foreign_key(child, "c", ["k"], parent)) == {("k", "foreign_key"): 2}


def test_not_null_and_row_checks(spark):
    df = spark.createDataFrame([(1, None), (-1, 2.0), (None, -3.0)], "q int, p double")
    assert _violations(quality.check_not_null(df, "t", ["q", "p"])) == {("q", "not_null"): 1, ("p", "not_null"): 1}
    checks = quality.check_rows(df, "t", {"q_pos": F.col("q") > 0, "p_pos": F.col("p") > 0})
    assert _violations(checks) == {("q_pos", "check"): 1, ("p_pos", "check"): 1}


def test_enforce_raises(spark):
    report = quality.check_primary_key(spark.createDataFrame([(1,), (1,)], "id int"), "t", ["id"])
    with pytest.raises(quality.ConstraintViolation):
        quality.enforce(report)


def test_invoice_with_two_customers_publishes_nothing(spark, workdir):
    store = TableStore(spark, f"{workdir}/wh")
    exports = TableStore(spark, f"{workdir}/ex")
    good = raw_frame(spark, GOLDEN)
    first = {(r.layer, r.table_name): r.rows for r in wh_plan.warehouse_build(good, store, exports, LOADED_AT).collect()}
    assert len(first) == 11 and first[("marts", "f_transactions")] == 7
    # Made-up change: invoice 1004 now also names customer 1, so one invoice has two customers.
    bad_rows = [r if r[1] != "1004" else (r[0], "1001", *r[2:]) for r in GOLDEN]
    with pytest.raises(Exception, match="more than one customer"):
        wh_plan.warehouse_build(raw_frame(spark, bad_rows), store, exports, LOADED_AT)
    assert store.read("marts", "f_transactions").count() == 7
    assert store.read("ods", "invoices").count() == 6


def test_strict_typing_failure_keeps_previous_output(spark, workdir):
    store = TableStore(spark, f"{workdir}/wh")
    exports = TableStore(spark, f"{workdir}/ex")
    wh_plan.warehouse_build(raw_frame(spark, GOLDEN), store, exports, LOADED_AT)
    # Made-up bad value: a quantity that passes the guard but overflows int.
    bad = GOLDEN + [("S2", "2001", "A1", "MUG", "2147483648", "2010-03-03 09:00:00", "2.5", "1", "UK")]
    with pytest.raises(quality.ConstraintViolation):
        wh_plan.warehouse_build(raw_frame(spark, bad), store, exports, LOADED_AT)
    lenient = wh_plan.Warehouse(raw_frame(spark, bad), LOADED_AT).staging.count()
    assert lenient == 8
    assert store.read("raw", wh_plan.RAW_TABLE).count() == len(GOLDEN)


def test_line_amount_overflow_fails(spark):
    # Made-up line whose amount exceeds decimal(14,4).
    rows = [("S", "1", "A", "D", "1000000", "2010-01-01 10:00:00", "10000", "1", "UK")]
    wh = wh_plan.Warehouse(raw_frame(spark, rows), LOADED_AT)
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        wh.ods["invoice_lines"].collect()


def test_foreign_keys_of_a_table_in_one_report(spark):
    child = spark.createDataFrame([(1, "a"), (2, "b"), (2, None), (None, "c"), (3, "a")], "n int, t string")
    numbers, texts = spark.createDataFrame([(1,), (3,)], "id int"), spark.createDataFrame([("a",), ("2",)], "t string")
    keys = [quality.ForeignKey(["n"], numbers, ["id"], "n"), quality.ForeignKey(["t"], texts, ["t"], "t")]
    report = quality.check_foreign_keys(child, "c", keys)
    assert {r.constraint_name: r.violations for r in report.collect()} == {"n": 2, "t": 2}


def test_no_input_rows_gives_empty_tables(spark):
    wh = wh_plan.Warehouse(raw_frame(spark, []), LOADED_AT)
    assert wh.marts["d_dates"].count() == 0
    assert wh.fact().count() == 0
    assert quality.enforce(wh.constraint_report()).count() > 0

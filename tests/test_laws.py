"""Laws that tie the layers and metrics together, and invariance to partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import GOLDEN, LOADED_AT, raw_frame
from tillroll import jobs, schemas
from tillroll.plans import metrics
from tillroll.plans import warehouse as wh_plan
from tillroll.plans.staging import staging_clean
from tillroll.sources.layers import SourceMissing, TableStore


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return jobs.warehouse(spark, f"{data_dir}/sf0.001")


def test_monthly_revenue_sums_to_fact(wh):
    total = wh.fact().agg(F.sum("revenue")).first()[0]
    monthly = metrics.monthly_revenue(wh.fact(), wh.dates()).agg(F.sum("revenue")).first()[0]
    assert total == monthly


def test_new_customers_sum_to_customers(wh):
    new = metrics.monthly_new_customers(wh.marts["d_customers"]).agg(F.sum("new_customers")).first()[0]
    assert new == wh.marts["d_customers"].count()


def test_retention_law(wh):
    for r in metrics.monthly_kpis(wh.fact(), wh.dates()).collect():
        assert r.retention == pytest.approx(1 - r.new_customers / r.active_customers)
        assert r.new_customers + r.returning_customers == r.active_customers


def test_staging_revenue_at_least_fact_revenue(wh):
    rec = metrics.revenue_reconciliation(wh.staging, wh.fact())
    assert rec.agg(F.sum("difference")).first()[0] >= 0


def test_daily_revenue_sums_to_fact(wh):
    daily = metrics.daily_revenue(wh.fact(), wh.dates())
    assert daily.count() == wh.dates().count()
    assert daily.agg(F.sum("revenue")).first()[0] == wh.fact().agg(F.sum("revenue")).first()[0]


def test_result_does_not_depend_on_partitioning(spark):
    raw = raw_frame(spark, GOLDEN)
    one = staging_clean(raw.coalesce(1)).collect()
    many = staging_clean(raw.repartition(7)).collect()
    reversed_rows = staging_clean(raw_frame(spark, list(reversed(GOLDEN))).repartition(3)).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many)) == sorted(map(tuple, reversed_rows))


def test_export_round_trip_keeps_types(spark, workdir):
    wh = wh_plan.Warehouse(raw_frame(spark, GOLDEN), LOADED_AT)
    exports = TableStore(spark, workdir)
    wh_plan.export_marts(wh.marts, exports)
    for name, schema in [("d_dates", schemas.D_DATES), ("f_transactions", schemas.F_TRANSACTIONS)]:
        back = exports.read("marts", name)
        assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in schema]
        assert back.exceptAll(wh.marts[name]).count() == 0
    files = spark.read.format("binaryFile").load(exports.location("marts", "d_dates")).select("path").collect()
    assert any(r.path.endswith(".snappy.parquet") for r in files)


def test_missing_source_fails_before_writing(spark, workdir):
    store = TableStore(spark, f"{workdir}/wh")
    with pytest.raises(SourceMissing):
        wh_plan.land_raw_folder(spark, f"{workdir}/no-such-folder", store, LOADED_AT)
    assert store.commits().count() == 0


def test_floor_is_inclusive(spark):
    rows = [("S", "1", "A", "D", "1", "2000-01-01 00:00:00", "1", "1", "UK"), ("S", "2", "A", "D", "1", "1999-12-31 23:59", "1", "1", "UK")]
    kept = [r.invoice_no for r in staging_clean(raw_frame(spark, rows)).collect()]
    assert kept == ["1"]

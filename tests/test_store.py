"""Versioned publication: readers see whole runs only; reruns replace tables."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tests.conftest import LOADED_AT
from tillroll.plans.published import publish_metrics
from tillroll.plans.warehouse import warehouse_build
from tillroll.sources.layers import SourceMissing, TableStore


def test_uncommitted_writes_are_invisible(spark, workdir):
    store = TableStore(spark, workdir)
    df = spark.range(5).toDF("x")
    store.publish({("l", "t"): df})
    store.write("stopped-run", "l", "t", spark.range(100).toDF("x"))
    assert store.read("l", "t").count() == 5


def test_rerun_replaces(spark, workdir):
    store = TableStore(spark, workdir)
    store.publish({("l", "t"): spark.range(5).toDF("x"), ("l", "u"): spark.range(2).toDF("x")})
    store.publish({("l", "t"): spark.range(3).toDF("x")})
    assert store.read("l", "t").count() == 3
    assert store.read("l", "u").count() == 2


def test_missing_table(spark, workdir):
    store = TableStore(spark, workdir)
    try:
        store.read("l", "t")
    except SourceMissing:
        return
    raise AssertionError("expected SourceMissing")


def test_partitions_replace_only_what_they_touch(spark, workdir):
    store = TableStore(spark, workdir)
    schema = "k string, v int"
    store.publish_partitions("l", "p", spark.createDataFrame([("a", 1), ("b", 2)], schema), "k")
    store.publish_partitions("l", "p", spark.createDataFrame([("b", 3), ("b", 4)], schema), "k")
    rows = sorted(r.v for r in store.read_partitioned("l", "p", spark.createDataFrame([], "v int").schema).collect())
    assert rows == [1, 3, 4]


def test_each_version_reads_by_its_plain_path(spark, workdir):
    store = TableStore(spark, workdir)
    for n in (5, 3):
        store.publish({("l", "t"): spark.range(n).toDF("x")})
        assert spark.read.parquet(store.location("l", "t")).count() == n


def test_failed_export_publishes_nothing(spark, golden, workdir):
    store, exports = TableStore(spark, f"{workdir}/store"), TableStore(spark, f"{workdir}/exports")
    exports.write("one", "exports", "d_dates", spark.range(1).toDF("x"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        warehouse_build(golden, store, exports, LOADED_AT, strict=False, run_id="one")
    assert store.commits().isEmpty()


def test_store_and_exports_become_current_together(spark, golden, workdir, monkeypatch):
    store, exports = TableStore(spark, f"{workdir}/store"), TableStore(spark, f"{workdir}/exports")
    warehouse_build(golden, store, exports, LOADED_AT, strict=False)
    before = {(r.layer, r.table_name): r.path for r in store.current().collect()}
    assert before[("exports", "f_transactions")].startswith(f"{workdir}/exports/")
    assert store.read("exports", "f_transactions").count() == store.read("marts", "f_transactions").count() == 7
    monkeypatch.setattr(store, "commit", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        warehouse_build(golden.limit(2), store, exports, LOADED_AT, strict=False)
    assert {(r.layer, r.table_name): r.path for r in store.current().collect()} == before


def test_metrics_over_published_marts(spark, golden, workdir):
    store, exports = TableStore(spark, f"{workdir}/store"), TableStore(spark, f"{workdir}/exports")
    with pytest.raises(SourceMissing):
        publish_metrics(store)
    warehouse_build(golden, store, exports, LOADED_AT, strict=False)
    got = publish_metrics(store).where("metric = 'revenue'").collect()
    assert {str(r.month_start): r.value for r in got} == {"2009-12-01": 15.0, "2010-01-01": 20.0, "2010-03-01": 31.2501}

"""Dense surrogate keys equal a global numbering, whatever the partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import GOLDEN, raw_frame
from tillroll.operators import keys
from tillroll.operators.keys import assign_keys
from tillroll.plans import ods
from tillroll.plans.staging import staging_clean
from tillroll.session import materialize


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(st.text(min_size=0, max_size=6), unique=True, max_size=60),
    partitions=st.integers(min_value=1, max_value=7),
)
def test_keys_are_dense_and_ordered(spark, values, partitions):
    df = spark.createDataFrame([(v,) for v in values], "code string").repartition(partitions)
    expected = list(enumerate(sorted(values, key=lambda s: s.encode("utf-8")), start=1))
    keyed = assign_keys(df, ["code"], "id").collect()
    assert sorted((r.id, r.code) for r in keyed) == expected


def test_composite_order_and_bigint(spark):
    rows = [(i % 3, f"k{i:03d}") for i in range(50)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    keyed = assign_keys(df, ["a", F.col("b")], "id", "bigint")
    assert dict(keyed.dtypes)["id"] == "bigint"
    ordered = [(r.a, r.b) for r in keyed.orderBy("id").collect()]
    assert ordered == sorted(rows)


def test_empty_input(spark):
    df = spark.createDataFrame([], "code string")
    assert assign_keys(df, ["code"], "id").count() == 0


def test_lines_are_numbered_without_storing_them_first(spark, monkeypatch):
    staging = staging_clean(raw_frame(spark, GOLDEN)).cache()
    products = ods.products(staging)
    stored = []
    monkeypatch.setattr(keys, "materialize", lambda df: stored.append(df) or materialize(df))
    lines = ods.invoice_lines(staging, products).orderBy(*ods.LINE_KEY).collect()
    assert len(stored) == 1 and [r.invoice_line_id for r in lines] == list(range(1, len(lines) + 1))

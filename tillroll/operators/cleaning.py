"""Row-level cleaning: typing under guards, filters, line amounts.

All operators are DataFrame -> DataFrame and use built-in expressions only, so
Catalyst can fuse them into one code-generated stage per scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import parsing as P

DATE_FLOOR = dt.datetime(2000, 1, 1)


def _trimmed(df: DataFrame) -> dict[str, Column]:
    return {c: P.blank_to_null(F.col(c)) for c in schemas.RAW_BUSINESS}


def type_raw(raw: DataFrame) -> DataFrame:
    """Type raw text rows under the staging guards; one output row per input row."""
    typed = _typed_columns(raw)
    return raw.select(
        *[typed[c].alias(c) for c in schemas.BUSINESS],
        "source_sheet",
        F.col("_loaded_at").cast(schemas.NTZ).alias("_loaded_at"),
        "_source_file",
    )


def strict_failures(raw: DataFrame) -> DataFrame:
    """Count values that pass a staging guard but cannot be typed: always four rows."""
    t = _trimmed(raw)
    checks = {
        "quantity": P.parse_int_failed(t["quantity"]),
        "unit_price": P.parse_decimal_failed(t["price"], 12, 4),
        "customer_id": P.parse_id_failed(t["customer_id"]),
        "invoice_ts": P.parse_timestamp_failed(t["invoice_date"]),
    }
    counts = raw.agg(*[F.count_if(c).alias(n) for n, c in checks.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in checks)
    return counts.selectExpr(f"stack({len(checks)}, {stack}) as (column_name, failures)").select(
        "column_name", F.col("failures").cast("bigint")
    )


def require_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with a NULL in any of the given columns."""
    return df.dropna(subset=cols)


def keep_positive(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows whose given columns are all above zero."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) > 0)
    return df.where(cond)


def keep_since(df: DataFrame, col: str, floor: dt.datetime = DATE_FLOOR) -> DataFrame:
    """Keep rows at or after the floor."""
    return df.where(F.col(col) >= schemas.ntz_literal(floor))


def filter_evaluated(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns as computed by ``df``'s projection, without recomputing them.

    Catalyst normally pushes a filter below the projection that defines its
    columns and inlines their expressions, so every guarded parse would run
    once in the filter and again in the projection. Referencing a
    nondeterministic column (the partition id, which is free) keeps the filter
    above the projection, so each value is parsed exactly once per row.
    """
    marked = df.withColumn("_partition", F.spark_partition_id())
    return marked.where(condition & (F.col("_partition") >= 0)).drop("_partition")


def staging_condition(floor: dt.datetime = DATE_FLOOR) -> Column:
    """Every business value present, quantity and price above zero, dated at or after the floor.

    Comparisons with NULL are not true, so the numeric and time columns need
    no separate NULL test.
    """
    present = F.lit(True)
    for c in ("invoice_no", "stock_code", "product_description", "customer_id", "country"):
        present = present & F.col(c).isNotNull()
    return (
        present
        & (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
        & (F.col("invoice_ts") >= schemas.ntz_literal(floor))
    )


def staging_filters(df: DataFrame) -> DataFrame:
    """Complete, positive, dated-2000-or-later business values."""
    return filter_evaluated(df, staging_condition())


def line_amount(qty: Column | str, price: Column | str) -> Column:
    """Exact quantity * unit price as decimal(14,4); the cast raises on overflow under ANSI."""
    q = F.col(qty) if isinstance(qty, str) else qty
    p = F.col(price) if isinstance(price, str) else price
    return (q * p).cast(schemas.AMOUNT)


def _typed_columns(raw: DataFrame) -> dict[str, Column]:
    t = _trimmed(raw)
    return {
        "invoice_no": t["invoice"],
        "stock_code": t["stock_code"],
        "product_description": t["description"],
        "quantity": P.parse_int(t["quantity"]),
        "invoice_ts": P.parse_timestamp(t["invoice_date"]),
        "unit_price": P.parse_decimal(t["price"], 12, 4),
        "customer_id": P.parse_id(t["customer_id"]),
        "country": t["country"],
    }


def reject_reason(typed: dict[str, Column]) -> Column:
    """First staging rule a typed row breaks, in rule order; NULL when it breaks none."""
    floor = schemas.ntz_literal(DATE_FLOOR)
    rules = [
        ("missing_invoice_no", typed["invoice_no"].isNull()),
        ("missing_stock_code", typed["stock_code"].isNull()),
        ("missing_description", typed["product_description"].isNull()),
        ("bad_quantity", typed["quantity"].isNull()),
        ("bad_invoice_ts", typed["invoice_ts"].isNull()),
        ("bad_unit_price", typed["unit_price"].isNull()),
        ("missing_customer_id", typed["customer_id"].isNull()),
        ("missing_country", typed["country"].isNull()),
        ("non_positive_quantity", typed["quantity"] <= 0),
        ("non_positive_price", typed["unit_price"] <= 0),
        ("before_2000", typed["invoice_ts"] < floor),
    ]
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def rejects(raw: DataFrame) -> DataFrame:
    """Raw rows, unchanged, that break a staging rule, with the first rule broken."""
    reason = reject_reason(_typed_columns(raw))
    return filter_evaluated(raw.select(*schemas.RAW.fieldNames(), reason.alias("reason")), F.col("reason").isNotNull())

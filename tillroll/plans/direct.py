"""Direct mart build: star tables straight from typed sheet rows, without a normalized layer.

It differs from the canonical build on purpose: text is used as given, money
stays an unrounded double, customers are keyed by (customer, country), every
clean line is a fact with its own date, and no constraint is enforced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.calendar import date_key
from tillroll.operators.cleaning import keep_positive, keep_since, require_columns
from tillroll.operators.keys import assign_keys
from tillroll.operators.survivorship import deduplicate, latest_per_key
from tillroll.plans.marts import calendar, date_spine
from tillroll.session import materialize
from tillroll.sources.layers import TableStore


def clean(sheet_rows: DataFrame) -> DataFrame:
    """Drop copies (least lineage survives), incomplete rows, non-positive values and pre-2000 dates."""
    typed = sheet_rows.withColumns(
        {"invoice_ts": F.col("invoice_ts").cast(schemas.NTZ), "_loaded_at": F.col("_loaded_at").cast(schemas.NTZ)}
    )
    filtered = keep_since(keep_positive(require_columns(typed, schemas.BUSINESS), ["quantity", "unit_price"]), "invoice_ts")
    survivors = deduplicate(filtered, schemas.BUSINESS, schemas.SURVIVOR_ORDER)
    return schemas.conform(survivors, schemas.DIRECT_STAGING)


def d_dates(clean_rows: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Calendar from the first to the last clean line date."""
    bounds = clean_rows.agg(
        F.min("invoice_ts").cast("date").alias("lo"), F.max("invoice_ts").cast("date").alias("hi")
    )
    return calendar(date_spine(bounds), loaded_at)


def d_customers(clean_rows: DataFrame) -> DataFrame:
    """One row per (customer, country as given) with first purchase date and lineage minima."""
    out = clean_rows.groupBy("customer_id", F.col("country").alias("country_name")).agg(
        F.min("invoice_ts").cast("date").alias("first_invoice_date"),
        F.min("_loaded_at").alias("_loaded_at"),
        F.min("_source_file").alias("_source_file"),
    )
    return schemas.conform(out, schemas.D_CUSTOMERS)


def d_products(clean_rows: DataFrame) -> DataFrame:
    """Latest description per stock code; ids 1..n by (latest sale time, stock code)."""
    latest = latest_per_key(
        clean_rows.select("stock_code", "product_description", "invoice_ts", "_loaded_at", "_source_file"),
        "stock_code",
        "invoice_ts",
        ["product_description", "_loaded_at", "_source_file"],
    )
    keyed = assign_keys(latest, ["invoice_ts", "stock_code"], "product_id")
    return schemas.conform(keyed, schemas.D_PRODUCTS)


def f_transactions(clean_rows: DataFrame, products: DataFrame) -> DataFrame:
    """Every clean line with product id, its own date key and double revenue; ids by business columns."""
    lines = clean_rows.join(products.select("stock_code", "product_id"), "stock_code", "inner")
    keyed = assign_keys(lines, schemas.BUSINESS, "transaction_id", "bigint")
    out = keyed.select(
        "transaction_id",
        "invoice_no",
        "customer_id",
        "product_id",
        date_key("invoice_ts").alias("date_id"),
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast("double").alias("revenue"),
        "_loaded_at",
        "_source_file",
    )
    return schemas.conform(out, schemas.DIRECT_FACT)


def build(sheet_rows: DataFrame, loaded_at: dt.datetime) -> dict[str, DataFrame]:
    """The four direct star tables; the clean rows are materialized once and reused."""
    rows = materialize(clean(sheet_rows))
    products = d_products(rows)
    return {
        "d_dates": d_dates(rows, loaded_at),
        "d_customers": d_customers(rows),
        "d_products": products,
        "f_transactions": f_transactions(rows, products),
    }


def export(sheet_rows: DataFrame, exports: TableStore, loaded_at: dt.datetime) -> DataFrame:
    """Build the four direct tables (clean rows once) and write them as Snappy Parquet.

    Returns (table_name, rows) per table plus ``source`` counting every input row.
    """
    built = build(sheet_rows, loaded_at)
    out = exports.publish({("direct", n): df for n, df in built.items()})
    source = sheet_rows.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit("source").alias("table_name"), "rows"
    )
    return out.select("table_name", "rows").unionByName(source)

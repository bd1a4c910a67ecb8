"""Star schema: calendar, customer and product dimensions, and the sales fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.calendar import date_key, iso_week
from tillroll.operators.cleaning import DATE_FLOOR, line_amount
from tillroll.operators.quality import TableSpec

CALENDAR_SOURCE = "calendar"


def date_spine(bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """One row per day from ``lo`` to ``hi`` inclusive (dates); no rows when a bound is NULL.

    ``bounds`` holds a single row. The spine grows with the span in days, not
    with the data.
    """
    return bounds.where(F.col(lo).isNotNull() & F.col(hi).isNotNull()).select(
        F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("interval 1 day"))).alias("full_date")
    )


def calendar(days: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Calendar attributes of each ``full_date``: yyyymmdd key, calendar parts, ISO week."""
    d = F.col("full_date")
    out = days.select(
        date_key(d).alias("date_id"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        iso_week(d).alias("week"),
        schemas.ntz_literal(loaded_at).alias("_loaded_at"),
        F.lit(CALENDAR_SOURCE).alias("_source_file"),
    )
    return schemas.conform(out, schemas.D_DATES)


def d_dates(invoices: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Gap-free calendar from the first to the last invoice day."""
    bounds = invoices.agg(
        F.min("invoice_ts").cast("date").alias("lo"), F.max("invoice_ts").cast("date").alias("hi")
    )
    return calendar(date_spine(bounds), loaded_at)


def first_purchase(invoices: DataFrame) -> DataFrame:
    """Date of each customer's earliest invoice."""
    return invoices.groupBy("customer_id").agg(F.min("invoice_ts").cast("date").alias("first_invoice_date"))


def d_customers(customers: DataFrame, countries: DataFrame, invoices: DataFrame) -> DataFrame:
    """Customer dimension: canonical country name and first purchase date.

    Invoices are aggregated to one row per customer before the join, so the
    three-way join never multiplies rows.
    """
    named = customers.join(countries.select("country_id", "country_name"), "country_id", "inner")
    out = named.join(first_purchase(invoices), "customer_id", "inner")
    return schemas.conform(out, schemas.D_CUSTOMERS)


def d_products(products: DataFrame) -> DataFrame:
    """Product dimension, a conformed copy of the product entity."""
    return schemas.conform(products, schemas.D_PRODUCTS)


def f_transactions(invoice_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per invoice line with the header's customer and date key."""
    header = invoices.select("invoice_no", "customer_id", date_key("invoice_ts").alias("date_id"))
    out = invoice_lines.join(header, "invoice_no", "inner").select(
        F.col("invoice_line_id").alias("transaction_id"),
        "invoice_no",
        "customer_id",
        "product_id",
        "date_id",
        "quantity",
        "unit_price",
        F.col("line_amount").alias("revenue"),
        "_loaded_at",
        "_source_file",
    )
    return schemas.conform(out, schemas.F_TRANSACTIONS)


def with_stock_codes(fact: DataFrame, products: DataFrame) -> DataFrame:
    """The fact with the stock code of every line next to its product id."""
    columns = schemas.F_TRANSACTIONS.fieldNames()
    place = columns.index("product_id") + 1
    return fact.join(products.select("product_id", "stock_code"), "product_id").select(*columns[:place], "stock_code", *columns[place:])


def sales(staging: DataFrame, invoices: DataFrame) -> DataFrame:
    """The rows of the fact with stock codes and without ids, so that nothing has to be numbered."""
    header = invoices.select("invoice_no", "customer_id", date_key("invoice_ts").alias("date_id"))
    # Lines meet their header where they are grouped, so they move once.
    lines = staging.select("invoice_no", "stock_code", "quantity", "unit_price").repartition("invoice_no").distinct()
    return lines.join(header, "invoice_no").withColumn("revenue", line_amount("quantity", "unit_price"))


def build(ods: dict[str, DataFrame], loaded_at: dt.datetime) -> dict[str, DataFrame]:
    """The four marts from the normalized layer."""
    return {
        "d_dates": d_dates(ods["invoices"], loaded_at),
        "d_customers": d_customers(ods["customers"], ods["countries"], ods["invoices"]),
        "d_products": d_products(ods["products"]),
        "f_transactions": f_transactions(ods["invoice_lines"], ods["invoices"]),
    }


def specs() -> list[TableSpec]:
    """Declared constraints of the marts."""
    floor_date = F.lit(DATE_FLOOR.date())
    return [
        TableSpec(
            "d_dates",
            schemas.D_DATES.fieldNames(),
            ["date_id"],
            [["full_date"]],
            checks={"full_date_range": F.col("full_date") >= floor_date},
        ),
        TableSpec(
            "d_customers",
            schemas.D_CUSTOMERS.fieldNames(),
            ["customer_id"],
            checks={"first_invoice_date_range": F.col("first_invoice_date") >= floor_date},
        ),
        TableSpec("d_products", schemas.D_PRODUCTS.fieldNames(), ["product_id"], [["stock_code"]]),
        TableSpec(
            "f_transactions",
            schemas.F_TRANSACTIONS.fieldNames(),
            ["transaction_id"],
            foreign_keys=[
                (["customer_id"], "d_customers", ["customer_id"]),
                (["product_id"], "d_products", ["product_id"]),
                (["date_id"], "d_dates", ["date_id"]),
            ],
            checks={
                "quantity_positive": F.col("quantity") > 0,
                "unit_price_positive": F.col("unit_price") > 0,
                "revenue_positive": F.col("revenue") > 0,
            },
        ),
    ]

"""Normalized (3NF) layer: countries, customers, products, invoices, invoice lines.

Each builder takes the staging DataFrame (and the entities it depends on) and
returns a DataFrame in the declared schema. Dense ids come from
:func:`tillroll.operators.keys.assign_keys`, which never sorts in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.cleaning import DATE_FLOOR, line_amount
from tillroll.operators.keys import assign_keys, number_ranges
from tillroll.operators.quality import TableSpec
from tillroll.operators.survivorship import latest_per_key, most_frequent, rank_candidates

LINE_KEY = ["invoice_no", "product_id", "quantity", "unit_price"]


def _min_lineage():
    return [F.min("_loaded_at").alias("_loaded_at"), F.min("_source_file").alias("_source_file")]


def countries(staging: DataFrame) -> DataFrame:
    """Every staged country with independent lineage minima; ids 1..n by name (code points)."""
    grouped = staging.groupBy(F.col("country").alias("country_name")).agg(*_min_lineage())
    return schemas.conform(assign_keys(grouped, ["country_name"], "country_id"), schemas.COUNTRIES)


def customer_country_candidates(staging: DataFrame) -> DataFrame:
    """Per (customer, country): staging rows, latest purchase and lineage minima."""
    return staging.groupBy("customer_id", "country").agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.max("invoice_ts").alias("last_ts"),
        *_min_lineage(),
    )


def customers(staging: DataFrame, countries_df: DataFrame) -> DataFrame:
    """One canonical country per customer: most lines, then latest purchase, then name."""
    winners = most_frequent(
        staging,
        "customer_id",
        "country",
        "invoice_ts",
        {"_loaded_at": F.min("_loaded_at"), "_source_file": F.min("_source_file")},
    )
    joined = winners.join(
        countries_df.select("country_id", F.col("country_name").alias("country")), "country", "inner"
    )
    return schemas.conform(joined, schemas.CUSTOMERS)


def ranked_customer_countries(staging: DataFrame) -> DataFrame:
    """All (customer, country) candidates with their rank; rank 1 is the canonical one."""
    return rank_candidates(customer_country_candidates(staging), "customer_id", "country", "country_rank")


def products(staging: DataFrame) -> DataFrame:
    """Latest description per stock code; ids 1..n by stock code (code points)."""
    latest = latest_per_key(
        staging.select("stock_code", "product_description", "invoice_ts", "_loaded_at", "_source_file"),
        "stock_code",
        "invoice_ts",
        ["product_description", "_loaded_at", "_source_file"],
    )
    return schemas.conform(assign_keys(latest, ["stock_code"], "product_id"), schemas.PRODUCTS)


def invoices(staging: DataFrame) -> DataFrame:
    """Invoice headers: customer and earliest line time.

    An invoice whose lines name two customers raises when the header is
    evaluated; it never picks one.
    """
    grouped = staging.groupBy("invoice_no").agg(
        F.min("customer_id").alias("customer_id"),
        F.max("customer_id").alias("_max_customer"),
        F.min("invoice_ts").alias("invoice_ts"),
        *_min_lineage(),
    )
    checked = grouped.withColumn(
        "customer_id",
        F.when(
            F.col("customer_id") != F.col("_max_customer"),
            F.raise_error(
                F.concat(F.lit("primary key violated on invoices.invoice_no: invoice "), F.col("invoice_no"),
                         F.lit(" has more than one customer"))
            ),
        ).otherwise(F.col("customer_id")).cast("int"),
    )
    return schemas.conform(checked, schemas.INVOICES)


def invoice_customer_conflicts(staging: DataFrame) -> DataFrame:
    """Invoices whose staged lines carry two or more customers."""
    return (
        staging.groupBy("invoice_no")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.min("customer_id").alias("min_customer_id"),
            F.max("customer_id").alias("max_customer_id"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where(F.col("min_customer_id") != F.col("max_customer_id"))
        .select("invoice_no", F.col("customers").cast("bigint"), "min_customer_id", "max_customer_id",
                F.col("lines").cast("bigint"))
    )


def collapsed_lines(staging: DataFrame, products_df: DataFrame) -> DataFrame:
    """Staging rows grouped by (invoice, product, quantity, price) before keys are assigned.

    stock_code and product_id map one to one, so rows collapse on stock_code
    first and only the collapsed lines meet the product table.
    """
    grouped = staging.groupBy("invoice_no", "stock_code", "quantity", "unit_price").agg(
        *_min_lineage(),
        F.count(F.lit(1)).alias("staging_rows"),
        F.count_distinct("product_description").alias("descriptions"),
    )
    return grouped.join(products_df.select("stock_code", "product_id"), "stock_code", "inner")


def invoice_lines(staging: DataFrame, products_df: DataFrame) -> DataFrame:
    """Collapsed invoice lines with exact amounts; ids 1..n by (invoice_no, product_id, quantity, unit_price).

    Product ids ascend with the stock codes, so lines are numbered by code. One range
    shuffle both brings the rows of a line together and puts the lines in order.
    """
    key = ["invoice_no", "stock_code", "quantity", "unit_price"]
    rows = staging.select(*key, *schemas.LINEAGE).repartitionByRange(*key)
    keyed = number_ranges(rows.groupBy(*key).agg(*_min_lineage()), key, "invoice_line_id", "bigint")
    lines = keyed.join(products_df.select("stock_code", "product_id"), "stock_code", "inner")
    return schemas.conform(lines.withColumn("line_amount", line_amount("quantity", "unit_price")), schemas.INVOICE_LINES)


def build(staging: DataFrame) -> dict[str, DataFrame]:
    """All five ODS tables from one (materialized) staging DataFrame."""
    c = countries(staging)
    p = products(staging)
    return {
        "countries": c,
        "customers": customers(staging, c),
        "products": p,
        "invoices": invoices(staging),
        "invoice_lines": invoice_lines(staging, p),
    }


def _floor():
    return schemas.ntz_literal(DATE_FLOOR)


def specs() -> list[TableSpec]:
    """Declared constraints of the normalized layer."""
    return [
        TableSpec("countries", schemas.COUNTRIES.fieldNames(), ["country_id"], [["country_name"]]),
        TableSpec(
            "customers",
            schemas.CUSTOMERS.fieldNames(),
            ["customer_id"],
            foreign_keys=[(["country_id"], "countries", ["country_id"])],
        ),
        TableSpec("products", schemas.PRODUCTS.fieldNames(), ["product_id"], [["stock_code"]]),
        TableSpec(
            "invoices",
            schemas.INVOICES.fieldNames(),
            ["invoice_no"],
            foreign_keys=[(["customer_id"], "customers", ["customer_id"])],
            checks={"invoice_ts_range": F.col("invoice_ts") >= _floor()},
        ),
        TableSpec(
            "invoice_lines",
            schemas.INVOICE_LINES.fieldNames(),
            ["invoice_line_id"],
            [LINE_KEY],
            foreign_keys=[
                (["invoice_no"], "invoices", ["invoice_no"]),
                (["product_id"], "products", ["product_id"]),
            ],
            checks={
                "quantity_positive": F.col("quantity") > 0,
                "unit_price_positive": F.col("unit_price") > 0,
                "line_amount_positive": F.col("line_amount") > 0,
            },
        ),
    ]

"""Diagnostic reports that explain the warehouse's survivorship and collapse rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.cleaning import DATE_FLOOR, filter_evaluated
from tillroll.plans import ods as ods_plan
from tillroll.plans.staging import staging_dedup


def mart_shapes(marts: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each mart, one aggregate per mart."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
        )
        for name, df in sorted(marts.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order; a top-k, so repeated runs give the same rows."""
    return df.orderBy(*order).limit(n)


def unused_countries(staging: DataFrame, countries: DataFrame, customers: DataFrame) -> DataFrame:
    """Countries that are the canonical country of no customer, with their staging row counts."""
    used = customers.select("country_id").distinct()
    rows = staging.groupBy(F.col("country").alias("country_name")).agg(
        F.count(F.lit(1)).cast("bigint").alias("staging_rows")
    )
    return (
        countries.join(used, "country_id", "left_anti")
        .join(rows, "country_name", "inner")
        .select("country_id", "country_name", "staging_rows")
    )


def customer_country_conflicts(staging: DataFrame) -> DataFrame:
    """For customers seen in two or more countries: each candidate and its rank (1 is kept)."""
    ranked = ods_plan.ranked_customer_countries(staging)
    n = F.count(F.lit(1)).over(Window.partitionBy("customer_id"))
    return (
        ranked.withColumn("_countries", n)
        .where(F.col("_countries") >= 2)
        .select(
            "customer_id",
            "country",
            F.col("rows_count").cast("bigint"),
            F.col("last_ts").alias("last_invoice_ts"),
            F.col("country_rank").cast("int"),
        )
    )


def product_description_history(staging: DataFrame, products: DataFrame) -> DataFrame:
    """Each description of stock codes staged with two or more, its first/last time and whether it is kept."""
    per_desc = staging.groupBy("stock_code", "product_description").agg(
        F.min("invoice_ts").alias("first_seen"),
        F.max("invoice_ts").alias("last_seen"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )
    n = F.count(F.lit(1)).over(Window.partitionBy("stock_code"))
    multi = per_desc.withColumn("_n", n).where(F.col("_n") >= 2).drop("_n")
    kept = products.select("stock_code", F.col("product_description").alias("_kept"))
    return multi.join(kept, "stock_code", "left").select(
        "stock_code",
        "product_description",
        "first_seen",
        "last_seen",
        "rows",
        F.coalesce(F.col("product_description") == F.col("_kept"), F.lit(False)).alias("is_current"),
    )


def line_collapse_report(staging: DataFrame, products: DataFrame) -> DataFrame:
    """Invoice lines formed from two or more staging rows and the amount the collapse drops."""
    lines = ods_plan.collapsed_lines(staging, products).where(F.col("staging_rows") >= 2)
    lost = ((F.col("staging_rows") - 1) * F.col("quantity") * F.col("unit_price")).cast(schemas.MONEY_SUM)
    return lines.select(
        "invoice_no",
        "product_id",
        "quantity",
        "unit_price",
        F.col("staging_rows").cast("bigint"),
        F.col("descriptions").cast("bigint"),
        lost.alias("lost_amount"),
    )


def cancellation_rate_by_month(typed: DataFrame) -> DataFrame:
    """Share of invoice lines and value on cancellation invoices (``C`` prefix) per month.

    Staging drops returns, so this reads the typed rows before filtering:
    copies of one business tuple count once (earliest-loaded survivor), and a
    line counts when its invoice, time (2000 or later), quantity and price are
    all typed. The cancelled value is the absolute line value of ``C`` lines.
    """
    rows = filter_evaluated(
        staging_dedup(typed),
        F.col("invoice_no").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("unit_price").isNotNull()
        & (F.col("invoice_ts") >= schemas.ntz_literal(DATE_FLOOR)),
    )
    cancelled = F.col("invoice_no").startswith("C")
    value = F.abs(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price"))
    out = rows.groupBy(F.year("invoice_ts").alias("year"), F.month("invoice_ts").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(cancelled).cast("bigint").alias("cancelled_lines"),
        F.coalesce(F.sum(F.when(cancelled, value)), F.lit(0)).cast(schemas.MONEY_SUM).alias("cancelled_value"),
    )
    return out.withColumn(
        "cancelled_share", (F.col("cancelled_lines") / F.col("lines")).cast("double")
    ).orderBy("year", "month")


def product_first_sale(fact: DataFrame, dates: DataFrame, d_products: DataFrame) -> DataFrame:
    """Per product with sales: first and last sale date, distinct invoices, lifetime units and revenue."""
    per_product = fact.groupBy("product_id").agg(
        F.min("date_id").alias("first_id"),
        F.max("date_id").alias("last_id"),
        F.count_distinct("invoice_no").cast("bigint").alias("invoices"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").cast(schemas.MONEY_SUM).alias("revenue"),
    )
    first = dates.select(F.col("date_id").alias("first_id"), F.col("full_date").alias("first_sale_date"))
    last = dates.select(F.col("date_id").alias("last_id"), F.col("full_date").alias("last_sale_date"))
    return (
        per_product.join(F.broadcast(first), "first_id", "inner")
        .join(F.broadcast(last), "last_id", "inner")
        .join(d_products.select("product_id", "stock_code"), "product_id", "inner")
        .select("product_id", "stock_code", "first_sale_date", "last_sale_date", "invoices", "units", "revenue")
    )

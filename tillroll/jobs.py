"""Job entry points: each takes a session and the folder holding the source tables.

Source tables are Parquet datasets named ``<folder>/<table>.parquet``:
``invoice_rows`` (landed raw text lines), ``sheet_rows`` (lines already typed by
a spreadsheet reader) and ``workbook_files`` (delivered workbooks as bytes).
Every job reads whole tables and returns a DataFrame; jobs that publish take
the store folders as arguments as well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import profile, quality
from tillroll.operators.cleaning import DATE_FLOOR
from tillroll.plans import baskets, customer_value, direct, forecast, history, marts, metrics, reports, restatements, returns
from tillroll.plans import ods as ods_plan
from tillroll.plans import staging as staging_plan
from tillroll.plans.warehouse import Warehouse
from tillroll.session import cut_scans, materialize

# Load time stamped on tables a run builds when the caller gives none.
DEFAULT_LOADED_AT = dt.datetime(2024, 3, 10, 6, 0, 0)


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one source table; timestamps are normalized to timestamp_ntz."""
    cut_scans(spark)
    df = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
    casts = {f.name: F.col(f.name).cast(schemas.NTZ) for f in df.schema.fields if f.name in ("_loaded_at", "invoice_ts")}
    return df.withColumns(casts) if casts else df


def invoice_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed raw lines."""
    return read_source(spark, folder, "invoice_rows")


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sheet lines."""
    return read_source(spark, folder, "sheet_rows")


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/workbook_files.parquet")


def inbox_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of a folder that people save workbooks into."""
    return spark.read.parquet(f"{folder.rstrip('/')}/inbox_files.parquet")


def warehouse(spark: SparkSession, folder: str, loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> Warehouse:
    """Lenient warehouse over the folder's invoice_rows."""
    return Warehouse(invoice_rows(spark, folder), loaded_at)


# Staging


def staging_typed(spark: SparkSession, folder: str) -> DataFrame:
    return staging_plan.staging_typed(invoice_rows(spark, folder))


def staging_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return staging_plan.staging_dedup(staging_plan.staging_typed(invoice_rows(spark, folder)))


def staging_clean(spark: SparkSession, folder: str) -> DataFrame:
    return staging_plan.staging_clean(invoice_rows(spark, folder))


def staging_strict_check(spark: SparkSession, folder: str) -> DataFrame:
    return staging_plan.strict_check(invoice_rows(spark, folder))


def staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return staging_plan.staging_rejects(invoice_rows(spark, folder))


# Normalized layer


def ods_countries(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).ods["countries"]


def ods_customers(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).ods["customers"]


def ods_products(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).ods["products"]


def ods_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).ods["invoices"]


def ods_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).ods["invoice_lines"]


# Marts


def dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).marts["d_dates"]


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).marts["d_customers"]


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).marts["d_products"]


def fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).fact()


def marts_once(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four marts for a job that reads each of them once, so that the fact need not be stored first."""
    wh = warehouse(spark, folder)
    return {"d_dates": wh.d_dates, "d_customers": wh.d_customers, "d_products": wh.d_products, "f_transactions": wh.fact()}


def normalized_once(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The normalized layer for a job that reads the invoice lines once, so that they need not be stored first."""
    wh = warehouse(spark, folder)
    return {
        "countries": wh.countries, "customers": wh.customers, "products": wh.products,
        "invoices": wh.invoices, "invoice_lines": wh.numbered_lines,
    }


def mart_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mart_shapes(marts_once(spark, folder))


def mart_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return reports.preview(warehouse(spark, folder).fact(), ["transaction_id"], n)


# Metrics


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return metrics.monthly_revenue(wh.sales, wh.dates())


def monthly_arpu(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return metrics.monthly_arpu(wh.sales, wh.dates())


def monthly_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_new_customers(warehouse(spark, folder).marts["d_customers"])


def monthly_retention(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return metrics.monthly_retention(wh.sales, wh.dates())


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return metrics.monthly_kpis(wh.sales, wh.dates())


def quarterly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return metrics.quarterly_revenue(wh.sales, wh.dates())


def weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return metrics.weekly_revenue(wh.sales, wh.dates())


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return metrics.daily_revenue(wh.sales, wh.dates())


def days_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return metrics.days_without_sales(wh.sales, wh.dates())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return metrics.cohort_retention(wh.sales, wh.dates())


def new_vs_returning_revenue(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return metrics.new_vs_returning_revenue(wh.sales, wh.dates())


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return metrics.customer_summary(wh.sales, wh.dates(), wh.marts["d_customers"])


def top_customers_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return metrics.top_customers_by_revenue(warehouse(spark, folder).sales, k)


def top_products_per_month(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    wh = warehouse(spark, folder)
    return metrics.top_products_per_month(wh.fact(), wh.dates(), wh.marts["d_products"], k)


def product_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return metrics.product_monthly_sales(marts.sales(wh.staging, wh.invoices), wh.dates(), wh.marts["d_products"])


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return metrics.invoice_totals(wh.sales, wh.ods["invoices"])


def revenue_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return metrics.revenue_by_country_month(wh.sales, wh.dates(), wh.marts["d_customers"])


def monthly_active_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return metrics.monthly_active_customers_approx(wh.sales, wh.dates())


def invoice_value_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.invoice_value_quantiles_approx(warehouse(spark, folder).sales)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return metrics.revenue_reconciliation(wh.staging, wh.sales)


# Diagnostics


def unused_countries(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return reports.unused_countries(wh.staging, wh.ods["countries"], wh.ods["customers"])


def customer_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_country_conflicts(warehouse(spark, folder).staging)


def product_description_history(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return reports.product_description_history(wh.staging, wh.ods["products"])


def invoice_customer_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return ods_plan.invoice_customer_conflicts(warehouse(spark, folder).staging)


def line_collapse_report(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return reports.line_collapse_report(wh.staging, wh.ods["products"])


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.source_profile(invoice_rows(spark, folder))


def cross_sheet_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return profile.cross_sheet_duplicates(invoice_rows(spark, folder))


# Validation reports


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    typed = staging_plan.staging_typed(invoice_rows(spark, folder))
    cols = schemas.BUSINESS + schemas.LINEAGE
    return quality.check_not_null(typed, "staging_typed", cols)


def check_rows(spark: SparkSession, folder: str) -> DataFrame:
    typed = staging_plan.staging_typed(invoice_rows(spark, folder))
    return quality.check_rows(
        typed,
        "staging_typed",
        {
            "quantity_positive": F.col("quantity") > 0,
            "unit_price_positive": F.col("unit_price") > 0,
            "invoice_ts_range": F.col("invoice_ts") >= schemas.ntz_literal(DATE_FLOOR),
        },
    )


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    raw = invoice_rows(spark, folder)
    wh = Warehouse(raw, DEFAULT_LOADED_AT)
    typed = staging_plan.staging_typed(raw)
    return quality.check_foreign_key(typed, "staging_typed", ["invoice_no"], wh.ods["invoices"], name="invoice_no")


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    built = direct.build(sheet_rows(spark, folder), DEFAULT_LOADED_AT)
    return quality.check_primary_key(built["d_customers"], "d_customers", ["customer_id"])


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    built = direct.build(sheet_rows(spark, folder), DEFAULT_LOADED_AT)
    return quality.check_unique(
        built["f_transactions"], "f_transactions", ["invoice_no", "product_id", "quantity", "unit_price"]
    )


def warehouse_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).constraint_report()


# Direct build over typed sheet rows


def direct_clean(spark: SparkSession, folder: str) -> DataFrame:
    return direct.clean(sheet_rows(spark, folder))


def direct_dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    return direct.build(sheet_rows(spark, folder), DEFAULT_LOADED_AT)["d_dates"]


def direct_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return direct.build(sheet_rows(spark, folder), DEFAULT_LOADED_AT)["d_customers"]


def direct_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return direct.build(sheet_rows(spark, folder), DEFAULT_LOADED_AT)["d_products"]


def direct_fact(spark: SparkSession, folder: str) -> DataFrame:
    return direct.build(sheet_rows(spark, folder), DEFAULT_LOADED_AT)["f_transactions"]


# Workbooks


def workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.sources import workbook

    return workbook.ingest(workbook_files(spark, folder), DEFAULT_LOADED_AT)


def workbook_ingest_typed(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.sources import workbook

    return workbook.ingest_typed(workbook_files(spark, folder), DEFAULT_LOADED_AT)


def workbook_profile(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.sources import workbook

    return workbook.profile(workbook_files(spark, folder))


def direct_vs_sql_revenue(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.plans.compare import direct_vs_sql_revenue as compare

    return compare(workbook_files(spark, folder), DEFAULT_LOADED_AT)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return metrics.customer_rfm(wh.sales, wh.dates(), wh.marts["d_customers"])


def cancellation_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cancellation_rate_by_month(staging_plan.staging_typed(invoice_rows(spark, folder)))


def product_first_sale(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return reports.product_first_sale(wh.fact(), wh.dates(), wh.marts["d_products"])


# Purchases and deliveries


def returns_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    lines = materialize(returns.sold_and_returned(invoice_rows(spark, folder)))
    return returns.returns_to_sales(returns.match_returns(lines))


def monthly_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    lines = materialize(returns.sold_and_returned(invoice_rows(spark, folder)))
    return returns.monthly_net_revenue(lines, returns.match_returns(lines))


def product_associations(spark: SparkSession, folder: str, min_support: float = baskets.MIN_SUPPORT) -> DataFrame:
    return baskets.product_associations(warehouse(spark, folder).staging, min_support)


def customer_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    staging = warehouse(spark, folder).staging
    return baskets.recommendations(staging, baskets.product_associations(staging), k)


def dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.dimension_history(warehouse(spark, folder).staging)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return history.load_audit(invoice_rows(spark, folder))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.product_demand_forecast(warehouse(spark, folder).staging)


def customer_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return customer_value.customer_value_forecast(warehouse(spark, folder).staging)


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return restatements.revenue_restatements(warehouse(spark, folder).staging)

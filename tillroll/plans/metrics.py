"""Monthly and periodic metrics over the star schema.

Shape of every metric: scan the fact's few needed columns, attach calendar
attributes with a broadcast of ``d_dates`` (its size is bounded by the number
of days in the sales span, not by the data), pre-aggregate to a compact
intermediate (customer-month activity or invoice totals) and aggregate that.
Distinct counts become two-level group-bys, each with map-side partial
aggregation, so a customer holding a large share of the rows collapses to one
row per map task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.calendar import iso_day_of_week, iso_week, iso_year, month_start, months_between_starts
from tillroll.operators.cleaning import line_amount


def dated_facts(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows with calendar attributes of their date key (inner join, as declared)."""
    cal = dates.select("date_id", "full_date", "year", "quarter", "month")
    return fact.join(F.broadcast(cal), "date_id", "inner")


def customer_months(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per (customer, active month) with the month's revenue and first active month."""
    activity = (
        dated_facts(fact, dates)
        .groupBy("customer_id", month_start("full_date").alias("month_start"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    first = F.min("month_start").over(Window.partitionBy("customer_id"))
    return activity.withColumn("first_month", first)


def _product(fact: DataFrame) -> str:
    return "product_id" if "product_id" in fact.columns else "stock_code"


def invoice_level(fact: DataFrame) -> DataFrame:
    """Per invoice: header customer and date key, line count, distinct products, units, amount."""
    return fact.groupBy("invoice_no").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("date_id").alias("date_id"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(_product(fact)).alias("distinct_products"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("amount"),
    )


def _ym() -> list:
    return [F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")]


def monthly_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Exact revenue per (year, month) with sales."""
    return (
        dated_facts(fact, dates)
        .groupBy(*_ym())
        .agg(F.sum("revenue").cast(schemas.MONEY_SUM).alias("revenue"))
        .orderBy("year", "month")
    )


def monthly_arpu(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue over distinct buying customers per month, as a double."""
    per_customer = (
        dated_facts(fact, dates)
        .groupBy(*_ym(), "customer_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return (
        per_customer.groupBy("year", "month")
        .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("customers"))
        .select("year", "month", (F.col("revenue").cast("double") / F.col("customers")).alias("arpu"))
        .orderBy("year", "month")
    )


def monthly_new_customers(d_customers: DataFrame) -> DataFrame:
    """Customers whose first purchase falls in each month."""
    d = F.col("first_invoice_date")
    return (
        d_customers.groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("new_customers"))
        .orderBy("year", "month")
    )


def monthly_kpis(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue, active, ARPU, new and returning customers and retention per month."""
    cm = customer_months(fact, dates)
    is_new = F.col("first_month") == F.col("month_start")
    out = cm.groupBy("month_start").agg(
        F.sum("revenue").cast(schemas.MONEY_SUM).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("active_customers"),
        F.count_if(is_new).cast("bigint").alias("new_customers"),
    )
    out = out.withColumn("returning_customers", F.col("active_customers") - F.col("new_customers"))
    return out.select(
        "month_start",
        "revenue",
        "active_customers",
        (F.col("revenue").cast("double") / F.col("active_customers")).alias("arpu"),
        "new_customers",
        "returning_customers",
        (F.col("returning_customers").cast("double") / F.col("active_customers")).alias("retention"),
    ).orderBy("month_start")


def monthly_retention(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Share of the month's buyers who first bought in any earlier month."""
    return monthly_kpis(fact, dates).select("month_start", "retention")


def new_vs_returning_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Each month's revenue split by customers in their first active month versus earlier."""
    cm = customer_months(fact, dates)
    is_new = F.col("first_month") == F.col("month_start")
    zero = F.lit(0).cast(schemas.MONEY_SUM)
    return (
        cm.groupBy("month_start")
        .agg(
            F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), zero).cast(schemas.MONEY_SUM).alias("new_revenue"),
            F.coalesce(F.sum(F.when(~is_new, F.col("revenue"))), zero).cast(schemas.MONEY_SUM).alias(
                "returning_revenue"
            ),
        )
        .orderBy("month_start")
    )


def cohort_retention(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Active members per (first-month cohort, months since), with the cohort's size."""
    cm = customer_months(fact, dates).select(
        F.col("first_month").alias("cohort_month"),
        months_between_starts(F.col("month_start"), F.col("first_month")).alias("months_since"),
    )
    cells = cm.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    # Every member is active in its own first month, so month 0 counts the cohort.
    sizes = cells.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return (
        cells.join(sizes, "cohort_month", "inner")
        .select(
            "cohort_month",
            F.col("months_since").cast("int"),
            F.col("active_customers").cast("bigint"),
            F.col("cohort_size").cast("bigint"),
            (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("share"),
        )
        .orderBy("cohort_month", "months_since")
    )


def quarterly_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue and distinct invoices per calendar quarter."""
    inv = invoice_level(fact).join(F.broadcast(dates.select("date_id", "year", "quarter")), "date_id", "inner")
    return (
        inv.groupBy(F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"))
        .agg(F.sum("amount").cast(schemas.MONEY_SUM).alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("invoices"))
        .orderBy("year", "quarter")
    )


def daily_totals(fact: DataFrame) -> DataFrame:
    """Per date key: revenue, invoices and lines (an invoice has one header date)."""
    return invoice_level(fact).groupBy("date_id").agg(
        F.sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("invoices"),
        F.sum("lines").alias("lines"),
    )


def daily_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Every calendar day with its revenue, invoices and lines; zero on days without sales."""
    daily = daily_totals(fact)
    zero = F.lit(0).cast(schemas.MONEY_SUM)
    return (
        dates.select("date_id", "full_date")
        .join(daily, "date_id", "left")
        .select(
            "full_date",
            F.coalesce(F.col("revenue").cast(schemas.MONEY_SUM), zero).alias("revenue"),
            F.coalesce(F.col("invoices"), F.lit(0)).cast("bigint").alias("invoices"),
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        )
        .orderBy("full_date")
    )


def weekly_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue and invoices per ISO week-numbering year and week."""
    daily = daily_totals(fact).join(F.broadcast(dates.select("date_id", "full_date")), "date_id", "inner")
    return (
        daily.groupBy(
            iso_year("full_date").cast("int").alias("iso_year"), iso_week("full_date").cast("int").alias("iso_week")
        )
        .agg(F.sum("revenue").cast(schemas.MONEY_SUM).alias("revenue"), F.sum("invoices").cast("bigint").alias("invoices"))
        .orderBy("iso_year", "iso_week")
    )


def days_without_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Calendar days that no fact references."""
    sold = fact.select("date_id").distinct()
    return (
        dates.join(sold, "date_id", "left_anti")
        .select("date_id", "full_date", iso_day_of_week("full_date").cast("int").alias("iso_day_of_week"))
        .orderBy("date_id")
    )


def invoice_totals(fact: DataFrame, invoices: DataFrame) -> DataFrame:
    """Basket totals per invoice with the header's customer and time."""
    inv = invoice_level(fact).drop("customer_id", "date_id")
    return inv.join(invoices.select("invoice_no", "customer_id", "invoice_ts"), "invoice_no", "inner").select(
        "invoice_no",
        "customer_id",
        "invoice_ts",
        F.col("lines").cast("bigint"),
        F.col("distinct_products").cast("bigint"),
        F.col("units").cast("bigint"),
        F.col("amount").cast(schemas.MONEY_SUM),
    )


def customer_summary(fact: DataFrame, dates: DataFrame, d_customers: DataFrame) -> DataFrame:
    """Lifetime purchase summary per customer of the dimension; zeros when it has no facts."""
    inv = invoice_level(fact)
    per_invoice = inv.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("amount").alias("revenue"),
        F.max("date_id").alias("last_date_id"),
        F.count_distinct((F.col("date_id") / 100).cast("int")).alias("active_months"),
    )
    cal = dates.select(F.col("date_id").alias("last_date_id"), F.col("full_date").alias("last_invoice_date"))
    zero = F.lit(0)
    return (
        d_customers.select("customer_id", "country_name", "first_invoice_date")
        .join(per_invoice, "customer_id", "left")
        .join(F.broadcast(cal), "last_date_id", "left")
        .select(
            "customer_id",
            "country_name",
            "first_invoice_date",
            "last_invoice_date",
            F.coalesce("invoices", zero).cast("bigint").alias("invoices"),
            F.coalesce("lines", zero).cast("bigint").alias("lines"),
            F.coalesce("units", zero).cast("bigint").alias("units"),
            F.coalesce(F.col("revenue").cast(schemas.MONEY_SUM), zero.cast(schemas.MONEY_SUM)).alias("revenue"),
            F.coalesce("active_months", zero).cast("bigint").alias("active_months"),
        )
    )


def top_customers_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue, ties to the smaller id, with their share of the total."""
    totals = fact.groupBy("customer_id").agg(F.sum("revenue").cast(schemas.MONEY_SUM).alias("revenue"))
    grand = fact.agg(F.sum("revenue").cast("double")).scalar()
    top = totals.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(k)
    ranked = top.withColumn(
        "revenue_rank", F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()))
    )
    return ranked.select(
        F.col("revenue_rank").cast("int"),
        "customer_id",
        "revenue",
        (F.col("revenue").cast("double") / grand).alias("share"),
    )


def product_month_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    return (
        dated_facts(fact, dates)
        .groupBy(*_ym(), "product_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units"))
    )


def top_products_per_month(fact: DataFrame, dates: DataFrame, d_products: DataFrame, k: int = 5) -> DataFrame:
    """Per month with sales, the k products with the highest revenue, ties to the smaller id."""
    w = Window.partitionBy("year", "month").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = product_month_revenue(fact, dates).withColumn("product_rank", F.row_number().over(w))
    return (
        ranked.where(F.col("product_rank") <= k)
        .join(d_products.select("product_id", "stock_code"), "product_id", "inner")
        .select(
            "year",
            "month",
            F.col("product_rank").cast("int"),
            "product_id",
            "stock_code",
            F.col("revenue").cast(schemas.MONEY_SUM),
            F.col("units").cast("bigint"),
        )
        .orderBy("year", "month", "product_rank")
    )


def product_monthly_sales(fact: DataFrame, dates: DataFrame, d_products: DataFrame) -> DataFrame:
    """Units, revenue and distinct invoices per product and month.

    ``fact`` may be the fact or sales, which name products by their stock code.
    """
    product = _product(fact)
    per_invoice = (
        dated_facts(fact, dates)
        .groupBy(product, *_ym(), "invoice_no")
        .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units"))
    )
    return (
        per_invoice.groupBy(product, "year", "month")
        .agg(
            F.sum("units").cast("bigint").alias("units"),
            F.sum("revenue").cast(schemas.MONEY_SUM).alias("revenue"),
            F.count(F.lit(1)).cast("bigint").alias("invoices"),
        )
        .join(d_products.select("product_id", "stock_code"), product, "inner")
        .select("product_id", "stock_code", "year", "month", "units", "revenue", "invoices")
    )


def revenue_by_country_month(fact: DataFrame, dates: DataFrame, d_customers: DataFrame) -> DataFrame:
    """Monthly revenue and buying customers per canonical customer country."""
    per_customer = (
        dated_facts(fact, dates)
        .groupBy("customer_id", *_ym())
        .agg(F.sum("revenue").alias("revenue"))
    )
    return (
        per_customer.join(d_customers.select("customer_id", "country_name"), "customer_id", "inner")
        .groupBy("country_name", "year", "month")
        .agg(F.sum("revenue").cast(schemas.MONEY_SUM).alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("customers"))
        .orderBy("country_name", "year", "month")
    )


def monthly_active_customers_approx(fact: DataFrame, dates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month (relative error ``rsd``)."""
    return (
        dated_facts(fact, dates)
        .groupBy(*_ym())
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers_est"))
        .orderBy("year", "month")
    )


def invoice_value_quantiles_approx(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of invoice value per month (rank error 1/accuracy)."""
    inv = invoice_level(fact).select(
        (F.col("date_id") / 10000).cast("int").alias("year"),
        ((F.col("date_id") / 100).cast("int") % 100).alias("month"),
        F.col("amount").cast("double").alias("value"),
    )
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (
        inv.groupBy("year", "month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("invoices"), q.alias("_q"))
        .select("year", "month", "invoices", F.col("_q")[0].alias("median_value"), F.col("_q")[1].alias("p90_value"))
        .orderBy("year", "month")
    )


def revenue_reconciliation(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Monthly staging revenue (own line dates) against fact revenue (header dates)."""
    st = staging.groupBy(
        F.year("invoice_ts").alias("year"), F.month("invoice_ts").alias("month")
    ).agg(F.sum(line_amount("quantity", "unit_price")).alias("staging_revenue"))
    ft = fact.groupBy(
        (F.col("date_id") / 10000).cast("int").alias("year"), ((F.col("date_id") / 100).cast("int") % 100).alias("month")
    ).agg(F.sum("revenue").alias("fact_revenue"))
    zero = F.lit(0).cast(schemas.MONEY_SUM)
    out = st.join(ft, ["year", "month"], "full").select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.coalesce(F.col("staging_revenue").cast(schemas.MONEY_SUM), zero).alias("staging_revenue"),
        F.coalesce(F.col("fact_revenue").cast(schemas.MONEY_SUM), zero).alias("fact_revenue"),
    )
    return out.withColumn(
        "difference", (F.col("staging_revenue") - F.col("fact_revenue")).cast("decimal(25,4)")
    ).orderBy("year", "month")


def _quintile_score(value: str, cuts, higher_is_better: bool = True):
    """1-5 by how many of the four quintile cut points lie below the value (or above, for recency)."""
    score = F.lit(1)
    for i in range(1, 5):
        cut = F.element_at(cuts, i)
        beats = (F.col(value) > cut) if higher_is_better else (F.col(value) < cut)
        score = score + beats.cast("int")
    return score.cast("int")


def customer_rfm(fact: DataFrame, dates: DataFrame, d_customers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Recency, frequency and monetary value per buying customer, each scored 1-5 by quintile.

    Recency is days from the customer's last purchase to the last day with
    sales; frequency is distinct invoices; monetary is revenue. Cut points are
    approximate quintiles over all buying customers (rank error 1/accuracy),
    computed as one aggregate, so scoring never sorts all customers in one task.
    """
    inv = invoice_level(fact)
    per_customer = inv.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.sum("amount").cast(schemas.MONEY_SUM).alias("monetary"),
        F.max("date_id").alias("last_date_id"),
    )
    cal = dates.select(F.col("date_id").alias("last_date_id"), F.col("full_date").alias("last_purchase"))
    last_sale = inv.agg(F.max("date_id").alias("d")).join(
        F.broadcast(dates.select(F.col("date_id").alias("d"), "full_date")), "d"
    ).select("full_date").scalar()
    base = per_customer.join(F.broadcast(cal), "last_date_id", "inner").select(
        "customer_id",
        "last_purchase",
        F.datediff(last_sale, F.col("last_purchase")).alias("recency_days"),
        "frequency",
        "monetary",
    )
    probes = [0.2, 0.4, 0.6, 0.8]
    cuts = {
        c: base.agg(F.percentile_approx(F.col(c).cast("double"), probes, accuracy)).scalar()
        for c in ("recency_days", "frequency", "monetary")
    }
    scored = base.select(
        "*",
        _quintile_score("recency_days", cuts["recency_days"], higher_is_better=False).alias("r_score"),
        _quintile_score("frequency", cuts["frequency"]).alias("f_score"),
        _quintile_score("monetary", cuts["monetary"]).alias("m_score"),
    )
    return scored.join(d_customers.select("customer_id", "country_name"), "customer_id", "inner").select(
        "customer_id", "country_name", "last_purchase", "recency_days", "frequency", "monetary",
        "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")).alias("segment"),
    )

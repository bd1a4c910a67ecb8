"""Returned units matched to the sales they take back.

Within a customer and product, think of all units sold as a line in the order of
their sale. Returns take units off the front of what is left of that line, but only
units sold by then. How far the line is used up after a return follows from running
sums alone: it is all units returned so far, less the most by which returns have ever
been ahead of sales. Each sale and each return thus covers a range of the line, and
ranges that overlap belong together. Ranges are joined in short blocks of the line, so
the most popular product of the largest customer is many small groups and not one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.cleaning import DATE_FLOOR, filter_evaluated
from tillroll.operators.running import over_earlier_rows
from tillroll.plans.staging import dedup_invoices, staging_typed
from tillroll.session import materialize

ITEM = ["customer_id", "stock_code"]
BLOCK_UNITS = 256


def sold_and_returned(raw: DataFrame) -> DataFrame:
    """Complete, deduplicated lines with a positive price, dated 2000 or later; returns have negative quantities."""
    complete = (F.col("unit_price") > 0) & (F.col("invoice_ts") >= schemas.ntz_literal(DATE_FLOOR))
    for c in schemas.BUSINESS:
        complete = complete & F.col(c).isNotNull()
    return dedup_invoices(filter_evaluated(staging_typed(raw), complete))


def match_returns(lines: DataFrame) -> DataFrame:
    """Which units each return takes back, from lines as :func:`sold_and_returned` gives them.

    ``lines`` is read twice, so it should be a stored table.

    A return takes back the oldest units of its customer and product that were sold at
    or before its time and are not taken back yet. Rows: customer_id, stock_code,
    return_invoice_no, return_ts, units, and sale_invoice_no, sale_ts, unit_price of the
    sale, which are NULL for units without one. Returns within one invoice and time count as one.
    """
    units = F.col("quantity").cast("bigint")
    sale_price = F.when(F.col("quantity") > 0, F.col("unit_price")).alias("unit_price")
    # Sales come before returns of the same time.
    late = (F.col("quantity") < 0).alias("late")
    # Sales of what a customer never returned take no part, so they are left out before anything is grouped or stored.
    returned = lines.where("quantity < 0").select(*ITEM).distinct()
    events = (
        lines.where("quantity <> 0").join(returned, ITEM, "left_semi")
        .groupBy(*ITEM, "invoice_ts", "invoice_no", sale_price, late)
        .agg(F.sum(F.greatest(units, F.lit(0))).alias("sold"), F.sum(F.greatest(-units, F.lit(0))).alias("returned"))
        .withColumn("month", F.trunc(F.col("invoice_ts").cast("date"), "month"))
    )
    order = ["invoice_ts", "late", "invoice_no", "unit_price"]
    summed = over_earlier_rows(
        materialize(events), ITEM, "month", order,
        {"sold_before": F.col("sold"), "returned_before": F.col("returned")}, F.sum, lambda a, b: a + b,
    ).fillna(0, ["sold_before", "returned_before"])
    ahead = F.col("sold_before") + F.col("sold") - F.col("returned_before") - F.col("returned")
    placed = over_earlier_rows(summed.withColumn("left", ahead), ITEM, "month", order, {"least": F.col("left")}, F.min, F.least)
    # Units without a sale are never taken back later, so the line is used up by that much less.
    missed = lambda *left: -F.least(F.lit(0).cast("bigint"), *left)
    used_before = F.col("returned_before") - missed(F.col("least"))
    used = F.col("returned_before") + F.col("returned") - missed(F.col("least"), F.col("left"))
    placed = materialize(placed.withColumn("used_before", used_before).withColumn("used", used))

    def in_blocks(rows: DataFrame, first: str, last: str) -> DataFrame:
        """One row for each block that the units after ``first`` up to ``last`` lie in."""
        block = lambda unit: F.floor(unit / F.lit(BLOCK_UNITS))
        return rows.where(F.col(last) > F.col(first)).withColumn("block", F.explode(F.sequence(block(F.col(first)), block(F.col(last) - 1))))

    bought = placed.where(~F.col("late")).select(
        *ITEM, F.col("invoice_no").alias("sale_invoice_no"), F.col("invoice_ts").alias("sale_ts"), "unit_price",
        F.col("sold_before").alias("from_unit"), (F.col("sold_before") + F.col("sold")).alias("to_unit"),
    )
    taken = placed.where("late").select(
        *ITEM, F.col("invoice_no").alias("return_invoice_no"), F.col("invoice_ts").alias("return_ts"), "used_before", "used",
        "returned",
    )
    within = F.least("to_unit", "used", (F.col("block") + 1) * BLOCK_UNITS) - F.greatest("from_unit", "used_before", F.col("block") * BLOCK_UNITS)
    matched = (
        in_blocks(taken, "used_before", "used").join(in_blocks(bought, "from_unit", "to_unit"), [*ITEM, "block"])
        .withColumn("units", within.cast("bigint")).where("units > 0")
    )
    columns = [*ITEM, "return_invoice_no", "return_ts", "sale_invoice_no", "sale_ts", "unit_price", "units"]
    alone = taken.withColumn("units", F.col("returned") - (F.col("used") - F.col("used_before"))).where("units > 0")
    return matched.select(columns).unionByName(alone.select(*ITEM, "return_invoice_no", "return_ts", "units"), allowMissingColumns=True)


def returns_to_sales(matches: DataFrame) -> DataFrame:
    """Units and their sale value by return invoice, customer, product and sale invoice."""
    return matches.groupBy("return_invoice_no", *ITEM, "sale_invoice_no").agg(
        F.sum("units").alias("units"), F.sum(F.col("units") * F.col("unit_price")).cast(schemas.MONEY_SUM).alias("sale_amount")
    )


def monthly_net_revenue(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Revenue of each month less what returns, whenever they come, take back of it."""
    month = lambda ts: [F.year(ts).alias("year"), F.month(ts).alias("month")]
    money = lambda c: F.sum(c).cast(schemas.MONEY_SUM)
    amount = F.when(F.col("quantity") > 0, F.col("quantity") * F.col("unit_price"))
    gross = lines.where("quantity <> 0").groupBy(*month("invoice_ts")).agg(money(amount).alias("gross_revenue"))
    taken = matches.where("sale_ts is not null").groupBy(*month("sale_ts")).agg(
        money(F.col("units") * F.col("unit_price")).alias("returned_revenue")
    )
    alone = matches.where("sale_ts is null").groupBy(*month("return_ts")).agg(F.sum("units").alias("unmatched_units"))
    joined = gross.join(taken, ["year", "month"], "left").join(alone, ["year", "month"], "left")
    or_zero = lambda c: F.coalesce(F.col(c), F.lit(0).cast(schemas.MONEY_SUM))
    return joined.select(
        "year", "month", or_zero("gross_revenue").alias("gross_revenue"), or_zero("returned_revenue").alias("returned_revenue"),
        (or_zero("gross_revenue") - or_zero("returned_revenue")).cast("decimal(25,4)").alias("net_revenue"),
        F.coalesce("unmatched_units", F.lit(0).cast("bigint")).alias("unmatched_units"),
    ).orderBy("year", "month")

"""How deliveries changed the revenue of months that had been reported before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.cleaning import line_amount


def revenue_restatements(staging: DataFrame) -> DataFrame:
    """One row per delivery and month whose revenue it changed: the revenue after it, and the change.

    An invoice's revenue belongs to the month of its earliest line. A delivery can add
    lines to an invoice and can date it earlier, which moves all of its revenue. Both are
    running values over the deliveries of an invoice, so nothing is rebuilt: what an
    invoice had before is taken out of its old month, and what it has now goes into the
    new one. A delivery is all rows of one load time. An invoice with two customers raises.
    """
    lines = staging.groupBy("invoice_no", "stock_code", "quantity", "unit_price").agg(F.min("_loaded_at").alias("_loaded_at"))
    amounts = lines.select("invoice_no", "_loaded_at", line_amount("quantity", "unit_price").alias("amount"))
    brought = (
        staging.select("invoice_no", "_loaded_at", "invoice_ts", "customer_id")
        .unionByName(amounts, allowMissingColumns=True)
        .groupBy("invoice_no", "_loaded_at").agg(
            F.min("invoice_ts").alias("invoice_ts"), F.coalesce(F.sum("amount"), F.lit(0)).cast(schemas.MONEY_SUM).alias("amount"),
            F.min("customer_id").alias("customer_id"), F.max("customer_id").alias("other_id"),
        )
    )
    in_time = Window.partitionBy("invoice_no").orderBy("_loaded_at")
    two_customers = F.raise_error(F.concat(F.lit("invoice "), F.col("invoice_no"), F.lit(" has more than one customer")))
    total = F.sum("amount").over(in_time).cast(schemas.MONEY_SUM)
    states = brought.select(
        "invoice_no", "_loaded_at", F.trunc(F.min("invoice_ts").over(in_time).cast("date"), "month").alias("month_start"),
        F.when(F.min("customer_id").over(in_time) == F.max("other_id").over(in_time), total)
        .otherwise(two_customers.cast(schemas.MONEY_SUM)).alias("total"),
    )
    before = lambda c: F.lag(c).over(in_time)
    states = states.withColumn("old_month", before("month_start")).withColumn("old_total", before("total"))
    now = F.struct("month_start", F.col("total").alias("amount"))
    then = F.struct(F.col("old_month").alias("month_start"), (-F.col("old_total")).alias("amount"))
    moved = states.select("_loaded_at", F.inline(F.array(now, then)))
    changes = moved.where("month_start is not null").groupBy("_loaded_at", "month_start").agg(F.sum("amount").alias("change")).where("change <> 0")
    so_far = F.sum("change").over(Window.partitionBy("month_start").orderBy("_loaded_at"))
    return changes.select(
        "_loaded_at", F.year("month_start").alias("year"), F.month("month_start").alias("month"),
        so_far.cast(schemas.MONEY_SUM).alias("revenue"), F.col("change").cast("decimal(25,4)").alias("change"),
    )

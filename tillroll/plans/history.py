"""What deliveries did over time: the history of dimension values, and an account of every landed row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.cleaning import staging_condition
from tillroll.plans.staging import staging_typed


def value_history(staging: DataFrame, entity: str, key: str, value: str, by_rows: bool) -> DataFrame:
    """The periods in which each key had a value, if tables are rebuilt after every delivery.

    After a delivery, a key has the value with the most staged rows so far (only if
    ``by_rows``), then the latest one, then the smallest. A staged row belongs to the
    delivery that brought it first, so counts and times run over the deliveries of a
    key; nothing is rebuilt. Columns: entity, business_key, valid_from, valid_to, value.
    """
    brought = staging.groupBy(key, value, "_loaded_at").agg(F.count(F.lit(1)).alias("n"), F.max("invoice_ts").alias("latest"))
    moments = brought.select(key, "_loaded_at").distinct()
    # A key has few values, so this is about as many rows as were brought.
    states = brought.select(key, value).distinct().join(moments, key).join(brought, [key, value, "_loaded_at"], "left")
    so_far = Window.partitionBy(key, value).orderBy("_loaded_at")
    states = states.withColumn("n", F.sum("n").over(so_far)).withColumn("latest", F.max("latest").over(so_far)).where("n is not null")
    order = [F.col("n").desc()] * by_rows + [F.col("latest").desc(), F.col(value)]
    best = F.row_number().over(Window.partitionBy(key, "_loaded_at").orderBy(*order))
    in_time = Window.partitionBy(key).orderBy("_loaded_at")
    changed = ~F.col(value).eqNullSafe(F.lag(value).over(in_time)) | F.lag("_loaded_at").over(in_time).isNull()
    runs = states.withColumn("best", best).where("best = 1").withColumn("changed", changed).where("changed")
    return runs.select(
        F.lit(entity).alias("entity"), F.col(key).cast("string").alias("business_key"), F.col("_loaded_at").alias("valid_from"),
        F.lead("_loaded_at").over(in_time).alias("valid_to"), F.col(value).alias("value"),
    )


def dimension_history(staging: DataFrame) -> DataFrame:
    """Descriptions of every product and countries of every customer, with the time each was valid."""
    products = value_history(staging, "product", "stock_code", "product_description", by_rows=False)
    return products.unionByName(value_history(staging, "customer", "customer_id", "country", by_rows=True))


def load_audit(raw: DataFrame) -> DataFrame:
    """What became of the landed rows of each file and sheet: rejected, repeated, sent again or staged.

    Copies of a staged row count as repeated if its file is theirs, and as sent again if
    not. Rows are counted by value, file and sheet first; rejected rows have
    no value there, so that they collapse at once.
    """
    place = ["_source_file", "source_sheet"]
    typed = staging_typed(raw).withColumn("valid", F.coalesce(staging_condition(), F.lit(False)))
    valued = [F.when(F.col("valid"), F.col(c)).alias(c) for c in schemas.BUSINESS]
    copies = typed.select("valid", *valued, *schemas.SURVIVOR_ORDER).groupBy("valid", *schemas.BUSINESS, *place).agg(
        F.count(F.lit(1)).alias("n"), F.min("_loaded_at").alias("_loaded_at")
    )
    lineage = F.struct(*schemas.SURVIVOR_ORDER)
    first = F.min(lineage).over(Window.partitionBy("valid", *schemas.BUSINESS))
    traced = copies.withColumn("first", first).withColumn("staged", F.col("valid") & (lineage == F.col("first")))
    same_file = F.col("valid") & (F.col("_source_file") == F.col("first._source_file"))
    number = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    amount = F.sum(F.when(F.col("staged"), F.col("quantity") * F.col("unit_price"))).cast(schemas.MONEY_SUM)
    return traced.groupBy(*place).agg(
        F.sum("n").alias("landed"),
        number(F.when(~F.col("valid"), F.col("n"))).alias("rejected"),
        number(F.when(same_file, F.col("n") - F.col("staged").cast("int"))).alias("repeated"),
        number(F.when(F.col("valid") & ~same_file, F.col("n"))).alias("resent"),
        number(F.col("staged").cast("int")).alias("staged"),
        F.coalesce(amount, F.lit(0).cast(schemas.MONEY_SUM)).alias("staged_amount"),
    )

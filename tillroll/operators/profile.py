"""Source profiling on uncleaned rows.

Distinct counts are two-level group-bys: first by (group, full row), then by
group. Both levels aggregate partially on the map side, so exact copies — even
when one group of copies holds a large share of the rows — shrink before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.parsing import parse_timestamp, trim_spaces


def profile(
    df: DataFrame,
    by: list[str],
    business: list[str],
    ts: F.Column,
    customer: str,
    description: str,
) -> DataFrame:
    """Per group: rows, surplus copies of the business tuple, missing ids and descriptions, date range."""
    per_tuple = df.groupBy(*by, *business).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(ts).alias("_lo"),
        F.max(ts).alias("_hi"),
    )
    return per_tuple.groupBy(*by).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("duplicates"),
        F.sum(F.when(F.col(customer).isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("missing_customer_id"),
        F.sum(F.when(F.col(description).isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias(
            "missing_description"
        ),
        F.min("_lo").alias("date_min"),
        F.max("_hi").alias("date_max"),
    )


def source_profile(raw: DataFrame) -> DataFrame:
    """Profile landed raw text rows per sheet; dates read after trimming spaces, unreadable ones ignored."""
    ts = parse_timestamp(trim_spaces(F.col("invoice_date")))
    out = profile(raw, ["source_sheet"], schemas.RAW_BUSINESS, ts, "customer_id", "description")
    return out.select(
        "source_sheet", "rows", "duplicates", "missing_customer_id", "missing_description",
        F.col("date_min").cast(schemas.NTZ), F.col("date_max").cast(schemas.NTZ),
    ).orderBy("source_sheet")


def cross_sheet_duplicates(raw: DataFrame) -> DataFrame:
    """Raw business tuples (exact text, NULL equal) that occur in two or more sheets."""
    # Copies of a tuple come from few sheets, so the sheets of each are collected in the shuffle that counts them.
    return (
        raw.groupBy(*schemas.RAW_BUSINESS)
        .agg(F.size(F.collect_set("source_sheet")).alias("sheets"), F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("sheets") >= 2)
    )

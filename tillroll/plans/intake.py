"""Intake of workbooks from a folder that people save into by hand.

One damaged or wrongly laid out file must not keep the others from landing, and a
file saved twice must not count twice. Each distinct content is decoded once into
an intermediate table, since only a file read to its end is known to be sound;
the rows of sound files then become the raw layer table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.warehouse import RAW_TABLE
from tillroll.session import discard, materialize
from tillroll.sources import workbook
from tillroll.sources.layers import TableStore

LANDED, REPEATED = "landed", "repeated"
REPORT_TABLE = "workbook_intake"
QUARANTINE_TABLE = "workbook_quarantine"


def land_sound_workbooks(files: DataFrame, store: TableStore, loaded_at: dt.datetime) -> DataFrame:
    """Replace the raw layer table by the rows of all sound workbooks; returns path, status and rows of every file.

    ``files`` has ``path`` (unique), ``modification_time`` and ``content``. The status is
    the first that holds: ``unreadable`` (no complete workbook), ``missing_columns`` (a sheet
    with values lacks a header), ``repeated`` (the same bytes as an earlier file; the smaller
    path is earlier at equal times) or ``landed``. Files that didn't land are kept with their
    status in the quarantine table. One commit publishes raw rows, quarantine and report.
    """
    files = files.withColumn("content", F.coalesce("content", F.lit(b"")))
    known = materialize(files.select("path", "modification_time", F.sha2("content", 256).alias("digest")))
    first = known.groupBy("digest").agg(F.min(F.struct("modification_time", "path")).getField("path").alias("first"))
    decoded = materialize(workbook.try_decode(files.join(first, F.col("path") == F.col("first"), "left_semi")))

    outcome = decoded.groupBy(F.col("path").alias("first")).agg(
        F.max("fault").alias("fault"), F.count_if(F.col("row_index") > 0).alias("read")
    )
    status = F.coalesce("fault", F.when(F.col("path") == F.col("first"), LANDED).otherwise(REPEATED))
    report = materialize(
        known.join(first, "digest").join(outcome, "first", "left").withColumn("status", status)
        .select("path", "status", F.when(F.col("status") == LANDED, F.coalesce("read", F.lit(0))).otherwise(0).alias("rows"))
    )
    refused = report.where(F.col("status") != LANDED).select("path", "status")
    store.publish(
        {
            ("raw", RAW_TABLE): workbook.raw_rows(decoded.join(refused, "path", "left_anti"), loaded_at),
            ("raw", QUARANTINE_TABLE): files.join(refused, "path"),
            ("raw", REPORT_TABLE): report,
        }
    )
    for table in (known, decoded, report):
        discard(table)
    return store.read("raw", REPORT_TABLE)

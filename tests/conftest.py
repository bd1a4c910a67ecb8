from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tillroll import schemas


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


LOADED_AT = dt.datetime(2026, 1, 1)

# Made-up invoice lines for the test: one row per parsing, survivorship or
# grain rule. Columns: sheet, invoice, stock code, description, quantity,
# invoice date, price, customer id, country.
GOLDEN = [
    ("S1", "1001", "A1", "MUG", "2", "2009-12-31 10:00:00", "2.50", "1", "UK"),
    ("S2", "1001", "A1", "MUG", "2", "2009-12-31 10:00:00", "2.50", "1", "UK"),
    ("S1", " 1001 ", "A1", "MUG ", "02", "2009-12-31 10:00:00", "2.5", "1.0", "UK"),
    ("S1", "1001", "A1", "MUG RED", "2", "2009-12-31 10:01:00", "2.5", "1", "UK"),
    ("S1", "1001", "B2", "LAMP", "1", "2010-01-01 00:01:00", "10", "1", "UK"),
    ("S1", "1002", "A1", "MUG BLUE", "4", "2010-01-03 09:00:00", "2.5", "1", "France"),
    ("S1", "1003", "B2", "LAMP", "1", "2010-01-02 09:00:00", "10", "2", "Italy"),
    ("S1", "1003", "B2", "LAMP", "1", "2010-01-02 09:00:00", "10", "2", "Italy"),
    ("S2", "1004", "B2", "LAMP", "3", "2010-03-01 09:00:00", "10", "2", "Spain"),
    ("S2", "1005", "C3", "PEN", "1", "2010-03-02 12:00:00", "0.00005", "3", "Norway"),
    ("S2", "1006", "C3", "PEN XL", "1", "2010-03-02 12:00:00", "1.25", "3", "Austria"),
    ("S2", "C1007", "A1", "MUG", "-1", "2010-03-03 09:00:00", "2.5", "1", "UK"),
    ("S2", "1008", "A1", "MUG", "1", "2010-03-03 09:00:00", "0.00004", "1", "UK"),
    ("S2", "1009", "A1", "MUG", "2.0", "2010-03-03 09:00:00", "2.5", "1", "UK"),
    ("S2", "1010", "A1", "MUG", "1", "2010-03-03 09:00:00", "1e3", "1", "UK"),
    ("S2", "1011", "A1", "MUG", "1", "2010-03-03 09:00:00", "2.5", None, "UK"),
    ("S2", "1012", "A1", "MUG", "1", "2010-03-03 09:00:00", "2.5", "4.00", "UK"),
    ("S2", "1013", "A1", "   ", "1", "2010-03-03 09:00:00", "2.5", "1", "UK"),
    ("S2", "1014", "A1", None, "1", "2010-03-03 09:00:00", "2.5", "1", "UK"),
    ("S2", "1015", "A1", "MUG", "1", "1999-12-31 23:59:59", "2.5", "1", "UK"),
    ("S2", "1016", "A1", "MUG", "1", None, "2.5", "1", "UK"),
]


def raw_frame(spark, rows, loaded_at=LOADED_AT, source_file="fixture.xlsx"):
    """Raw-layer rows from (sheet, eight business values) tuples."""
    data = [(*r[1:], r[0], loaded_at, source_file) for r in rows]
    return spark.createDataFrame(data, schemas.RAW)


@pytest.fixture()
def golden(spark):
    return raw_frame(spark, GOLDEN)

"""Explicit schemas for every stored layer table.

Column order is output order. All money is exact decimal, all times are
timestamps without time zone, so results never depend on a session's zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

NTZ = T.TimestampNTZType()
PRICE = T.DecimalType(12, 4)
AMOUNT = T.DecimalType(14, 4)
MONEY_SUM = T.DecimalType(24, 4)

# The eight business columns of a landed invoice line, as raw text.
RAW_BUSINESS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
]

# The same eight columns once typed for staging.
BUSINESS = [
    "invoice_no",
    "stock_code",
    "product_description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
]

LINEAGE = ["_loaded_at", "_source_file"]

# Survivor order when copies of one business tuple meet.
SURVIVOR_ORDER = ["_loaded_at", "_source_file", "source_sheet"]

# Workbook header text -> raw column name.
HEADER_TO_RAW = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}

# Raw column name -> staging column name.
RAW_TO_STAGING = dict(zip(RAW_BUSINESS, BUSINESS))


def _struct(fields: list[tuple[str, T.DataType]], nullable: bool = True) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t in fields])


RAW = _struct(
    [(c, T.StringType()) for c in RAW_BUSINESS]
    + [("source_sheet", T.StringType()), ("_loaded_at", NTZ), ("_source_file", T.StringType())]
)

STAGING = _struct(
    [
        ("invoice_no", T.StringType()),
        ("stock_code", T.StringType()),
        ("product_description", T.StringType()),
        ("quantity", T.IntegerType()),
        ("invoice_ts", NTZ),
        ("unit_price", PRICE),
        ("customer_id", T.IntegerType()),
        ("country", T.StringType()),
        ("source_sheet", T.StringType()),
        ("_loaded_at", NTZ),
        ("_source_file", T.StringType()),
    ]
)

SHEET_ROWS = _struct(
    [
        ("invoice_no", T.StringType()),
        ("stock_code", T.StringType()),
        ("product_description", T.StringType()),
        ("quantity", T.LongType()),
        ("invoice_ts", NTZ),
        ("unit_price", T.DoubleType()),
        ("customer_id", T.DoubleType()),
        ("country", T.StringType()),
        ("source_sheet", T.StringType()),
        ("_loaded_at", NTZ),
        ("_source_file", T.StringType()),
    ]
)

DIRECT_STAGING = _struct(
    [
        ("invoice_no", T.StringType()),
        ("stock_code", T.StringType()),
        ("product_description", T.StringType()),
        ("quantity", T.LongType()),
        ("invoice_ts", NTZ),
        ("unit_price", T.DoubleType()),
        ("customer_id", T.IntegerType()),
        ("country", T.StringType()),
        ("source_sheet", T.StringType()),
        ("_loaded_at", NTZ),
        ("_source_file", T.StringType()),
    ]
)

WORKBOOK_FILES = _struct(
    [
        ("path", T.StringType()),
        ("modification_time", T.TimestampType()),
        ("length", T.LongType()),
        ("content", T.BinaryType()),
    ]
)

_LIN = [("_loaded_at", NTZ), ("_source_file", T.StringType())]

COUNTRIES = _struct([("country_id", T.IntegerType()), ("country_name", T.StringType())] + _LIN)
CUSTOMERS = _struct([("customer_id", T.IntegerType()), ("country_id", T.IntegerType())] + _LIN)
PRODUCTS = _struct(
    [
        ("product_id", T.IntegerType()),
        ("stock_code", T.StringType()),
        ("product_description", T.StringType()),
    ]
    + _LIN
)
INVOICES = _struct(
    [("invoice_no", T.StringType()), ("customer_id", T.IntegerType()), ("invoice_ts", NTZ)] + _LIN
)
INVOICE_LINES = _struct(
    [
        ("invoice_line_id", T.LongType()),
        ("invoice_no", T.StringType()),
        ("product_id", T.IntegerType()),
        ("quantity", T.IntegerType()),
        ("unit_price", PRICE),
        ("line_amount", AMOUNT),
    ]
    + _LIN
)
D_DATES = _struct(
    [
        ("date_id", T.IntegerType()),
        ("full_date", T.DateType()),
        ("year", T.ShortType()),
        ("quarter", T.ShortType()),
        ("month", T.ShortType()),
        ("day", T.ShortType()),
        ("week", T.ShortType()),
    ]
    + _LIN
)
D_CUSTOMERS = _struct(
    [
        ("customer_id", T.IntegerType()),
        ("country_name", T.StringType()),
        ("first_invoice_date", T.DateType()),
    ]
    + _LIN
)
D_PRODUCTS = PRODUCTS
F_TRANSACTIONS = _struct(
    [
        ("transaction_id", T.LongType()),
        ("invoice_no", T.StringType()),
        ("customer_id", T.IntegerType()),
        ("product_id", T.IntegerType()),
        ("date_id", T.IntegerType()),
        ("quantity", T.IntegerType()),
        ("unit_price", PRICE),
        ("revenue", AMOUNT),
    ]
    + _LIN
)
DIRECT_FACT = _struct(
    [
        ("transaction_id", T.LongType()),
        ("invoice_no", T.StringType()),
        ("customer_id", T.IntegerType()),
        ("product_id", T.IntegerType()),
        ("date_id", T.IntegerType()),
        ("quantity", T.LongType()),
        ("unit_price", T.DoubleType()),
        ("revenue", T.DoubleType()),
    ]
    + _LIN
)

REPORT = _struct(
    [
        ("table_name", T.StringType()),
        ("constraint_name", T.StringType()),
        ("kind", T.StringType()),
        ("violations", T.LongType()),
    ]
)


def ntz_literal(value):
    """A timestamp_ntz literal for a naive datetime, built from its text so no time zone applies."""
    from pyspark.sql import functions as F

    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(NTZ)


def conform(df, schema: T.StructType):
    """Select, order and cast columns to a target schema; extra columns are dropped."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

"""Guarded text parsers used when raw text is typed for staging.

Every parser is a built-in Column expression, so it stays inside whole-stage
code generation. A guard decides whether text is eligible at all; the cast that
follows can still fail (out of range, impossible date) and then yields NULL.
``*_cast_failed`` expressions report exactly those guard-passing failures for
the strict staging check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Staging guard patterns. Java's `$` would also match before a final newline,
# so each pattern ends in `\z` (end of input).
INT_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
ID_PATTERN = r"^[0-9]+(\.0)?\z"
# Invoice time as yyyy-MM-dd HH:mm with optional :ss.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip U+0020 spaces at both ends; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    return F.nullif(trim_spaces(c), F.lit(""))


def parse_int(text: Column) -> Column:
    """Integer when the (already trimmed) text is an optionally signed digit run that fits int."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast(T.IntegerType()))


def parse_int_failed(text: Column) -> Column:
    return text.rlike(INT_PATTERN) & text.try_cast(T.IntegerType()).isNull()


def parse_decimal(text: Column, precision: int = 12, scale: int = 4) -> Column:
    """Plain decimal text rounded half away from zero to ``scale``; NULL when it does not fit."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(T.DecimalType(precision, scale)))


def parse_decimal_failed(text: Column, precision: int = 12, scale: int = 4) -> Column:
    return text.rlike(DECIMAL_PATTERN) & text.try_cast(T.DecimalType(precision, scale)).isNull()


def _id_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\.0\z", "")


def parse_id(text: Column) -> Column:
    """Customer number written as digits, optionally followed by `.0`, as int."""
    return F.when(text.rlike(ID_PATTERN), _id_digits(text).try_cast(T.IntegerType()))


def parse_id_failed(text: Column) -> Column:
    return text.rlike(ID_PATTERN) & _id_digits(text).try_cast(T.IntegerType()).isNull()


def parse_timestamp(text: Column) -> Column:
    """`yyyy-MM-dd HH:mm[:ss]` as timestamp_ntz, NULL when unreadable.

    Read as a time without zone, so the session time zone can never shift a value.
    """
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast(T.TimestampNTZType()))


def parse_timestamp_failed(text: Column) -> Column:
    """Non-empty text that does not read as an invoice time."""
    return text.isNotNull() & parse_timestamp(text).isNull()

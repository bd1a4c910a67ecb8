"""Staging layer: typed, deduplicated, complete invoice lines.

Filters read only business columns, so they commute with deduplication by the
business tuple; they run first and shrink the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll import schemas
from tillroll.operators import cleaning
from tillroll.operators.quality import ConstraintViolation
from tillroll.operators.survivorship import deduplicate


class StrictTypingError(ConstraintViolation):
    """Values passed a staging guard but could not be typed."""


def staging_typed(raw: DataFrame) -> DataFrame:
    """Every raw row typed under the staging guards, one output row per input row."""
    return cleaning.type_raw(raw)


def staging_dedup(typed: DataFrame) -> DataFrame:
    """One row per business tuple: the copy with the least (_loaded_at, _source_file, source_sheet)."""
    return deduplicate(typed, schemas.BUSINESS, schemas.SURVIVOR_ORDER)


def dedup_invoices(typed: DataFrame) -> DataFrame:
    """:func:`staging_dedup` for rows that all have an invoice number.

    Copies of a line share its invoice, so whole invoices move together. Their lines
    repeat most values and take a fraction of the space when they stay side by side.
    """
    return staging_dedup(typed.repartition("invoice_no"))


def staging_clean(raw: DataFrame) -> DataFrame:
    """Typed, filtered and deduplicated staging rows (lenient: untypable values drop their row)."""
    return dedup_invoices(cleaning.staging_filters(staging_typed(raw)))


def strict_check(raw: DataFrame) -> DataFrame:
    """Guard-passing values that cannot be typed, per column (four rows)."""
    return cleaning.strict_failures(raw)


def enforce_strict(raw: DataFrame) -> None:
    """Raise :class:`StrictTypingError` when any strict count is above zero."""
    bad = [(r.column_name, r.failures) for r in strict_check(raw).collect() if r.failures]
    if bad:
        raise StrictTypingError([("raw", c, "typing", n) for c, n in bad])


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Every raw row that cannot enter staging, unchanged, with the first rule it breaks."""
    return cleaning.rejects(raw)

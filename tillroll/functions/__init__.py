"""Column-level functions: guarded parsers and calendar expressions."""

from tillroll.functions.calendar import (
    date_from_key,
    date_key,
    iso_day_of_week,
    iso_week,
    iso_year,
    month_start,
    months_between_starts,
)
from tillroll.functions.parsing import (
    blank_to_null,
    parse_decimal,
    parse_id,
    parse_int,
    parse_timestamp,
    trim_spaces,
)

__all__ = [
    "blank_to_null",
    "date_from_key",
    "date_key",
    "iso_day_of_week",
    "iso_week",
    "iso_year",
    "month_start",
    "months_between_starts",
    "parse_decimal",
    "parse_id",
    "parse_int",
    "parse_timestamp",
    "trim_spaces",
]

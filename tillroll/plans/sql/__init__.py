"""Reference SQL (DuckDB dialect) stating what each query returns.

``warehouse_views.sql`` defines every layer over the raw ``invoice_rows`` table
as common table expressions, ``direct_views.sql`` the direct build over
``sheet_rows``; ``<query>.sql`` is that query's final select.
Tests run them in DuckDB over the same Parquet tables and compare results with
the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.endswith("_views"))

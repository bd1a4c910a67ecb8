"""The whole warehouse: staging, normalized layer and marts, validated and published.

:class:`Warehouse` builds the layers lazily from a raw DataFrame and
materializes the shared intermediates once (staging is read by all five ODS
builders; invoices by three marts), so later actions never rerun cleaning.
The ``*_build`` functions validate every declared constraint *before* writing
and publish through a :class:`~tillroll.sources.layers.TableStore`, so a failed
run leaves the previously published tables in place.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import quality
from tillroll.operators.cleaning import DATE_FLOOR
from tillroll.plans import marts as marts_plan
from tillroll.plans import ods as ods_plan
from tillroll.plans import staging as staging_plan
from tillroll.session import discard, materialize
from tillroll.sources import workbook
from tillroll.sources.layers import SourceMissing, TableStore, new_run_id, path_exists

RAW_TABLE = "raw_invoice_lines"
STAGING_TABLE = "stg_invoice_lines"
# Where the commit record of a run lists the folders of its exported marts.
EXPORT_LAYER = "exports"
QUARANTINE_TABLE = "rejected_invoice_lines"


def staging_specs() -> list[quality.TableSpec]:
    floor = schemas.ntz_literal(DATE_FLOOR)
    return [
        quality.TableSpec(
            STAGING_TABLE,
            [c for c in schemas.STAGING.fieldNames() if c != "source_sheet"],
            checks={
                "quantity_positive": F.col("quantity") > 0,
                "unit_price_positive": F.col("unit_price") > 0,
                "invoice_ts_range": F.col("invoice_ts") >= floor,
            },
        )
    ]


# Tables whose dense keys were assigned over a checkpoint, so they are stored already.
KEYED_TABLES = frozenset(["countries", "products"])


def _materialize_unkeyed(layer: str, name: str, df: DataFrame) -> DataFrame:
    return df if name in KEYED_TABLES else materialize(df)


class Warehouse:
    """Lazily built layers of one run over one raw input.

    Each table is built on first use and passed through ``sink`` once, which
    persists it and returns the stored copy (by default a Parquet table in the
    checkpoint folder), so no table is computed twice and tables a caller never
    touches are never computed.
    """

    def __init__(self, raw: DataFrame, loaded_at: dt.datetime, strict: bool = False, sink=None):
        self.raw = raw
        self.loaded_at = loaded_at
        self.strict = strict
        self._sink = sink or _materialize_unkeyed

    @cached_property
    def staging(self) -> DataFrame:
        if self.strict:
            staging_plan.enforce_strict(self.raw)
        return self._sink("staging", STAGING_TABLE, staging_plan.staging_clean(self.raw))

    @cached_property
    def countries(self) -> DataFrame:
        return self._sink("ods", "countries", ods_plan.countries(self.staging))

    @cached_property
    def customers(self) -> DataFrame:
        return self._sink("ods", "customers", ods_plan.customers(self.staging, self.countries))

    @cached_property
    def products(self) -> DataFrame:
        return self._sink("ods", "products", ods_plan.products(self.staging))

    @cached_property
    def invoices(self) -> DataFrame:
        return self._sink("ods", "invoices", ods_plan.invoices(self.staging))

    @cached_property
    def numbered_lines(self) -> DataFrame:
        """Invoice lines for a single reader: numbered in a stored table, but not stored once more with their products."""
        return ods_plan.invoice_lines(self.staging, self.products)

    @cached_property
    def invoice_lines(self) -> DataFrame:
        return self._sink("ods", "invoice_lines", self.numbered_lines)

    @cached_property
    def d_dates(self) -> DataFrame:
        return self._sink("marts", "d_dates", marts_plan.d_dates(self.invoices, self.loaded_at))

    @cached_property
    def d_customers(self) -> DataFrame:
        return self._sink("marts", "d_customers", marts_plan.d_customers(self.customers, self.countries, self.invoices))

    @cached_property
    def d_products(self) -> DataFrame:
        return marts_plan.d_products(self.products)

    @cached_property
    def f_transactions(self) -> DataFrame:
        return self._sink("marts", "f_transactions", marts_plan.f_transactions(self.invoice_lines, self.invoices))

    @cached_property
    def sales(self) -> DataFrame:
        """The fact without ids of lines and products, for metrics that return none."""
        return self._sink("marts", "sales", marts_plan.sales(self.staging, self.invoices))

    @property
    def ods(self) -> "_Lazy":
        return _Lazy(self, ["countries", "customers", "products", "invoices", "invoice_lines"])

    @property
    def marts(self) -> "_Lazy":
        return _Lazy(self, ["d_dates", "d_customers", "d_products", "f_transactions"])

    def fact(self) -> DataFrame:
        """The fact for a single reader: neither it nor its lines are stored, and the lines come grouped by invoice."""
        return marts_plan.f_transactions(self.numbered_lines, self.invoices)

    def dates(self) -> DataFrame:
        return self.d_dates

    def constraint_report(self) -> DataFrame:
        """Violation counts of every declared constraint of staging, ODS and marts."""
        tables = {STAGING_TABLE: self.staging, **dict(self.ods.items()), **dict(self.marts.items())}
        specs = staging_specs() + ods_plan.specs() + marts_plan.specs()
        return quality.validate(tables, specs)


class _Lazy:
    """Read-only mapping view of some of a warehouse's tables, built on access."""

    def __init__(self, wh: Warehouse, names: list[str]):
        self._wh, self._names = wh, names

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return getattr(self._wh, name)

    def keys(self):
        return list(self._names)

    def items(self):
        return [(n, self[n]) for n in self._names]

    def __iter__(self):
        return iter(self._names)

    def __len__(self):
        return len(self._names)


class Run:
    """Tables of some layers, each written once into the store and current only after :meth:`publish`."""

    def __init__(self, store: TableStore, layers: set[str], run_id: str | None = None):
        self.store, self.layers, self.run_id = store, layers, run_id or new_run_id()
        self.written: dict[tuple[str, str], str] = {}

    def sink(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return its stored copy; tables of other layers are only kept for this run."""
        if layer not in self.layers:
            return _materialize_unkeyed(layer, name, df)
        path = self.written[(layer, name)] = self.store.write(self.run_id, layer, name, df)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def publish(self, more: list[tuple[str, str, str, int]] = ()) -> dict[tuple[str, str], int]:
        """Commit all written tables, and ``more`` entries, in one step; returns the rows of each table."""
        counts = _row_counts(self.store.spark, self.written)
        self.store.commit(self.run_id, [(*key, path, counts[key]) for key, path in self.written.items()] + list(more))
        return counts


def _by_table(spark, counts: dict[tuple[str, str], int]) -> DataFrame:
    return spark.createDataFrame([(name, rows) for (_, name), rows in counts.items()], "table_name string, rows bigint")


def ods_build(raw: DataFrame, store: TableStore, loaded_at: dt.datetime) -> DataFrame:
    """Build, validate and publish the five normalized tables together."""
    run = Run(store, {"ods"})
    wh = Warehouse(raw, loaded_at, sink=run.sink)
    quality.enforce(quality.validate(dict(wh.ods.items()), ods_plan.specs()))
    return _by_table(raw.sparkSession, run.publish())


def marts_build(ods, store: TableStore, loaded_at: dt.datetime) -> DataFrame:
    """Build, validate and publish the four marts together from a normalized layer."""
    run = Run(store, {"marts"})
    built = {n: run.sink("marts", n, df) for n, df in marts_plan.build(dict(ods.items()), loaded_at).items()}
    quality.enforce(quality.validate(built, marts_plan.specs()))
    return _by_table(store.spark, run.publish())


def export_marts(marts: dict[str, DataFrame], exports: TableStore, run_id: str | None = None) -> DataFrame:
    """Write the four marts as Snappy Parquet, one folder per table, in their declared types."""
    out = exports.publish({("marts", n): df for n, df in dict(marts.items()).items()}, run_id)
    return out.select("table_name", "rows")


def warehouse_build(
    raw: DataFrame,
    store: TableStore,
    exports: TableStore,
    loaded_at: dt.datetime,
    strict: bool = True,
    run_id: str | None = None,
    extra: dict[tuple[str, str], DataFrame] | None = None,
) -> DataFrame:
    """Stage strictly, build ODS and marts, validate everything, then publish and export.

    Every table is written once into this run's version folders, and later
    layers are built from those stored copies (staging reads the stored raw
    table). ``extra`` tables, such as a source profile, are written first. The
    exports are written under the root of ``exports``.

    Constraints are checked on the stored copies, and only then does one commit
    record of ``store`` make all of it current, so a failure publishes nothing
    and earlier output stays. That record names the folders of the exports in
    the layer ``exports``. Returns (layer, table_name, rows) for the eleven
    warehouse tables.
    """
    run = Run(store, {"raw", "staging", "ods", "marts", *(layer for layer, _ in extra or {})}, run_id)
    for (layer, name), df in (extra or {}).items():
        run.sink(layer, name, df)
    wh = Warehouse(run.sink("raw", RAW_TABLE, raw), loaded_at, strict=strict, sink=run.sink)
    counts = publish_checked(run, wh, exports)
    return raw.sparkSession.createDataFrame(
        [(layer, name, rows) for (layer, name), rows in counts.items() if (layer, name) not in (extra or {})],
        "layer string, table_name string, rows bigint",
    )


def publish_checked(run: Run, wh: Warehouse, exports: TableStore) -> dict[tuple[str, str], int]:
    """Build all tables of ``wh``, check every constraint, export the marts and make everything current in one step."""
    report = wh.constraint_report()
    run.sink("marts", "d_products", wh.d_products)
    quality.enforce(report)
    return run.publish(exports.prepare({(EXPORT_LAYER, n): df for n, df in wh.marts.items()}, run.run_id))


def _row_counts(spark, written: dict[tuple[str, str], str]) -> dict[tuple[str, str], int]:
    """Row counts of stored tables, all in one job."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows"
        )
        for (layer, name), path in written.items()
    ]
    rows = reduce(lambda a, b: a.unionByName(b), parts).collect()
    return {(r.layer, r.table_name): int(r.rows) for r in rows}


def staging_build(raw: DataFrame, store: TableStore, strict: bool = False) -> DataFrame:
    """Build staging, check NOT NULL and the three row rules, then publish it; returns the published table."""
    run = Run(store, {"staging"})
    wh = Warehouse(raw, dt.datetime(1970, 1, 1), strict=strict, sink=run.sink)
    quality.enforce(quality.validate({STAGING_TABLE: wh.staging}, staging_specs()))
    run.publish()
    return store.read("staging", STAGING_TABLE, schemas.STAGING)


def quarantine_rejects(raw: DataFrame, store: TableStore) -> DataFrame:
    """Write every raw row that cannot enter staging, with its reason, to the quarantine table."""
    store.publish({("staging", QUARANTINE_TABLE): staging_plan.staging_rejects(raw)})
    return store.read("staging", QUARANTINE_TABLE)


def land_raw(files: DataFrame, store: TableStore, loaded_at: dt.datetime) -> DataFrame:
    """Decode every sheet of every workbook and publish the result as the whole raw layer table.

    The table is replaced, never appended to; returns the published table read back.
    """
    store.publish({("raw", RAW_TABLE): workbook.ingest(files, loaded_at)})
    return store.read("raw", RAW_TABLE, schemas.RAW)


def land_raw_folder(spark, folder: str, store: TableStore, loaded_at: dt.datetime) -> DataFrame:
    """Land all ``.xlsx`` files of a folder; fails before any write when the folder is missing."""
    if not path_exists(spark, folder):
        raise SourceMissing(f"source folder {folder} does not exist")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return land_raw(files, store, loaded_at)


def warehouse_run(
    files: DataFrame, store: TableStore, exports: TableStore, loaded_at: dt.datetime, strict: bool = True
) -> DataFrame:
    """Profile the delivered workbooks, land them as raw rows, then build, validate, publish and export.

    The workbooks are decoded once, into an intermediate table. The profile (it gates
    nothing) and the landed raw rows are written first and committed together with every
    other layer, so a failed check replaces nothing. Returns the (layer, table_name, rows)
    of the warehouse build.
    """
    decoded = materialize(workbook.decode(files))
    try:
        return warehouse_build(
            workbook.raw_rows(decoded, loaded_at),
            store,
            exports,
            loaded_at,
            strict=strict,
            extra={("profile", "workbook_profile"): workbook.profile_decoded(decoded)},
        )
    finally:
        discard(decoded)

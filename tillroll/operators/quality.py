"""Declared constraints re-expressed as validation jobs.

Parquet tables do not enforce keys, checks or NOT NULL, so each constraint is
a query that counts violating rows. Every check returns rows of
``(table_name, constraint_name, kind, violations)``; reports union by name, and
:func:`enforce` raises when any count is above zero. Row-level checks of one
table run as a single aggregate pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas


class ConstraintViolation(RuntimeError):
    """Raised when a validated table breaks a declared constraint."""

    def __init__(self, failures: list[tuple[str, str, str, int]]):
        self.failures = failures
        lines = ", ".join(f"{t}.{c} ({k}): {v}" for t, c, k, v in failures)
        super().__init__(f"constraint violations: {lines}")


def _report(df: DataFrame, table: str, items: list[tuple[str, str, Column]]) -> DataFrame:
    """One aggregate pass over ``df`` counting each (name, kind, violating-row predicate)."""
    if not items:
        return df.sparkSession.createDataFrame([], schemas.REPORT)
    counts = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(items)])
    rows = ", ".join(f"'{name}', '{kind}', c{i}" for i, (name, kind, _) in enumerate(items))
    return counts.selectExpr(
        f"'{table}' as table_name",
        f"stack({len(items)}, {rows}) as (constraint_name, kind, violations)",
    ).select("table_name", "constraint_name", "kind", F.col("violations").cast("bigint"))


def check_not_null(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Rows where each required column is NULL."""
    return _report(df, table, [(c, "not_null", F.col(c).isNull()) for c in cols])


def check_rows(df: DataFrame, table: str, predicates: dict[str, Column]) -> DataFrame:
    """Rows where a rule is false; a rule on a NULL value is not false and passes."""
    return _report(df, table, [(n, "check", ~p) for n, p in predicates.items()])


def _duplicate_rows() -> Column:
    return F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint")


def check_unique(df: DataFrame, table: str, cols: list[str], name: str | None = None) -> DataFrame:
    """Rows whose full key occurs more than once; rows with a NULL key column are skipped."""
    keyed = df.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return keyed.agg(_duplicate_rows().alias("violations")).select(
        F.lit(table).alias("table_name"),
        F.lit(name or ",".join(cols)).alias("constraint_name"),
        F.lit("unique").alias("kind"),
        "violations",
    )


def check_primary_key(df: DataFrame, table: str, cols: list[str], name: str | None = None) -> DataFrame:
    """Rows with a NULL key column plus rows whose key occurs more than once."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    keyed = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"), F.max(any_null).alias("_null"))
    return keyed.agg(
        F.coalesce(
            F.sum(F.when(F.col("_null") | (F.col("_n") > 1), F.col("_n"))), F.lit(0)
        ).cast("bigint").alias("violations")
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(name or ",".join(cols)).alias("constraint_name"),
        F.lit("primary_key").alias("kind"),
        "violations",
    )


@dataclass(frozen=True)
class ForeignKey:
    """Columns of a table whose values must occur in a parent table."""

    cols: list[str]
    parent: DataFrame
    parent_cols: list[str]
    name: str


def check_foreign_keys(child: DataFrame, table: str, keys: list[ForeignKey]) -> DataFrame:
    """Child rows with a non-NULL key that no parent row has, one report row per foreign key.

    One scan serves all foreign keys of a table: each row gives its value of every key,
    as text, and values are counted before anything moves, so a key that holds a large
    share of the child rows reaches the anti-join as a single row.
    """
    value = lambda cols: F.array(*[F.col(c).cast("string") for c in cols])
    present = lambda cols: reduce(Column.__and__, [F.col(c).isNotNull() for c in cols])
    tagged = F.array(*[F.when(present(k.cols), F.struct(F.lit(i).alias("key"), value(k.cols).alias("value"))) for i, k in enumerate(keys)])
    counted = child.select(F.explode(tagged).alias("k")).where("k is not null").groupBy("k.key", "k.value").agg(F.count(F.lit(1)).alias("_n"))
    parents = [k.parent.select(F.lit(i).alias("key"), value(k.parent_cols).alias("value")) for i, k in enumerate(keys)]
    orphans = counted.join(reduce(DataFrame.union, parents), ["key", "value"], "left_anti")
    sums = orphans.agg(*[F.coalesce(F.sum(F.when(F.col("key") == i, F.col("_n"))), F.lit(0)).alias(f"c{i}") for i in range(len(keys))])
    rows = ", ".join(f"'{k.name}', c{i}" for i, k in enumerate(keys))
    return sums.selectExpr(f"stack({len(keys)}, {rows}) as (constraint_name, violations)").select(
        F.lit(table).alias("table_name"), "constraint_name", F.lit("foreign_key").alias("kind"), F.col("violations").cast("bigint")
    )


def check_foreign_key(
    child: DataFrame,
    table: str,
    cols: list[str],
    parent: DataFrame,
    parent_cols: list[str] | None = None,
    name: str | None = None,
) -> DataFrame:
    """Child rows with a non-NULL key that no parent row has."""
    return check_foreign_keys(child, table, [ForeignKey(cols, parent, parent_cols or cols, name or ",".join(cols))])


def union_reports(reports: list[DataFrame]) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def enforce(report: DataFrame) -> DataFrame:
    """Raise :class:`ConstraintViolation` when any count is above zero; return the report rows."""
    rows = report.collect()
    failures = [(r.table_name, r.constraint_name, r.kind, r.violations) for r in rows if r.violations]
    if failures:
        raise ConstraintViolation(failures)
    return report.sparkSession.createDataFrame(rows, schemas.REPORT)


@dataclass
class TableSpec:
    """Declared constraints of one stored table."""

    name: str
    not_null: list[str] = field(default_factory=list)
    primary_key: list[str] | None = None
    unique: list[list[str]] = field(default_factory=list)
    foreign_keys: list[tuple[list[str], str, list[str]]] = field(default_factory=list)
    checks: dict[str, Column] = field(default_factory=dict)


def validate(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """Report for every declared constraint of the given tables."""
    reports = []
    for spec in specs:
        df = tables[spec.name]
        reports.append(
            _report(
                df,
                spec.name,
                [(c, "not_null", F.col(c).isNull()) for c in spec.not_null]
                + [(n, "check", ~p) for n, p in spec.checks.items()],
            )
        )
        if spec.primary_key:
            reports.append(check_primary_key(df, spec.name, spec.primary_key))
        for u in spec.unique:
            reports.append(check_unique(df, spec.name, u))
        if spec.foreign_keys:
            keys = [ForeignKey(cols, tables[p], parent_cols, f"{','.join(cols)}->{p}") for cols, p, parent_cols in spec.foreign_keys]
            reports.append(check_foreign_keys(df, spec.name, keys))
    return union_reports(reports)

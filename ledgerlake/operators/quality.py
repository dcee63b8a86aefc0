"""Declared data tests on a table.  A test passes when it returns no rows.

``run_checks`` evaluates several tests in one job: the not-null and
accepted-values tests are conditional counts in a single aggregation, and each
uniqueness test is one grouped count; the results are unioned into one report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value held by two or more rows, with its number of rows."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (row, column) pair where the column is NULL, naming the column first."""
    out = None
    for c in columns:
        broken = df.where(F.col(c).isNull()).select(F.lit(c).alias("failed_column"), *df.columns)
        out = broken if out is None else out.unionByName(broken)
    return out


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Each non-NULL value outside the accepted list, compared byte for byte, with its count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


@dataclass(frozen=True)
class Check:
    kind: str  # "unique", "not_null" or "accepted_values"
    column: str
    values: tuple = ()


def run_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Failure count and pass/fail status of every check, in one report.

    ``unique``: distinct non-NULL values on more than one row.  ``not_null``:
    rows with a NULL.  ``accepted_values``: distinct non-NULL values outside
    the list.  Every check is reported, also when another one fails.
    """
    simple = [c for c in checks if c.kind != "unique"]
    parts = []
    if simple:
        exprs = []
        for c in simple:
            if c.kind == "not_null":
                exprs.append(F.count_if(F.col(c.column).isNull()).alias(f"{c.kind}:{c.column}"))
            elif c.kind == "accepted_values":
                bad = F.when(~F.col(c.column).isin(list(c.values)), F.col(c.column))
                exprs.append(F.count_distinct(bad).alias(f"{c.kind}:{c.column}"))
            else:
                raise ValueError(f"unknown check {c.kind}")
        counts = df.agg(*exprs)
        stack = ", ".join(f"'{c.kind}', '{c.column}', `{c.kind}:{c.column}`" for c in simple)
        parts.append(
            counts.selectExpr(f"stack({len(simple)}, {stack}) AS (check_name, column_name, failures)")
        )
    for c in checks:
        if c.kind == "unique":
            parts.append(
                check_unique(df, c.column).agg(F.count(F.lit(1)).alias("failures"))
                .select(F.lit("unique").alias("check_name"), F.lit(c.column).alias("column_name"), "failures")
            )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        "check_name",
        "column_name",
        F.col("failures").cast("long").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )

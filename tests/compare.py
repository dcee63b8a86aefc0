"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

REPLICAS = (
    "rep_customers",
    "rep_accounts",
    "rep_transactions",
    "rep_loans",
    "rep_credit_cards",
    "rep_customer_interactions",
)


def duckdb_rows(raw_dir: str, sql: str, tables=REPLICAS) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(_canon(v, 6))) for v in row)


def _close(x, y, rel: float) -> bool:
    x, y = _canon(x, 17), _canon(y, 17)
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    return x == y


def diff(spark_rows, duck_rows, rel: float = 1e-9, show: int = 5) -> str:
    """Empty if both sides hold the same rows, floats equal within ``rel``; else a report."""
    a = sorted((tuple(r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(r) for r in duck_rows), key=_sort_key)
    bad = [
        (x, y)
        for x, y in zip(a, b)
        if len(x) != len(y) or not all(_close(u, v, rel) for u, v in zip(x, y))
    ]
    if len(a) == len(b) and not bad:
        return ""
    return f"spark rows {len(a)}, reference rows {len(b)}\nfirst mismatches (spark, reference): {bad[:show]}"

"""Data tests on dirty made-up accounts, and approximate reports against exact counts."""

from __future__ import annotations

import datetime as dt
import math
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.rules import ACCOUNT_TYPES
from ledgerlake.operators import quality, sketches
from ledgerlake.operators.profile import profile_replica
from ledgerlake.plans import jobs, loads
from ledgerlake.sources.replicas import read_replica
from ledgerlake.sources.schemas import ACCOUNTS

DAY = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def dirty(spark):
    # Made-up accounts breaking each declared test; the last type is a decomposed accent.
    rows = [
        (1, 1, "Nómina", 1.0, DAY, None, 1),
        (1, 1, "Ahorro", 1.0, DAY, None, 1),
        (None, 2, "Corriente", 1.0, DAY, None, None),
        (None, 2, None, 1.0, DAY, None, None),
        (2, None, "Nomina", 1.0, DAY, None, 2),
        (3, 3, "ahorro", 1.0, None, None, 3),
        (4, 4, "Nómina", 1.0, DAY, None, 4),
    ]
    return spark.createDataFrame(rows, ACCOUNTS.silver_schema)


def test_suite_counts(dirty):
    report = {(r.check_name, r.column_name): (r.failures, r.status) for r in
              quality.run_checks(dirty, loads.ACCOUNT_CHECKS).collect()}
    assert report == {
        ("unique", "account_id"): (1, "fail"),
        ("not_null", "account_id"): (2, "fail"),
        ("accepted_values", "account_type"): (3, "fail"),
        ("not_null", "customer_id"): (1, "fail"),
        ("not_null", "open_date"): (1, "fail"),
    }


def test_listing_checks(dirty):
    assert [tuple(r) for r in quality.check_unique(dirty, "account_id").collect()] == [(1, 2)]
    failed = sorted(r.failed_column for r in quality.check_not_null(dirty, ["account_id", "customer_id", "open_date"]).collect())
    assert failed == ["account_id", "account_id", "customer_id", "open_date"]
    bad = {r.account_type for r in quality.check_accepted_values(dirty, "account_type", ACCOUNT_TYPES).collect()}
    assert bad == {"Nomina", "ahorro", "Nómina"}


def _exact(folder: str, sql: str) -> dict:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW rep_transactions AS SELECT * FROM read_parquet('{folder}/rep_transactions.parquet')")
    con.execute(f"CREATE VIEW rep_accounts AS SELECT * FROM read_parquet('{folder}/rep_accounts.parquet')")
    return {r[0]: r[1:] for r in con.sql(sql).fetchall()}


GOLD_TX = "(SELECT * FROM rep_transactions WHERE _deleted = false AND _updated_at IS NOT NULL)"


def _within(estimate: int, exact: int) -> bool:
    return estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact


def test_daily_active_accounts(spark, sf001):
    exact = _exact(sf001, f"SELECT CAST(transaction_date AS DATE), count(*), count(DISTINCT account_id) "
                          f"FROM {GOLD_TX} WHERE transaction_date IS NOT NULL GROUP BY 1")
    got = {r.booking_date: (r.transaction_rows, r.active_accounts)
           for r in jobs.run_approx_daily_active_accounts(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, (rows, accounts) in got.items():
        assert rows == exact[day][0] and _within(accounts, exact[day][1])


def test_account_transaction_counts(spark, sf001):
    exact = _exact(sf001, f"SELECT account_id, count(*), count(DISTINCT transaction_id) FROM {GOLD_TX} "
                          "WHERE account_id IS NOT NULL GROUP BY 1")
    got = {r.account_id: (r.transaction_rows, r.transactions)
           for r in jobs.run_approx_account_transaction_counts(spark, sf001).collect()}
    assert set(got) == set(exact)
    for acct, (rows, n) in got.items():
        assert rows == exact[acct][0] and _within(n, exact[acct][1]) and n <= rows * 1.05


def test_balance_quantiles(spark, sf001):
    values = {}
    con = duckdb.connect()
    for t, b in con.sql(f"SELECT account_type, balance FROM read_parquet('{sf001}/rep_accounts.parquet') "
                        "WHERE _deleted = false AND _updated_at IS NOT NULL AND balance IS NOT NULL").fetchall():
        values.setdefault(t, []).append(b)
    got = jobs.run_approx_balance_quantiles(spark, sf001).collect()
    assert {r.account_type for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.account_type])
        n = len(xs)
        assert r.balances == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and any(lo <= k <= hi for k in ranks)


def test_top_descriptions(spark, sf001):
    con = duckdb.connect()
    rows = [d for (d,) in con.sql(f"SELECT description FROM read_parquet('{sf001}/rep_transactions.parquet') "
                                   "WHERE _deleted = false AND _updated_at IS NOT NULL AND description IS NOT NULL").fetchall()]
    counts: dict[str, int] = {}
    for d in rows:
        k = re.sub(r"\s+", " ", d.strip()).upper()
        counts[k] = counts.get(k, 0) + 1
    n = len(rows)
    ranked = sorted(counts.values(), reverse=True)
    twentieth = ranked[19] if len(ranked) >= 20 else 0
    got = jobs.run_approx_top_descriptions(spark, sf001).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1)) and len(got) == min(20, len(counts))
    for r in got:
        assert abs(r.approx_count - counts[r.description_key]) <= 0.001 * n
    present = {r.description_key for r in got}
    assert all(k in present for k, c in counts.items() if c > twentieth + 0.002 * n)


def test_frequent_items_bound_with_tiny_capacity(spark):
    # Made-up keys: one heavy key, a few medium ones and a long tail of singletons.
    keys = ["HEAVY"] * 500 + [f"M{i}" for i in range(5) for _ in range(60)] + [f"T{i}" for i in range(700)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(4)
    capacity = 50
    got = {r.key: r.approx_count for r in sketches.frequent_items(df, F.col("k"), 3, capacity).collect()}
    bound = len(keys) / (capacity + 1)
    assert "HEAVY" in got and 500 - bound <= got["HEAVY"] <= 500


def test_profile_of_an_empty_replica_and_of_one_partition(spark, sf001):
    raw = read_replica(spark, sf001, ACCOUNTS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    many = profile_replica(raw, ACCOUNTS).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert profile_replica(raw, ACCOUNTS).collect() == many
        assert profile_replica(raw.limit(0), ACCOUNTS).first().row_count == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

"""Unusual transactions, arrival latency and loan scores against plain Python."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.outliers import unusual_rows, with_history
from ledgerlake.plans import jobs


def histories(rows):
    """(row, earlier amounts of its account) in order of time; bookings at one instant don't count for each other."""
    by_account: dict[int, list] = {}
    for row in sorted(rows, key=lambda r: r.transaction_date):
        by_account.setdefault(row.account_id, []).append(row)
    for own in by_account.values():
        for row in own:
            yield row, [r.amount for r in own if r.transaction_date < row.transaction_date]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unusual_transactions(spark, data_root, folder):
    current = jobs.current_entities(spark, f"{data_root}/{folder}", ("transactions",))["transactions"]
    rows = current.where("account_id is not null and transaction_date is not null and amount is not null").collect()
    wanted = {}
    for row, before in histories(rows):
        if len(before) >= 10 and min(before) < max(before):
            mean, deviation = statistics.fmean(before), statistics.stdev(before)
            if abs(row.amount - mean) > 3 * deviation:
                wanted[row.transaction_id] = len(before), mean, deviation, (row.amount - mean) / deviation
    found = jobs.run_unusual_transactions(spark, f"{data_root}/{folder}").collect()
    assert {r.transaction_id for r in found} == wanted.keys() and len(found) == len(wanted) > 0
    for r in found:
        for x, y in zip((r.history_count, r.history_avg, r.history_stddev, r.deviation), wanted[r.transaction_id]):
            assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-7)


def test_history_of_equal_and_simultaneous_values(spark):
    times = ["2024-01-01 10:00:00", "2024-01-01 10:00:00", "2024-01-01 10:00:00.000001", "2024-03-09 00:00:00", "2024-03-09 00:00:01"]
    rows = spark.createDataFrame([(1, t, 0.1) for t in times], "k int, t string, v double").withColumn("t", F.col("t").cast("timestamp_ntz"))
    found = with_history(rows, "k", "t", "v").orderBy("t").collect()
    assert [r.history_count for r in found] == [0, 0, 2, 3, 4]
    assert [r.history_stddev for r in found] == [None, None, 0.0, 0.0, 0.0]
    assert unusual_rows(rows.withColumn("v", F.when(F.second("t") == 1, 99.0).otherwise(0.1)), "k", "t", "v", 1).count() == 0


def test_a_busy_key_is_split_by_day(spark):
    rows = spark.range(1000).selectExpr("1 k", "timestamp_ntz'2024-01-01' + make_dt_interval(id % 10) t", "1.0D v")
    plan = with_history(rows, "k", "t", "v")._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "_micros" in line and "Window [" in line]
    assert windows and all("_day" in line for line in windows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_arrival_latency(spark, data_root, folder):
    delays: dict[tuple, list[float]] = {}
    for name in ("rep_accounts", "rep_transactions"):
        raw = spark.read.parquet(f"{data_root}/{folder}/{name}.parquet").where("_updated_at is not null")
        micros = "unix_micros(_inserted_at) i", "unix_micros(_updated_at) u"
        for r in raw.selectExpr(*micros).collect():
            delays.setdefault((name, r.i // 86_400_000_000), []).append((r.i - r.u) / 1e6)
    found = jobs.run_replica_arrival_latency(spark, f"{data_root}/{folder}")
    found = found.where("table_name in ('rep_accounts', 'rep_transactions')").withColumn("day", F.unix_date("arrival_day")).collect()
    assert {(r.table_name, r.day): r.row_count for r in found} == {k: len(v) for k, v in delays.items()}
    for r in found:
        own = sorted(delays[r.table_name, r.day])
        for value, q in ((r.p50_seconds, 0.5), (r.p99_seconds, 0.99)):
            lo = max(1, math.floor((q - 0.001) * len(own)))
            hi = min(len(own), math.ceil((q + 0.001) * len(own)))
            assert own[lo - 1] <= value <= own[hi - 1]


def test_loan_scores(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scores = {r.loan_id: r for r in jobs.run_loan_default_scores_all(spark, folder).collect()}
    active = jobs.current_entities(spark, folder, ("loans",))["loans"].where("status = 'Active'").collect()
    assert {(r.loan_id, r.customer_id, r.loan_amount) for r in active} == {tuple(r)[:3] for r in scores.values()}
    judged = [r for r in jobs.run_loan_default_model(spark, folder).collect() if r.loan_id in scores]
    assert judged
    for r in judged:
        assert math.isclose(r.default_probability, scores[r.loan_id].default_probability, rel_tol=1e-9)

"""Every score and label just below, at and just above its thresholds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import rules

AS_OF = dt.date(2024, 7, 1)


def _eval(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_balance_category(spark):
    values = [-0.01, 0.0, 99.99, 100.0, 999.99, 1000.0, 9999.99, 10000.0, None]
    got = _eval(spark, rules.balance_category(F.col("b")), [(v,) for v in values], "b double")
    assert got == ["Overdrawn", "Low Balance", "Low Balance", "Medium Balance", "Medium Balance",
                   "Healthy Balance", "Healthy Balance", "High Balance", "High Balance"]


def test_volatility(spark):
    values = [None, 0.0, 0.001, 500.0, 500.001, 1000.0, 1000.001]
    got = _eval(spark, rules.transaction_volatility(F.col("s")), [(v,) for v in values], "s double")
    assert got == ["No Activity", "No Activity", "Low Volatility", "Low Volatility", "Medium Volatility",
                   "Medium Volatility", "High Volatility"]


def test_activity_status(spark):
    def last(days_before):
        return None if days_before is None else dt.datetime.combine(AS_OF - dt.timedelta(days=days_before), dt.time(23, 59))

    cases = [(None, 0), (91, 50), (90, 50), (31, 50), (30, 10), (30, 9), (30, 5), (30, 4), (-3, 0)]
    rows = [(last(d), n) for d, n in cases]
    expr = rules.activity_status(F.col("t"), F.col("n"), F.lit(AS_OF))
    got = _eval(spark, expr, rows, "t timestamp_ntz, n long")
    assert got == ["Dormant - No Transactions", "Inactive - 90+ Days", "Low Activity - 30-90 Days",
                   "Low Activity - 30-90 Days", "Highly Active", "Active", "Active", "Moderate Activity",
                   "Moderate Activity"]


def test_account_value_score_tiers(spark):
    rows = [
        (10000.01, 10, 366, 2.0, 1.0),   # 30 + 30 + 20 + 20 -> capped at 100
        (10000.0, 9, 365, 1.0, 1.0),     # 20 + 20 + 15 + 10
        (5000.0, 5, 181, 0.0, 0.0),      # 10 + 20 + 15 + 10
        (1000.0, 4, 180, 0.0, 1.0),      # 0 + 10 + 10 + 10
        (None, 0, 90, 0.0, 0.0),         # 0 + 0 + 5 + 10
        (1000.01, 1, None, 1.0, 0.0),    # 10 + 10 + 5 + 20
    ]
    expr = rules.account_value_score(F.col("b"), F.col("n"), F.col("d"), F.col("c"), F.col("x"))
    got = _eval(spark, expr, rows, "b double, n long, d long, c double, x double")
    assert got == [100, 65, 55, 30, 15, 45]


def test_health_status(spark):
    rows = [
        (10000.01, 0, 1), (10000.0, 0, 1), (5000.01, 1, None), (5000.0, 1, 1), (0.0, 2, 1), (-0.01, 0, 1),
        (None, 0, 1), (20000.0, None, 1),
    ]
    expr = rules.customer_health_status(F.col("a"), F.col("l"), F.col("i"))
    got = _eval(spark, expr, rows, "a double, l long, i long")
    assert got == ["Excellent", "Good", "Good", "Fair", "Fair", "Needs Attention", "Needs Attention", "Fair"]


@pytest.mark.parametrize(
    "defaults, util, maxed, negative, rate, balance, points, category",
    [
        (0, 80.0, 0, 0, 10.0, 1000.0, 0, "Low Risk"),
        (0, 80.01, 0, 0, 10.01, 999.99, 35, "Medium Risk"),
        (0, None, 2, 0, None, None, 20, "Low Risk"),
        (1, None, 0, 0, None, None, 25, "Medium Risk"),
        (1, 90.0, 1, 3, 12.0, 0.0, 85, "High Risk"),
        (2, 95.0, 2, 2, 11.0, -5.0, 115, "High Risk"),
        (None, None, None, None, None, None, 0, "Low Risk"),
    ],
)
def test_risk_points_and_category(spark, defaults, util, maxed, negative, rate, balance, points, category):
    row = [(defaults, util, maxed, negative, rate, balance)]
    schema = "d long, u double, m long, n long, r double, b double"
    pts = rules.risk_points(F.col("d"), F.col("u"), F.col("m"), F.col("n"), F.col("r"), F.col("b"))
    got = spark.createDataFrame(row, schema).select(
        pts.alias("p"), rules.risk_score(pts).alias("s"), rules.risk_category(pts).alias("c")
    ).first()
    assert (got.p, got.s, got.c) == (points, min(points, 100), category)


def test_recommendation(spark):
    rows = [
        (1, 95.0, 0.0, 1), (0, 90.01, 999.99, 0), (0, 90.01, 1000.0, 0), (0, 70.01, 0.0, 0),
        (0, 70.0, 0.0, 1), (0, None, None, None), (None, None, None, 0),
    ]
    expr = rules.credit_recommendation(F.col("d"), F.col("u"), F.col("b"), F.col("n"))
    got = _eval(spark, expr, rows, "d long, u double, b double, n long")
    assert got == ["Deny New Credit - Default History", "High Risk - Monitor Closely", "Review Credit Limit",
                   "Review Credit Limit", "Overdraft Protection Needed", "Approve New Credit", "Approve New Credit"]


def test_utilization_and_name(spark):
    rows = [(50.0, 100, "A", "B"), (50.0, 0, "A", None), (None, None, None, "B")]
    df = spark.createDataFrame(rows, "bal double, lim long, f string, l string")
    got = df.select(
        rules.credit_utilization_pct(F.col("bal"), F.col("lim")).alias("u"), rules.full_name(F.col("f"), F.col("l")).alias("n")
    ).collect()
    assert [(r.u, r.n) for r in got] == [(50.0, "A B"), (0.0, None), (0.0, None)]

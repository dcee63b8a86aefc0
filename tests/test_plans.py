"""Physical plans: built-in operators only, filters pushed into scans, no Cartesian products."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.clock import as_of_date, instant
from ledgerlake.operators import cdc, rollups
from ledgerlake.plans import credit_model, jobs
from ledgerlake.sources.replicas import read_replica
from ledgerlake.sources.schemas import ACCOUNTS, TRANSACTIONS

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["customer_360", "account_performance", "customer_risk_profile", "health_risk_matrix", "daily_bank_flows",
     "customer_risk_rating_current", "orphan_rows", "account_type_activity"],
)
def test_marts_use_builtin_operators_only(spark, sf001, name):
    plan = _plan(getattr(jobs, f"run_{name}")(spark, sf001))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_new_rows_filter_reaches_the_replica_scan(spark, sf001):
    raw = read_replica(spark, sf001, ACCOUNTS)
    plan = _plan(cdc.rows_newer_than(raw, ACCOUNTS, instant("2024-06-01T00:00:00")))
    assert "PushedFilters" in plan and "_updated_at" in plan.split("PushedFilters")[1].split("]")[0]


def test_recent_activity_filter_reaches_the_scan(spark, sf001):
    tx = read_replica(spark, sf001, TRANSACTIONS)
    plan = _plan(rollups.recent_activity(tx, as_of_date("2024-07-01")))
    pushed = plan.split("PushedFilters")[1].split("]")[0]
    assert "transaction_date" in pushed


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.run_daily_bank_flows(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split(">")[0]
    assert "description" not in schema


def test_loan_model_is_deterministic_and_separates_defaults(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    folder = f"{data_root}/sf0.1"
    first = jobs.run_loan_default_model(spark, folder).cache()
    second = jobs.run_loan_default_model(spark, folder)
    a = {r.loan_id: r.default_probability for r in first.collect()}
    b = {r.loan_id: r.default_probability for r in second.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)
    assert all(0.0 <= p <= 1.0 for p in a.values())
    assert first.where(F.pmod("loan_id", F.lit(5)) != 0).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="default_probability", labelCol="label").evaluate(
        first.withColumn("label", F.col("label").cast("double"))
    )
    assert auc >= 0.65


def test_model_features_never_read_loan_status(spark, sf001):
    current = jobs.current_entities(spark, sf001, ("customers", "accounts", "transactions", "loans", "credit_cards"))
    features = credit_model.loan_features(current, as_of_date("2024-07-01"))
    assert "status" not in credit_model.FEATURES and "status" not in features.columns

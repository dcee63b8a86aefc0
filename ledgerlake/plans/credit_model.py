"""Loan default model: probability that a loan defaults, from the loan and its borrower's products.

Entities are current states.  A loan is labelled 1 when its status is exactly
``Default`` and 0 when it is ``Active`` or ``Closed``; other statuses are left
out.  Loans whose id is divisible by five are held out for scoring, the rest
train a logistic regression in Spark ML (distributed L-BFGS, deterministic for
the same input).  Features never use any loan's status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rules import LOAN_ACTIVE, LOAN_DEFAULT
from ledgerlake.operators import rollups
from ledgerlake.operators.joins import join_keyed
from ledgerlake.sources.lake import stored

CLOSED = "Closed"

FEATURES = (
    "loan_amount_log",
    "interest_rate",
    "loan_age_days",
    "accounts",
    "balance_total_log",
    "negative_accounts",
    "has_accounts",
    "cards",
    "card_utilization_log",
    "maxed_cards",
    "has_cards",
    "transactions_log",
    "debit_share",
    "amount_volatility_log",
)


def _signed_log(col: Column) -> Column:
    return F.signum(col) * F.log1p(F.abs(col))


def borrower_features(current: dict[str, DataFrame]) -> DataFrame:
    """Per customer: account, card, transaction and loan-count features (missing products give 0)."""
    accounts = current["accounts"].groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("balance").alias("balance_total"),
        F.count_if(F.col("balance") < 0).alias("negative_accounts"),
    )
    cards = current["credit_cards"].groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.try_divide(F.sum("current_balance"), F.sum("credit_limit").cast("double")).alias("card_utilization"),
        F.count_if(
            F.try_divide(F.col("current_balance"), F.nullif(F.col("credit_limit"), F.lit(0)).cast("double")) > 0.9
        ).alias("maxed_cards"),
    )
    owned = rollups.transactions_with_owner(current["transactions"], current["accounts"])
    activity = owned.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.try_divide(F.count_if(F.col("amount") < 0), F.count(F.lit(1))).alias("debit_share"),
        F.stddev_samp("amount").alias("amount_volatility"),
    )
    base = current["customers"].select("customer_id").where(F.col("customer_id").isNotNull())
    return rollups.attach(base, "customer_id", accounts, cards, activity)


def labelled_loans(current: dict[str, DataFrame]) -> DataFrame:
    """Loans whose status tells whether they defaulted; every active loan is among them."""
    status = F.col("status")
    label = F.when(status == LOAN_DEFAULT, 1).when(status.isin(LOAN_ACTIVE, CLOSED), 0)
    return current["loans"].withColumn("label", label.cast("long")).where(F.col("label").isNotNull())


def loan_features(current: dict[str, DataFrame], as_of: Column) -> DataFrame:
    """Labelled loans with their numeric features (NULLs filled with 0)."""
    loans = labelled_loans(current)
    borrower = borrower_features(current)
    j = join_keyed(loans, borrower, "customer_id", "left")

    def z(name: str) -> Column:
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0))

    return j.select(
        "loan_id",
        "label",
        _signed_log(z("loan_amount")).alias("loan_amount_log"),
        z("interest_rate").alias("interest_rate"),
        F.coalesce(F.datediff(as_of, F.col("start_date")).cast("double"), F.lit(0.0)).alias("loan_age_days"),
        z("accounts").alias("accounts"),
        _signed_log(z("balance_total")).alias("balance_total_log"),
        z("negative_accounts").alias("negative_accounts"),
        F.col("accounts").isNotNull().cast("double").alias("has_accounts"),
        z("cards").alias("cards"),
        _signed_log(z("card_utilization")).alias("card_utilization_log"),
        z("maxed_cards").alias("maxed_cards"),
        F.col("cards").isNotNull().cast("double").alias("has_cards"),
        F.log1p(z("transactions")).alias("transactions_log"),
        z("debit_share").alias("debit_share"),
        F.log1p(z("amount_volatility")).alias("amount_volatility_log"),
    )


def is_held_out(loan_id: Column) -> Column:
    return F.pmod(loan_id, F.lit(5)) == 0


def score_loans(current: dict[str, DataFrame], as_of: Column, reg_param: float = 0.01) -> DataFrame:
    """All labelled loans with a ``default_probability`` from a model of those not held out."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # Training reads the features several times.
    data = stored(loan_features(current, as_of), "loan_features")
    train = data.where(~is_held_out(F.col("loan_id")))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="features", labelCol="label", maxIter=200, regParam=reg_param, elasticNetParam=0.0
            ),
        ]
    )
    model = pipeline.fit(train.withColumn("label", F.col("label").cast("double")))
    return model.transform(data).withColumn("default_probability", vector_to_array("probability")[1])


def loan_default_scores(current: dict[str, DataFrame], as_of: Column) -> DataFrame:
    """The held-out loans with their label and default probability, to judge the model by."""
    scored = score_loans(current, as_of).where(is_held_out(F.col("loan_id")))
    return scored.select("loan_id", "label", "default_probability")


def active_loan_scores(current: dict[str, DataFrame], as_of: Column) -> DataFrame:
    """Every active loan with its default probability, for a watch list."""
    active = current["loans"].where(F.col("status") == LOAN_ACTIVE).select("loan_id", "customer_id", "loan_amount")
    return active.join(score_loans(current, as_of).select("loan_id", "default_probability"), "loan_id")

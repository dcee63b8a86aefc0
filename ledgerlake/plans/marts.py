"""The three banking marts and the per-topic queries they are built from.

Every function takes the gold entities as a dict of DataFrames keyed by entity
name (``customers``, ``accounts``, ``transactions``, ``loans``,
``credit_cards``, ``customer_interactions``) and returns a lazy DataFrame.
Labels are computed from the joined, uncoalesced rollups; zeros replace missing
counts and sums only in the final projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import rules
from ledgerlake.operators import rollups


def _zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).alias(name)


# ---------------------------------------------------------------------------
# Customer profile
# ---------------------------------------------------------------------------


def customer_profile_inputs(gold: dict[str, DataFrame]) -> DataFrame:
    """Every gold customer row with its five product rollups, not yet zero-filled."""
    return rollups.attach(
        gold["customers"],
        "customer_id",
        rollups.account_metrics(gold["accounts"]),
        rollups.loan_metrics(gold["loans"]),
        rollups.credit_card_metrics(gold["credit_cards"]),
        rollups.transaction_metrics(gold["transactions"], gold["accounts"]),
        rollups.interaction_metrics(gold["customer_interactions"]),
    )


_PRODUCT_COLUMNS = (
    "total_accounts",
    "total_account_balance",
    "first_account_date",
    "latest_account_date",
    "total_loans",
    "total_loan_amount",
    "avg_interest_rate",
    "active_loans",
    "total_credit_cards",
    "total_credit_limit",
    "total_credit_balance",
    "available_credit",
    "credit_utilization_pct",
    "total_transactions",
    "total_transaction_amount",
    "avg_transaction_amount",
    "last_transaction_date",
    "total_interactions",
    "last_interaction_date",
)
_PRODUCT_ZEROED = {
    "total_accounts",
    "total_account_balance",
    "total_loans",
    "total_loan_amount",
    "active_loans",
    "total_credit_cards",
    "total_credit_limit",
    "total_credit_balance",
    "available_credit",
    "total_transactions",
    "total_transaction_amount",
    "total_interactions",
}


def _product_columns() -> list[Column]:
    out = []
    for name in _PRODUCT_COLUMNS:
        if name == "credit_utilization_pct":
            out.append(
                rules.credit_utilization_pct(F.col("total_credit_balance"), F.col("total_credit_limit")).alias(name)
            )
        elif name in _PRODUCT_ZEROED:
            out.append(_zero(name))
        else:
            out.append(F.col(name))
    return out


def _health_status() -> Column:
    return rules.customer_health_status(
        F.col("available_credit"), F.col("active_loans"), F.col("total_interactions")
    ).alias("customer_health_status")


def customer_product_summary(gold: dict[str, DataFrame], as_of: Column) -> DataFrame:
    """Per gold customer row: product rollups, tenure and credit utilisation."""
    base = customer_profile_inputs(gold)
    return base.select(
        "customer_id",
        rules.days_between(F.col("creation_date"), as_of).alias("days_as_customer"),
        *_product_columns(),
    )


def customer_health_status(gold: dict[str, DataFrame], now: Column) -> DataFrame:
    """Per gold customer row: health label from uncoalesced credit, loans and contacts."""
    cards = rollups.credit_card_metrics(gold["credit_cards"])
    loans = rollups.loan_metrics(gold["loans"])
    contacts = rollups.interaction_metrics(gold["customer_interactions"])
    base = rollups.attach(gold["customers"].select("customer_id"), "customer_id", cards, loans, contacts)
    return base.select("customer_id", _health_status(), now.alias("last_updated"))


def profile_columns(as_of: Column) -> list[Column]:
    """The customer profile from a customer's columns and product rollups, ending in the health status."""
    return [
        F.col("customer_id"),
        F.col("first_name"),
        F.col("last_name"),
        rules.full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        F.col("email"),
        F.col("phone_number"),
        F.col("address"),
        F.col("state"),
        F.col("creation_date"),
        rules.days_between(F.col("creation_date"), as_of).alias("days_as_customer"),
        *_product_columns(),
        _health_status(),
    ]


def customer_360(gold: dict[str, DataFrame], as_of: Column, now: Column) -> DataFrame:
    """Full profile of every gold customer row: 31 columns ending in health status and time stamp."""
    return customer_profile_inputs(gold).select(*profile_columns(as_of), now.alias("last_updated"))


# ---------------------------------------------------------------------------
# Account performance
# ---------------------------------------------------------------------------

def account_activity(gold: dict[str, DataFrame], as_of: Column) -> tuple[DataFrame, DataFrame]:
    """The two per-account transaction rollups: the full summary and the last 30 days."""
    tx = gold["transactions"]
    return rollups.transaction_summary(tx), rollups.recent_activity(tx, as_of)


def _with_activity(base: DataFrame, gold: dict[str, DataFrame], as_of: Column) -> DataFrame:
    summary, recent = account_activity(gold, as_of)
    return rollups.attach(base, "account_id", summary, recent)


def _net_flow() -> Column:
    return (F.coalesce(F.col("total_credits"), F.lit(0.0)) - F.coalesce(F.col("total_debits"), F.lit(0.0))).alias(
        "net_flow"
    )


def account_transaction_summary(gold: dict[str, DataFrame], as_of: Column) -> DataFrame:
    """Per distinct non-NULL gold account id: volume, statistics, flows and recent activity."""
    ids = gold["accounts"].select("account_id").where(F.col("account_id").isNotNull()).distinct()
    joined = _with_activity(ids, gold, as_of)
    return joined.select(
        "account_id",
        _zero("total_transactions"),
        _zero("total_transaction_amount"),
        "avg_transaction_amount",
        "min_transaction_amount",
        "max_transaction_amount",
        "transaction_amount_stddev",
        _zero("credit_transactions"),
        _zero("debit_transactions"),
        _zero("total_credits"),
        _zero("total_debits"),
        _net_flow(),
        "first_transaction_date",
        "last_transaction_date",
        _zero("transactions_last_30_days"),
        _zero("amount_last_30_days"),
    )


def _activity_status(as_of: Column) -> Column:
    return rules.activity_status(
        F.col("last_transaction_date"), F.col("transactions_last_30_days"), as_of
    ).alias("activity_status")


def account_activity_labels(gold: dict[str, DataFrame], as_of: Column) -> DataFrame:
    """Per gold account row: idle days, activity status, balance band and volatility band."""
    joined = _with_activity(gold["accounts"], gold, as_of)
    return joined.select(
        "account_id",
        F.col("balance").alias("current_balance"),
        rules.days_between(F.col("last_transaction_date"), as_of).alias("days_since_last_transaction"),
        _activity_status(as_of),
        rules.balance_category(F.col("balance")).alias("balance_category"),
        rules.transaction_volatility(F.col("transaction_amount_stddev")).alias("transaction_volatility"),
    )


def _value_score(days: Column) -> Column:
    return rules.account_value_score(
        F.col("balance"),
        F.coalesce(F.col("transactions_last_30_days"), F.lit(0)),
        days,
        F.coalesce(F.col("total_credits"), F.lit(0.0)),
        F.coalesce(F.col("total_debits"), F.lit(0.0)),
    ).alias("account_value_score")


def account_value_score(gold: dict[str, DataFrame], as_of: Column) -> DataFrame:
    """Per gold account row: age, daily rates and the 15-to-100 value score."""
    joined = _with_activity(gold["accounts"], gold, as_of).withColumn(
        "days_since_opening", rules.days_between(F.col("open_date"), as_of)
    )
    days = F.col("days_since_opening")
    return joined.select(
        "account_id",
        F.col("balance").alias("current_balance"),
        "days_since_opening",
        rules.per_day(F.coalesce(F.col("total_transactions"), F.lit(0)), days).alias("avg_transactions_per_day"),
        rules.per_day(F.coalesce(F.col("total_transaction_amount"), F.lit(0.0)), days).alias("avg_amount_per_day"),
        _value_score(days),
    )


def account_performance(gold: dict[str, DataFrame], as_of: Column, now: Column) -> DataFrame:
    """Activity, flows, recency, bands, value score and volatility of every account with a customer.

    Accounts are inner-joined to customers, then the age of the account is
    attached by a second join on ``account_id``; with ``k`` stored versions of
    an account this yields ``k`` rows per version, as the published view does.
    """
    customers = gold["customers"].select(
        "customer_id",
        rules.full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        F.col("state").alias("customer_state"),
    )
    accounts = gold["accounts"]
    base = accounts.join(customers.where(F.col("customer_id").isNotNull()), "customer_id", "inner")
    age = accounts.select("account_id", rules.days_between(F.col("open_date"), as_of).alias("days_since_opening"))
    joined = rollups.attach(_with_activity(base, gold, as_of), "account_id", age)
    days = F.col("days_since_opening")
    return joined.select(
        "account_id",
        "customer_id",
        "customer_name",
        "customer_state",
        "account_type",
        F.col("balance").alias("current_balance"),
        "open_date",
        "days_since_opening",
        _zero("total_transactions"),
        _zero("total_transaction_amount"),
        "avg_transaction_amount",
        "min_transaction_amount",
        "max_transaction_amount",
        "transaction_amount_stddev",
        _zero("credit_transactions"),
        _zero("debit_transactions"),
        _zero("total_credits"),
        _zero("total_debits"),
        _net_flow(),
        "first_transaction_date",
        "last_transaction_date",
        rules.days_between(F.col("last_transaction_date"), as_of).alias("days_since_last_transaction"),
        _zero("transactions_last_30_days"),
        _zero("amount_last_30_days"),
        rules.per_day(F.coalesce(F.col("total_transactions"), F.lit(0)), days).alias("avg_transactions_per_day"),
        rules.per_day(F.coalesce(F.col("total_transaction_amount"), F.lit(0.0)), days).alias("avg_amount_per_day"),
        _activity_status(as_of),
        rules.balance_category(F.col("balance")).alias("balance_category"),
        _value_score(days),
        rules.transaction_volatility(F.col("transaction_amount_stddev")).alias("transaction_volatility"),
        now.alias("calculated_at"),
    )


# ---------------------------------------------------------------------------
# Customer risk
# ---------------------------------------------------------------------------

def customer_risk_inputs(entities: dict[str, DataFrame]) -> DataFrame:
    """Every customer row with its loan, card, balance and transaction risk rollups."""
    return rollups.attach(
        entities["customers"],
        "customer_id",
        rollups.loan_risk(entities["loans"]),
        rollups.credit_card_risk(entities["credit_cards"]),
        rollups.account_balance(entities["accounts"]),
        rollups.transaction_behavior(entities["transactions"], entities["accounts"]),
    )


def _indicator_columns() -> list[Column]:
    return [
        _zero("total_loans"),
        _zero("total_loan_exposure"),
        _zero("high_value_loans"),
        _zero("defaulted_loans"),
        _zero("active_loans"),
        "avg_loan_interest_rate",
        "max_loan_interest_rate",
        _zero("total_credit_cards"),
        _zero("total_credit_limit"),
        _zero("total_credit_balance"),
        "credit_utilization_pct",
        _zero("maxed_out_cards"),
        _zero("total_account_balance"),
        _zero("negative_balance_accounts"),
        _zero("total_transactions"),
        _zero("total_transaction_volume"),
        "avg_transaction_amount",
        "transaction_volatility",
    ]


def risk_points() -> Column:
    return rules.risk_points(
        F.col("defaulted_loans"),
        F.col("credit_utilization_pct"),
        F.col("maxed_out_cards"),
        F.col("negative_balance_accounts"),
        F.col("avg_loan_interest_rate"),
        F.col("total_account_balance"),
    )


def _rating_columns(now: Column) -> list[Column]:
    util = F.col("credit_utilization_pct")
    return [
        rules.risk_score(F.col("_points")).alias("risk_score"),
        rules.risk_category(F.col("_points")).alias("risk_category"),
        rules.flag(F.col("defaulted_loans") > 0).alias("has_loan_defaults"),
        rules.flag(util > 90).alias("high_credit_utilization"),
        rules.flag(F.col("negative_balance_accounts") > 0).alias("has_overdrafts"),
        rules.flag(F.col("high_value_loans") > 0).alias("has_high_value_loans"),
        rules.credit_recommendation(
            F.col("defaulted_loans"), util, F.col("total_account_balance"), F.col("negative_balance_accounts")
        ).alias("credit_recommendation"),
        now.alias("calculated_at"),
    ]


def _customer_name() -> Column:
    return rules.full_name(F.col("first_name"), F.col("last_name")).alias("customer_name")


def customer_risk_indicators(entities: dict[str, DataFrame]) -> DataFrame:
    """Per customer row: the indicators that feed the risk rating, zero-filled."""
    return customer_risk_inputs(entities).select("customer_id", *_indicator_columns())


def customer_risk_rating(entities: dict[str, DataFrame], now: Column) -> DataFrame:
    """Per customer row: capped score, category, four red flags and a recommendation."""
    base = customer_risk_inputs(entities).withColumn("_points", risk_points())
    return base.select("customer_id", _customer_name(), *_rating_columns(now))


def customer_risk_profile(entities: dict[str, DataFrame], now: Column) -> DataFrame:
    """Credit risk of every customer row: 30 columns of indicators, score, flags and advice."""
    base = customer_risk_inputs(entities).withColumn("_points", risk_points())
    rating = _rating_columns(now)
    return base.select(
        "customer_id",
        _customer_name(),
        "email",
        "state",
        *_indicator_columns(),
        *rating,
    )

"""Portfolio reports built on the marts and on the current state of the entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import rules
from ledgerlake.operators import rollups
from ledgerlake.operators.joins import join_keyed
from ledgerlake.plans import marts

# White space is trimmed and collapsed with this class (space, tab, line breaks, form feed).
_SPACE = r"\s"


def normalized_text(col: Column) -> Column:
    """Trim surrounding white space and collapse inner runs to one space."""
    trimmed = F.regexp_replace(col, rf"^{_SPACE}+|{_SPACE}+$", "")
    return F.regexp_replace(trimmed, rf"{_SPACE}+", " ")


def has_text(col: Column) -> Column:
    """True when the text holds a character other than white space."""
    return F.coalesce(F.regexp_like(col, F.lit(r"\S")), F.lit(False))


def _risk_frame(gold: dict[str, DataFrame], now: Column) -> DataFrame:
    """Per customer row: risk points, score, category, exposure and recommendation."""
    base = marts.customer_risk_inputs(gold).withColumn(
        "_points",
        rules.risk_points(
            F.col("defaulted_loans"),
            F.col("credit_utilization_pct"),
            F.col("maxed_out_cards"),
            F.col("negative_balance_accounts"),
            F.col("avg_loan_interest_rate"),
            F.col("total_account_balance"),
        ),
    )
    return base.select(
        "customer_id",
        "state",
        rules.risk_score(F.col("_points")).alias("risk_score"),
        rules.risk_category(F.col("_points")).alias("risk_category"),
        F.coalesce(F.col("total_loan_exposure"), F.lit(0.0)).alias("total_loan_exposure"),
        rules.credit_recommendation(
            F.col("defaulted_loans"),
            F.col("credit_utilization_pct"),
            F.col("total_account_balance"),
            F.col("negative_balance_accounts"),
        ).alias("credit_recommendation"),
    )


def health_risk_matrix(gold: dict[str, DataFrame], now: Column) -> DataFrame:
    """Customers and customer rows per (health status, risk category) pair.

    Both labels come from one set of per-customer rollups (loans, cards,
    contacts, balances), each computed once and joined to the customer rows.
    """
    cards = rollups.credit_card_risk(gold["credit_cards"])
    base = rollups.attach(
        gold["customers"].select("customer_id").where(F.col("customer_id").isNotNull()),
        "customer_id",
        rollups.loan_risk(gold["loans"]),
        cards,
        rollups.interaction_metrics(gold["customer_interactions"]),
        rollups.account_balance(gold["accounts"]),
    )
    health = rules.customer_health_status(
        F.col("total_credit_limit") - F.col("total_credit_balance"),
        F.col("active_loans"),
        F.col("total_interactions"),
    )
    points = rules.risk_points(
        F.col("defaulted_loans"),
        F.col("credit_utilization_pct"),
        F.col("maxed_out_cards"),
        F.col("negative_balance_accounts"),
        F.col("avg_loan_interest_rate"),
        F.col("total_account_balance"),
    )
    labelled = base.select(
        "customer_id",
        health.alias("customer_health_status"),
        rules.risk_category(points).alias("risk_category"),
    )
    return labelled.groupBy("customer_health_status", "risk_category").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("customer_rows"),
    )


def state_risk_summary(gold: dict[str, DataFrame], now: Column) -> DataFrame:
    """Per stored state: customers, their risk categories, mean score and loan exposure."""
    risk = _risk_frame(gold, now).where(F.col("customer_id").isNotNull())
    per_state = risk.select("state", "customer_id", "risk_score", "risk_category", "total_loan_exposure").distinct()
    category = F.col("risk_category")
    return per_state.groupBy("state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(category == "High Risk").alias("high_risk"),
        F.count_if(category == "Medium Risk").alias("medium_risk"),
        F.count_if(category == "Low Risk").alias("low_risk"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.sum("total_loan_exposure").alias("total_loan_exposure"),
    )


def top_risk_customers(gold: dict[str, DataFrame], now: Column, n: int = 100) -> DataFrame:
    """The ``n`` riskiest customers by score, then loan exposure, then id."""
    risk = (
        _risk_frame(gold, now)
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", "risk_score", "risk_category", "total_loan_exposure", "credit_recommendation")
        .dropDuplicates(["customer_id"])
    )
    order = [F.col("risk_score").desc(), F.col("total_loan_exposure").desc(), F.col("customer_id").asc()]
    # orderBy + limit plans as a per-partition top-n merged on one task; the
    # ranking window then sees at most n rows.
    top = risk.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "customer_id",
        "risk_score",
        "risk_category",
        "total_loan_exposure",
        "credit_recommendation",
    )


def account_type_activity(gold: dict[str, DataFrame], as_of: Column) -> DataFrame:
    """Per stored account type and activity status: rows, distinct accounts, balance sum."""
    summary, recent = marts.account_activity(gold, as_of)
    joined = rollups.attach(gold["accounts"], "account_id", summary, recent)
    labelled = joined.select(
        "account_type",
        "account_id",
        "balance",
        rules.activity_status(F.col("last_transaction_date"), F.col("transactions_last_30_days"), as_of).alias(
            "activity_status"
        ),
    )
    return labelled.groupBy("account_type", "activity_status").agg(
        F.count(F.lit(1)).alias("account_rows"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("balance").alias("total_balance"),
    )


# ---------------------------------------------------------------------------
# Reports over current state
# ---------------------------------------------------------------------------


def dormant_accounts(current: dict[str, DataFrame], as_of: Column) -> DataFrame:
    """Current accounts holding money with no transaction for over 90 days, or none at all."""
    last = (
        current["transactions"]
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max("transaction_date").alias("last_transaction_date"))
    )
    funded = current["accounts"].where(F.col("account_id").isNotNull() & (F.col("balance") > 0))
    joined = funded.join(last, "account_id", "left")
    idle = rules.days_between(F.col("last_transaction_date"), as_of)
    status = F.when(F.col("last_transaction_date").isNull(), rules.ACTIVITY_DORMANT).when(
        idle > 90, rules.ACTIVITY_INACTIVE
    )
    return (
        joined.withColumn("activity_status", status)
        .where(F.col("activity_status").isNotNull())
        .select("account_id", "customer_id", "balance", "last_transaction_date", "activity_status")
    )


def _flows(amount_column: str = "amount") -> list[Column]:
    amount = F.col(amount_column)
    credits = F.sum(F.when(amount > 0, amount).otherwise(F.lit(0.0)))
    debits = F.sum(F.when(amount < 0, -amount).otherwise(F.lit(0.0)))
    return [credits.alias("total_credits"), debits.alias("total_debits"), (credits - debits).alias("net_flow")]


def daily_bank_flows(current_transactions: DataFrame) -> DataFrame:
    """Per booking day: transactions, active accounts, credits, debits and net flow.

    Current state holds each transaction id once, so a row count is the
    distinct transaction count and only the account count needs a distinct.
    """
    tx = current_transactions.where(F.col("transaction_date").isNotNull())
    return tx.groupBy(F.to_date("transaction_date").alias("booking_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("account_id").alias("accounts"),
        *_flows(),
    )


def monthly_account_flows(current_transactions: DataFrame) -> DataFrame:
    """Per account and calendar month: transactions, credits, debits and net flow."""
    tx = current_transactions.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
    month = F.trunc(F.to_date("transaction_date"), "month").alias("month")
    return tx.groupBy("account_id", month).agg(F.count(F.lit(1)).alias("transactions"), *_flows())


def channel_interaction_summary(current_interactions: DataFrame) -> DataFrame:
    """Per normalised channel and month: interactions, distinct customers, rows with notes."""
    channel_key = F.lower(F.regexp_replace(F.col("channel"), rf"^{_SPACE}+|{_SPACE}+$", "")).alias("channel_key")
    month = F.trunc(F.to_date("interaction_date"), "month").alias("month")
    return current_interactions.groupBy(channel_key, month).agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(has_text(F.col("notes"))).alias("with_notes"),
    )


# Child-to-parent links checked by orphan_rows: (child, reference column, parent, parent key).
REFERENCE_LINKS = (
    ("accounts", "customer_id", "customers", "customer_id"),
    ("transactions", "account_id", "accounts", "account_id"),
    ("loans", "customer_id", "customers", "customer_id"),
    ("credit_cards", "customer_id", "customers", "customer_id"),
    ("customer_interactions", "customer_id", "customers", "customer_id"),
)


def orphan_rows(gold: dict[str, DataFrame]) -> DataFrame:
    """Per child-parent link: child rows, NULL references, orphan rows and orphan keys."""
    out = None
    for child, ref, parent, key in REFERENCE_LINKS:
        parents = gold[parent].select(F.col(key).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
        refs = gold[child].select(F.col(ref).alias("_ref"))
        matched = join_keyed(refs, parents.withColumn("_found", F.lit(True)), "_ref", "left")
        orphan = F.col("_ref").isNotNull() & F.col("_found").isNull()
        stats = matched.agg(
            F.count(F.lit(1)).alias("child_rows"),
            F.count_if(F.col("_ref").isNull()).alias("null_refs"),
            F.count_if(orphan).alias("orphan_rows"),
            F.count_distinct(F.when(orphan, F.col("_ref"))).alias("orphan_keys"),
        ).select(F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"), "*")
        out = stats if out is None else out.unionByName(stats)
    return out

"""Per-key rollups of the banking entities.

Each child table is reduced to one row per parent key *before* it is joined to
the parent, so joins never fan out and every shuffle carries partial
aggregates.  Distinct counts are exact; there is one distinct aggregate per
rollup, which Spark plans as a shuffle on (key, distinct column) followed by a
shuffle of partial counts on the key, so a hot key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rules import LOAN_ACTIVE, LOAN_DEFAULT
from ledgerlake.operators.joins import attach_keyed


def transactions_with_owner(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attach the owning ``customer_id`` to each transaction, once per matching account row.

    Inner join on ``account_id``: transactions of unknown accounts drop out and an
    account with several stored versions repeats its transactions.  The
    transactions side is skewed (one account holds a tenth of the rows); adaptive
    execution splits that partition, and broadcasts the accounts side only when
    its measured size is under the broadcast threshold.
    """
    owners = accounts.select("account_id", "customer_id").where(F.col("account_id").isNotNull())
    return transactions.join(owners, "account_id", "inner")


def account_metrics(accounts: DataFrame) -> DataFrame:
    """Per customer: distinct accounts, balance sum, first and latest opening date."""
    return accounts.groupBy("customer_id").agg(
        F.count_distinct("account_id").alias("total_accounts"),
        F.sum("balance").alias("total_account_balance"),
        F.min("open_date").alias("first_account_date"),
        F.max("open_date").alias("latest_account_date"),
    )


def loan_metrics(loans: DataFrame) -> DataFrame:
    """Per customer: distinct loans, amount sum, mean rate, rows with status ``Active``."""
    return loans.groupBy("customer_id").agg(
        F.count_distinct("loan_id").alias("total_loans"),
        F.sum("loan_amount").alias("total_loan_amount"),
        F.avg("interest_rate").alias("avg_interest_rate"),
        F.count_if(F.col("status") == LOAN_ACTIVE).alias("active_loans"),
    )


def credit_card_metrics(cards: DataFrame) -> DataFrame:
    """Per customer: distinct cards, limit and balance sums, available credit."""
    return cards.groupBy("customer_id").agg(
        F.count_distinct("card_id").alias("total_credit_cards"),
        F.sum("credit_limit").alias("total_credit_limit"),
        F.sum("current_balance").alias("total_credit_balance"),
        (F.sum("credit_limit") - F.sum("current_balance")).alias("available_credit"),
    )


def transaction_metrics(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per customer, over transactions joined to accounts: count, sum, mean, last date."""
    owned = transactions_with_owner(transactions, accounts)
    return owned.groupBy("customer_id").agg(
        F.count_distinct("transaction_id").alias("total_transactions"),
        F.sum("amount").alias("total_transaction_amount"),
        F.avg("amount").alias("avg_transaction_amount"),
        F.max("transaction_date").alias("last_transaction_date"),
    )


def interaction_metrics(interactions: DataFrame) -> DataFrame:
    """Per customer: distinct interactions and the last interaction time."""
    return interactions.groupBy("customer_id").agg(
        F.count_distinct("interaction_id").alias("total_interactions"),
        F.max("interaction_date").alias("last_interaction_date"),
    )


def transaction_summary(transactions: DataFrame) -> DataFrame:
    """Per account: volume, amount statistics, credits and debits, first and last dates.

    A zero amount is neither a credit nor a debit but counts as a transaction.
    """
    amount = F.col("amount")
    return transactions.groupBy("account_id").agg(
        F.count_distinct("transaction_id").alias("total_transactions"),
        F.sum(amount).alias("total_transaction_amount"),
        F.avg(amount).alias("avg_transaction_amount"),
        F.min(amount).alias("min_transaction_amount"),
        F.max(amount).alias("max_transaction_amount"),
        F.stddev_samp(amount).alias("transaction_amount_stddev"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
        F.count_if(amount > 0).alias("credit_transactions"),
        F.count_if(amount < 0).alias("debit_transactions"),
        F.sum(F.when(amount > 0, amount).otherwise(F.lit(0.0))).alias("total_credits"),
        F.sum(F.when(amount < 0, F.abs(amount)).otherwise(F.lit(0.0))).alias("total_debits"),
    )


def recent_cutoff(as_of: Column, days: int = 30) -> Column:
    """Midnight of ``as_of`` minus ``days``, as a zone-less timestamp."""
    return F.date_sub(as_of, days).cast("timestamp_ntz")


def recent_activity(transactions: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    """Per account: distinct transactions and amount sum since midnight ``days`` before ``as_of``.

    There is no upper bound, so future-dated bookings count as recent.  The date
    filter is a constant after folding, so it is pushed into the Parquet scan.
    """
    recent = transactions.where(F.col("transaction_date") >= recent_cutoff(as_of, days))
    return recent.groupBy("account_id").agg(
        F.count_distinct("transaction_id").alias("transactions_last_30_days"),
        F.sum("amount").alias("amount_last_30_days"),
    )


def loan_risk(loans: DataFrame) -> DataFrame:
    """Per customer: loan counts, exposure over all statuses, rates, defaults and active loans."""
    return loans.groupBy("customer_id").agg(
        F.count_distinct("loan_id").alias("total_loans"),
        F.sum("loan_amount").alias("total_loan_exposure"),
        F.count_if(F.col("loan_amount") > 100000).alias("high_value_loans"),
        F.avg("interest_rate").alias("avg_loan_interest_rate"),
        F.max("interest_rate").alias("max_loan_interest_rate"),
        F.count_if(F.col("status") == LOAN_DEFAULT).alias("defaulted_loans"),
        F.count_if(F.col("status") == LOAN_ACTIVE).alias("active_loans"),
    )


def credit_card_risk(cards: DataFrame) -> DataFrame:
    """Per customer: card counts, sums, utilisation and cards above 90% of a non-zero limit."""
    limit_sum = F.sum("credit_limit")
    balance_sum = F.sum("current_balance")
    return cards.groupBy("customer_id").agg(
        F.count_distinct("card_id").alias("total_credit_cards"),
        limit_sum.alias("total_credit_limit"),
        balance_sum.alias("total_credit_balance"),
        F.when(limit_sum > 0, (balance_sum / limit_sum) * 100)
        .otherwise(F.lit(0.0))
        .alias("credit_utilization_pct"),
        F.count_if(
            F.try_divide(F.col("current_balance"), F.nullif(F.col("credit_limit"), F.lit(0))) > 0.9
        ).alias("maxed_out_cards"),
    )


def account_balance(accounts: DataFrame) -> DataFrame:
    """Per customer: balance sum and rows with a negative balance."""
    return accounts.groupBy("customer_id").agg(
        F.sum("balance").alias("total_account_balance"),
        F.count_if(F.col("balance") < 0).alias("negative_balance_accounts"),
    )


def transaction_behavior(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per customer: distinct transactions, signed volume, mean and sample deviation of amounts."""
    owned = transactions_with_owner(transactions, accounts)
    return owned.groupBy("customer_id").agg(
        F.count_distinct("transaction_id").alias("total_transactions"),
        F.sum("amount").alias("total_transaction_volume"),
        F.avg("amount").alias("avg_transaction_amount"),
        F.stddev_samp("amount").alias("transaction_volatility"),
    )


def attach(base: DataFrame, key: str, *rollups: DataFrame) -> DataFrame:
    """Left-join per-key rollups to every base row; a NULL key matches nothing.

    Base rows with a NULL key bypass the joins (see ``operators.joins``), so a
    table with many NULL keys does not load one task with all of them.
    """
    return attach_keyed(base, key, *rollups)

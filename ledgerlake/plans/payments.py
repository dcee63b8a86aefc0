"""Reports on what customers do with their money, over current transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.asof import attach_latest
from ledgerlake.operators.components import linked_by_value, smallest_linked
from ledgerlake.operators.flows import quick_outflow
from ledgerlake.plans.portfolio import normalized_text

#: Money that leaves within this time of its arrival counts as passed through.
PASS_THROUGH_HOURS = 48
#: Days between successive payments of a monthly series, and the payments that make one.
MONTHLY_GAP = (20, 40)
LEAST_PAYMENTS = 3
#: Digits at the end of a phone number that tell numbers apart, whatever their country prefix.
PHONE_DIGITS = 9


def pass_through_accounts(transactions: DataFrame) -> DataFrame:
    """Per account with income: totals, and how much of the income left again within two days."""
    cents = F.round(F.round("amount", 2) * 100).try_cast("bigint")
    flows = transactions.select("account_id", "transaction_date", cents.alias("cents")).dropna()
    found = quick_outflow(flows, "account_id", "transaction_date", "cents", PASS_THROUGH_HOURS)
    return found.select(
        "account_id",
        (F.col("total_in") / 100).alias("total_credits"),
        (F.col("total_out") / 100).alias("total_debits"),
        (F.col("quick_out") / 100).alias("quick_amount"),
        (F.col("quick_out") / F.col("total_in")).alias("quick_share"),
    )


def recurring_payments(transactions: DataFrame) -> DataFrame:
    """Monthly payments and incomes: transactions of one account, payee and direction 20 to 40 days apart.

    Transactions are added up by day first: two on one day rule a series out, and
    what is left to sort are the days of a series.
    """
    series = ["account_id", "payee", "direction"]
    payee = F.upper(normalized_text(F.regexp_replace("description", "[0-9]", "")))
    days = (
        transactions.where("account_id is not null and transaction_date is not null and amount <> 0")
        .where(F.col("description").isNotNull())
        .select(
            "account_id",
            payee.alias("payee"),
            F.when(F.col("amount") > 0, "credit").otherwise("debit").alias("direction"),
            F.to_date("transaction_date").alias("day"),
            "amount",
        )
        .groupBy(*series, "day")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("total"))
    )
    whole = Window.partitionBy(*series)
    gap = F.datediff("day", F.lag("day").over(whole.orderBy("day")))
    # Totals over the sorted days need no table of all series in memory, as grouping again would.
    return (
        days.withColumn("gap", gap)
        .select(
            *series,
            "day",
            F.sum("payments").over(whole).alias("payments"),
            (F.sum("total").over(whole) / F.sum("payments").over(whole)).alias("average_amount"),
            F.min("day").over(whole).alias("first_date"),
            F.max("day").over(whole).alias("last_date"),
            F.max("payments").over(whole).alias("most_a_day"),
            F.min("gap").over(whole).alias("shortest"),
            F.max("gap").over(whole).alias("longest"),
        )
        .where(F.col("day") == F.col("last_date"))
        .where((F.col("payments") >= LEAST_PAYMENTS) & (F.col("most_a_day") == 1))
        .where((F.col("shortest") >= MONTHLY_GAP[0]) & (F.col("longest") <= MONTHLY_GAP[1]))
        .drop("day", "most_a_day", "shortest", "longest")
    )


def contact_last_transaction(current: dict[str, DataFrame]) -> DataFrame:
    """Per contact, the latest transaction on any of the customer's accounts up to then."""
    contacts = current["customer_interactions"].select("interaction_id", "customer_id", "interaction_date")
    owners = current["accounts"].select("account_id", "customer_id").dropna()
    payments = current["transactions"].join(owners, "account_id").select(
        "customer_id", "transaction_id", "account_id", "transaction_date", "amount", "description"
    )
    return attach_latest(
        contacts, payments, "customer_id", "interaction_date", "transaction_date", ["transaction_id"]
    ).select(*contacts.columns, *payments.columns[1:])


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customers who share an email or a phone number, directly or through others, with their group."""
    email = F.nullif(F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")), F.lit(""))
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))
    contact = F.explode(F.array(F.concat(F.lit("email "), email), F.concat(F.lit("phone "), phone)))
    contacts = customers.select("customer_id", contact.alias("contact")).dropna()
    groups = smallest_linked(linked_by_value(contacts, "customer_id", "contact"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select(F.col("id").alias("customer_id"), "group_id", "group_size")

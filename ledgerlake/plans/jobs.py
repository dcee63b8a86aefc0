"""Job entry points: each takes a SparkSession and the folder of raw replicas.

A folder of raw replicas holds one Parquet file per replica, named
``rep_<entity>.parquet``.  Reports are produced as of ``REPORT_DATE``, the
midnight after the replicated period (changes run from 2024-01-01 to
2024-06-30); pass ``as_of`` and ``now`` to evaluate them at another time, or
``None`` to read the clock as the published views do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.clock import as_of_date, now_timestamp
from ledgerlake.functions.rules import ACCOUNT_TYPES
from ledgerlake.operators import cdc, outliers, profile, quality, sketches
from ledgerlake.plans import credit_model, durations, history, loads, marts, payments, portfolio, upkeep
from ledgerlake.plans.loads import create_lake_tables
from ledgerlake.sources.lake import Lake, shared_root, unique_name
from ledgerlake.sources.replicas import Source, read_replica, read_replicas, read_sources
from ledgerlake.sources.schemas import ACCOUNTS, BY_NAME, CUSTOMERS, ENTITIES, LOANS, TRANSACTIONS
from ledgerlake.streaming import replicas as streams

REPORT_DATE = "2024-07-01"
REPORT_TIME = "2024-07-01T00:00:00+00:00"

_CUSTOMER_SIDE = ("customers", "accounts", "transactions", "loans", "credit_cards")


def gold_entities(spark: SparkSession, raw_dir: str, names=tuple(BY_NAME)) -> dict[str, DataFrame]:
    """Gold rows of each entity as a first silver load and gold refresh leave them, lazily."""
    return {n: cdc.gold_from_raw(read_replica(spark, raw_dir, BY_NAME[n]), BY_NAME[n]) for n in names}


# Columns the current-state reports read, per entity; the newest version carries only these.
_RISK_COLUMNS = {
    "customers": ["customer_id", "first_name", "last_name", "state"],
    "accounts": ["account_id", "customer_id", "balance"],
    "transactions": ["transaction_id", "account_id", "amount"],
    "loans": ["loan_id", "customer_id", "loan_amount", "interest_rate", "status", "start_date"],
    "credit_cards": ["card_id", "customer_id", "credit_limit", "current_balance"],
}


def current_entities(
    spark: SparkSession, raw_dir: str, names=tuple(BY_NAME), columns: dict[str, list[str]] | None = None
) -> dict[str, DataFrame]:
    """Current state (newest live version per key) of each entity, as business columns.

    ``columns`` narrows an entity to the columns a report reads, so its scan
    and shuffle carry nothing else.
    """
    out = {}
    for n in names:
        e = BY_NAME[n]
        keep = (columns or {}).get(n) or e.business_columns
        out[n] = cdc.current_state(read_replica(spark, raw_dir, e), e, keep).select(*keep)
    return out


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return spark.table(name)


# --- marts ------------------------------------------------------------------


def run_customer_360(spark: SparkSession, raw_dir: str, as_of=REPORT_DATE, now=REPORT_TIME) -> DataFrame:
    """Publish the customer profile view over gold and return it."""
    df = marts.customer_360(gold_entities(spark, raw_dir), as_of_date(as_of), now_timestamp(now))
    return _publish(spark, df, "customer_360")


def run_customer_360_current(spark: SparkSession, raw_dir: str, as_of=REPORT_DATE, now=REPORT_TIME) -> DataFrame:
    """The customer profile over the current state of every entity: one row per current customer.

    Gold keeps every stored version, so sums over gold count an account once
    per version; over current state each product counts once.
    """
    df = marts.customer_360(current_entities(spark, raw_dir), as_of_date(as_of), now_timestamp(now))
    return _publish(spark, df, "customer_360_current")


def run_account_performance_current(spark: SparkSession, raw_dir: str, as_of=REPORT_DATE, now=REPORT_TIME) -> DataFrame:
    """Account performance over the current state: one row per current account with a current customer."""
    current = current_entities(spark, raw_dir, ("customers", "accounts", "transactions"))
    df = marts.account_performance(current, as_of_date(as_of), now_timestamp(now))
    return _publish(spark, df, "account_performance_current")


def run_customer_risk_profile_current(spark: SparkSession, raw_dir: str, now=REPORT_TIME) -> DataFrame:
    """The full credit risk profile over the current state of every entity."""
    df = marts.customer_risk_profile(current_entities(spark, raw_dir, _CUSTOMER_SIDE), now_timestamp(now))
    return _publish(spark, df, "customer_risk_profile_current")


def run_account_performance(spark: SparkSession, raw_dir: str, as_of=REPORT_DATE, now=REPORT_TIME) -> DataFrame:
    """Publish the account performance view over gold and return it."""
    gold = gold_entities(spark, raw_dir, ("customers", "accounts", "transactions"))
    df = marts.account_performance(gold, as_of_date(as_of), now_timestamp(now))
    return _publish(spark, df, "account_performance")


def run_customer_risk_profile(spark: SparkSession, raw_dir: str, now=REPORT_TIME) -> DataFrame:
    """Publish the customer risk view over gold and return it."""
    df = marts.customer_risk_profile(gold_entities(spark, raw_dir, _CUSTOMER_SIDE), now_timestamp(now))
    return _publish(spark, df, "customer_risk_profile")


def run_customer_product_summary(spark: SparkSession, raw_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Per gold customer row: product rollups, tenure and credit utilisation."""
    return marts.customer_product_summary(gold_entities(spark, raw_dir), as_of_date(as_of))


def run_customer_health_status(spark: SparkSession, raw_dir: str, now=REPORT_TIME) -> DataFrame:
    """Per gold customer row: health label from credit, loans and contacts before NULLs become 0."""
    gold = gold_entities(spark, raw_dir, ("customers", "loans", "credit_cards", "customer_interactions"))
    return marts.customer_health_status(gold, now_timestamp(now))


def run_account_transaction_summary(spark: SparkSession, raw_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Per gold account id: transaction volume, statistics, flows and the last 30 days."""
    gold = gold_entities(spark, raw_dir, ("accounts", "transactions"))
    return marts.account_transaction_summary(gold, as_of_date(as_of))


def run_account_activity_labels(spark: SparkSession, raw_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Per gold account row: idle days, activity status, balance band and volatility band."""
    gold = gold_entities(spark, raw_dir, ("accounts", "transactions"))
    return marts.account_activity_labels(gold, as_of_date(as_of))


def run_account_value_score(spark: SparkSession, raw_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Per gold account row: age, daily rates and the 15-to-100 value score."""
    gold = gold_entities(spark, raw_dir, ("accounts", "transactions"))
    return marts.account_value_score(gold, as_of_date(as_of))


def run_customer_risk_indicators(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per gold customer row: the loan, card, balance and transaction risk indicators."""
    return marts.customer_risk_indicators(gold_entities(spark, raw_dir, _CUSTOMER_SIDE))


def run_customer_risk_rating(spark: SparkSession, raw_dir: str, now=REPORT_TIME) -> DataFrame:
    """Per gold customer row: capped risk score, category, red flags and credit advice."""
    return marts.customer_risk_rating(gold_entities(spark, raw_dir, _CUSTOMER_SIDE), now_timestamp(now))


def run_customer_risk_rating_current(spark: SparkSession, raw_dir: str, now=REPORT_TIME) -> DataFrame:
    """The risk rating over the current state of every entity instead of gold."""
    current = current_entities(spark, raw_dir, _CUSTOMER_SIDE, _RISK_COLUMNS)
    return marts.customer_risk_rating(current, now_timestamp(now))


# --- portfolio reports ------------------------------------------------------


def run_health_risk_matrix(spark: SparkSession, raw_dir: str, now=REPORT_TIME) -> DataFrame:
    """Customers and customer rows per (health status, risk category) pair."""
    return portfolio.health_risk_matrix(gold_entities(spark, raw_dir), now_timestamp(now))


def run_state_risk_summary(spark: SparkSession, raw_dir: str, now=REPORT_TIME) -> DataFrame:
    """Per stored state: customers per risk category, mean score and loan exposure."""
    return portfolio.state_risk_summary(gold_entities(spark, raw_dir, _CUSTOMER_SIDE), now_timestamp(now))


def run_top_risk_customers(spark: SparkSession, raw_dir: str, now=REPORT_TIME) -> DataFrame:
    """The 100 riskiest customers by score, then loan exposure, then id."""
    return portfolio.top_risk_customers(gold_entities(spark, raw_dir, _CUSTOMER_SIDE), now_timestamp(now))


def run_account_type_activity(spark: SparkSession, raw_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Per stored account type and activity status: rows, accounts and balance."""
    gold = gold_entities(spark, raw_dir, ("accounts", "transactions"))
    return portfolio.account_type_activity(gold, as_of_date(as_of))


def run_dormant_accounts_current(spark: SparkSession, raw_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Current funded accounts idle for over 90 days or never used, for follow-up."""
    columns = {"accounts": ["account_id", "customer_id", "balance"],
               "transactions": ["transaction_id", "account_id", "transaction_date"]}
    current = current_entities(spark, raw_dir, ("accounts", "transactions"), columns)
    return portfolio.dormant_accounts(current, as_of_date(as_of))


_FLOW_COLUMNS = {"transactions": ["transaction_id", "account_id", "transaction_date", "amount"]}


def run_daily_bank_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per booking day over current transactions: volume, active accounts and flows."""
    current = current_entities(spark, raw_dir, ("transactions",), _FLOW_COLUMNS)
    return portfolio.daily_bank_flows(current["transactions"])


def run_monthly_account_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per account and calendar month over current transactions: statement totals."""
    current = current_entities(spark, raw_dir, ("transactions",), _FLOW_COLUMNS)
    return portfolio.monthly_account_flows(current["transactions"])


def run_channel_interaction_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per normalised contact channel and month: interactions, customers, noted ones."""
    return portfolio.channel_interaction_summary(current_entities(spark, raw_dir, ("customer_interactions",))["customer_interactions"])


def run_orphan_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per child-parent link of the gold tables: NULL and unmatched references."""
    return portfolio.orphan_rows(gold_entities(spark, raw_dir))



# --- reports over the history of changes --------------------------------------


def run_customer_360_as_of_month_end(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The customer profile as it stood at each month end, for trends."""
    return history.customer_360_by_month(read_replicas(spark, raw_dir))


def run_risk_migration_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers who moved from each risk category to each other one between month ends."""
    return history.risk_migration(read_replicas(spark, raw_dir, [BY_NAME[n] for n in _CUSTOMER_SIDE]))


def run_customer_history(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Store every version of every customer with the period in which it was valid; no change, no new files."""
    periods = history.validity_periods(read_replica(spark, raw_dir, CUSTOMERS), CUSTOMERS)
    lake = lake or Lake.fresh(spark, "customer_history")
    lake.ensure_table("customer_history", periods.schema)
    lake.replace_changed(periods, "customer_history")
    return lake.read("customer_history")


def run_unusual_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current transactions over three standard deviations from what their account did before."""
    current = current_entities(spark, raw_dir, ("transactions",), _FLOW_COLUMNS)["transactions"]
    return outliers.unusual_rows(current.dropna(), "account_id", "transaction_date", "amount")


def run_average_account_balances(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per account and month: average balance by how long each balance stood, for interest and profitability."""
    return durations.average_account_balances(read_replica(spark, raw_dir, ACCOUNTS))


def run_loan_default_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Default rate of loans by age and the cumulative risk over a loan's life, for loss provisions."""
    return durations.loan_default_curve(read_replica(spark, raw_dir, LOANS))


# --- payments and contacts ----------------------------------------------------


def run_pass_through_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per account, how much of the money received leaves again within two days, for money-laundering review."""
    return payments.pass_through_accounts(current_entities(spark, raw_dir, ("transactions",), _FLOW_COLUMNS)["transactions"])


def run_recurring_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly payments and incomes of every account, such as salaries and subscriptions, for cash-flow forecasts."""
    return payments.recurring_payments(current_entities(spark, raw_dir, ("transactions",))["transactions"])


def run_contact_last_transaction(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For every customer contact, the latest transaction before it, so that agents see what it may be about."""
    columns = {"accounts": ["account_id", "customer_id"]}
    names = ("customer_interactions", "accounts", "transactions")
    return payments.contact_last_transaction(current_entities(spark, raw_dir, names, columns))


def run_duplicate_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Groups of customer records that share an email or phone, so that one person's profiles can be merged."""
    columns = {"customers": ["customer_id", "email", "phone_number"]}
    return payments.duplicate_customers(current_entities(spark, raw_dir, ("customers",), columns)["customers"])


# --- silver loads, gold refreshes and the lake refresh ----------------------
#
# These jobs write.  Loads, refreshes and merges go into `lake` where one is
# given, so that a later run continues from its tables.  Otherwise each run
# creates its own lake (a catalog database and a folder) under the session's
# shared checkpoint folder, so runs never collide.


def _silver_load(spark: SparkSession, raw_dir: str, name: str, lake: Lake | None) -> DataFrame:
    entity = BY_NAME[name]
    lake = lake or Lake.fresh(spark, f"silver_{name}")
    lake.ensure_table(entity.silver_name, entity.silver_schema)
    loads.incremental_load(lake, read_replica(spark, raw_dir, entity), entity)
    return lake.read(entity.silver_name)


def run_silver_load_customers(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Incremental load of the customers replica into its silver table."""
    return _silver_load(spark, raw_dir, "customers", lake)


def run_silver_load_accounts(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Incremental load of the accounts replica into its silver table."""
    return _silver_load(spark, raw_dir, "accounts", lake)


def run_silver_load_transactions(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Incremental load of the transactions replica into its silver table."""
    return _silver_load(spark, raw_dir, "transactions", lake)


def run_silver_load_loans(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Incremental load of the loans replica into its silver table."""
    return _silver_load(spark, raw_dir, "loans", lake)


def run_silver_load_credit_cards(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Incremental load of the credit cards replica into its silver table."""
    return _silver_load(spark, raw_dir, "credit_cards", lake)


def run_silver_load_customer_interactions(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Incremental load of the customer interactions replica into its silver table."""
    return _silver_load(spark, raw_dir, "customer_interactions", lake)


def run_silver_rerun_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Two incremental loads of the same accounts replica, as after a restart."""
    lake = Lake.fresh(spark, "silver_rerun")
    lake.create_table(ACCOUNTS.silver_name, ACCOUNTS.silver_schema)
    raw = read_replica(spark, raw_dir, ACCOUNTS)
    loads.incremental_load(lake, raw, ACCOUNTS)
    loads.incremental_load(lake, raw, ACCOUNTS)
    return lake.read(ACCOUNTS.silver_name)


def _gold_refresh(spark: SparkSession, raw_dir: str, name: str, lake: Lake | None) -> DataFrame:
    entity = BY_NAME[name]
    lake = lake or Lake.fresh(spark, f"gold_{name}")
    loads.ensure_lake_tables(lake, [entity])
    loads.incremental_load(lake, read_replica(spark, raw_dir, entity), entity)
    loads.refresh_gold(lake, entity)
    return lake.read(entity.name)


def run_gold_refresh_customers(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Full refresh of gold customers from its first-loaded silver table."""
    return _gold_refresh(spark, raw_dir, "customers", lake)


def run_gold_refresh_accounts(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Full refresh of gold accounts from its first-loaded silver table."""
    return _gold_refresh(spark, raw_dir, "accounts", lake)


def run_gold_refresh_transactions(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Full refresh of gold transactions from its first-loaded silver table."""
    return _gold_refresh(spark, raw_dir, "transactions", lake)


def run_gold_refresh_loans(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Full refresh of gold loans from its first-loaded silver table."""
    return _gold_refresh(spark, raw_dir, "loans", lake)


def run_gold_refresh_credit_cards(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Full refresh of gold credit cards from its first-loaded silver table."""
    return _gold_refresh(spark, raw_dir, "credit_cards", lake)


def run_gold_refresh_customer_interactions(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Full refresh of gold customer interactions from its first-loaded silver table."""
    return _gold_refresh(spark, raw_dir, "customer_interactions", lake)


def run_bank_refresh(
    spark: SparkSession, raw_dir: str, as_of=REPORT_DATE, now=REPORT_TIME, lake: Lake | None = None
) -> DataFrame:
    """End-to-end refresh of a lake, a new one by default; returns the rows of every table written."""
    lake = lake or Lake.fresh(spark, "bank")
    loads.ensure_lake_tables(lake)
    raws = {e.name: read_replica(spark, raw_dir, e) for e in ENTITIES}
    return loads.bank_refresh(lake, raws, as_of, now, create=False).tables


def run_nightly_refresh(
    spark: SparkSession, raw_dir: str, lake: Lake, as_of=None, now=None, contact_dir: str | None = None
) -> DataFrame:
    """Load new changes into an existing lake and serve its marts; returns how every table changed.

    ``contact_dir`` holds the replicas of the contact centre, by default those of core banking.
    """
    sources = [Source("core", raw_dir), Source("contact_centre", contact_dir or raw_dir)]
    return loads.nightly_refresh(lake, read_sources(spark, sources), as_of, now).tables


def run_customer_erasure(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Erase customers deleted at source, with all that was theirs, from silver and gold, as privacy law demands.

    Without a lake the replicas are first loaded into a new one.
    """
    raws = read_replicas(spark, raw_dir)
    if lake is None:
        lake = Lake.fresh(spark, "erasure")
        create_lake_tables(lake)
        for e in ENTITIES:
            loads.incremental_load(lake, raws[e.name], e)
            loads.refresh_gold(lake, e)
    return upkeep.erase_customers(lake, raws["customers"])


def run_silver_repair(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Add the changes that loads skipped to all silver tables, and remove repeats and rows deleted at source.

    Without a lake the silver tables are first built by daily loads, one per arrival day.
    """
    raws = read_replicas(spark, raw_dir)
    if lake is None:
        lake = Lake.fresh(spark, "repair")
        for e in ENTITIES:
            lake.create_table(e.silver_name, e.silver_schema)
            lake.append(_daily(spark, raw_dir, e)[1], e.silver_name)
    return upkeep.repair_silver(lake, raws)


def run_seed_smoke_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Create the twelve lake tables and append ten raw rows to each."""
    lake = Lake.fresh(spark, "seeded")
    create_lake_tables(lake)
    raws = {e.name: read_replica(spark, raw_dir, e) for e in ENTITIES}
    return loads.seed_tables(lake, raws, 10)


def _upsert(spark: SparkSession, raw_dir: str, name: str, lake: Lake | None) -> DataFrame:
    entity = BY_NAME[name]
    lake = lake or Lake.fresh(spark, f"current_{name}")
    return loads.upsert_load(lake, read_replica(spark, raw_dir, entity), entity, f"current_{name}")


def run_silver_upsert_customers(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Merge the customers replica into a current-state table."""
    return _upsert(spark, raw_dir, "customers", lake)


def run_silver_upsert_accounts(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Merge the accounts replica into a current-state table."""
    return _upsert(spark, raw_dir, "accounts", lake)


def run_silver_upsert_transactions(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Merge the transactions replica into a current-state table."""
    return _upsert(spark, raw_dir, "transactions", lake)


def run_silver_upsert_loans(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Merge the loans replica into a current-state table."""
    return _upsert(spark, raw_dir, "loans", lake)


def run_silver_upsert_credit_cards(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Merge the credit cards replica into a current-state table."""
    return _upsert(spark, raw_dir, "credit_cards", lake)


def run_silver_upsert_customer_interactions(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Merge the customer interactions replica into a current-state table."""
    return _upsert(spark, raw_dir, "customer_interactions", lake)


def _daily(spark: SparkSession, raw_dir: str, entity) -> tuple[DataFrame, DataFrame]:
    raw = read_replica(spark, raw_dir, entity)
    store = f"{shared_root(spark)}/{unique_name('daily_' + entity.name)}"
    return raw, loads.daily_loads(spark, raw, entity, store)


def run_silver_daily_loads_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One accounts load per arrival day; the silver table after the last day."""
    return _daily(spark, raw_dir, ACCOUNTS)[1]


def run_silver_daily_loads_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One transactions load per arrival day; the silver table after the last day."""
    return _daily(spark, raw_dir, TRANSACTIONS)[1]


def run_late_rows_skipped_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Live transaction versions the daily loads never stored, for replay."""
    raw, silver = _daily(spark, raw_dir, TRANSACTIONS)
    return loads.skipped_versions(raw, silver, TRANSACTIONS, ["account_id", "amount"])


def run_silver_reconciliation_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Classify every account of the replica against the daily-loaded silver table."""
    raw, silver = _daily(spark, raw_dir, ACCOUNTS)
    return loads.reconcile(raw, silver, ACCOUNTS)


def run_cdc_load_plan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dry run of the next load of every entity after a first load."""
    plan = None
    for e in ENTITIES:
        part = loads.load_plan(read_replica(spark, raw_dir, e), e)
        plan = part if plan is None else plan.unionByName(part)
    return plan


# --- data tests on silver accounts ------------------------------------------


def _silver_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cdc.first_load(read_replica(spark, raw_dir, ACCOUNTS), ACCOUNTS)


def run_accounts_quality_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The five declared tests on silver accounts, with failure counts and status."""
    return quality.run_checks(_silver_accounts(spark, raw_dir), loads.ACCOUNT_CHECKS)


def run_check_unique_account_id(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Account ids held by more than one silver accounts row."""
    return quality.check_unique(_silver_accounts(spark, raw_dir), "account_id")


def run_check_not_null_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver accounts rows breaking a not-null test, once per broken test."""
    return quality.check_not_null(_silver_accounts(spark, raw_dir), ["account_id", "customer_id", "open_date"])


def run_check_account_type_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Account types outside the accepted set, with their row counts."""
    return quality.check_accepted_values(_silver_accounts(spark, raw_dir), "account_type", ACCOUNT_TYPES)


# --- replica profile and approximate reports --------------------------------


def run_raw_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One profile row per raw replica: keys, tombstones, NULL fields, repeats, versions, late rows."""
    out = None
    for e in ENTITIES:
        part = profile.profile_replica(read_replica(spark, raw_dir, e), e)
        out = part if out is None else out.unionByName(part)
    return out


def run_replica_freshness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per replica: last change, last arrival, and how many rows arrived over an hour or a day late."""
    out = None
    for e in ENTITIES:
        part = profile.replica_freshness(read_replica(spark, raw_dir, e), e)
        out = part if out is None else out.unionByName(part)
    return out


def run_replica_arrival_latency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per replica and arrival day: rows, and the median and 99th percentile of seconds from change to arrival."""
    out = None
    for e in ENTITIES:
        part = profile.arrival_latency(read_replica(spark, raw_dir, e), e.replica_name)
        out = part if out is None else out.unionByName(part)
    return out


def _gold_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold_entities(spark, raw_dir, ("transactions",))["transactions"]


def run_approx_daily_active_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per booking day: exact rows and estimated distinct accounts (exact when under 100)."""
    tx = _gold_transactions(spark, raw_dir).where(F.col("transaction_date").isNotNull())
    days = tx.select(F.to_date("transaction_date").alias("booking_date"), "account_id")
    est = sketches.approx_distinct(days, ["booking_date"], "account_id")
    return est.select("booking_date", F.col("rows").alias("transaction_rows"), F.col("distinct").alias("active_accounts"))


def run_approx_balance_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per stored account type: balance count and approximate 50th, 90th and 99th percentiles."""
    accounts = gold_entities(spark, raw_dir, ("accounts",))["accounts"]
    q = sketches.approx_quantiles(accounts, ["account_type"], "balance", [0.5, 0.9, 0.99])
    return q.select(
        "account_type", F.col("values").alias("balances"), F.col("q0").alias("p50"),
        F.col("q1").alias("p90"), F.col("q2").alias("p99"),
    )


def run_approx_account_transaction_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per account: rows and distinct transactions.

    The counts are exact: most accounts have few transactions, for which a sketch
    is larger than the ids, and counting spreads a busy account over its ids.
    """
    tx = _gold_transactions(spark, raw_dir).where(F.col("account_id").isNotNull())
    return tx.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transaction_rows"), F.count_distinct("transaction_id").alias("transactions")
    )


def run_approx_top_descriptions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 20 most frequent normalised transaction descriptions with estimated counts."""
    tx = _gold_transactions(spark, raw_dir)
    key = F.upper(portfolio.normalized_text(F.col("description")))
    top = sketches.frequent_items(tx, key, 20)
    return top.select("rank", F.col("key").alias("description_key"), "approx_count")


# --- streaming ----------------------------------------------------------------


def _stream_root(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/{unique_name(name)}"


def run_stream_merge_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge the accounts replica, read as a stream, into a current-state table."""
    root = _stream_root(spark, "stream_merge_accounts")
    return streams.merge_replica_stream(spark, streams.replica_source(raw_dir, ACCOUNTS), ACCOUNTS, root)


def run_stream_merge_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge the transactions replica, read as a stream, into a current-state table."""
    root = _stream_root(spark, "stream_merge_transactions")
    return streams.merge_replica_stream(spark, streams.replica_source(raw_dir, TRANSACTIONS), TRANSACTIONS, root)


def run_stream_silver_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The incremental silver load on each micro-batch of the transactions stream."""
    root = _stream_root(spark, "stream_silver_transactions")
    return streams.load_replica_stream(spark, streams.replica_source(raw_dir, TRANSACTIONS), TRANSACTIONS, root)


def run_stream_account_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running per-account transaction totals from the transactions stream."""
    root = _stream_root(spark, "stream_account_totals")
    return streams.account_totals_stream(spark, streams.replica_source(raw_dir, TRANSACTIONS), root)


def run_stream_daily_flows_watermarked(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per account and booking day, credit and debit totals without rows over three days late."""
    root = _stream_root(spark, "stream_daily_flows")
    return streams.daily_flows_stream(spark, streams.replica_source(raw_dir, TRANSACTIONS), root)


# --- loan default model ---------------------------------------------------------


def run_loan_default_model(spark: SparkSession, raw_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Train on current loans not held out and score held-out loans with a default probability."""
    current = current_entities(spark, raw_dir, _CUSTOMER_SIDE, _RISK_COLUMNS)
    return credit_model.loan_default_scores(current, as_of_date(as_of))


def run_loan_default_scores_all(spark: SparkSession, raw_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Default probability of every active loan, from the model of `run_loan_default_model`."""
    current = current_entities(spark, raw_dir, _CUSTOMER_SIDE, _RISK_COLUMNS)
    return credit_model.active_loan_scores(current, as_of_date(as_of))


def run_silver_key_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Unique and not-null tests on the key of every first-loaded silver table, with status."""
    out = None
    for e in ENTITIES:
        silver = cdc.first_load(read_replica(spark, raw_dir, e), e)
        checks = [quality.Check("unique", e.key), quality.Check("not_null", e.key)]
        part = quality.run_checks(silver, checks).select(F.lit(e.silver_name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out

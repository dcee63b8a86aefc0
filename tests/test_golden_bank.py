"""A seven-customer bank whose rows pin every mart label near its thresholds.

All rows are made up for the test.  The clock is fixed at 2024-01-31.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.plans import jobs
from tests.conftest import write_replica

AS_OF = "2024-01-31"
NOW = "2024-01-31T00:00:00+00:00"
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
REP = (T0, T0, False)  # inserted, updated, not deleted


def _d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("bank"))
    names = [(1, "Ana", "Ruiz"), (2, "Bo", "Lind"), (3, "Cy", None), (4, "Di", "Moss"), (5, "Ed", "Park"),
             (6, "Flo", "Quin"), (7, "Gus", "Roth")]
    write_replica(spark, folder, "customers", [
        (i, f, l, f"{f.lower()}@example.test", "555-0100", "1 Test Street", "Madrid", _d("2020-01-01"), *REP)
        for i, f, l in names
    ])
    accounts = [(10, 1, 10000.25, "2023-01-30"), (11, 1, 10000.0, "2023-01-31"), (20, 2, 1000.0, "2024-01-31"),
                (40, 4, -50.0, "2023-08-04"), (50, 5, 100.0, "2023-11-02"), (60, 6, 0.0, "2023-11-01"),
                (70, 7, -0.25, "2023-08-03"), (71, 7, None, "2024-01-01"), (90, 99, 500.0, "2024-01-01")]
    write_replica(spark, folder, "accounts", [(a, c, "Corriente", b, _d(o), *REP) for a, c, b, o in accounts])
    tx = [(i, 10, "2024-01-20 12:00:00", 10.0 * i) for i in range(1, 11)]
    tx += [(i, 11, "2024-01-30 23:59:59", -20.0) for i in range(11, 16)]
    tx += [(16, 20, "2024-01-01 00:00:00", 75.0), (17, 40, "2023-10-01 08:00:00", 1000.0),
           (18, 40, "2023-11-01 08:00:00", -1000.0), (19, 50, "2023-12-01 08:00:00", 1000.0),
           (20, 50, "2023-12-15 08:00:00", 0.0), (21, 50, "2023-12-31 23:59:59", -1000.0),
           (22, 60, "2024-02-02 08:00:00", 5.0), (23, 999, "2024-01-15 08:00:00", 5.0)]
    write_replica(spark, folder, "transactions", [(i, a, _ts(t), amt, "COMPRA", *REP) for i, a, t, amt in tx])
    loans = [(1, 1, 100000.0, 10.0, "Closed"), (2, 4, 100000.25, 12.0, "Default"), (3, 4, 5000.0, 12.0, "Default"),
             (4, 4, 5000.0, 12.0, "Default"), (5, 6, 5000.0, 4.0, "Active")]
    write_replica(spark, folder, "loans", [(i, c, amt, r, s, _d("2023-06-01"), *REP) for i, c, amt, r, s in loans])
    cards = [(1, 1, 20000, 5000.0), (2, 2, 20000, 5000.0), (3, 4, 1000, 1250.0), (4, 5, 1600, 1500.0),
             (5, 6, 30000, 27000.0), (6, 6, 10000, 3000.0), (7, 7, 0, 50.0)]
    write_replica(spark, folder, "credit_cards", [(i, c, "Classic", lim, bal, *REP) for i, c, lim, bal in cards])
    write_replica(spark, folder, "customer_interactions", [
        (i, c, _ts("2024-01-10 10:00:00"), "Phone", "call", *REP) for i, c in [(1, 1), (2, 2), (3, 5)]
    ])
    return folder


CUSTOMERS = {
    # id: available_credit, utilisation (risk view), maxed, high value, score, health, category, recommendation
    1: (15000.0, 25.0, 0, 0, 0, "Excellent", "Low Risk", "Approve New Credit"),
    2: (15000.0, 25.0, 0, 0, 0, "Fair", "Low Risk", "Approve New Credit"),
    3: (0.0, None, 0, 0, 0, "Needs Attention", "Low Risk", "Approve New Credit"),
    4: (-250.0, 125.0, 1, 1, 100, "Needs Attention", "High Risk", "Deny New Credit - Default History"),
    5: (100.0, 93.75, 1, 0, 35, "Fair", "Medium Risk", "High Risk - Monitor Closely"),
    6: (10000.0, 75.0, 0, 0, 10, "Good", "Low Risk", "Review Credit Limit"),
    7: (-50.0, 0.0, 0, 0, 15, "Needs Attention", "Low Risk", "Overdraft Protection Needed"),
}

ACCOUNTS = {
    # id: days open, transactions, net flow, stddev, idle days, last 30 days, score, activity, balance, volatility
    10: (366, 10, 550.0, 30.2765, 11, 10, 100, "Highly Active", "High Balance", "Low Volatility"),
    11: (365, 5, -100.0, 0.0, 1, 5, 65, "Active", "High Balance", "No Activity"),
    20: (0, 1, 75.0, None, 30, 1, 35, "Moderate Activity", "Healthy Balance", "No Activity"),
    40: (180, 2, 0.0, 1414.2136, 91, 0, 20, "Inactive - 90+ Days", "Overdrawn", "High Volatility"),
    50: (90, 3, 0.0, 1000.0, 31, 0, 15, "Low Activity - 30-90 Days", "Medium Balance", "Medium Volatility"),
    60: (91, 1, 5.0, None, -2, 1, 40, "Moderate Activity", "Low Balance", "No Activity"),
    70: (181, 0, 0.0, None, None, 0, 25, "Dormant - No Transactions", "Overdrawn", "No Activity"),
    71: (30, 0, 0.0, None, None, 0, 15, "Dormant - No Transactions", "High Balance", "No Activity"),
}


def test_customer_labels(spark, bank):
    profile = {r.customer_id: r for r in jobs.run_customer_360(spark, bank, AS_OF, NOW).collect()}
    risk = {r.customer_id: r for r in jobs.run_customer_risk_profile(spark, bank, NOW).collect()}
    assert set(profile) == set(risk) == set(CUSTOMERS)
    for cid, (avail, util, maxed, high, score, health, category, advice) in CUSTOMERS.items():
        p, r = profile[cid], risk[cid]
        assert p.available_credit == pytest.approx(avail)
        assert p.credit_utilization_pct == pytest.approx(util if util is not None else 0.0)
        assert p.customer_health_status == health
        assert r.credit_utilization_pct == (pytest.approx(util) if util is not None else None)
        assert (r.maxed_out_cards, r.high_value_loans, r.risk_score) == (maxed, high, score)
        assert (r.risk_category, r.credit_recommendation) == (category, advice)
    assert profile[3].full_name is None
    assert profile[1].last_updated == dt.datetime(2024, 1, 31)


def test_account_labels(spark, bank):
    rows = {r.account_id: r for r in jobs.run_account_performance(spark, bank, AS_OF, NOW).collect()}
    assert set(rows) == set(ACCOUNTS)  # account 90 has no customer
    for aid, (age, n, net, sd, idle, recent, score, activity, band, vol) in ACCOUNTS.items():
        r = rows[aid]
        assert (r.days_since_opening, r.total_transactions, r.transactions_last_30_days) == (age, n, recent)
        assert r.net_flow == pytest.approx(net)
        assert (r.transaction_amount_stddev is None) == (sd is None)
        if sd is not None:
            assert round(r.transaction_amount_stddev, 4) == pytest.approx(sd)
        assert r.days_since_last_transaction == idle
        assert (r.account_value_score, r.activity_status, r.balance_category, r.transaction_volatility) == (
            score, activity, band, vol)


def test_per_day_rates_and_unknown_accounts(spark, bank):
    scores = {r.account_id: r for r in jobs.run_account_value_score(spark, bank, AS_OF).collect()}
    assert scores[20].avg_transactions_per_day == 0.0  # opened on the report date
    assert scores[10].avg_transactions_per_day == pytest.approx(10 / 366)
    orphans = {r.child_table: r for r in jobs.run_orphan_rows(spark, bank).collect()}
    assert (orphans["transactions"].orphan_rows, orphans["transactions"].orphan_keys) == (1, 1)
    assert (orphans["accounts"].orphan_rows, orphans["accounts"].null_refs) == (1, 0)


@pytest.fixture(scope="module")
def versioned_bank(spark, tmp_path_factory) -> str:
    """Rows made up for the test: a loan and an account with two versions, a repeated customer, and NULL keys."""
    folder = str(tmp_path_factory.mktemp("versioned"))
    t1 = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    later = (t1, t1, False)
    person = ("x@example.test", "555-0100", "1 Test Street")
    write_replica(spark, folder, "customers", [
        (1, "Ana", "Ruiz", *person, "Madrid", None, *REP), (1, "Ana", "Ruiz", *person, "Madrid", None, *REP),
        (2, "Bo", "Lind", *person, "Madrid", None, *REP), (None, "No", "Key", *person, None, None, *REP),
        (3, "Cy", "Moss", *person, "Soria", None, t1, t1, True),
    ])
    write_replica(spark, folder, "accounts", [
        (10, 1, "Ahorro", -20.0, None, *REP), (10, 1, "Ahorro", 500.0, None, *later),
        (None, 2, "Ahorro", 300.0, None, *REP), (12, None, "Ahorro", -9.0, None, *REP),
    ])
    write_replica(spark, folder, "transactions", [(1, 10, _ts("2024-01-02"), 100.0, None, *REP), (2, None, None, 7.0, None, *REP)])
    write_replica(spark, folder, "loans", [
        (1, 1, 200000.0, 12.0, "Active", None, *REP), (1, 1, 200000.0, 12.0, "Default", None, *later),
        (2, None, 900000.0, 30.0, "Default", None, *REP),
    ])
    write_replica(spark, folder, "credit_cards", [(1, 1, "Gold", 1000, 950.0, *REP), (2, 2, "Gold", 0, 10.0, *REP)])
    return folder


def test_indicators_count_every_stored_version(spark, versioned_bank):
    rows = jobs.run_customer_risk_indicators(spark, versioned_bank).collect()
    ana = (1, 1, 400000.0, 2, 1, 1, 12.0, 12.0, 1, 1000, 950.0, 95.0, 1, 480.0, 1, 1, 200.0, 100.0, 0.0)
    bo = (2, 0, 0.0, 0, 0, 0, None, None, 1, 0, 10.0, 0.0, 0, 300.0, 0, 0, 0.0, None, None)
    nobody = (None, 0, 0.0, 0, 0, 0, None, None, 0, 0, 0.0, None, 0, 0.0, 0, 0, 0.0, None, None)
    assert sorted(map(tuple, rows), key=str) == sorted([ana, ana, bo, nobody], key=str)


def test_ratings_of_stored_and_current_rows(spark, versioned_bank):
    deny, approve = "Deny New Credit - Default History", "Approve New Credit"
    columns = ("customer_id", "risk_score", "risk_category", "has_overdrafts", "credit_recommendation")
    stored = [tuple(r) for r in jobs.run_customer_risk_rating(spark, versioned_bank, NOW).select(*columns).collect()]
    # 25 for the default, 15 for the used limit, 10 each for the full card, the rate and the balance, 5 for the overdraft.
    ana = (1, 75, "High Risk", True, deny)
    assert sorted(stored, key=str) == sorted([ana, ana, (2, 10, "Low Risk", False, approve), (None, 0, "Low Risk", False, approve)], key=str)
    current = [tuple(r) for r in jobs.run_customer_risk_rating_current(spark, versioned_bank, NOW).select(*columns).collect()]
    # The overdrawn version is no longer current, and an account without an id has no current state.
    assert sorted(current) == [(1, 70, "High Risk", False, deny), (2, 0, "Low Risk", False, approve)]


def test_risk_by_state_and_watch_list(spark, versioned_bank):
    states = [tuple(r) for r in jobs.run_state_risk_summary(spark, versioned_bank, NOW).collect()]
    assert states == [("Madrid", 2, 1, 0, 1, 42.5, 400000.0)]
    top = [tuple(r) for r in jobs.run_top_risk_customers(spark, versioned_bank, NOW).collect()]
    assert top == [
        (1, 1, 75, "High Risk", 400000.0, "Deny New Credit - Default History"),
        (2, 2, 10, "Low Risk", 0.0, "Approve New Credit"),
    ]

"""Reports on payments, contacts, balances over time and loan ages against plain Python, one row at a time."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.components import smallest_linked
from ledgerlake.operators.flows import quick_outflow
from ledgerlake.plans import jobs, payments
from tests.compare import diff

DAY = 86_400_000_000
YEAR = 365 * DAY


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def current(spark, folder, name):
    return jobs.current_entities(spark, folder, (name,))[name].collect()


def passed_through(flows, hours):
    """{key: (in, out, quick)} of (key, time, value), each outflow taken from a queue of incomes."""
    out = {}
    by_key = defaultdict(list)
    for key, time, value in flows:
        by_key[key].append((time, value < 0, value))
    for key, own in by_key.items():
        queue, quick = deque(), 0
        for time, _, value in sorted(own):
            if value > 0:
                queue.append([time, value])
            owed = -value
            while owed > 0 and queue:
                part = min(owed, queue[0][1])
                quick += part * (time - queue[0][0] <= dt.timedelta(hours=hours))
                owed -= part
                queue[0][1] -= part
                if not queue[0][1]:
                    queue.popleft()
        total = sum(v for *_, v in own if v > 0)
        if total:
            out[key] = total, -sum(v for *_, v in own if v < 0), quick
    return out


def test_pass_through_accounts(spark, folder):
    rows = [r for r in current(spark, folder, "transactions") if None not in (r.account_id, r.transaction_date, r.amount)]
    flows = [(r.account_id, r.transaction_date, round(r.amount * 100)) for r in rows]
    wanted = [(k, i / 100, o / 100, q / 100, q / i) for k, (i, o, q) in passed_through(flows, 48).items()]
    assert not diff(jobs.run_pass_through_accounts(spark, folder).collect(), wanted)
    assert any(w[3] for w in wanted)


def test_outflow_of_a_busy_key(spark):
    """Thousands of flows over a few days, at shared instants and exactly 48 hours apart."""
    made = spark.range(6000).selectExpr(
        "id % 2 k", "timestamp_ntz'2024-02-27' + make_dt_interval(0, pmod(hash(id), 240)) t", "pmod(xxhash64(id), 41) - 20 v"
    )
    flows = [tuple(r) for r in made.collect()]
    found = {r.k: (r.total_in, r.total_out, r.quick_out) for r in quick_outflow(made, "k", "t", "v", 48).collect()}
    assert found == passed_through(flows, 48)


def test_recurring_payments(spark, folder):
    series = defaultdict(list)
    for r in current(spark, folder, "transactions"):
        if None not in (r.account_id, r.transaction_date, r.description) and r.amount:
            payee = re.sub(r"\s+", " ", re.sub("[0-9]", "", r.description).strip()).upper()
            series[r.account_id, payee, "credit" if r.amount > 0 else "debit"].append((r.transaction_date.date(), r.amount))
    wanted = []
    for key, own in series.items():
        days = sorted(d for d, _ in own)
        if len(own) >= 3 and all(20 <= (b - a).days <= 40 for a, b in zip(days, days[1:])):
            wanted.append((*key, len(own), math.fsum(a for _, a in own) / len(own), days[0], days[-1]))
    assert not diff(jobs.run_recurring_payments(spark, folder).collect(), wanted)


def test_monthly_series(spark):
    """Made-up statement lines: one series in three spellings, one with two payments on a day, one with a gap."""
    lines = [("GYM 01 CITY", "2024-01-05", -30.0), (" gym  city24", "2024-02-05 23:59:59", -30.0), ("Gym 03City", "2024-02-25", -36.0)]
    lines += [("rent", f"2024-0{m}-01", -500.0) for m in (1, 2, 3, 3)] + [("pay", f"2024-0{m}-28", 900.0) for m in (1, 2, 4)]
    rows = spark.createDataFrame([(1, *line) for line in lines], "account_id long, description string, t string, amount double")
    found = payments.recurring_payments(rows.selectExpr("*", "cast(t as timestamp_ntz) transaction_date")).collect()
    assert [tuple(r) for r in found] == [(1, "GYM CITY", "debit", 3, -32.0, dt.date(2024, 1, 5), dt.date(2024, 2, 25))]


def test_series_are_not_grouped_again_after_sorting(spark):
    """A table of all series beside the sorted days took most of a task's memory."""
    rows = spark.createDataFrame([], "account_id long, description string, transaction_date timestamp_ntz, amount double")
    plan = payments.recurring_payments(rows)._jdf.queryExecution().analyzed().toString()
    assert "Window" in plan and "Aggregate" not in plan[: plan.rindex("Window")]


def test_contact_last_transaction(spark, folder):
    owner = {r.account_id: r.customer_id for r in current(spark, folder, "accounts")}
    own = defaultdict(list)
    for r in current(spark, folder, "transactions"):
        if owner.get(r.account_id) is not None and r.transaction_date is not None:
            own[owner[r.account_id]].append((r.transaction_date, r.transaction_id, r))
    wanted = []
    for c in current(spark, folder, "customer_interactions"):
        past = [t for t in own[c.customer_id] if c.interaction_date is not None and t[0] <= c.interaction_date]
        last = max(past, key=lambda t: t[:2])[2] if past else None
        found = (last.transaction_id, last.account_id, last.transaction_date, last.amount, last.description) if last else (None,) * 5
        wanted.append((c.interaction_id, c.customer_id, c.interaction_date, *found))
    assert any(w[3] for w in wanted) and not diff(jobs.run_contact_last_transaction(spark, folder).collect(), wanted)


def grouped(links):
    """{id: smallest id reached}, by merging sets."""
    group = {}
    for a, b in links:
        both = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(both, both))
    return {i: min(g) for i, g in group.items()}


def test_duplicate_customers(spark, folder):
    holders = defaultdict(list)
    for r in current(spark, folder, "customers"):
        digits = re.sub("[^0-9]", "", r.phone_number or "")
        for contact in ("e" + (r.email or "").strip().lower(), "p" + digits[-9:] if len(digits) >= 9 else ""):
            if len(contact) > 1:
                holders[contact].append(r.customer_id)
    group = grouped((ids[0], i) for ids in holders.values() for i in ids[1:])
    sizes = defaultdict(int)
    for g in group.values():
        sizes[g] += 1
    wanted = [(i, g, sizes[g]) for i, g in group.items()]
    assert not diff(jobs.run_duplicate_customers(spark, folder).collect(), wanted)


def test_long_chains_and_no_links(spark):
    chain = [(i, i + 1) for i in range(100, 400)] + [(7, 390), (1, 1), (50, 51), (51, 50), (60, 9), (60, 8), (61, 9)]
    links = spark.createDataFrame(chain, "a long, b long")
    assert {r.id: r.group_id for r in smallest_linked(links).collect()} == grouped(chain)
    assert smallest_linked(links.limit(0)).count() == 0


def states(spark, folder, name, key, *columns):
    """{key: [(from, row or None if deleted)]} in order of time, and the time of the last change.

    Any row counts of those with one change time; this takes the one with the greatest values.
    """
    changes = defaultdict(dict)
    raw = spark.read.parquet(f"{folder}/rep_{name}.parquet").withColumn("at", F.unix_micros("_updated_at"))
    rows = raw.where(f"{key} is not null and at is not null and _deleted is not null").orderBy(*columns).collect()
    for r in rows:
        own = changes[r[key]]
        own[r["at"]] = None if r["_deleted"] or own.get(r["at"], r) is None else r
    return {k: sorted(own.items(), key=lambda c: c[0]) for k, own in changes.items()}, max(t for own in changes.values() for t in own)


def test_average_account_balances(spark, folder):
    history, last = states(spark, folder, "accounts", "account_id", "balance")
    found = {(r.account_id, r.month): r for r in jobs.run_average_account_balances(spark, folder).collect()}
    epoch, wanted = dt.date(1970, 1, 1), {}
    final = (epoch + dt.timedelta(days=last // DAY)).replace(day=1)
    for key, own in history.items():
        month = (epoch + dt.timedelta(days=own[0][0] // DAY)).replace(day=1)
        while month <= final:
            after = (month + dt.timedelta(days=31)).replace(day=1)
            lo, hi = (month - epoch).days * DAY, (after - epoch).days * DAY
            held = total = 0.0
            closing = None
            for (start, row), stop in zip(own, [t for t, _ in own[1:]] + [math.inf]):
                part = min(hi, stop) - max(lo, start)
                if part > 0 and row and row.balance is not None:
                    held += part / DAY
                    total += part / DAY * row.balance
                    closing = row.balance if stop >= hi else None
            if held:
                wanted[key, month] = held, total / held, closing
            month = after
    assert found.keys() == wanted.keys()
    assert not diff([(*k, *tuple(r)[2:]) for k, r in found.items()], [(*k, *w) for k, w in wanted.items()])


def test_loan_default_curve(spark, folder):
    history, last = states(spark, folder, "loans", "loan_id", "status", "start_date")
    held, defaults = defaultdict(float), defaultdict(int)
    for own in history.values():
        for i, (start, row) in enumerate(own):
            stop, after = own[i + 1] if i + 1 < len(own) else (last, None)
            if not row or row.status != "Active" or row.start_date is None:
                continue
            begun = (row.start_date - dt.date(1970, 1, 1)).days * DAY
            for age in range(max(0, (stop - begun) // YEAR + 1)):
                part = min(stop, begun + (age + 1) * YEAR) - max(start, begun + age * YEAR)
                if part > 0:
                    held[age] += part / YEAR
            if after and after.status == "Default" and stop > begun:
                defaults[(stop - 1 - begun) // YEAR] += 1
    wanted, risk = [], 0.0
    for age in sorted(held):
        risk += defaults[age] / held[age]
        wanted.append((age, held[age], defaults[age], defaults[age] / held[age], 1 - math.exp(-risk)))
    found = jobs.run_loan_default_curve(spark, folder)
    assert found.schema["defaults"].dataType.typeName() == found.schema["loan_age_years"].dataType.typeName() == "long"
    assert wanted and not diff(found.collect(), wanted)

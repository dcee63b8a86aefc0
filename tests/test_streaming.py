"""Replica streams over a landing folder that receives files one at a time.

All rows are made up.  Key 1 is "a", 2 "b", 3 "c"; times are hours after 2024-01-01.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from ledgerlake.operators import cdc
from ledgerlake.sources.schemas import ACCOUNTS, TRANSACTIONS
from ledgerlake.streaming import replicas as streams

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _t(h):
    return BASE + dt.timedelta(hours=h)


def _accounts(spark, rows):
    return spark.createDataFrame(
        [(k, 9, "Ahorro", float(b), dt.date(2020, 1, 1), _t(i), _t(u), f) for k, b, i, u, f in rows],
        ACCOUNTS.raw_schema,
    )


def _land(spark, folder, name, df):
    # One file per landing; spaced so that modification times keep arrival order.
    df.coalesce(1).write.parquet(f"{folder}/{name}")
    for f in os.listdir(f"{folder}/{name}"):
        if f.endswith(".parquet"):
            os.replace(f"{folder}/{name}/{f}", f"{folder}/{name}.parquet")
    time.sleep(1.1)


FILES = [
    [(1, 100, 1, 1, False), (2, 200, 2, 2, False)],
    [(1, 110, 3, 3, False), (2, 200, 4, 4, True)],
    [(1, 105, 5, 2, False), (3, 300, 6, 5, False)],  # a late version of "a"
]


def _state(df):
    return sorted((r.account_id, r.balance) for r in df.collect())


def test_merge_stream_survives_restart_and_matches_batch(spark, scratch_dir):
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/merge"
    os.makedirs(landing)
    for i, rows in enumerate(FILES):
        _land(spark, landing, f"f{i}", _accounts(spark, rows))
    first = _state(streams.merge_replica_stream(spark, landing, ACCOUNTS, root, buckets=4))
    assert first == [(1, 110.0), (3, 300.0)]
    _land(spark, landing, "f3", _accounts(spark, [(3, 310, 7, 6, False), (1, 90, 8, 0, True)]))
    resumed = _state(streams.merge_replica_stream(spark, landing, ACCOUNTS, root, buckets=4))
    every_row = _accounts(spark, [r for rows in FILES for r in rows] + [(3, 310, 7, 6, False), (1, 90, 8, 0, True)])
    assert resumed == _state(cdc.current_state(every_row, ACCOUNTS)) == [(1, 110.0), (3, 310.0)]


def test_replayed_batch_leaves_table_unchanged(spark, scratch_dir):
    table = streams.current_state_table(spark, f"{scratch_dir}/t", ACCOUNTS, buckets=4)
    batch = _accounts(spark, FILES[0]).select(*ACCOUNTS.business_columns, "_updated_at", "_deleted")
    table.merge(batch, 0)
    once = _state(streams.live_rows(table.read(), ACCOUNTS))
    table.merge(batch, 0)
    assert _state(streams.live_rows(table.read(), ACCOUNTS)) == once == [(1, 100.0), (2, 200.0)]


def test_merging_many_batches_rewrites_few_rows(spark, scratch_dir):
    """27 batches of one new key each, and a late version of the first key in all of them."""
    table = streams.current_state_table(spark, f"{scratch_dir}/t", ACCOUNTS, buckets=2, fan_out=3)
    written = []
    write_part = table._write_part

    def counted(rows):
        name = write_part(rows)
        written.append(table.read_parts([name]).count())
        return name

    table._write_part = counted
    batches = [[(0, i, i, -i, False), (i + 1, i, i, i, i == 5)] for i in range(26)]
    for i, rows in enumerate(batches):
        table.merge(_accounts(spark, rows), i)
    wanted = [(0, 0.0)] + [(i + 1, float(i)) for i in range(26) if i != 5]
    assert len(table.parts_before(26)) == 6 and _state(streams.live_rows(table.read(), ACCOUNTS)) == wanted
    table.merge(_accounts(spark, [(27, 26, 26, 26, False)]), 26)
    assert len(table.parts_before(27)) == 1 and _state(streams.live_rows(table.read(), ACCOUNTS)) == wanted + [(27, 26.0)]
    # Rewriting the table with every batch would write about 400 rows.
    assert sum(written) < 150


def test_incremental_load_per_batch(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    for i, rows in enumerate(FILES):
        _land(spark, landing, f"f{i}", _accounts(spark, rows))
    silver = streams.load_replica_stream(spark, landing, ACCOUNTS, f"{scratch_dir}/silver")
    got = sorted((r.ref_pk, r.balance) for r in silver.collect())
    assert got == [(1, 100.0), (1, 110.0), (3, 300.0)]


def test_account_totals_across_batches(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    tx = [
        [(1, 10, 5.0, False), (2, 10, 7.0, False), (3, 20, None, False)],
        [(1, 10, 6.0, False), (4, 20, 1.0, True), (5, None, 2.0, False)],
        [(2, 10, 7.0, False), (6, 20, -3.0, False)],
    ]
    for i, rows in enumerate(tx):
        df = spark.createDataFrame(
            [(t, a, dt.datetime(2024, 1, 1 + t), amt, "COMPRA", _t(i), _t(i), f) for t, a, amt, f in rows],
            TRANSACTIONS.raw_schema,
        )
        _land(spark, landing, f"f{i}", df)
    totals = {r.account_id: tuple(r)[1:] for r in
              streams.account_totals_stream(spark, landing, f"{scratch_dir}/totals").collect()}
    assert totals == {
        10: (4, 2, 25.0, dt.datetime(2024, 1, 3)),
        20: (2, 2, -3.0, dt.datetime(2024, 1, 7)),
    }


# Made-up bookings: (transaction, booking day of January, arrival day, amount).
_BOOKINGS = [(1, 1, 1, 5.0), (2, 1, 4, -2.0), (3, 1, 5, 9.0), (4, 60, 2, 1.0), (5, 3, 3, 4.0), (6, 20, 20, None)]


@pytest.mark.parametrize("files", [1, 3, 6])
def test_daily_flows_drop_only_late_rows(spark, scratch_dir, files):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    start = dt.datetime(2024, 1, 1, 12)
    rows = [
        (t, 10, start + dt.timedelta(days=booked - 1), amount, "COMPRA", arrived, arrived, False)
        for t, booked, day, amount in _BOOKINGS
        for arrived in [dt.datetime(2024, 1, day, 23, tzinfo=dt.timezone.utc)]
    ]
    for i in range(files):
        _land(spark, landing, f"f{i}", spark.createDataFrame(rows[i::files], TRANSACTIONS.raw_schema))
    result = streams.daily_flows_stream(spark, landing, f"{scratch_dir}/flows")
    flows = {r.booking_date: tuple(r)[2:] for r in result.collect()}
    # Only transaction 3 came over three days late; the booking dated ahead closes no day.
    assert flows == {
        dt.date(2024, 1, 1): (2, 5.0, 2.0),
        dt.date(2024, 1, 3): (1, 4.0, 0.0),
        dt.date(2024, 1, 20): (1, 0.0, 0.0),
        dt.date(2024, 2, 29): (1, 1.0, 0.0),
    }


def test_account_totals_resume_without_double_counting(spark, scratch_dir):
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/totals"
    os.makedirs(landing)
    files = [[(1, 10, 5.0), (2, 10, 7.0)], [(1, 10, 6.0)], [(3, 10, 1.0), (4, 20, 2.0)]]

    def land(i):
        df = spark.createDataFrame(
            [(t, a, dt.datetime(2024, 1, 1 + t), amt, "COMPRA", _t(i), _t(i), False) for t, a, amt in files[i]],
            TRANSACTIONS.raw_schema,
        )
        _land(spark, landing, f"f{i}", df)

    land(0)
    land(1)
    first = {r.account_id: (r.transaction_rows, r.transactions, r.total_amount)
             for r in streams.account_totals_stream(spark, landing, root).collect()}
    assert first == {10: (3, 2, 18.0)}
    land(2)
    resumed = {r.account_id: (r.transaction_rows, r.transactions, r.total_amount)
               for r in streams.account_totals_stream(spark, landing, root).collect()}
    assert resumed == {10: (4, 3, 19.0), 20: (1, 1, 2.0)}

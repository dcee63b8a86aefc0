"""The incremental load rule, case by case, on made-up keys.

A row is written ``(key, hour, flag)``: key 1 is "a", 2 "b", 3 "c", 26 "z";
``hour`` is the update time in hours after 2024-01-01 (None for NULL); the
flag is False for a live row, True for a tombstone, None for a NULL flag.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.operators import cdc
from ledgerlake.plans import loads
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.schemas import ACCOUNTS

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _time(hour):
    return None if hour is None else BASE + dt.timedelta(hours=hour)


def _naive(hour):
    """The instant as the session (UTC) returns it: a naive datetime."""
    return _time(hour).replace(tzinfo=None)


def _raw(spark, rows):
    data = [(k, 100, "Ahorro", 1.0, dt.date(2020, 1, 1), BASE, _time(h), f) for k, h, f in rows]
    return spark.createDataFrame(data, ACCOUNTS.raw_schema)


def _silver(spark, rows):
    data = [(k, 100, "Ahorro", 1.0, dt.date(2020, 1, 1), _time(h), k) for k, h in rows]
    return spark.createDataFrame(data, ACCOUNTS.silver_schema)


def _contents(df):
    hours = lambda t: None if t is None else int((t.replace(tzinfo=dt.timezone.utc) - BASE).total_seconds() // 3600)
    return sorted(((r.ref_pk, hours(r.updated_at)) for r in df.collect()), key=repr)


L, D = False, True
CASES = {
    "first load": ([], [(1, 1, L), (2, 2, L), (3, 2, D)], [(1, 1), (2, 2)]),
    "rerun": ([(1, 1), (2, 2)], [(1, 1, L), (2, 2, L)], [(1, 1), (2, 2)]),
    "insert": ([(1, 1)], [(1, 1, L), (2, 2, L)], [(1, 1), (2, 2)]),
    "update keeps the old version": ([(1, 1), (2, 2)], [(1, 3, L), (2, 2, L)], [(1, 1), (1, 3), (2, 2)]),
    "delete all versions": ([(1, 1), (1, 3), (2, 2)], [(1, 4, D), (2, 2, L)], [(2, 2)]),
    "old tombstone": ([(1, 1), (2, 5)], [(1, 1, D), (2, 5, L)], [(2, 5)]),
    "unknown tombstone": ([(1, 1)], [(1, 1, L), (26, 9, D)], [(1, 1)]),
    "late and tied rows": ([(1, 5)], [(1, 5, L), (2, 4, L), (3, 5, L)], [(1, 5)]),
    "mark moves back": ([(1, 1), (2, 5)], [(1, 1, L), (2, 6, D), (3, 3, L)], [(1, 1), (3, 3)]),
    "removed from raw": ([(1, 1), (2, 2)], [(2, 2, L)], [(1, 1), (2, 2)]),
    "delete everything": ([(1, 1)], [(1, 2, D)], []),
    "null flag": ([(1, 1)], [(1, 2, None), (2, 2, None)], [(1, 1)]),
    "null update time": ([(1, 1)], [(1, None, D), (2, None, L)], []),
    "null key": ([(None, 1)], [(None, 2, D)], [(None, 1)]),
}


@pytest.mark.parametrize("case", list(CASES))
def test_load_rule(spark, scratch_dir, case):
    before, raw_rows, after = CASES[case]
    lake = Lake.fresh(spark, "cdc", root=scratch_dir)
    lake.create_table(ACCOUNTS.silver_name, ACCOUNTS.silver_schema)
    if before:
        lake.append(_silver(spark, before), ACCOUNTS.silver_name)
    loads.incremental_load(lake, _raw(spark, raw_rows), ACCOUNTS)
    assert _contents(lake.read(ACCOUNTS.silver_name)) == sorted(after, key=repr)


# Upsert mode differs from append only where a stored key arrives again.
UPSERT = dict(CASES, **{"update keeps the old version": ([(1, 1), (2, 2)], [(1, 3, L), (2, 2, L)], [(1, 3), (2, 2)])})


@pytest.mark.parametrize("case", list(UPSERT))
def test_upsert_mode(spark, scratch_dir, case):
    before, raw_rows, after = UPSERT[case]
    lake = Lake.fresh(spark, "upsert", root=scratch_dir)
    lake.create_table(ACCOUNTS.silver_name, ACCOUNTS.silver_schema)
    if before:
        lake.append(_silver(spark, before), ACCOUNTS.silver_name)
    loads.incremental_load(lake, _raw(spark, raw_rows), ACCOUNTS, mode="upsert")
    assert _contents(lake.read(ACCOUNTS.silver_name)) == sorted(after, key=repr)


def test_upsert_mode_keeps_newest_incoming_version(spark, scratch_dir):
    lake = Lake.fresh(spark, "upsert2", root=scratch_dir)
    lake.create_table(ACCOUNTS.silver_name, ACCOUNTS.silver_schema)
    loads.incremental_load(lake, _raw(spark, [(1, 1, L), (1, 4, L), (1, 2, L), (None, 3, L), (None, 5, L)]),
                           ACCOUNTS, mode="upsert")
    assert _contents(lake.read(ACCOUNTS.silver_name)) == sorted([(1, 4), (None, 3), (None, 5)], key=repr)


def test_lazy_rule_matches_written_load(spark):
    target = _silver(spark, [(1, 1), (2, 5)])
    raw = _raw(spark, [(1, 1, L), (2, 6, D), (3, 3, L)])
    stats = cdc.load_stats(target, raw, ACCOUNTS)
    assert (stats.target_rows, stats.rows_deleted) == (2, 1)
    assert _contents(cdc.load_result(target, raw, ACCOUNTS, stats)) == [(1, 1), (3, 3)]


def test_failed_load_leaves_target_unchanged(spark, scratch_dir):
    from pyspark.sql import functions as F

    lake = Lake.fresh(spark, "failing", root=scratch_dir)
    lake.create_table(ACCOUNTS.silver_name, ACCOUNTS.silver_schema)
    lake.append(_silver(spark, [(1, 1), (2, 2)]), ACCOUNTS.silver_name)
    # A replica whose balance fails to compute once rows are written.
    bad = _raw(spark, [(3, 9, L), (2, 9, D)]).withColumn("balance", F.raise_error(F.lit("boom")).cast("double"))
    with pytest.raises(Exception):
        loads.incremental_load(lake, bad, ACCOUNTS)
    assert _contents(lake.read(ACCOUNTS.silver_name)) == [(1, 1), (2, 2)]


def test_missing_column_is_rejected(spark, scratch_dir):
    lake = Lake.fresh(spark, "schema", root=scratch_dir)
    lake.create_table(ACCOUNTS.silver_name, ACCOUNTS.silver_schema)
    with pytest.raises(ValueError):
        lake.append(_silver(spark, [(1, 1)]).drop("balance"), ACCOUNTS.silver_name)


def test_current_state_prefers_tombstone_on_ties_and_ignores_order(spark):
    rows = [(1, 5, L), (1, 5, D), (2, 3, L), (2, 7, L), (2, 1, D), (None, 9, L), (3, None, L), (4, 2, None)]
    forward = cdc.current_state(_raw(spark, rows), ACCOUNTS)
    backward = cdc.current_state(_raw(spark, list(reversed(rows))), ACCOUNTS)
    got = sorted((r.account_id, r.updated_at) for r in forward.collect())
    assert got == [(2, _naive(7))]
    assert got == sorted((r.account_id, r.updated_at) for r in backward.collect())


def test_upsert_is_idempotent_and_split_independent(spark, scratch_dir):
    rows = [(1, 1, L), (1, 4, L), (2, 2, L), (2, 6, D), (3, 3, L), (2, 5, L), (3, 8, L)]
    def merged(lake, part):
        # Read right away: a later merge replaces the table's files.
        return sorted((r.account_id, r.updated_at) for r in loads.upsert_load(lake, part, ACCOUNTS, "state").collect())

    whole = Lake.fresh(spark, "whole", root=scratch_dir)
    once = merged(whole, _raw(spark, rows))
    twice = merged(whole, _raw(spark, rows))
    split = Lake.fresh(spark, "split", root=scratch_dir)
    merged(split, _raw(spark, rows[4:]))  # the late half first
    parts = merged(split, _raw(spark, rows[:4]))
    assert once == twice == parts == [(1, _naive(4)), (3, _naive(8))]


def test_operators_accept_wide_decimal_keys(spark, scratch_dir):
    from decimal import Decimal

    from pyspark.sql import types as T

    from ledgerlake.sources.schemas import Entity

    wide = Entity(
        "ledger_entries",
        "entry_id",
        T.StructType([T.StructField("entry_id", T.DecimalType(38, 0)), T.StructField("amount", T.DoubleType())]),
    )
    big = Decimal(2**70)
    rows = [(big, 1.0, BASE, _time(1), False), (big, 2.0, BASE, _time(2), False),
            (big + 1, 3.0, BASE, _time(1), False), (big + 1, 3.0, BASE, _time(3), True)]
    raw = spark.createDataFrame(rows, wide.raw_schema)
    lake = Lake.fresh(spark, "wide", root=scratch_dir)
    lake.create_table(wide.silver_name, wide.silver_schema)
    loads.incremental_load(lake, raw, wide)
    first = sorted(r.ref_pk for r in lake.read(wide.silver_name).collect())
    assert first == [big, big, big + 1]
    loads.incremental_load(lake, raw, wide)  # the tombstone of big + 1 now deletes it
    assert sorted(r.ref_pk for r in lake.read(wide.silver_name).collect()) == [big, big]
    assert [(r.entry_id, r.amount) for r in cdc.current_state(raw, wide).collect()] == [(big, 2.0)]


def test_replica_schema_is_enforced(spark, scratch_dir):
    from ledgerlake.sources.replicas import SchemaMismatch, read_replica

    good = _raw(spark, [(1, 1, L)])
    good.write.parquet(f"{scratch_dir}/ok/rep_accounts.parquet")
    assert read_replica(spark, f"{scratch_dir}/ok", ACCOUNTS).count() == 1
    good.drop("balance").write.parquet(f"{scratch_dir}/missing/rep_accounts.parquet")
    good.withColumn("extra", _one()).write.parquet(f"{scratch_dir}/extra/rep_accounts.parquet")
    good.withColumn("balance", good["balance"].cast("string")).write.parquet(f"{scratch_dir}/typed/rep_accounts.parquet")
    for folder in ("missing", "extra", "typed"):
        with pytest.raises(SchemaMismatch):
            read_replica(spark, f"{scratch_dir}/{folder}", ACCOUNTS)


def _one():
    from pyspark.sql import functions as F

    return F.lit(1)


def test_bank_refresh_runs_again_on_an_existing_lake(spark, scratch_dir):
    from ledgerlake.sources.schemas import ENTITIES

    # One made-up account replica with a tombstone; the other replicas are empty.
    raws = {e.name: spark.createDataFrame([], e.raw_schema) for e in ENTITIES}
    raws["accounts"] = _raw(spark, [(1, 1, L), (2, 5, L), (2, 6, D), (3, 3, L)])
    lake = Lake.fresh(spark, "bank", root=scratch_dir)
    first = {r.table_name: r.row_count for r in loads.bank_refresh(lake, raws).tables.collect()}
    assert (first["s_accounts"], first["accounts"]) == (3, 3)
    second = {r.table_name: r.row_count for r in loads.bank_refresh(lake, raws, create=False).tables.collect()}
    # The rerun deletes key 2, the mark falls back to hour 3, and key 2's live version (hour 5) returns.
    assert (second["s_accounts"], second["accounts"]) == (3, 3)
    assert _contents(lake.read(ACCOUNTS.silver_name)) == [(1, 1), (2, 5), (3, 3)]

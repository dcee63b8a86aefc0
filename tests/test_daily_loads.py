"""Daily scheduled loads: the aggregate form equals a brute-force model of one load per day.

Rows are made up: small key sets, arrivals over a few days, random update
times, tombstones, NULL flags, NULL times and NULL keys.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.operators.cdc import FLOOR_MARK_MICROS
from ledgerlake.plans import loads
from ledgerlake.sources.schemas import ACCOUNTS

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _to_raw(spark, rows):
    data = [
        (k, 7, "Ahorro", 1.0, dt.date(2020, 1, 1), BASE + dt.timedelta(days=day, hours=hh),
         None if u is None else BASE + dt.timedelta(hours=u), f)
        for k, day, hh, u, f in rows
    ]
    return spark.createDataFrame(data, ACCOUNTS.raw_schema)


def _model(rows):
    """One load per arrival day, exactly as the rule states, over row indices."""
    floor = FLOOR_MARK_MICROS
    micros = [None if u is None else int(u) * 3_600_000_000 for _, _, _, u, _ in rows]
    days = [day for _, day, _, _, _ in rows]
    table: list[int] = []
    for d in range(min(days), max(days) + 1):
        arrived = [i for i in range(len(rows)) if days[i] <= d]
        dead = {rows[i][0] for i in arrived if rows[i][4] is True and rows[i][0] is not None}
        kept = [i for i in table if rows[i][0] is None or rows[i][0] not in dead]
        mark = max((micros[i] for i in kept), default=floor)
        table = kept + [i for i in arrived if rows[i][4] is False and micros[i] is not None and micros[i] > mark]
    return Counter((rows[i][0], rows[i][3]) for i in table)


def _hours(df):
    out = Counter()
    for r in df.collect():
        u = r.updated_at.replace(tzinfo=dt.timezone.utc)
        out[(r.ref_pk, int((u - BASE).total_seconds() // 3600))] += 1
    return out


ROW = st.tuples(
    st.sampled_from([1, 2, 3, None]),
    st.integers(0, 3),
    st.integers(0, 23),
    st.one_of(st.none(), st.integers(0, 120)),
    st.sampled_from([False, False, False, True, None]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=14))
def test_aggregate_schedule_matches_model(spark, tmp_path_factory, rows):
    root = str(tmp_path_factory.mktemp("daily")) + f"/{uuid.uuid4().hex}"
    got = loads.daily_loads(spark, _to_raw(spark, rows), ACCOUNTS, root)
    assert _hours(got) == _model(rows)


EXAMPLE = [
    (1, 0, 1, 10, False), (2, 0, 2, 50, False), (2, 1, 3, 60, True), (3, 1, 4, 40, False),
    (1, 2, 5, 30, False), (3, 2, 6, 45, True), (4, 3, 7, 20, False), (None, 3, 8, 5, False),
    (1, 3, 9, 70, False), (4, 3, 9, 20, False),
]


def test_replay_matches_aggregate_schedule(spark, scratch_dir):
    raw = _to_raw(spark, EXAMPLE)
    fast = loads.daily_loads(spark, raw, ACCOUNTS, f"{scratch_dir}/fast")
    slow = loads.replay_daily_loads(spark, raw, ACCOUNTS, f"{scratch_dir}/slow")
    assert _hours(fast) == _hours(slow) == _model(EXAMPLE)


def test_stopped_schedule_resumes_to_the_same_table(spark, scratch_dir):
    raw = _to_raw(spark, EXAMPLE)
    whole = _hours(loads.daily_loads(spark, raw, ACCOUNTS, f"{scratch_dir}/whole"))
    partial = loads.daily_loads(spark, raw, ACCOUNTS, f"{scratch_dir}/resumed", stop_after=dt.date(2024, 1, 2))
    assert _hours(partial) == _model([r for r in EXAMPLE if r[1] <= 1])
    marks = loads.DailyMarks(spark, f"{scratch_dir}/resumed").completed()
    assert len(marks) == 2
    resumed = _hours(loads.daily_loads(spark, raw, ACCOUNTS, f"{scratch_dir}/resumed"))
    again = _hours(loads.daily_loads(spark, raw, ACCOUNTS, f"{scratch_dir}/resumed"))
    assert resumed == again == whole
    assert loads.DailyMarks(spark, f"{scratch_dir}/resumed").completed() == loads.DailyMarks(
        spark, f"{scratch_dir}/whole"
    ).completed()


def test_skipped_versions_and_reconciliation(spark, scratch_dir):
    raw = _to_raw(spark, EXAMPLE)
    silver = loads.daily_loads(spark, raw, ACCOUNTS, f"{scratch_dir}/s")
    stored = _hours(silver)
    skipped = loads.skipped_versions(raw, silver, ACCOUNTS, ["customer_id"]).collect()
    dead = {r[0] for r in EXAMPLE if r[4] is True}
    expect = {
        (k, u) for k, _, _, u, f in EXAMPLE
        if f is False and u is not None and (k, u) not in stored and k not in dead
    }
    assert {(r.account_id, int((r.updated_at.replace(tzinfo=dt.timezone.utc) - BASE).total_seconds() // 3600))
            for r in skipped} == expect
    status = {r.account_id: r.status for r in loads.reconcile(raw, silver, ACCOUNTS).collect()}
    expected = {}
    for key in {r[0] for r in EXAMPLE if r[0] is not None}:
        versions = [(u, f) for k, _, _, u, f in EXAMPLE if k == key and u is not None and f is not None]
        latest = max(u for u, _ in versions)
        deleted = any(f for u, f in versions if u == latest)
        held = [u for (k, u), n in stored.items() if k == key for _ in range(n)]
        if deleted:
            expected[key] = "ok" if not held else "undeleted"
        elif not held:
            expected[key] = "missing"
        elif max(held) < latest:
            expected[key] = "stale"
        else:
            expected[key] = "duplicated" if len(held) > 1 else "ok"
    assert status == expected

"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from ledgerlake.plans import jobs
from ledgerlake.plans.sql import available, reference_sql
from tests.compare import diff, duckdb_rows

# Queries whose reference SQL file is named after what it computes rather than the job.
_SAME_AS = {"stream_merge_accounts": "silver_upsert_accounts", "stream_merge_transactions": "silver_upsert_transactions"}
_FAST = [n for n in available() if not n.startswith("stream_")]


def _check(spark, folder: str, name: str) -> None:
    df = getattr(jobs, f"run_{name}")(spark, folder)
    cols, expected = duckdb_rows(folder, reference_sql(_SAME_AS.get(name, name)))
    assert list(cols) == df.columns
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem


@pytest.mark.parametrize("name", _FAST)
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", ["stream_merge_accounts", "stream_account_totals"])
def test_streams_end_in_reference_state(spark, sf001, name):
    _check(spark, sf001, name)

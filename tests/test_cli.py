"""The command line runs a job over a replica folder and lists the jobs."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.__main__ import job_names, main
from ledgerlake.sources.lake import Lake
from tests.conftest import write_replica


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out
    assert "customer_360" in printed and "silver_daily_loads_transactions" in printed
    assert len(job_names()) >= 60


def test_run_writes_output(spark, data_root, scratch_dir):
    out = f"{scratch_dir}/orphans"
    assert main(["orphan_rows", f"{data_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 5


def test_reports_follow_the_clock_or_a_given_date(spark, data_root, scratch_dir):
    def ages(name: str, *options: str) -> dict:
        out = f"{scratch_dir}/{name}"
        assert main(["account_value_score", f"{data_root}/sf0.001", "--output", out, *options]) == 0
        return {r.account_id: r.days_since_opening for r in spark.read.parquet(out).collect() if r.days_since_opening}

    past, present = ages("past", "--as-of", "2024-07-01"), ages("present")
    days = (dt.datetime.now(dt.timezone.utc).date() - dt.date(2024, 7, 1)).days
    assert past and {present[k] - past[k] for k in past if k in present} <= {days - 1, days}


def test_later_load_continues_from_the_lake(spark, scratch_dir):
    def account(key: int, day: int, deleted: bool = False) -> tuple:
        at = dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
        return (key, 1, "Ahorro", 10.0, dt.date(2023, 1, 1), at, at, deleted)

    def load(name: str, rows: list[tuple]) -> set[int]:
        write_replica(spark, f"{scratch_dir}/{name}", "accounts", rows)
        out = f"{scratch_dir}/{name}-silver"
        lake = ["--lake", f"{scratch_dir}/lake", "--database", "cli_lake"]
        assert main(["silver_load_accounts", f"{scratch_dir}/{name}", "--output", out, *lake]) == 0
        return {r.account_id for r in spark.read.parquet(out).collect()}

    assert load("first", [account(1, 1), account(2, 1)]) == {1, 2}
    assert load("second", [account(1, 2, deleted=True), account(3, 3)]) == {2, 3}


def test_only_loads_take_a_lake(scratch_dir):
    with pytest.raises(SystemExit):
        main(["orphan_rows", scratch_dir, "--lake", f"{scratch_dir}/lake"])


def test_lake_with_files_unknown_to_the_catalog_is_refused(spark, scratch_dir):
    schema = spark.range(1).schema
    Lake(spark, f"{scratch_dir}/lake", "known_lake").ensure_table("t", schema)
    with pytest.raises(ValueError, match="catalog has no table"):
        Lake(spark, f"{scratch_dir}/lake", "other_lake").ensure_table("t", schema)

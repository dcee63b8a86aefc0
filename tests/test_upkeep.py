"""Erasing customers and repairing silver tables, against plain Python on collected rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import cdc
from ledgerlake.plans import jobs, loads, upkeep
from ledgerlake.sources.lake import Lake, list_names
from ledgerlake.sources.replicas import read_replicas
from ledgerlake.sources.schemas import ENTITIES


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raws(request, spark, data_root):
    return read_replicas(spark, f"{data_root}/{request.param}")


def newest_deleted(customers):
    """Customers of whose newest rows one is a deletion."""
    last = defaultdict(lambda: (0, False))
    rows = customers.select("customer_id", F.unix_micros("_updated_at").alias("u"), "_deleted").dropna().collect()
    for r in rows:
        last[r.customer_id] = max(last[r.customer_id], (r.u, r["_deleted"]))
    return {c for c, (_, deleted) in last.items() if deleted}


def test_customer_erasure(spark, raws):
    lake = Lake.fresh(spark, "erase")
    loads.create_lake_tables(lake)
    for e in ENTITIES:
        loads.incremental_load(lake, raws[e.name], e)
        loads.refresh_gold(lake, e)
    before = {e.name: lake.read(e.silver_name).select(*e.business_columns).collect() for e in ENTITIES}
    gone = newest_deleted(raws["customers"])
    theirs = {}
    for e in ENTITIES:
        if "customer_id" in e.business_columns:
            named = defaultdict(set)
            for r in before[e.name]:
                if r[e.key] is not None and r.customer_id is not None:
                    named[r[e.key]].add(r.customer_id)
            theirs[e.name] = {k for k, owners in named.items() if owners <= gone}
    kept = {
        e.name: Counter(
            r
            for r in before[e.name]
            if not (
                r.account_id in theirs["accounts"]
                if e.name == "transactions"
                else r.customer_id in gone or r[e.key] in theirs[e.name]
            )
        )
        for e in ENTITIES
    }
    found = {r.table_name: tuple(r)[1:] for r in upkeep.erase_customers(lake, raws["customers"]).collect()}
    for e in ENTITIES:
        n, left = len(before[e.name]), kept[e.name].total()
        assert found[e.silver_name] == ("silver", n, n - left, left)
        assert found[e.name] == ("gold", n, n - left, left)
        assert Counter(lake.read(e.name).collect()) == kept[e.name]
        assert len(list_names(spark, f"{lake.root}/{e.name}")) == 1  # no older version keeps erased rows
    assert sum(f[2] for f in found.values()) > 0

    again = upkeep.erase_customers(lake, raws["customers"])
    assert again.where("rows_erased > 0").count() == 0
    for e in ENTITIES:
        loads.incremental_load(lake, raws[e.name], e)
    for e in ENTITIES:
        if "customer_id" in e.business_columns:
            assert not {r.customer_id for r in lake.read(e.silver_name).select("customer_id").collect()} & gone


def test_older_versions_are_named(spark, raws, caplog):
    """A lake opened by a later run deletes only what that run wrote."""
    lake = Lake.fresh(spark, "older")
    loads.create_lake_tables(lake)
    customers = next(e for e in ENTITIES if e.name == "customers")
    lake.append(cdc.first_load(raws["customers"], customers), customers.silver_name)
    later = Lake(spark, lake.root, lake.database)
    with caplog.at_level("WARNING"):
        upkeep.erase_customers(later, raws["customers"])
    assert "s_customers may hold erased rows" in caplog.text
    assert len(list_names(spark, f"{lake.root}/s_customers")) == 2


def test_silver_repair(spark, raws):
    lake = Lake.fresh(spark, "repair")
    start = {}
    for e in ENTITIES:
        lake.create_table(e.silver_name, e.silver_schema)
        first = cdc.first_load(raws[e.name], e)
        # Made-up damage: a third of the keys is missing, another third is stored twice.
        part = F.pmod(F.xxhash64(e.key), F.lit(3))
        lake.append(first.where(part > 0).unionByName(first.where(part == 1)), e.silver_name)
        start[e.name] = Counter(lake.read(e.silver_name).collect())
    found = {r.table_name: tuple(r)[1:] for r in upkeep.repair_silver(lake, raws).collect()}
    for e in ENTITIES:
        deaths = defaultdict(list)
        for r in raws[e.name].where("_deleted").select(e.key, "_updated_at").collect():
            deaths[r[0]].append(r[1])
        live = cdc.to_silver(raws[e.name].where("not _deleted and _updated_at is not null"), e).collect()
        wanted = Counter(
            {r for r in live if r.ref_pk is None or not any(d is None or d >= r.updated_at for d in deaths[r.ref_pk])}
        )
        old = start[e.name]
        counts = old.total(), (old - wanted).total(), (wanted - old).total(), wanted.total()
        assert found[e.silver_name] == counts and counts[1] and counts[2]
        assert Counter(lake.read(e.silver_name).collect()) == wanted
    places = [lake.location(e.silver_name) for e in ENTITIES]
    assert upkeep.repair_silver(lake, raws).where("rows_removed + rows_added > 0").count() == 0
    assert places == [lake.location(e.silver_name) for e in ENTITIES]


def test_repair_after_daily_loads(spark, data_root):
    rows = jobs.run_silver_repair(spark, f"{data_root}/sf0.001").collect()
    assert [r.table_name for r in rows] == [e.silver_name for e in ENTITIES]
    assert all(r.rows_after == r.rows_before - r.rows_removed + r.rows_added for r in rows)
    assert any(r.rows_added for r in rows)

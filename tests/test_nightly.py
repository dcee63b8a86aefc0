"""The nightly refresh of an existing lake, its named sources, and tables that stay as they are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.clock import instant
from ledgerlake.operators import cdc
from ledgerlake.plans import jobs, loads
from ledgerlake.sources.lake import Lake, list_names
from ledgerlake.sources.replicas import SchemaMismatch, Source, read_replicas, read_sources
from ledgerlake.sources.schemas import ENTITIES


def test_nightly_refresh(spark, data_root):
    folder = f"{data_root}/sf0.001"
    raws = read_replicas(spark, folder)
    lake = Lake.fresh(spark, "nightly")
    earlier = {n: cdc.arrival_cutoff(raw, instant("2024-06-01T00:00:00+00:00")) for n, raw in raws.items()}
    loads.bank_refresh(lake, earlier)
    silver = {e.name: [r.asDict() for r in lake.read(e.silver_name).collect()] for e in ENTITIES}
    found = {r.table_name: r for r in jobs.run_nightly_refresh(spark, folder, lake).collect()}
    for e in ENTITIES:
        rows = raws[e.name].select(F.col(e.key).alias("k"), F.col("_updated_at").alias("u"), F.col("_deleted").alias("d")).collect()
        dead = {r.k for r in rows if r.d and r.k is not None}
        kept = [r for r in silver[e.name] if r["ref_pk"] not in dead]
        mark = max((r["updated_at"] for r in kept if r["updated_at"]), default=None)
        new = sum(r.d is False and r.u is not None and (mark is None or r.u > mark) for r in rows)
        before = len(silver[e.name])
        assert tuple(found[e.silver_name])[1:] == ("silver", before, before - len(kept), new, len(kept) + new)
        assert found[e.name].rows_after == found[e.silver_name].rows_after == lake.read(e.name).count()
        assert found[e.name].rows_before == found[e.name].rows_deleted == before
    other = spark.newSession()
    customers = lake.read("customers").count()
    assert other.table("global_temp.customer_360").count() == other.table("global_temp.customer_risk_profile").count() == customers
    assert other.sql("SELECT account_id FROM global_temp.account_performance").count() > 0

    spark.sql(f"DROP TABLE {lake.qualified('loans')}")
    with pytest.raises(ValueError, match="loans"):
        jobs.run_nightly_refresh(spark, folder, lake)


def test_sources_with_their_own_column_names(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    usual = read_replicas(spark, folder)
    for e in ENTITIES:
        if e.source == "contact_centre":
            usual[e.name].withColumnsRenamed({"_updated_at": "changed", "_deleted": "gone"}).write.parquet(
                f"{scratch_dir}/{e.replica_name}.parquet"
            )
    sources = [Source("core", folder), Source("contact_centre", scratch_dir, updated_at="changed", deleted="gone")]
    found = read_sources(spark, sources)
    for name, raw in usual.items():
        assert found[name].schema == raw.schema and found[name].exceptAll(raw).count() == 0
    with pytest.raises(SchemaMismatch):
        read_sources(spark, [sources[0], Source("contact_centre", scratch_dir)])
    with pytest.raises(ValueError, match="contact_centre"):
        read_sources(spark, sources[:1])


def test_a_source_of_catalog_tables(spark, data_root):
    lake = Lake.fresh(spark, "replicated")
    raws = read_replicas(spark, f"{data_root}/sf0.001")
    for e in ENTITIES:
        lake.create_table(e.replica_name, e.raw_schema)
        lake.append(raws[e.name], e.replica_name)
    sources = [Source(name, database=lake.database) for name in ("core", "contact_centre")]
    assert {n: df.count() for n, df in read_sources(spark, sources).items()} == {n: r.count() for n, r in raws.items()}


def test_history_table_is_written_once(spark, data_root):
    lake = Lake.fresh(spark, "history")
    first = jobs.run_customer_history(spark, f"{data_root}/sf0.001", lake)
    assert first.count() > 0
    location, files = lake.location("customer_history"), list_names(spark, f"{lake.root}/customer_history")
    again = jobs.run_customer_history(spark, f"{data_root}/sf0.001", lake)
    assert lake.location("customer_history") == location
    assert list_names(spark, f"{lake.root}/customer_history") == files and again.exceptAll(first).count() == 0

"""Upkeep of a lake: erasing customers, and repairing silver tables from their replicas."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import cdc, erasure
from ledgerlake.operators.joins import join_keyed
from ledgerlake.plans.loads import ERASED, admitted
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.schemas import CUSTOMERS, ENTITIES, LOAD_REF_PK, LOAD_UPDATED_AT, UPDATED_AT, Entity

log = logging.getLogger(__name__)


def _register_erased(lake: Lake, customers: DataFrame) -> DataFrame:
    """Add the customers deleted at source, and what was theirs alone, to the lake's register."""
    lake.ensure_table(ERASED, lake.spark.createDataFrame([], erasure.REGISTER_SCHEMA).schema)
    gone = erasure.deleted_customers(customers)
    found = gone.select(F.lit(CUSTOMERS.name).alias("entity"), F.col("customer_id").alias("key"))
    for e in ENTITIES:
        if e is not CUSTOMERS and "customer_id" in e.business_columns:
            keys = erasure.owned_only_by(lake.read(e.silver_name), e, gone)
            found = found.unionByName(keys.select(F.lit(e.name).alias("entity"), F.col(e.key).alias("key")))
    lake.append(found.join(lake.read(ERASED), ["entity", "key"], "left_anti"), ERASED)
    return lake.read(ERASED)


def erase_customers(lake: Lake, customers: DataFrame) -> DataFrame:
    """Erase customers deleted at source from every silver and gold table; rows before, erased and after.

    The register is written first: a run that stops halfway is finished by the next
    one, and later loads leave erased rows out.  A customer id that the source uses again
    stays out until its entry is removed.  Superseded table versions of this run are deleted; older
    ones are named in a warning, because they may still hold erased rows.
    """
    register = _register_erased(lake, customers)
    changes = []
    for layer in ("silver", "gold"):
        for e in ENTITIES:
            table = e.silver_name if layer == "silver" else e.name
            before = lake.read(table).count()
            lake.replace_changed(erasure.without_erased(lake.read(table), e, register), table)
            after = lake.read(table).count()
            left = lake.drop_old_versions(table)
            if left:
                log.warning("older versions of %s may hold erased rows: %s", table, ", ".join(left))
            changes.append((table, layer, before, before - after, after))
    columns = "table_name string, layer string, rows_before bigint, rows_erased bigint, rows_after bigint"
    return lake.spark.createDataFrame(changes, columns)


def complete_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """What a silver table should hold: every live version once, unless its key was deleted then or later.

    A deletion without a time deletes all versions of its key; rows without a key are never deleted.
    """
    live = cdc.to_silver(raw.where(cdc.is_live() & F.col(UPDATED_AT).isNotNull()), entity).distinct()
    deletions = (
        raw.where(cdc.is_tombstone() & F.col(entity.key).isNotNull())
        .groupBy(F.col(entity.key).alias(LOAD_REF_PK))
        .agg(F.max(UPDATED_AT).alias("_last"), F.some(F.col(UPDATED_AT).isNull()).alias("_always"))
    )
    dead = F.col("_always") | (F.col(LOAD_UPDATED_AT) <= F.col("_last"))
    return join_keyed(live, deletions, LOAD_REF_PK, "left").where(~F.coalesce(dead, F.lit(False))).drop("_last", "_always")


def row_changes(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """How many rows of one table the other lacks, and the reverse; repeated rows count each time."""
    both = before.withColumn("_n", F.lit(1)).unionByName(after.withColumn("_n", F.lit(-1)))
    surplus = both.groupBy(*before.columns).agg(F.sum("_n").alias("n")).where("n <> 0")
    row = surplus.agg(F.sum(F.greatest("n", F.lit(0))).alias("removed"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("added")).first()
    return row.removed or 0, row.added or 0


def repair_silver(lake: Lake, raws: dict[str, DataFrame]) -> DataFrame:
    """Bring every silver table in line with its replica; tells how each changed.

    Adds changes that arrived behind a load's mark and removes repeats and rows
    deleted at source.  A table is replaced in one step or stays as it is, and
    one that needs no repair keeps its files.  The next load goes on from the result.
    """
    changes = []
    for e in ENTITIES:
        before = lake.snapshot(e.silver_name)
        lake.replace_changed(complete_rows(admitted(lake, raws[e.name], e), e), e.silver_name)
        after = lake.snapshot(e.silver_name)
        changes.append((e.silver_name, before.count(), *row_changes(before, after), after.count()))
    columns = "table_name string, rows_before bigint, rows_removed bigint, rows_added bigint, rows_after bigint"
    return lake.spark.createDataFrame(changes, columns)

"""Which rows belong to erased customers, and tables without them.

A register (``entity``, ``key``) lists the erased customers and the accounts,
loans, cards and contacts that were theirs alone.  It holds ids only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import cdc
from ledgerlake.operators.joins import join_keyed
from ledgerlake.sources.schemas import ACCOUNTS, CUSTOMERS, DELETED, Entity

REGISTER_SCHEMA = "entity string, key bigint"


def deleted_customers(customers: DataFrame) -> DataFrame:
    """Ids of the customers whose newest version in the replica is a deletion."""
    return cdc.newest_versions(customers, CUSTOMERS, columns=["customer_id"]).where(DELETED).select("customer_id")


def owned_only_by(rows: DataFrame, entity: Entity, customers: DataFrame) -> DataFrame:
    """Keys whose rows name some of these customers and nobody else; a NULL customer names nobody."""
    named = rows.where(F.col(entity.key).isNotNull() & F.col("customer_id").isNotNull()).select(entity.key, "customer_id")
    marked = named.distinct().join(customers.withColumn("_gone", F.lit(True)), "customer_id", "left")
    return marked.groupBy(entity.key).agg(F.every(F.col("_gone").isNotNull()).alias("all_gone")).where("all_gone").select(entity.key)


def _ids(register: DataFrame, entity: Entity, column: str) -> DataFrame:
    return register.where(F.col("entity") == entity.name).select(F.col("key").alias(column)).distinct()


def without_erased(rows: DataFrame, entity: Entity, register: DataFrame) -> DataFrame:
    """Rows of an entity that neither name an erased customer nor belong to something erased."""
    kept = rows
    if "customer_id" in entity.business_columns:
        kept = join_keyed(kept, _ids(register, CUSTOMERS, "customer_id"), "customer_id", "left_anti")
    # Transactions name no customer; they go with their account.
    owner = entity if "customer_id" in entity.business_columns else ACCOUNTS
    if owner is not CUSTOMERS:
        kept = join_keyed(kept, _ids(register, owner, owner.key), owner.key, "left_anti")
    return kept.select(*rows.columns)


def admitted(raw: DataFrame, entity: Entity, register: DataFrame) -> DataFrame:
    """A replica without live rows of erased customers; deletions stay, since a load must still see them."""
    live = without_erased(raw.where(cdc.is_live()), entity, register)
    return live.unionByName(raw.where(cdc.is_tombstone()))

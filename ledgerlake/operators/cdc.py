"""Change-data-capture operators: the incremental load rule and current state.

The incremental load is **not an upsert**.  For a raw replica ``R`` and a silver
target ``T`` one load computes::

    kept   = rows of T whose ref_pk matches the key of no tombstone in R
    mark   = max(kept.updated_at), or 1900-01-01 00:00:00 UTC
    result = kept + rows of R with _deleted = false and _updated_at > mark

An updated source row is appended beside its old version; only tombstones
delete, and they delete every version of their key.  Rows with a NULL flag or a
NULL update time never load; rows with a NULL key load and are never deleted.

The current state of a replica is the other reading of the same rows: per key,
the newest version, absent if that version is a tombstone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.clock import instant
from ledgerlake.operators.joins import join_keyed
from ledgerlake.sources.schemas import (
    DELETED,
    INSERTED_AT,
    LOAD_REF_PK,
    LOAD_UPDATED_AT,
    UPDATED_AT,
    Entity,
)

# The mark of an empty target: 1900-01-01 00:00:00 UTC, in microseconds.
FLOOR_MARK_MICROS = -2_208_988_800_000_000

_VERSION = "_version"


def floor_mark() -> Column:
    return instant(FLOOR_MARK_MICROS)


def is_live(col: str = DELETED) -> Column:
    """Flag exactly false: a NULL flag is neither live nor a tombstone."""
    return F.col(col) == F.lit(False)


def is_tombstone(col: str = DELETED) -> Column:
    return F.col(col) == F.lit(True)


def to_silver(raw: DataFrame, entity: Entity) -> DataFrame:
    """Business columns, ``updated_at`` = ``_updated_at``, ``ref_pk`` = the key."""
    return raw.select(
        *entity.business_columns,
        F.col(UPDATED_AT).alias(LOAD_UPDATED_AT),
        F.col(entity.key).alias(LOAD_REF_PK),
    )


def to_gold(silver: DataFrame, entity: Entity) -> DataFrame:
    """Drop the load columns; nothing is deduplicated."""
    return silver.select(*entity.business_columns)


def tombstone_keys(raw: DataFrame, entity: Entity) -> DataFrame:
    """Distinct non-NULL keys that carry a tombstone, as ``ref_pk``.

    Distinct, so that joining with it never multiplies target rows.
    """
    return (
        raw.where(is_tombstone() & F.col(entity.key).isNotNull())
        .select(F.col(entity.key).alias(LOAD_REF_PK))
        .distinct()
    )


def rows_newer_than(raw: DataFrame, entity: Entity, mark: Column) -> DataFrame:
    """Live raw rows strictly newer than ``mark``, in silver shape."""
    return to_silver(raw.where(is_live() & (F.col(UPDATED_AT) > mark)), entity)


def first_load(raw: DataFrame, entity: Entity) -> DataFrame:
    """Silver rows of a load into an empty target: every live row newer than the floor mark."""
    return rows_newer_than(raw, entity, floor_mark())


def gold_from_raw(raw: DataFrame, entity: Entity) -> DataFrame:
    """Gold rows after a first silver load and a gold refresh, computed lazily."""
    return to_gold(first_load(raw, entity), entity)


def kept_rows(target: DataFrame, raw: DataFrame, entity: Entity) -> DataFrame:
    """Target rows whose ``ref_pk`` matches no tombstone of the replica."""
    return join_keyed(target, tombstone_keys(raw, entity), LOAD_REF_PK, "left_anti")


def mark_of(rows: DataFrame) -> Column:
    """Aggregate expression: high-water mark of silver rows, or the floor if there are none."""
    return F.coalesce(F.max(LOAD_UPDATED_AT), floor_mark())


@dataclass(frozen=True)
class LoadStats:
    """What one incremental load does, fixed before anything is written."""

    target_rows: int
    rows_deleted: int
    mark_before: int | None  # microseconds, None for an empty target
    mark: int  # microseconds; the mark after deletes, used to select new rows


def load_stats(target: DataFrame, raw: DataFrame, entity: Entity) -> LoadStats:
    """Count the rows a load deletes and fix its mark, in one pass over the target."""
    hits = tombstone_keys(raw, entity).withColumn("_hit", F.lit(True))
    joined = join_keyed(target.select(LOAD_REF_PK, LOAD_UPDATED_AT), hits, LOAD_REF_PK, "left")
    row = joined.agg(
        F.count(F.lit(1)).alias("target_rows"),
        F.count_if(F.col("_hit").isNotNull()).alias("deleted"),
        F.unix_micros(F.max(LOAD_UPDATED_AT)).alias("before"),
        F.unix_micros(
            F.coalesce(
                F.max(F.when(F.col("_hit").isNull(), F.col(LOAD_UPDATED_AT))),
                floor_mark(),
            )
        ).alias("mark"),
    ).first()
    return LoadStats(int(row.target_rows), int(row.deleted), row.before, int(row.mark))


def load_result(
    target: DataFrame, raw: DataFrame, entity: Entity, stats: LoadStats, mode: str = "append"
) -> DataFrame:
    """Rows of the target after a load whose mark is fixed in ``stats``.

    ``append`` (the published rule) keeps every stored version and appends the
    new rows.  ``upsert`` keeps one version per key: stored rows whose key
    arrives again are replaced by the newest incoming version of that key.
    NULL keys cannot be matched, so their rows are appended in both modes.
    """
    kept = kept_rows(target, raw, entity) if stats.rows_deleted else target
    new_rows = rows_newer_than(raw, entity, instant(stats.mark))
    if mode == "append":
        return kept.unionByName(new_rows)
    if mode != "upsert":
        raise ValueError(f"unknown load mode {mode!r}")
    newest = newest_silver_rows(new_rows, entity)
    replaced = newest.select(LOAD_REF_PK).where(F.col(LOAD_REF_PK).isNotNull())
    return join_keyed(kept, replaced, LOAD_REF_PK, "left_anti").unionByName(newest)


def newest_silver_rows(rows: DataFrame, entity: Entity) -> DataFrame:
    """Per non-NULL ``ref_pk`` the row with the greatest ``updated_at`` (ties broken by the other
    columns); rows with a NULL key pass through unchanged."""
    others = [c for c in entity.business_columns]
    version = F.struct(F.col(LOAD_UPDATED_AT).alias(LOAD_UPDATED_AT), *[F.col(c) for c in others])
    keyed = (
        rows.where(F.col(LOAD_REF_PK).isNotNull())
        .groupBy(LOAD_REF_PK)
        .agg(F.max(version).alias(_VERSION))
        .select(*[F.col(f"{_VERSION}.{c}").alias(c) for c in others],
                F.col(f"{_VERSION}.{LOAD_UPDATED_AT}").alias(LOAD_UPDATED_AT), LOAD_REF_PK)
    )
    return keyed.unionByName(rows.where(F.col(LOAD_REF_PK).isNull()))


# ---------------------------------------------------------------------------
# Current state (merge by key)
# ---------------------------------------------------------------------------


def newest_versions(
    raw: DataFrame,
    entity: Entity,
    deleted_col: str = DELETED,
    columns: list[str] | None = None,
    per: tuple[str, ...] = (),
) -> DataFrame:
    """Per non-NULL key, its newest version and whether that version is a tombstone.

    Only rows with a non-NULL update time and flag are considered.  The newest
    version is the maximum of ``(update time, flag, other columns)``: at equal
    times a tombstone (true) wins over live rows, and among live rows with equal
    times one is picked deterministically.  This is one aggregation shuffled by
    key with map-side partial maxima (a struct maximum runs as a sort-based
    aggregate, which spills rather than failing), so a key with many versions
    costs no more shuffle than any other key, and the result does not depend on
    row order or on how rows are split into batches.

    ``columns`` limits the carried business columns to those a caller needs;
    ties between versions may then resolve to another row, which the current
    state allows (any one of the newest rows), and the scan reads less.  ``per``
    names further columns, such as a month, for each value of which a key has
    its own newest version.
    """
    others = [c for c in (columns or entity.business_columns) if c != entity.key]
    version = F.struct(
        F.col(UPDATED_AT).alias(UPDATED_AT),
        F.col(deleted_col).alias(DELETED),
        *[F.col(c) for c in others],
    )
    newest = (
        raw.where(
            F.col(entity.key).isNotNull() & F.col(UPDATED_AT).isNotNull() & F.col(deleted_col).isNotNull()
        )
        .groupBy(entity.key, *per)
        .agg(F.max(version).alias(_VERSION))
    )
    return newest.select(
        entity.key,
        *per,
        *[F.col(f"{_VERSION}.{c}").alias(c) for c in others],
        F.col(f"{_VERSION}.{UPDATED_AT}").alias(UPDATED_AT),
        F.col(f"{_VERSION}.{DELETED}").alias(DELETED),
    )


def current_state(raw: DataFrame, entity: Entity, columns: list[str] | None = None) -> DataFrame:
    """One row per live key: its newest version, business columns (or ``columns``) and ``updated_at``."""
    keep = [entity.key] + [c for c in (columns or entity.business_columns) if c != entity.key]
    newest = newest_versions(raw, entity, columns=keep)
    return newest.where(~F.col(DELETED)).select(*keep, F.col(UPDATED_AT).alias(LOAD_UPDATED_AT))


def arrival_cutoff(raw: DataFrame, before: Column) -> DataFrame:
    """The replica as it stood before an arrival time: rows inserted strictly earlier."""
    return raw.where(F.col(INSERTED_AT) < before)

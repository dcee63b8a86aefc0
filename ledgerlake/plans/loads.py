"""Silver loads, gold refreshes, seeds and the end-to-end lake refresh.

Silver tables receive the incremental load of ``ledgerlake.operators.cdc``:
tombstones delete every stored version of their key, then live rows newer than
the high-water mark are appended.  The mark and the set of deleted rows are
fixed before anything is written; a load that deletes nothing is a plain
append, and one that deletes writes a new version of the table.

Gold tables are full refreshes of their silver tables without the load columns.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.clock import as_of_date, instant, now_timestamp, utc_day
from ledgerlake.functions.rules import ACCOUNT_TYPES
from ledgerlake.operators import cdc, erasure
from ledgerlake.operators.joins import join_keyed
from ledgerlake.operators.quality import Check, run_checks
from ledgerlake.plans import marts
from ledgerlake.sources.lake import Lake, list_names, read_text, unique_name, write_text
from ledgerlake.sources.schemas import (
    ACCOUNTS,
    DELETED,
    ENTITIES,
    INSERTED_AT,
    LOAD_REF_PK,
    LOAD_UPDATED_AT,
    UPDATED_AT,
    Entity,
)

log = logging.getLogger(__name__)

# The five data tests declared on the silver accounts table.
ACCOUNT_CHECKS = [
    Check("unique", "account_id"),
    Check("not_null", "account_id"),
    Check("not_null", "customer_id"),
    Check("accepted_values", "account_type", ACCOUNT_TYPES),
    Check("not_null", "open_date"),
]

#: Table of a lake that lists what was erased and must not be loaded again.
ERASED = "erased_keys"


def admitted(lake: Lake, raw: DataFrame, entity: Entity) -> DataFrame:
    """A replica without the live rows that the lake has erased."""
    return erasure.admitted(raw, entity, lake.read(ERASED)) if lake.has_table(ERASED) else raw


def create_lake_tables(lake: Lake, entities=ENTITIES) -> None:
    """Create the silver and gold table of every entity, empty and typed."""
    for e in entities:
        lake.create_table(e.silver_name, e.silver_schema)
        lake.create_table(e.name, e.gold_schema)


def ensure_lake_tables(lake: Lake, entities=ENTITIES) -> None:
    """Create the silver and gold tables that the lake lacks; the others keep their rows."""
    for e in entities:
        lake.ensure_table(e.silver_name, e.silver_schema)
        lake.ensure_table(e.name, e.gold_schema)


def incremental_load(lake: Lake, raw: DataFrame, entity: Entity, mode: str = "append") -> cdc.LoadStats:
    """One incremental load of a replica into its silver table.

    The mark is computed once from the target after tombstone deletes and used
    as a literal, so the filter on ``_updated_at`` is pushed into the replica
    scan.  In ``append`` mode (the published rule), if no stored row matches a
    tombstone the new rows are appended; otherwise the kept and new rows are
    written as a new version of the table.  ``upsert`` mode also replaces the
    stored versions of every key that arrives again (see ``cdc.load_result``)
    and always writes a new version.  Rows of erased customers are left out.
    """
    raw = admitted(lake, raw, entity)
    target = lake.read(entity.silver_name)
    stats = cdc.load_stats(target, raw, entity)
    if mode == "append" and stats.rows_deleted == 0:
        lake.append(cdc.rows_newer_than(raw, entity, instant(stats.mark)), entity.silver_name)
    else:
        lake.replace(cdc.load_result(target, raw, entity, stats, mode), entity.silver_name)
    return stats


def refresh_gold(lake: Lake, entity: Entity) -> None:
    """Replace every gold row with the silver rows minus the load columns."""
    silver = lake.read(entity.silver_name)
    lake.replace(cdc.to_gold(silver, entity), entity.name)


def upsert_load(lake: Lake, raw: DataFrame, entity: Entity, table: str) -> DataFrame:
    """Merge a replica into a current-state table: newest version per key, deletes applied.

    The stored table keeps the newest version of every key with its delete
    flag, so a tombstone keeps winning over older rows that arrive later; the
    returned frame shows live keys only.  Merging is a maximum per key, hence
    idempotent and independent of how rows are split into batches.
    """
    state_schema = entity.state_schema
    if not lake.has_table(table):
        lake.create_table(table, state_schema)
    stored = lake.read(table)
    incoming = raw.select(*entity.business_columns, UPDATED_AT, DELETED)
    merged = cdc.newest_versions(stored.unionByName(incoming), entity)
    lake.replace(merged.select(*state_schema.fieldNames()), table)
    return current_view(lake.read(table), entity)


def current_view(state: DataFrame, entity: Entity) -> DataFrame:
    """Live rows of a current-state table: business columns and ``updated_at``."""
    return state.where(~F.col(DELETED)).select(*entity.business_columns, F.col(UPDATED_AT).alias(LOAD_UPDATED_AT))


def seed_tables(lake: Lake, raws: dict[str, DataFrame], n: int = 10, entities=ENTITIES) -> DataFrame:
    """Append up to ``n`` arbitrary raw rows to every silver and gold table.

    Silver seeds carry ``ref_pk`` and a NULL ``updated_at`` so that they never
    advance a load's high-water mark.  Returns rows written per table.
    """
    spark = lake.spark
    counts = []
    for e in entities:
        sample = raws[e.name].select(*e.business_columns).limit(n)
        # Fix the sample once so that silver and gold receive the same rows.
        staged = f"{lake.root}/_seeds/{unique_name(e.name)}"
        sample.write.parquet(staged)
        rows = spark.read.schema(e.business).parquet(staged)
        silver_rows = rows.select(
            *e.business_columns,
            F.lit(None).cast("timestamp").alias(LOAD_UPDATED_AT),
            F.col(e.key).alias(LOAD_REF_PK),
        )
        lake.append(silver_rows, e.silver_name)
        lake.append(rows, e.name)
        written = rows.count()
        counts += [(e.silver_name, written), (e.name, written)]
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def check_accounts(lake: Lake) -> DataFrame:
    """The quality checks of silver accounts; failures are logged as well."""
    quality = run_checks(lake.read(ACCOUNTS.silver_name), ACCOUNT_CHECKS)
    failed = [r.asDict() for r in quality.where(F.col("status") == "fail").collect()]
    if failed:
        log.warning("accounts quality checks failed: %s", failed)
    return quality


def mart_views(lake: Lake, as_of=None, now=None) -> dict[str, DataFrame]:
    """The three marts over the gold tables of a lake."""
    gold = {e.name: lake.read(e.name) for e in ENTITIES}
    day, stamp = as_of_date(as_of), now_timestamp(now)
    return {
        "customer_360": marts.customer_360(gold, day, stamp),
        "account_performance": marts.account_performance(gold, day, stamp),
        "customer_risk_profile": marts.customer_risk_profile(gold, stamp),
    }


@dataclass
class RefreshResult:
    tables: DataFrame  # table_name, layer, row_count
    quality: DataFrame  # check_name, column_name, failures, status
    lake: Lake


def bank_refresh(lake: Lake, raws: dict[str, DataFrame], as_of=None, now=None, create: bool = True) -> RefreshResult:
    """Raw replicas to silver, gold, the accounts checks and the three mart views, in order.

    ``create`` makes the twelve tables first (a first run on an empty lake);
    pass ``False`` to run the same chain again on an existing lake.
    """
    spark = lake.spark
    if create:
        create_lake_tables(lake)
    for e in ENTITIES:
        stats = incremental_load(lake, raws[e.name], e)
        log.info("loaded %s: deleted %d, mark %s", e.silver_name, stats.rows_deleted, stats.mark)
    for e in ENTITIES:
        refresh_gold(lake, e)
    quality = check_accounts(lake)
    views = mart_views(lake, as_of, now)
    for name, df in views.items():
        lake.publish_view(df, name)
    written = [(e.silver_name, "silver", lake.read(e.silver_name)) for e in ENTITIES]
    written += [(e.name, "gold", lake.read(e.name)) for e in ENTITIES]
    written += [(name, "mart", spark.table(name)) for name in views]
    report = None
    for name, layer, df in written:
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "row_count"
        )
        report = part if report is None else report.unionByName(part)
    return RefreshResult(report, quality, lake)


def nightly_refresh(lake: Lake, raws: dict[str, DataFrame], as_of=None, now=None) -> RefreshResult:
    """Load new changes into an existing lake, replace gold, check accounts and serve the marts to all sessions.

    Fails before any change if a table is missing.  The marts follow the clock
    unless dates are given.  ``tables`` tells of every silver and gold table how many rows it had,
    lost, gained and has; gold is replaced whole.
    """
    missing = [name for e in ENTITIES for name in (e.silver_name, e.name) if not lake.has_table(name)]
    if missing:
        raise ValueError(f"the lake lacks the tables {', '.join(missing)}")
    changes = []
    for e in ENTITIES:
        stats = incremental_load(lake, raws[e.name], e)
        after = lake.read(e.silver_name).count()
        appended = after - stats.target_rows + stats.rows_deleted
        changes.append((e.silver_name, "silver", stats.target_rows, stats.rows_deleted, appended, after))
    for e in ENTITIES:
        before = lake.read(e.name).count()
        refresh_gold(lake, e)
        after = lake.read(e.name).count()
        changes.append((e.name, "gold", before, before, after, after))
    quality = check_accounts(lake)
    for name, df in mart_views(lake, as_of, now).items():
        lake.serve_view(df, name)
    columns = "table_name string, layer string, rows_before bigint, rows_deleted bigint, rows_appended bigint, rows_after bigint"
    return RefreshResult(lake.spark.createDataFrame(changes, columns), quality, lake)


# ---------------------------------------------------------------------------
# Daily scheduled loads
# ---------------------------------------------------------------------------


def _micros_of_midnight(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * 86_400_000_000


@dataclass
class DailyLoadState:
    day: dt.date | None
    parts: list[str]
    mark: int | None = None
    rows_deleted: int = 0


class DailyLoadStore:
    """Silver table of a daily schedule, kept as Parquet parts plus one manifest per completed day.

    A day that deletes nothing adds one part with its appended rows; a day that
    deletes writes a new base part and drops the older parts from its
    manifest.  The manifest of a day is written only after its part is
    committed, so the last manifest names the last completed day and a stopped
    schedule resumes at the next one.
    """

    def __init__(self, spark: SparkSession, root: str, entity: Entity):
        self.spark, self.root, self.entity = spark, root.rstrip("/"), entity

    def _manifest(self, day: dt.date) -> str:
        return f"{self.root}/progress/day={day.isoformat()}.json"

    def last_completed(self) -> DailyLoadState:
        names = [n for n in list_names(self.spark, f"{self.root}/progress") if n.endswith(".json")]
        if not names:
            return DailyLoadState(None, [])
        doc = json.loads(read_text(self.spark, f"{self.root}/progress/{max(names)}"))
        return DailyLoadState(dt.date.fromisoformat(doc["day"]), doc["parts"], doc.get("mark"), doc.get("deleted", 0))

    def read(self, parts: list[str]) -> DataFrame:
        schema = self.entity.silver_schema
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/parts/{p}" for p in parts])

    def write_part(self, rows: DataFrame) -> str:
        name = unique_name("part")
        rows.select(*self.entity.silver_schema.fieldNames()).write.parquet(f"{self.root}/parts/{name}")
        return name

    def complete(self, state: DailyLoadState) -> None:
        doc = {"day": state.day.isoformat(), "parts": state.parts, "mark": state.mark, "deleted": state.rows_deleted}
        write_text(self.spark, self._manifest(state.day), json.dumps(doc))


def arrival_days(raw: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last UTC day on which replica rows arrived."""
    row = raw.agg(F.min(utc_day(F.col(INSERTED_AT))).alias("lo"), F.max(utc_day(F.col(INSERTED_AT))).alias("hi")).first()
    return None if row.lo is None else (row.lo, row.hi)


def replay_daily_loads(
    spark: SparkSession,
    raw: DataFrame,
    entity: Entity,
    store_root: str,
    stop_after: dt.date | None = None,
) -> DataFrame:
    """Run one incremental load per arrival day, in day order, writing the table every day.

    Day ``d`` loads the replica as it stood at the end of that UTC day (rows
    inserted before midnight of ``d + 1``).  This is what a daily scheduler
    does; it costs one pass over the replica and one write per day.
    ``daily_loads`` computes the same table from aggregates in two passes.
    """
    store = DailyLoadStore(spark, store_root, entity)
    bounds = arrival_days(raw)
    state = store.last_completed()
    if bounds is None:
        return store.read(state.parts)
    first, last = bounds
    day = first if state.day is None else state.day + dt.timedelta(days=1)
    while day <= last:
        snapshot = cdc.arrival_cutoff(raw, instant(_micros_of_midnight(day + dt.timedelta(days=1))))
        target = store.read(state.parts)
        stats = cdc.load_stats(target, snapshot, entity)
        if stats.rows_deleted:
            parts = [store.write_part(cdc.load_result(target, snapshot, entity, stats))]
        else:
            parts = state.parts + [store.write_part(cdc.rows_newer_than(snapshot, entity, instant(stats.mark)))]
        state = DailyLoadState(day, parts, stats.mark, stats.rows_deleted)
        store.complete(state)
        if stop_after is not None and day >= stop_after:
            break
        day += dt.timedelta(days=1)
    return store.read(state.parts)


# A key that never receives a tombstone is deleted on no day.
_NEVER = 2**31 - 1


def _arrival_day_number(col: str = INSERTED_AT) -> Column:
    return F.unix_date(utc_day(F.col(col)))


def _live_versions_with_delete_day(raw: DataFrame, entity: Entity) -> DataFrame:
    """Live rows with their arrival day ``_a``, update time ``_u`` (micros) and key delete day ``_t``.

    ``_t`` is the first arrival day of a tombstone of the row's key; rows of
    keys without a tombstone, and NULL keys, are never deleted.
    """
    key = entity.key
    deleted_on = (
        raw.where(cdc.is_tombstone() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(_arrival_day_number()).alias("_t"))
    )
    live = raw.where(cdc.is_live() & F.col(UPDATED_AT).isNotNull()).withColumns(
        {"_a": _arrival_day_number(), "_u": F.unix_micros(F.col(UPDATED_AT))}
    )
    return join_keyed(live, deleted_on, key, "left").withColumn("_t", F.coalesce(F.col("_t"), F.lit(_NEVER)))


class DailyMarks:
    """Progress log of a daily schedule: the high-water mark each completed day's load used.

    One small file per completed day, written when the day completes; the
    last file names the last completed day.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def completed(self) -> dict[int, int]:
        out = {}
        for name in list_names(self.spark, self.root):
            if name.startswith("day=") and name.endswith(".json"):
                doc = json.loads(read_text(self.spark, f"{self.root}/{name}"))
                out[int(doc["day_number"])] = int(doc["mark"])
        return out

    def record(self, day_number: int, mark: int) -> None:
        day = dt.date(1970, 1, 1) + dt.timedelta(days=day_number)
        doc = {"day": day.isoformat(), "day_number": day_number, "mark": mark}
        write_text(self.spark, f"{self.root}/day={day.isoformat()}.json", json.dumps(doc))


def _mark_candidates(raw: DataFrame, entity: Entity) -> DataFrame:
    """Per arrival day, the (delete day, greatest update time) pairs that can set a mark.

    Rows sharing an arrival day and a delete day share every test of the
    recurrence, so only their greatest update time matters.  A pair is further
    dominated by one with the same arrival day, a later delete day and an
    update time at least as great: the later one is eligible whenever the
    earlier one is.  What remains per arrival day is a short frontier (keys that
    are never deleted usually dominate everything else), so the result stays
    small however long the history is.
    """
    buckets = _live_versions_with_delete_day(raw, entity).groupBy("_a", "_t").agg(F.max("_u").alias("_b"))
    later = Window.partitionBy("_a").orderBy(F.col("_t").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (
        buckets.withColumn("_later", F.max("_b").over(later))
        .where(F.col("_later").isNull() | (F.col("_b") > F.col("_later")))
        .select("_a", "_t", "_b")
    )


def daily_marks(
    spark: SparkSession,
    raw: DataFrame,
    entity: Entity,
    progress_root: str,
    stop_after: dt.date | None = None,
) -> tuple[dict[int, int], int | None]:
    """The mark of each daily load, from the first arrival day on, resuming after recorded days.

    For a key first deleted on day ``t`` (never, for most keys), its rows stay
    in silver from the day they are appended until day ``t``.  The mark of day
    ``d`` is therefore the greatest update time among rows that arrived by day
    ``d - 1``, whose key survives day ``d``, and that some earlier load
    appended, i.e. whose update time exceeds the least mark since their
    arrival.  Only the frontier of ``_mark_candidates`` can decide that
    maximum, so the recurrence runs over those few numbers per arrival day,
    computed by one aggregation.
    """
    import numpy as np

    marks_log = DailyMarks(spark, progress_root)
    done = marks_log.completed()
    bounds = raw.agg(F.min(_arrival_day_number()).alias("lo"), F.max(_arrival_day_number()).alias("hi")).first()
    if bounds.lo is None:
        return done, None
    first, last = int(bounds.lo), int(bounds.hi)
    if stop_after is not None:
        last = min(last, (stop_after - dt.date(1970, 1, 1)).days)
    todo = [d for d in range(first, last + 1) if d not in done]
    if todo:
        # A short frontier per arrival day: bounded by the days, not the rows.
        candidates = _mark_candidates(raw, entity).collect()
        a = np.array([r._a for r in candidates], dtype=np.int64)
        t = np.array([r._t for r in candidates], dtype=np.int64)
        b = np.array([r._b for r in candidates], dtype=np.int64)
    marks = dict(done)
    history = np.full(last - first + 1, cdc.FLOOR_MARK_MICROS, dtype=np.int64)
    for d in range(first, last + 1):
        if d in marks:
            history[d - first] = marks[d]
            continue
        mark = cdc.FLOOR_MARK_MICROS
        k = d - first
        if k:
            # threshold[i] = least mark over days first + i .. d - 1
            threshold = np.minimum.accumulate(history[:k][::-1])[::-1]
            eligible = (a <= d - 1) & (t > d)
            idx = np.clip(a - first, 0, k - 1)
            appended = eligible & (b > threshold[idx])
            if appended.any():
                mark = max(mark, int(b[appended].max()))
        marks[d] = mark
        history[k] = mark
        marks_log.record(d, mark)
    return marks, last


def silver_after_day(raw: DataFrame, entity: Entity, marks: dict[int, int], day: int) -> DataFrame:
    """Silver rows after the load of ``day``, given the marks of every load up to it.

    A row of a key not deleted by ``day`` is stored if it arrived by then and
    its update time exceeds the least mark since its arrival; a row of a
    deleted key is stored only if the last load re-appended it.
    """
    days = sorted(d for d in marks if d <= day)
    least, running = {}, None
    for d in reversed(days):
        running = marks[d] if running is None else min(running, marks[d])
        least[d] = running
    pairs = []
    for d, m in least.items():
        pairs += [F.lit(d), F.lit(m)]
    threshold = F.element_at(F.create_map(*pairs), F.col("_a"))
    rows = _live_versions_with_delete_day(raw, entity).where(F.col("_a") <= day)
    stored = ((F.col("_t") > day) & (F.col("_u") > threshold)) | (
        (F.col("_t") <= day) & (F.col("_u") > F.lit(marks[day]))
    )
    return cdc.to_silver(rows.where(stored), entity)


def daily_loads(
    spark: SparkSession,
    raw: DataFrame,
    entity: Entity,
    progress_root: str,
    stop_after: dt.date | None = None,
) -> DataFrame:
    """Silver table after one incremental load per arrival day, in day order, resumable.

    Each completed day records its mark; a stopped schedule resumes at the next
    day and ends with the same table, and completed days are never rerun.
    Equivalent to ``replay_daily_loads`` without writing the table every day.
    """
    marks, last = daily_marks(spark, raw, entity, progress_root, stop_after)
    if last is None:
        return spark.createDataFrame([], entity.silver_schema)
    return silver_after_day(raw, entity, marks, last)


# ---------------------------------------------------------------------------
# Checks of loaded tables against their replica
# ---------------------------------------------------------------------------


def reconcile(raw: DataFrame, silver: DataFrame, entity: Entity) -> DataFrame:
    """Classify every non-NULL key of the replica by comparing silver with the replica's current state.

    ``unknown``: the replica has no row with both an update time and a flag;
    ``ok``: deleted and absent, or stored once at the newest version;
    ``undeleted``: deleted at the source but still stored; ``missing``: not
    stored; ``stale``: stored, but only older versions; ``duplicated``: the
    newest version stored on several rows.
    """
    key = entity.key
    keys = raw.where(F.col(key).isNotNull()).select(key).distinct()
    newest = cdc.newest_versions(raw, entity).select(
        key, F.col(UPDATED_AT).alias("source_latest"), F.col(DELETED).alias("source_deleted")
    )
    stored = (
        silver.where(F.col(LOAD_REF_PK).isNotNull())
        .groupBy(F.col(LOAD_REF_PK).alias(key))
        .agg(F.count(F.lit(1)).alias("silver_rows"), F.max(LOAD_UPDATED_AT).alias("silver_latest"))
    )
    j = keys.join(newest, key, "left").join(stored, key, "left")
    rows = F.coalesce(F.col("silver_rows"), F.lit(0))
    deleted = F.coalesce(F.col("source_deleted"), F.lit(False))
    status = (
        F.when(F.col("source_latest").isNull(), "unknown")
        .when(deleted & (rows == 0), "ok")
        .when(deleted, "undeleted")
        .when(rows == 0, "missing")
        .when(F.col("silver_latest") < F.col("source_latest"), "stale")
        .when(rows > 1, "duplicated")
        .otherwise("ok")
    )
    return j.select(
        key,
        rows.cast("long").alias("silver_rows"),
        "silver_latest",
        "source_latest",
        deleted.alias("source_deleted"),
        status.alias("status"),
    )


def skipped_versions(raw: DataFrame, silver: DataFrame, entity: Entity, carry: list[str]) -> DataFrame:
    """Live versions of the replica that never reached silver and whose key was never deleted.

    One row per (key, update time); ``carry`` columns come from one of the
    version's rows, ``inserted_at`` is its first arrival and ``delay_hours``
    the whole hours from the change to that arrival.
    """
    key = entity.key
    live = raw.where(cdc.is_live() & F.col(UPDATED_AT).isNotNull())
    stored = silver.select(F.col(LOAD_REF_PK).alias("_k"), F.col(LOAD_UPDATED_AT).alias("_u")).distinct()
    missing = live.join(
        stored, F.col(key).eqNullSafe(F.col("_k")) & (F.col(UPDATED_AT) == F.col("_u")), "left_anti"
    )
    deleted_keys = raw.where(cdc.is_tombstone()).select(key).where(F.col(key).isNotNull()).distinct()
    kept = join_keyed(missing, deleted_keys, key, "left_anti")
    grouped = kept.groupBy(key, UPDATED_AT).agg(
        F.min(F.struct(*[F.col(c) for c in carry])).alias("_v"), F.min(INSERTED_AT).alias("inserted_at")
    )
    delay = F.floor((F.unix_micros("inserted_at") - F.unix_micros(UPDATED_AT)) / F.lit(3_600_000_000))
    return grouped.select(
        key,
        *[F.col(f"_v.{c}").alias(c) for c in carry],
        F.col(UPDATED_AT).alias("updated_at"),
        "inserted_at",
        delay.cast("long").alias("delay_hours"),
    )


def load_plan(raw: DataFrame, entity: Entity) -> DataFrame:
    """Dry run of the next load after a first load: rows it would delete, append and never load.

    Nothing is written.  The marks are scalar subqueries, evaluated once each.
    """
    target = cdc.first_load(raw, entity)
    kept = cdc.kept_rows(target, raw, entity)
    mark_after = kept.agg(cdc.mark_of(kept)).scalar()
    appended = raw.where(cdc.is_live() & (F.col(UPDATED_AT) > mark_after)).agg(F.count(F.lit(1))).scalar()
    never = raw.where(F.col(DELETED).isNull() | F.col(UPDATED_AT).isNull()).agg(F.count(F.lit(1))).scalar()
    hits = cdc.tombstone_keys(raw, entity).withColumn("_hit", F.lit(True))
    return (
        join_keyed(target, hits, LOAD_REF_PK, "left")
        .agg(
            F.count(F.lit(1)).alias("target_rows"),
            F.max(LOAD_UPDATED_AT).alias("mark_before"),
            F.count_if(F.col("_hit").isNotNull()).alias("rows_deleted"),
        )
        .select(
            F.lit(entity.replica_name).alias("table_name"),
            "target_rows",
            "mark_before",
            "rows_deleted",
            mark_after.alias("mark_after"),
            appended.alias("rows_appended"),
            never.alias("rows_never_loadable"),
        )
    )

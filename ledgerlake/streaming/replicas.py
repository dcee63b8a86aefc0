"""Structured Streaming over change-data-capture replicas.

A replica is read as a file stream: every Parquet file that lands in its folder
is picked up once, in micro-batches of ``files_per_trigger`` files, and the
stream's progress is kept in a checkpoint folder, so a stopped job resumes
where it left off.  Sinks are written through ``foreachBatch`` and made
replay-safe: Spark replays a micro-batch after a failure, and applying the
same batch twice must leave the same table.

* ``merge_replica_stream`` keeps a current-state table (newest version per key,
  tombstones remembered) in parts; a batch adds a part of its own, and many
  small parts are merged into one from time to time.
* ``load_replica_stream`` runs the incremental silver load on each batch; every
  batch's result is a new version named by the batch id.
* ``account_totals_stream`` and ``daily_flows_stream`` hold no state: each
  batch writes its own partial sums, and reading adds them up.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import cdc
from ledgerlake.functions.clock import instant, utc_day
from ledgerlake.sources.lake import list_names, path_exists, read_text, remove_own_path, unique_name, write_text
from ledgerlake.sources.schemas import DELETED, LOAD_UPDATED_AT, UPDATED_AT, Entity


def replica_source(raw_dir: str, entity: Entity) -> str:
    """Stream source path of a replica stored as ``rep_<entity>.parquet`` in ``raw_dir``.

    The file source reads folders or glob patterns; a pattern whose only
    wildcard is a one-letter class matches exactly that one file.
    """
    return f"{raw_dir.rstrip('/')}/{entity.replica_name}.parque[t]"


def replica_stream(spark: SparkSession, source: str, entity: Entity, files_per_trigger: int = 1) -> DataFrame:
    """A replica as a stream with its declared schema."""
    return (
        spark.readStream.schema(entity.raw_schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Tables of parts
# ---------------------------------------------------------------------------


class PartsTable:
    """A table kept as Parquet parts plus one manifest per applied micro-batch.

    A manifest names the parts that make up the table and is written after they
    are committed.  A replayed batch whose manifest exists is skipped, and one
    whose manifest is missing is recomputed from the previous manifest.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def _manifests(self) -> list[str]:
        return [n for n in list_names(self.spark, f"{self.root}/manifests") if n.endswith(".json")]

    def _name(self, batch_id: int) -> str:
        return f"batch={batch_id:012d}.json"

    def _parts_of(self, names: list[str]) -> list[str]:
        if not names:
            return []
        return json.loads(read_text(self.spark, f"{self.root}/manifests/{max(names)}"))["parts"]

    def is_applied(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self.root}/manifests/{self._name(batch_id)}")

    def parts_before(self, batch_id: int) -> list[str]:
        return self._parts_of([n for n in self._manifests() if n < self._name(batch_id)])

    def read_parts(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/parts/{p}" for p in parts])

    def read(self) -> DataFrame:
        return self.read_parts(self._parts_of(self._manifests()))

    def _write_part(self, rows: DataFrame) -> str:
        name = unique_name("part")
        rows.select(*self.schema.fieldNames()).write.parquet(f"{self.root}/parts/{name}")
        return name

    def _write_manifest(self, batch_id: int, parts: list[str], **about) -> None:
        doc = {"batch_id": batch_id, "parts": parts, **about}
        write_text(self.spark, f"{self.root}/manifests/{self._name(batch_id)}", json.dumps(doc))


class KeyedTable(PartsTable):
    """A table with one row per key, which micro-batches change.

    ``merge(batch, batch_id)`` adds the batch's rows as a part, one row per key
    as ``combine`` leaves them.  Every ``fan_out`` batches their parts are merged
    into one, every ``fan_out`` of those into a larger one, and so on.  So a row
    is rewritten a few times however many batches follow, and reading combines
    a few parts.  A merged part is written in ``buckets`` files by a hash of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        key: list[str],
        combine: Callable[[DataFrame], DataFrame],
        buckets: int = 64,
        fan_out: int = 64,
    ):
        super().__init__(spark, root, schema)
        self.key, self.combine, self.buckets, self.fan_out = key, combine, buckets, fan_out
        self._made: set[str] = set()  # parts of this run, which alone it may delete
        if path_exists(spark, f"{self.root}/data"):
            raise ValueError(f"{self.root} holds a table of an older layout; merge the stream into a new folder")

    def read(self) -> DataFrame:
        parts = self._parts_of(self._manifests())
        rows = self.read_parts(parts)
        return self.combine(rows) if len(parts) > 1 else rows

    def _parts_to_merge(self, batch_id: int) -> int:
        """How many of the latest parts a batch is merged with; batches are numbered from 0."""
        count, batches = 0, batch_id + 1
        while batches % self.fan_out == 0:
            count, batches = count + self.fan_out - 1, batches // self.fan_out
        return count

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        if self.is_applied(batch_id):
            return
        parts = self.parts_before(batch_id)
        kept = max(len(parts) - self._parts_to_merge(batch_id), 0)
        rows, merged = batch.select(*self.schema.fieldNames()), parts[kept:]
        if merged:
            rows = self.read_parts(merged).unionByName(rows).repartition(self.buckets, *self.key)
        part = self._write_part(self.combine(rows))
        self._made.add(part)
        self._write_manifest(batch_id, parts[:kept] + [part])
        # Parts of earlier runs are kept; only this run's own are removed.
        for name in self._made.intersection(merged):
            remove_own_path(self.spark, f"{self.root}/parts/{name}")


def current_state_table(
    spark: SparkSession, root: str, entity: Entity, buckets: int = 64, fan_out: int = 64
) -> KeyedTable:
    """Table holding the newest version of every key, tombstones included."""

    def newest(rows: DataFrame) -> DataFrame:
        return cdc.newest_versions(rows, entity)

    return KeyedTable(spark, root, entity.state_schema, [entity.key], newest, buckets, fan_out)


def live_rows(state: DataFrame, entity: Entity) -> DataFrame:
    """Live keys of a current-state table: business columns and ``updated_at``."""
    return state.where(~F.col(DELETED)).select(*entity.business_columns, F.col(UPDATED_AT).alias(LOAD_UPDATED_AT))


def merge_replica_stream(
    spark: SparkSession,
    source: str,
    entity: Entity,
    root: str,
    files_per_trigger: int = 1,
    buckets: int = 64,
) -> DataFrame:
    """Merge a replica stream into a current-state table; returns its live rows.

    Each batch keeps only rows with a key, update time and flag, then merges by
    maximum version per key, so batch boundaries, arrival order and replays do
    not change the result, and a late row older than the stored version is
    ignored.
    """
    table = current_state_table(spark, f"{root}/table", entity, buckets)
    key = F.col(entity.key)
    mergeable = replica_stream(spark, source, entity, files_per_trigger).where(
        key.isNotNull() & F.col(UPDATED_AT).isNotNull() & F.col(DELETED).isNotNull()
    )
    _run(mergeable.writeStream.foreachBatch(table.merge), f"{root}/checkpoint")
    return live_rows(table.read(), entity)


# ---------------------------------------------------------------------------
# Incremental silver load per micro-batch
# ---------------------------------------------------------------------------


class BatchVersions(PartsTable):
    """Silver table changed by micro-batches.

    A batch that deletes nothing adds a part with its appended rows; one that
    deletes writes a new base part.
    """

    def __init__(self, spark: SparkSession, root: str, entity: Entity):
        super().__init__(spark, root, entity.silver_schema)
        self.entity = entity

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.is_applied(batch_id):
            return
        parts = self.parts_before(batch_id)
        target = self.read_parts(parts)
        stats = cdc.load_stats(target, batch, self.entity)
        if stats.rows_deleted:
            parts = [self._write_part(cdc.load_result(target, batch, self.entity, stats))]
        else:
            parts = parts + [self._write_part(cdc.rows_newer_than(batch, self.entity, instant(stats.mark)))]
        self._write_manifest(batch_id, parts, mark=stats.mark, deleted=stats.rows_deleted)


def load_replica_stream(
    spark: SparkSession, source: str, entity: Entity, root: str, files_per_trigger: int = 1
) -> DataFrame:
    """Run the incremental silver load (append mode, high-water mark) on every micro-batch."""
    silver = BatchVersions(spark, f"{root}/silver", entity)
    stream = replica_stream(spark, source, entity, files_per_trigger)
    _run(stream.writeStream.foreachBatch(silver.apply), f"{root}/checkpoint")
    return silver.read()


# ---------------------------------------------------------------------------
# Partial sums per batch
# ---------------------------------------------------------------------------


def _sum_batches(rows: DataFrame, root: str, partial: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The partial results of every batch of a stream, those of earlier runs included.

    A batch writes to a folder named by its id, so a replayed batch replaces
    what its first attempt wrote and counts once.
    """
    parts = f"{root}/parts"

    def write(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{parts}/batch={batch_id}")

    _run(rows.writeStream.foreachBatch(write), f"{root}/checkpoint")
    spark, schema = rows.sparkSession, partial(_empty_like(rows)).schema
    if not path_exists(spark, parts):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{parts}/batch=*")


def _empty_like(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], df.schema)


def account_totals_stream(spark: SparkSession, source: str, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Running per-account totals of gold transaction rows (live, with an update time).

    Partial sums are kept per (account, transaction), which spreads a hot
    account over many rows and counts each transaction once.
    """
    from ledgerlake.sources.schemas import TRANSACTIONS

    rows = replica_stream(spark, source, TRANSACTIONS, files_per_trigger).where(
        cdc.is_live() & F.col(UPDATED_AT).isNotNull() & F.col("account_id").isNotNull()
    )

    def partial(batch: DataFrame) -> DataFrame:
        return batch.groupBy("account_id", "transaction_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("amount").alias("amount"),
            F.max("transaction_date").alias("last_date"),
        )

    pairs = (
        _sum_batches(rows, root, partial)
        .groupBy("account_id", "transaction_id")
        .agg(F.sum("rows").alias("rows"), F.sum("amount").alias("amount"), F.max("last_date").alias("last_date"))
    )
    return pairs.groupBy("account_id").agg(
        F.sum("rows").alias("transaction_rows"),
        F.count("transaction_id").alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.max("last_date").alias("last_transaction_date"),
    )


def daily_flows_stream(
    spark: SparkSession, source: str, root: str, lateness_days: int = 3, files_per_trigger: int = 1
) -> DataFrame:
    """Per account and booking day: rows, credits and debits, without rows that arrive too late.

    A day stays open for ``lateness_days`` after it ends; a row that arrives
    later is dropped. Each row is judged by its own arrival, so a booking dated
    ahead makes no other row late and the result is the same however the rows
    are cut into files and batches. Days still open are included.
    """
    from ledgerlake.sources.schemas import INSERTED_AT, TRANSACTIONS

    booking_date = F.to_date("transaction_date")
    in_time = utc_day(F.col(INSERTED_AT)) <= F.date_add(booking_date, lateness_days)
    rows = replica_stream(spark, source, TRANSACTIONS, files_per_trigger).where(
        cdc.is_live() & F.col(UPDATED_AT).isNotNull() & F.col("account_id").isNotNull() & in_time
    )
    amount = F.col("amount")

    def partial(batch: DataFrame) -> DataFrame:
        return batch.groupBy("account_id", booking_date.alias("booking_date")).agg(
            F.count(F.lit(1)).alias("transaction_rows"),
            F.sum(F.when(amount > 0, amount).otherwise(F.lit(0.0))).alias("total_credits"),
            F.sum(F.when(amount < 0, -amount).otherwise(F.lit(0.0))).alias("total_debits"),
        )

    sums = ("transaction_rows", "total_credits", "total_debits")
    parts = _sum_batches(rows, root, partial)
    return parts.groupBy("account_id", "booking_date").agg(*(F.sum(c).alias(c) for c in sums))

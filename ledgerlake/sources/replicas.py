"""Reading raw change-data-capture replicas with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.schemas import DELETED, ENTITIES, INSERTED_AT, UPDATED_AT, Entity


class SchemaMismatch(ValueError):
    """A replica or input frame does not have the declared columns."""


_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


def _type_matches(declared: T.DataType, actual: T.DataType, lenient_timestamps: bool = False) -> bool:
    if declared == actual:
        return True
    # Whether a zone-less Parquet timestamp reads as TIMESTAMP or TIMESTAMP_NTZ is a
    # session setting; the declared schema decides when the file is read.
    return lenient_timestamps and isinstance(declared, _TIMESTAMPS) and isinstance(actual, _TIMESTAMPS)


def conform(df: DataFrame, schema: T.StructType, what: str, lenient_timestamps: bool = False) -> DataFrame:
    """Return ``df`` with exactly the declared columns, in declared order.

    Columns are matched by name.  A missing column, an unexpected column or a
    column of another type raises :class:`SchemaMismatch`; nothing is cast or
    filled in silently.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    declared = {f.name: f.dataType for f in schema.fields}
    missing = [n for n in declared if n not in actual]
    extra = [n for n in actual if n not in declared]
    wrong = [
        f"{n} ({actual[n].simpleString()} instead of {declared[n].simpleString()})"
        for n in declared
        if n in actual and not _type_matches(declared[n], actual[n], lenient_timestamps)
    ]
    if missing or extra or wrong:
        raise SchemaMismatch(
            f"{what}: missing {missing or 'none'}, unexpected {extra or 'none'}, "
            f"wrong type {wrong or 'none'}"
        )
    return df.select(*schema.fieldNames())


def replica_path(raw_dir: str, entity: Entity) -> str:
    return f"{raw_dir.rstrip('/')}/{entity.replica_name}.parquet"


def read_replica(spark: SparkSession, raw_dir: str, entity: Entity) -> DataFrame:
    """Read one raw replica and check it against the entity's declared schema.

    The file's own schema is checked first (a missing, extra or mistyped
    column fails), then the file is read with the declared schema.
    """
    path = replica_path(raw_dir, entity)
    conform(spark.read.parquet(path), entity.raw_schema, entity.replica_name, lenient_timestamps=True)
    return spark.read.schema(entity.raw_schema).parquet(path)


def read_replicas(spark: SparkSession, raw_dir: str, entities=ENTITIES) -> dict[str, DataFrame]:
    """Read several replicas, keyed by entity name."""
    return {e.name: read_replica(spark, raw_dir, e) for e in entities}


@dataclass(frozen=True)
class Source:
    """A named operational database: where its replicas lie, and what its replication columns are called.

    The replicas are Parquet files in a ``folder`` or tables of a catalog ``database``.
    """

    name: str
    folder: str | None = None
    database: str | None = None
    inserted_at: str = INSERTED_AT
    updated_at: str = UPDATED_AT
    deleted: str = DELETED

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame:
        """One replica with the usual column names; a missing, extra or mistyped column fails."""
        if (self.folder is None) == (self.database is None):
            raise ValueError(f"source {self.name} needs a folder or a database")
        own_names = {INSERTED_AT: self.inserted_at, UPDATED_AT: self.updated_at, DELETED: self.deleted}
        declared = T.StructType([T.StructField(own_names.get(f.name, f.name), f.dataType) for f in entity.raw_schema])
        what = f"{self.name}.{entity.replica_name}"
        if self.database:
            rows = conform(spark.table(f"`{self.database}`.`{entity.replica_name}`"), declared, what)
        else:
            path = replica_path(self.folder, entity)
            conform(spark.read.parquet(path), declared, what, lenient_timestamps=True)
            rows = spark.read.schema(declared).parquet(path)
        return rows.select(*[F.col(own_names.get(f.name, f.name)).alias(f.name) for f in entity.raw_schema])


def read_sources(spark: SparkSession, sources: list[Source], entities=ENTITIES) -> dict[str, DataFrame]:
    """The replica of every entity from the source that it belongs to, keyed by entity name."""
    by_name = {s.name: s for s in sources}
    missing = {e.source for e in entities} - by_name.keys()
    if missing:
        raise ValueError(f"no source named {', '.join(sorted(missing))}")
    return {e.name: by_name[e.source].read(spark, e) for e in entities}

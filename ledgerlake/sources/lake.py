"""Lake storage: Parquet tables registered in a catalog database under one root folder.

Plain Parquet has no row-level delete, and overwriting a table from a plan that
reads the same table destroys its input.  A full replacement therefore writes
the new rows to a new version folder of the table and then points the catalog
table at it: the write never touches the files being read, a failed write
leaves the table as it was, and the switch is one catalog update.  Earlier
version folders stay in place, so readers holding an older plan keep working;
their retention is left to the storage's lifecycle rules.  Appends go through
Spark's job commit, so a failed append adds nothing.  One writer per table is
assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.replicas import conform

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names storage that every executor
    reaches, and a session without one is an error.  A local session without
    one gets a folder under its warehouse folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError(f"{_CHECKPOINT_CONF} must name a folder that every executor reaches")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    sc.setCheckpointDir(f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that this library created in the same run (staging copies only)."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a progress record) through the cluster file system.

    The text goes to a hidden file first, which then takes its name, so a
    reader never finds half a record.
    """
    p, fs = _hadoop_path(spark, path)
    draft, _ = _hadoop_path(spark, f"{p.getParent()}/.{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(draft, p):
        fs.delete(p, False)
        fs.rename(draft, p)


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _hadoop_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back, for results that are read several times."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/{unique_name(name)}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _fingerprint(df: DataFrame) -> tuple:
    """Number of rows and sum of their hashes, which don't depend on the order of rows."""
    row_hash = F.xxhash64(*df.columns).cast("decimal(38, 0)")
    return tuple(df.agg(F.count("*"), F.sum(row_hash)).first())


class Lake:
    """A catalog database whose tables are Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._made: set[str] = set()  # version folders of this run, which alone it may delete
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_catalog'")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "lake", root: str | None = None) -> Lake:
        """A new, empty lake with its own database, under ``root`` or the shared folder."""
        name = unique_name(prefix)
        base = (root or shared_root(spark)).rstrip("/")
        return cls(spark, f"{base}/{name}", name)

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def new_version_path(self, table: str) -> str:
        path = f"{self.root}/{table}/{unique_name('version')}"
        self._made.add(path)
        return path

    def create_table(self, table: str, schema: T.StructType) -> None:
        """Drop the table if present and create it empty, typed and registered."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        location = self.new_version_path(table)
        self.spark.createDataFrame([], schema).write.parquet(location)
        self.spark.catalog.createTable(f"{self.database}.{table}", path=location, source="parquet", schema=schema)

    def ensure_table(self, table: str, schema: T.StructType) -> None:
        """Create the table unless the lake has it; an existing one keeps its rows.

        Fails where the lake's folder holds the table but the session's catalog
        does not know it, as after a restart without a persistent catalog.
        """
        if self.has_table(table):
            return
        path, fs = _hadoop_path(self.spark, f"{self.root}/{table}")
        if fs.exists(path):
            raise ValueError(f"{path} holds files, but the catalog has no table {self.qualified(table)}")
        self.create_table(table, schema)

    def has_table(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def schema(self, table: str) -> T.StructType:
        return self.spark.table(self.qualified(table)).schema

    def read(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows, matching columns by name; a missing or extra column fails."""
        aligned = conform(df, self.schema(table), self.qualified(table))
        aligned.write.insertInto(self.qualified(table))
        self.spark.catalog.refreshTable(self.qualified(table))

    def replace(self, df: DataFrame, table: str) -> None:
        """Replace every row: write a new version folder, then point the table at it.

        The table definition is kept; columns are matched by name.
        """
        self._point_to(self._write_version(df, table), table)

    def replace_changed(self, df: DataFrame, table: str) -> bool:
        """Replace every row unless the table holds the same rows already; whether it did.

        Rows are compared by their number and a sum of their hashes, whatever their order.
        """
        location = self._write_version(df, table)
        written = self.spark.read.schema(self.schema(table)).parquet(location)
        if _fingerprint(written) == _fingerprint(self.read(table)):
            remove_own_path(self.spark, location)
            return False
        self._point_to(location, table)
        return True

    def _write_version(self, df: DataFrame, table: str) -> str:
        location = self.new_version_path(table)
        conform(df, self.schema(table), self.qualified(table)).write.parquet(location)
        return location

    def _point_to(self, location: str, table: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(self.qualified(table))

    def location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").where("col_name = 'Location'")
        return rows.first().data_type

    def snapshot(self, table: str) -> DataFrame:
        """The rows of a table as they are now, whatever replaces them later."""
        return self.spark.read.schema(self.schema(table)).parquet(self.location(table))

    def drop_old_versions(self, table: str) -> list[str]:
        """Delete the superseded versions that this run wrote; returns the folders of older ones, which stay."""
        current = self.location(table).rstrip("/").rsplit("/", 1)[-1]
        older = [f"{self.root}/{table}/{n}" for n in list_names(self.spark, f"{self.root}/{table}") if n != current]
        for path in older:
            if path in self._made:
                remove_own_path(self.spark, path)
        return [path for path in older if path not in self._made]

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        """Make a lazy result queryable by name for this session, without storing it."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def serve_view(self, df: DataFrame, name: str) -> DataFrame:
        """Make a lazy result queryable as ``global_temp.<name>`` by every session of this application.

        A view reads the table versions that were current when it was served, so
        queries that run during a refresh see one consistent state.
        """
        df.createOrReplaceGlobalTempView(name)
        return self.spark.table(f"global_temp.{name}")

"""Profiling of raw replicas before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.clock import utc_day
from ledgerlake.operators import cdc
from ledgerlake.sources.schemas import DELETED, INSERTED_AT, UPDATED_AT, Entity

_BEFORE = "_newest_before"


def newest_change_before_arrival(raw: DataFrame, buckets: int | None = None) -> DataFrame:
    """Per arrival instant, the greatest ``_updated_at`` among rows that arrived strictly earlier.

    A running maximum over arrival order, computed without sending the table
    through one task: rows are first reduced to one per distinct arrival
    instant (so a burst of rows sharing an instant is one row), the instants
    are cut into ranges of about equal size at approximate quantiles, each
    range computes its own running maximum, and a small window over the range
    maxima supplies what came before the range.
    """
    spark = raw.sparkSession
    per_instant = raw.where(F.col(INSERTED_AT).isNotNull()).groupBy(INSERTED_AT).agg(
        F.max(UPDATED_AT).alias("_mu")
    ).withColumn("_i", F.unix_micros(INSERTED_AT).cast("double"))
    n = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if n > 1:
        probs = [k / n for k in range(1, n)]
        cuts = per_instant.agg(F.percentile_approx("_i", probs, 10000)).first()[0] or []
        splits = sorted(set(float(c) for c in cuts))
    else:
        splits = []
    from pyspark.ml.feature import Bucketizer

    if splits:
        edges = [float("-inf")] + splits + [float("inf")]
        ranged = Bucketizer(splits=edges, inputCol="_i", outputCol="_r").transform(per_instant)
    else:
        ranged = per_instant.withColumn("_r", F.lit(0.0))
    range_max = ranged.groupBy("_r").agg(F.max("_mu").alias("_rm"))
    # Ranges are few (one per bucket), so a window over all of them is cheap.
    prior_ranges = range_max.select(
        "_r", F.max("_rm").over(Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)).alias("_pm")
    )
    within = F.max("_mu").over(
        Window.partitionBy("_r").orderBy("_i").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranged.withColumn("_wm", within)
        .join(F.broadcast(prior_ranges), "_r")
        .select(INSERTED_AT, F.greatest("_wm", "_pm").alias(_BEFORE))
    )


def late_rows(raw: DataFrame) -> DataFrame:
    """Rows whose change is not after the newest change among rows that arrived earlier."""
    before = newest_change_before_arrival(raw)
    return raw.join(before, INSERTED_AT).where(
        F.col(UPDATED_AT).isNotNull() & (F.col(UPDATED_AT) <= F.col(_BEFORE))
    ).drop(_BEFORE)


def profile_replica(raw: DataFrame, entity: Entity) -> DataFrame:
    """One row describing a replica: keys, tombstones, NULL replication fields, repeats, versions, lateness."""
    key = F.col(entity.key)
    counts = raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(key).alias("distinct_keys"),
        F.count_if(key.isNull()).alias("null_keys"),
        F.count_if(cdc.is_tombstone()).alias("tombstones"),
        F.count_if(F.col(DELETED).isNull()).alias("null_flags"),
        F.count_if(F.col(UPDATED_AT).isNull()).alias("null_update_times"),
    )
    distinct_rows = raw.distinct().agg(F.count(F.lit(1))).scalar()
    versioned = (
        raw.where(key.isNotNull() & F.col(UPDATED_AT).isNotNull())
        .groupBy(entity.key)
        .agg(F.count_distinct(UPDATED_AT).alias("_v"))
        .where(F.col("_v") >= 2)
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    late = late_rows(raw).agg(F.count(F.lit(1))).scalar()
    return counts.select(
        F.lit(entity.replica_name).alias("table_name"),
        "row_count",
        "distinct_keys",
        "null_keys",
        "tombstones",
        "null_flags",
        "null_update_times",
        (F.col("row_count") - distinct_rows).alias("repeated_rows"),
        versioned.alias("versioned_keys"),
        late.alias("late_rows"),
    )


def replica_freshness(raw: DataFrame, entity: Entity) -> DataFrame:
    """One row describing how fresh a replica is and how late its rows arrive.

    ``delay`` is the time from a row's change (``_updated_at``) to its arrival
    (``_inserted_at``); rows without a change time have none.
    """
    delay_hours = (F.unix_micros(INSERTED_AT) - F.unix_micros(UPDATED_AT)) / F.lit(3_600_000_000)
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max(UPDATED_AT).alias("last_change"),
        F.max(INSERTED_AT).alias("last_arrival"),
        F.count_if(delay_hours > 1).alias("arrived_over_1h_late"),
        F.count_if(delay_hours > 24).alias("arrived_over_1d_late"),
        F.max(delay_hours).alias("max_delay_hours"),
    ).select(F.lit(entity.replica_name).alias("table_name"), "*")


def arrival_latency(raw: DataFrame, name: str) -> DataFrame:
    """Per arrival day: rows, and the median and 99th percentile of the seconds from change to arrival.

    Rows without a change time have no delay and don't count.  Both percentiles
    come from one mergeable summary per day, whose ranks are off by at most a ten-thousandth of the rows.
    """
    delay = (F.unix_micros(INSERTED_AT) - F.unix_micros(UPDATED_AT)) / 1_000_000
    days = raw.where(F.col(UPDATED_AT).isNotNull()).groupBy(utc_day(F.col(INSERTED_AT)).alias("arrival_day"))
    return days.agg(
        F.count("*").alias("row_count"), F.percentile_approx(delay, [0.5, 0.99], 10_000).alias("delays")
    ).select(
        F.lit(name).alias("table_name"),
        "arrival_day",
        "row_count",
        F.col("delays")[0].alias("p50_seconds"),
        F.col("delays")[1].alias("p99_seconds"),
    )

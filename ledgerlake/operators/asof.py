"""As-of join: to each row the latest event of its key that was not after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attach_latest(rows: DataFrame, events: DataFrame, key: str, time: str, event_time: str, order: list[str]) -> DataFrame:
    """``rows`` with the columns of the latest event at or before their time; NULLs where there is none.

    Rows and events meet on ``key``, which both have; the other columns must differ in name.
    Among events of one time the greatest in ``order`` wins.  Rows without a key or a time stay, with NULLs.
    Each day of a key is a window of its own; what came before the day is carried over
    from one event per day, so no task holds all events of a busy key.
    """
    added = [c for c in events.columns if c != key]
    first = [event_time, *order]
    event = F.struct(*first, *[c for c in added if c not in first]).alias("_event")
    own = F.struct(*rows.columns).alias("_row")
    dated = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull())
    matchable = F.col(key).isNotNull() & F.col(time).isNotNull()
    both = (
        rows.where(matchable)
        .select(key, F.col(time).alias("_at"), own)
        .unionByName(dated.select(key, F.col(event_time).alias("_at"), event), allowMissingColumns=True)
        .withColumn("_day", F.to_date("_at"))
    )
    days = both.groupBy(key, "_day").agg(F.max("_event").alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(key, "_day", F.max("_last").over(earlier).alias("_before"))
    so_far = Window.partitionBy(key, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        both.withColumn("_event", F.max("_event").over(so_far))
        .where(F.col("_row").isNotNull())
        .join(before, [key, "_day"])
        .withColumn("_event", F.coalesce("_event", "_before"))
        .select("_row.*", *[F.col(f"_event.{c}").alias(c) for c in added])
    )
    return found.unionByName(rows.where(~matchable), allowMissingColumns=True)

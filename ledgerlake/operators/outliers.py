"""Rows whose value is far from what came before them for the same key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _micros_of_day(ts: str) -> Column:
    """Microseconds since midnight of a time stamp without zone."""
    second = F.date_part(F.lit("SECOND"), ts) * 1_000_000
    return (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * 1_000_000 + second.cast("bigint")


def with_history(rows: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Each row with the count, mean and sample deviation of its key's values at strictly earlier times.

    Adds ``history_count``, ``history_avg`` and ``history_stddev``; the deviation is
    exactly 0 where all earlier values are equal.  Key, time and value must not be
    NULL.  Each day of a key is a window of its own; what came before the day is
    merged from one summary row per day.  So no task holds all rows of a busy key.
    """
    rows = rows.withColumn("_day", F.to_date(time))
    x = F.col(value)
    days = rows.groupBy(key, "_day").agg(
        F.count(x).alias("n"), F.avg(x).alias("avg"), F.var_pop(x).alias("var"), F.min(x).alias("lo"), F.max(x).alias("hi")
    )
    # Squares are taken around the key's first daily mean, which keeps them small and exact.
    ordered = Window.partitionBy(key).orderBy("_day")
    days = days.withColumn("centre", F.first("avg").over(ordered))
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    off = F.col("avg") - F.col("centre")
    before = days.select(
        key,
        "_day",
        "centre",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n0"),
        F.coalesce(F.sum(F.col("n") * off).over(earlier), F.lit(0.0)).alias("sum0"),
        F.coalesce(F.sum(F.col("n") * (F.col("var") + off * off)).over(earlier), F.lit(0.0)).alias("squares0"),
        F.min("lo").over(earlier).alias("lo0"),
        F.max("hi").over(earlier).alias("hi0"),
    )
    same_day = Window.partitionBy(key, "_day").orderBy("_micros").rangeBetween(Window.unboundedPreceding, -1)
    joined = rows.join(before, [key, "_day"]).withColumn("_micros", _micros_of_day(time))
    shifted = x - F.col("centre")
    joined = joined.withColumns(
        {
            "history_count": F.col("n0") + F.count(x).over(same_day),
            "_sum": F.col("sum0") + F.coalesce(F.sum(shifted).over(same_day), F.lit(0.0)),
            "_squares": F.col("squares0") + F.coalesce(F.sum(shifted * shifted).over(same_day), F.lit(0.0)),
            "_lo": F.least("lo0", F.min(x).over(same_day)),
            "_hi": F.greatest("hi0", F.max(x).over(same_day)),
        }
    )
    n = F.col("history_count")
    squares = F.col("_squares") - F.try_divide(F.col("_sum") * F.col("_sum"), n)
    variance = F.when(squares < 0, 0.0).otherwise(F.try_divide(squares, n - 1))  # rounding may leave less than 0
    added = {
        "history_avg": F.col("centre") + F.try_divide("_sum", n),
        "history_stddev": F.when(F.col("_lo") == F.col("_hi"), F.when(n > 1, 0.0)).otherwise(F.sqrt(variance)),
    }
    return joined.withColumns(added).select(*[c for c in rows.columns if c != "_day"], "history_count", *added)


def unusual_rows(
    rows: DataFrame, key: str, time: str, value: str, least_history: int = 10, deviations: float = 3.0
) -> DataFrame:
    """Rows that lie more than some standard deviations from the mean of their key's earlier values."""
    judged = with_history(rows, key, time, value).where(F.col("history_count") >= least_history)
    deviation = F.try_divide(F.col(value) - F.col("history_avg"), F.col("history_stddev"))
    return judged.withColumn("deviation", deviation).where(F.abs("deviation") > deviations)

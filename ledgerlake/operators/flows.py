"""How soon money that comes in goes out again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quick_outflow(flows: DataFrame, key: str, time: str, value: str, hours: int) -> DataFrame:
    """Per key with income: total in, total out, and what left within some hours of its arrival.

    ``value`` is a whole number, positive for income; key, time and value must not be NULL.
    Money leaves in the order in which it came; what the income so far cannot cover is ignored.

    All income of a key is laid on one line in order of arrival.  Each outflow takes the next
    stretch of that line, and a second running total of income, ``hours`` late, marks where the
    money that is still fresh begins.  Running totals thus replace a join of each outflow with the
    incomes it draws on.  They are taken per day and then across days, so no task holds all
    flows of a busy key.
    """
    amount = F.col(value)
    nothing = F.lit(0).cast("bigint")
    moves = flows.select(key, F.col(time).alias("_at"), F.greatest(amount, nothing).alias("_in"),
                         F.greatest(-amount, nothing).alias("_out"), nothing.alias("_old"))
    aged = moves.where("_in > 0").select(
        key, (F.col("_at") + F.expr(f"interval {int(hours)} hours")).alias("_at"),
        nothing.alias("_in"), nothing.alias("_out"), F.col("_in").alias("_old"),
    )
    instants = (
        moves.unionByName(aged)
        .groupBy(key, "_at")
        .agg(*[F.sum(c).alias(c) for c in ("_in", "_out", "_old")])
        .withColumn("_day", F.to_date("_at"))
    )
    order = Window.partitionBy(key, "_day").orderBy("_at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = instants.withColumns({f"{c}_sum": F.sum(c).over(so_far) for c in ("_in", "_out", "_old")})
    running = running.withColumn("_gap", F.col("_out_sum") - F.col("_in_sum"))

    days = running.groupBy(key, "_day").agg(
        *[F.sum(c).alias(c) for c in ("_in", "_out", "_old")], F.max("_gap").alias("_gap")
    )
    ordered = Window.partitionBy(key).orderBy("_day")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        key, "_day", "_gap", *[F.coalesce(F.sum(c).over(earlier), nothing).alias(f"{c}0") for c in ("_in", "_out", "_old")]
    )
    # The uncovered part of all outflow is the greatest lead that outflow ever had over income.
    lead = F.col("_out0") - F.col("_in0")
    days = days.withColumn("_missed0", F.greatest(F.max(lead + F.col("_gap")).over(earlier), nothing)).drop("_gap")

    peak = F.max("_gap").over(so_far)
    peak_before = F.max("_gap").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = running.withColumns({"_peak": peak, "_peak_before": peak_before}).join(days, [key, "_day"])
    out = F.col("_out0") + F.col("_out_sum")
    taken = out - F.greatest("_missed0", lead + F.col("_peak"))
    taken_before = out - F.col("_out") - F.greatest("_missed0", lead + F.col("_peak_before"))
    stale = F.col("_old0") + F.col("_old_sum") - F.col("_old")
    quick = F.greatest(taken - F.greatest(taken_before, stale), nothing)
    return (
        joined.groupBy(key)
        .agg(F.sum("_in").alias("total_in"), F.sum("_out").alias("total_out"), F.sum(quick).alias("quick_out"))
        .where("total_in > 0")
    )

"""Approximate aggregates that stay cheap when one group holds a large share of the rows.

* Distinct counts use HyperLogLog++ sketches, merged map-side, and are made
  exact for groups whose estimate is small by recounting only those groups.
* Quantiles use Spark's mergeable Greenwald-Khanna summaries.
* Frequent items use Misra-Gries summaries built per partition: each
  partition sends at most ``capacity`` candidates, so the shuffle no longer
  grows with the number of distinct values, and every count is under-estimated
  by at most ``rows / (capacity + 1)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(
    df: DataFrame,
    group: list[str],
    value: str,
    rsd: float = 0.01,
    exact_below: int = 100,
) -> DataFrame:
    """Per group: ``rows`` (exact) and ``distinct`` (estimated, exact for small groups).

    Groups whose estimate is under ``1.5 * exact_below`` are recounted exactly;
    their rows are few by construction, while the large groups, a hot one
    included, only ever contribute fixed-size sketches.  An estimate never
    exceeds the group's row count.
    """
    est = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(value, rsd).alias("_est"),
    )
    small = est.where(F.col("_est") < int(exact_below * 1.5)).select(*group)
    exact = (
        df.join(small, group, "left_semi").groupBy(*group).agg(F.count_distinct(value).alias("_exact"))
    )
    joined = est.alias("e").join(
        exact.alias("x"), [F.col(f"e.{g}").eqNullSafe(F.col(f"x.{g}")) for g in group], "left"
    )
    distinct = F.coalesce(F.col("x._exact"), F.least(F.col("e._est"), F.col("e.rows")))
    return joined.select(*[F.col(f"e.{g}").alias(g) for g in group], F.col("e.rows").alias("rows"), distinct.alias("distinct"))


def approx_quantiles(
    df: DataFrame, group: list[str], value: str, probabilities: list[float], accuracy: int = 10000
) -> DataFrame:
    """Per group with a non-NULL value: the count of values and one value per probability.

    Each returned value is an element of the group whose rank is within
    ``n / accuracy`` of the requested one.
    """
    rows = df.where(F.col(value).isNotNull())
    q = F.percentile_approx(value, probabilities, accuracy)
    out = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("values"), q.alias("_q"))
    return out.select(*group, "values", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probabilities))])


def _misra_gries(capacity: int):
    """Per-partition summarizer; self-contained so that it ships to workers by value."""

    def summarize(batches):
        from collections import Counter

        import pandas as pd

        def reduce(counts):
            # Keep at most ``capacity`` counters, lowering each by the (capacity + 1)-th largest count.
            if len(counts) <= capacity:
                return counts
            cut = sorted(counts.values(), reverse=True)[capacity]
            return Counter({k: c - cut for k, c in counts.items() if c > cut})

        counts = Counter()
        for pdf in batches:
            counts.update(pdf["key"].value_counts(dropna=True).to_dict())
            if len(counts) > 4 * capacity:
                counts = reduce(counts)
        counts = reduce(counts)
        if counts:
            yield pd.DataFrame({"key": list(counts.keys()), "count": list(counts.values())})

    return summarize


def frequent_items(df: DataFrame, key: Column, k: int, capacity: int = 2048) -> DataFrame:
    """The ``k`` most frequent non-NULL keys with estimated counts, ranked by count then key.

    Every estimate is at most ``rows / (capacity + 1)`` below the true count,
    never above it.
    """
    keys = df.select(key.alias("key")).where(F.col("key").isNotNull())
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("count", T.LongType())])
    summaries = keys.mapInPandas(_misra_gries(capacity), schema)
    merged = summaries.groupBy("key").agg(F.sum("count").alias("approx_count"))
    order = [F.col("approx_count").desc(), F.col("key").asc()]
    top = merged.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "key", "approx_count")

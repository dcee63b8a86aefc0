"""Joins that keep rows with a NULL key out of the shuffle.

A NULL key never equals anything, yet a hash-partitioned left, anti or semi
join still sends every such row to the one partition that NULL hashes to.
When NULL keys are common (a third of a table, say) that task holds a third
of the rows.  These helpers join only keyed rows and route the others around
the join with the result the join would have given them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keyed(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """``left.join(right, key, how)`` for ``how`` in left, left_anti, left_semi, inner.

    Rows of ``left`` whose key is NULL bypass the shuffle: a left join keeps
    them with NULLs in the right-hand columns, an anti join keeps them as they
    are, a semi or inner join drops them.  Columns are matched by name.
    """
    keyed = left.where(F.col(key).isNotNull())
    joined = keyed.join(right.where(F.col(key).isNotNull()), key, how)
    if how in ("left_semi", "inner"):
        return joined
    unkeyed = left.where(F.col(key).isNull())
    if how == "left_anti":
        return joined.unionByName(unkeyed)
    if how == "left":
        added = [f for f in joined.schema.fields if f.name not in left.columns]
        filled = unkeyed.select(*left.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in added])
        return joined.unionByName(filled)
    raise ValueError(f"unsupported join type {how!r}")


def attach_keyed(base: DataFrame, key: str, *rollups: DataFrame) -> DataFrame:
    """Left-join several per-key rollups to every base row; NULL-key rows bypass all the joins."""
    keyed = base.where(F.col(key).isNotNull())
    for rollup in rollups:
        keyed = keyed.join(rollup.where(F.col(key).isNotNull()), key, "left")
    added = [f for f in keyed.schema.fields if f.name not in base.columns]
    unkeyed = base.where(F.col(key).isNull()).select(
        *base.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in added]
    )
    return keyed.unionByName(unkeyed)
